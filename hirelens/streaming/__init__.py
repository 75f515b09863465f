"""Structured Streaming jobs over the stage-event feed and the candidate change feed.

Every job reads its feed with a declared schema, keeps its progress in a
checkpoint folder, and writes its sink so that a restart after a stop
neither loses nor repeats work: file sinks use Spark's exactly-once sink
log, and ``foreachBatch`` sinks write each micro-batch's output to a
location keyed by the batch id in overwrite mode, so a replayed batch
replaces what it wrote before.
"""
