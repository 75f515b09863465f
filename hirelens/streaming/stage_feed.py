"""Streaming jobs over the stage-event feed: distinct-event load and weekly funnel counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.schemas import ALL_STAGES, STAGE_EVENTS
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.streaming.feeds import run_to_end


def first_deliveries(events: DataFrame) -> DataFrame:
    """Streaming aggregate per ``stage_id``: its earliest delivery and when it was first and last seen.

    ``current_timestamp()`` is the micro-batch's timestamp, fixed per batch
    and restored on replay, so ``first_seen == last_seen`` marks a
    ``stage_id`` seen for the first time in the batch that emits it. The
    aggregate state lives in Spark's state store, partitioned by
    ``stage_id`` across the cluster; no Python runs per event.
    """
    others = [c for c in STAGE_EVENTS.fieldNames() if c != "stage_id"]
    return events.withColumn("_batch_time", F.current_timestamp()).groupBy("stage_id").agg(
        F.min_by(F.struct(*others), F.col("recorded_at")).alias("e"),
        F.min("_batch_time").alias("first_seen"),
        F.max("_batch_time").alias("last_seen"))


def load_distinct_events(spark: SparkSession, events: DataFrame, output: str, checkpoint: str) -> None:
    """Append each distinct event once, with its earliest delivery, to the table at ``output``.

    The feed arrives in ``recorded_at`` order, so the batch in which a
    ``stage_id`` first appears holds its earliest delivery; later deliveries
    update the aggregate but are never written. Each batch writes its new
    events to ``output/batch=<id>`` in overwrite mode, so a batch replayed
    after a failure replaces its own rows and the table never holds an
    event twice.
    """
    def on_batch(updated: DataFrame, batch_id: int) -> None:
        new = updated.where(F.col("first_seen") == F.col("last_seen")).select("stage_id", "e.*")
        write_dataset(new.select(*STAGE_EVENTS.fieldNames()), f"{output}/batch={batch_id}")

    writer = (first_deliveries(events).writeStream.outputMode("update").foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    run_to_end(writer)


def stage_event_stream_load(spark: SparkSession, events: DataFrame, output: str) -> DataFrame:
    """Run the distinct-event load into ``<output>/events`` and return the table."""
    base = output.rstrip("/")
    load_distinct_events(spark, events, f"{base}/events", f"{base}/_checkpoint")
    return read_dataset(spark, f"{base}/events").select(*STAGE_EVENTS.fieldNames())


def _weekly(events: DataFrame) -> DataFrame:
    return (events.where(F.col("stage").isin(ALL_STAGES))
            .withColumn("week_start", F.date_trunc("week", F.col("stage_date")).cast("date")))


def weekly_funnel_stream(spark: SparkSession, events: DataFrame, output: str) -> DataFrame:
    """Weekly event and candidate counts per stage, kept current as events stream in.

    Two stateful queries share the feed: distinct events (deduplicated on
    ``stage_id``) and distinct (week, stage, candidate) keys, each counted
    per (week, stage). An event counts in the week of its ``stage_date``
    however late it arrives, so late events update past weeks. The result
    tables hold one row per (week, stage), a size set by the calendar, and
    are rewritten whole by each micro-batch in complete mode.
    """
    base = output.rstrip("/")
    weekly = _weekly(events)
    n_events = weekly.dropDuplicates(["stage_id"]).groupBy("week_start", "stage").agg(F.count("*").alias("n_events"))
    n_cands = (weekly.dropDuplicates(["week_start", "stage", "candidate_id"])
               .groupBy("week_start", "stage").agg(F.count("*").alias("n_candidates")))
    for name, agg in (("n_events", n_events), ("n_candidates", n_cands)):
        path = f"{base}/{name}"
        writer = (agg.writeStream.outputMode("complete")
                  .foreachBatch(lambda df, _bid, path=path: write_dataset(df, path))
                  .option("checkpointLocation", f"{base}/_checkpoint_{name}"))
        run_to_end(writer)
    return (read_dataset(spark, f"{base}/n_events").join(read_dataset(spark, f"{base}/n_candidates"), ["week_start", "stage"])
            .select("week_start", "stage", F.col("n_events").cast("long"), F.col("n_candidates").cast("long")))
