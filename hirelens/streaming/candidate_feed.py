"""Applying the candidate change feed as a stream.

The candidate table is kept as Parquet partitioned into hash buckets of
``candidate_id``. Each micro-batch reduces its changes to one winner per
candidate, reads only the buckets those candidates live in, merges, stages
the merged buckets, notes the batch they belong to and then overwrites just
those buckets. Every row remembers the (``changed_at``, ``change_id``) of the
change that produced it, and deleted candidates stay as tombstones, so a
change never overrides a newer one even when it arrives later, and
replaying a batch after a failure reproduces the same buckets.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.plans.changes import latest_changes
from hirelens.schemas import CANDIDATE_COLUMNS
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.streaming.feeds import run_to_end

VERSION_COLUMNS = ["_changed_at", "_change_id", "_deleted"]


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col("candidate_id")), F.lit(n_buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        read_dataset(spark, path)
        return True
    except AnalysisException:
        return False


def _staged_batch(spark: SparkSession, path: str) -> int | None:
    """Id of the batch whose merged buckets are staged in full, if any."""
    try:
        row = read_dataset(spark, path).first()
    except AnalysisException:
        return None
    return row["batch"] if row else None


def seed_table(spark: SparkSession, candidates: DataFrame, table: str, n_buckets: int) -> None:
    """Write the starting candidate table once; a marker dataset records that it is complete."""
    marker = f"{table}_seeded"
    if _exists(spark, marker):
        return
    rows = candidates.select(*CANDIDATE_COLUMNS,
                             F.lit(None).cast("timestamp").alias("_changed_at"),
                             F.lit(None).cast("long").alias("_change_id"),
                             F.lit(False).alias("_deleted"),
                             _bucket(n_buckets).alias("bucket"))
    write_dataset(rows, table, partition_by=["bucket"])
    write_dataset(spark.createDataFrame([(True,)], "seeded boolean"), marker)


def merge_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of ``current`` updated by the winning change per candidate in ``changes``.

    A change wins over the stored row unless the stored row comes from a
    change with a greater (``changed_at``, ``change_id``).
    """
    win = latest_changes(changes.distinct()).select(
        *CANDIDATE_COLUMNS, F.col("changed_at").alias("_changed_at"), F.col("change_id").alias("_change_id"),
        (F.col("op") == "delete").alias("_deleted"))
    cur = current.select(*CANDIDATE_COLUMNS, *VERSION_COLUMNS)
    both = cur.unionByName(win)
    # Original rows carry no version and lose to any change.
    key = F.struct(F.coalesce("_changed_at", F.lit("0001-01-01").cast("timestamp")),
                   F.coalesce("_change_id", F.lit(-1).cast("long")))
    best = F.max_by(F.struct(*CANDIDATE_COLUMNS, *VERSION_COLUMNS), key)
    return both.groupBy("candidate_id").agg(best.alias("r")).select("r.*")


def candidate_upsert_stream(spark: SparkSession, candidates: DataFrame, changes: DataFrame, output: str,
                            n_buckets: int = 64) -> DataFrame:
    """Apply the change stream to the candidate table under ``output``; return the current candidates."""
    base = output.rstrip("/")
    table = f"{base}/candidates"
    seed_table(spark, candidates, table, n_buckets)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("bucket", _bucket(n_buckets))
        buckets = [r[0] for r in keyed.select("bucket").distinct().collect()]
        if not buckets:
            return
        staged, marker = f"{base}/_staged", f"{base}/_staged_batch"
        # A complete staged copy means that publishing it was interrupted: buckets may be missing from the table.
        if _staged_batch(spark, marker) != batch_id:
            current = read_dataset(spark, table).where(F.col("bucket").isin(buckets))
            merged = merge_changes(current, keyed.drop("bucket")).withColumn("bucket", _bucket(n_buckets))
            write_dataset(merged, staged)
            write_dataset(spark.createDataFrame([(batch_id,)], "batch long"), marker)
        (read_dataset(spark, staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(table))

    run_to_end(changes.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/_checkpoint"))
    return (read_dataset(spark, table).where(~F.col("_deleted")).select(*CANDIDATE_COLUMNS))
