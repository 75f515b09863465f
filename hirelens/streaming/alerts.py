"""Slow-vacancy alerts raised while stage events stream in.

A vacancy is slow when ``days`` days after opening it has no placement.
Per micro-batch the job updates a per-vacancy state (earliest and latest
Placed date) and the feed's latest stage date, then raises the alerts that
have become due. An alert is emitted once: each batch writes only alerts
not emitted by an earlier batch, into a folder keyed by its batch id, so a
replayed batch rewrites the same alerts instead of adding them again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.streaming.feeds import run_to_end


def latest_before(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame | None, str]:
    """The state as the latest batch before ``batch_id`` left it, if any, and the folder for the next version.

    Two versions are kept, in two folders that take turns, so the state that a
    batch starts from is never the one it overwrites and a repeated batch
    starts from the same state again.
    """
    found = []
    for slot in ("a", "b"):
        try:
            version = read_dataset(spark, f"{path}/{slot}")
            written_by = version.agg(F.max("batch")).first()[0]
        except AnalysisException:
            continue
        if written_by is not None and written_by < batch_id:
            found.append((written_by, slot, version.drop("batch")))
    if not found:
        return None, f"{path}/a"
    _, slot, version = max(found, key=lambda x: x[0])
    return version, f"{path}/{'b' if slot == 'a' else 'a'}"


def _merge_state(spark: SparkSession, batch: DataFrame, prev: DataFrame | None) -> DataFrame:
    placed = batch.where(F.col("stage") == "Placed").groupBy("role_id").agg(
        F.min("stage_date").alias("first_placed"), F.max("stage_date").alias("last_placed"))
    as_of = batch.agg(F.max("stage_date").alias("as_of"))
    roles = placed.unionByName(spark.createDataFrame([], "role_id bigint, first_placed date, last_placed date"))
    if prev is not None:
        roles = roles.unionByName(prev.where(F.col("role_id").isNotNull()).select("role_id", "first_placed", "last_placed"))
        as_of = as_of.unionByName(prev.select("as_of")).agg(F.max("as_of").alias("as_of"))
    merged = roles.groupBy("role_id").agg(F.min("first_placed").alias("first_placed"),
                                          F.max("last_placed").alias("last_placed"))
    # The feed's latest date rides along on a row with a NULL role.
    marker = as_of.select(F.lit(None).cast("long").alias("role_id"), F.lit(None).cast("date").alias("first_placed"),
                          F.lit(None).cast("date").alias("last_placed"), "as_of")
    return merged.crossJoin(as_of).select("role_id", "first_placed", "last_placed", "as_of").unionByName(marker)


def due_alerts(vacancies: DataFrame, state: DataFrame, days: int) -> DataFrame:
    """Vacancies past ``days`` without a placement by then, as of the state's latest date."""
    as_of = state.agg(F.max("as_of").alias("as_of"))
    placed = state.where(F.col("role_id").isNotNull()).select("role_id", "first_placed")
    alert_date = F.date_add("date_opened", days)
    v = (vacancies.select("role_id", "date_opened", "date_closed").withColumn("alert_date", alert_date)
         .crossJoin(as_of).where(F.col("alert_date") <= F.col("as_of"))
         .where(F.col("date_closed").isNull() | (F.col("date_closed") >= F.col("alert_date"))))
    return (v.join(placed, "role_id", "left")
            .where(F.col("first_placed").isNull() | (F.col("first_placed") > F.col("alert_date")))
            .select("role_id", "date_opened", "alert_date"))


def slow_role_alerts(spark: SparkSession, events: DataFrame, vacancies: DataFrame, output: str,
                     days: int = 60) -> DataFrame:
    """Run the alert stream to the end of the feed and return the alerts with ``placed_later``.

    The returned table lists every emitted alert that still holds over the
    whole feed, with whether the vacancy was placed after its alert date.
    """
    base = output.rstrip("/")
    state_path, alerts_path = f"{base}/state", f"{base}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prev, path = latest_before(spark, state_path, batch_id)
        state = _merge_state(spark, batch.select("role_id", "stage", "stage_date"), prev)
        write_dataset(state.withColumn("batch", F.lit(batch_id).cast("long")), path)
        current = read_dataset(spark, path)
        due = due_alerts(vacancies, current, days)
        try:
            emitted = read_dataset(spark, alerts_path).where(F.col("batch") < batch_id).select("role_id")
            due = due.join(emitted, "role_id", "left_anti")
        except AnalysisException:
            pass
        write_dataset(due, f"{alerts_path}/batch={batch_id}")

    run_to_end(events.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{base}/_checkpoint"))
    latest, _ = latest_before(spark, state_path, 1 << 62)
    state = latest.where(F.col("role_id").isNotNull())
    alerts = read_dataset(spark, alerts_path).drop("batch")
    return (alerts.join(state.select("role_id", "first_placed", "last_placed"), "role_id", "left")
            .where(F.col("first_placed").isNull() | (F.col("first_placed") > F.col("alert_date")))
            .select("role_id", "date_opened", "alert_date",
                    F.coalesce(F.col("last_placed") > F.col("alert_date"), F.lit(False)).alias("placed_later")))
