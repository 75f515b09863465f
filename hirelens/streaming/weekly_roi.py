"""Weekly sourcing spend, hires and cost per hire per channel, kept current while stage events stream in.

A candidate counts once as sourced and once as placed, each in its earliest
week. The stream's state is an aggregate of these two weeks per candidate; a late
event makes one of them earlier. Each micro-batch counts all candidates again in
the weeks they now have, so the weeks a candidate left and entered are both right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.columns import ratio_round, upper_channel
from hirelens.plans.roi import priced
from hirelens.schemas import STAGE_EVENTS
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.streaming.feeds import run_to_end
from hirelens.streaming.stage_feed import load_distinct_events


def first_weeks(events: DataFrame) -> DataFrame:
    """Per candidate: the Mondays of the weeks in which it was first ``sourced`` and first ``placed``."""
    week = F.date_trunc("week", "stage_date").cast("date")
    return events.where(F.col("stage").isin("Sourced", "Placed")).groupBy("candidate_id").agg(
        *[F.min(F.when(F.col("stage") == stage, week)).alias(stage.lower()) for stage in ("Sourced", "Placed")])


def weekly_counts(weeks: DataFrame, channels: DataFrame) -> DataFrame:
    """Candidates sourced and placed per week and channel, from their ``first_weeks``."""
    counted = weeks.join(channels, "candidate_id").selectExpr(
        "channel", "stack(2, sourced, 1L, 0L, placed, 0L, 1L) AS (week_start, n_sourced, n_placed)").where("week_start IS NOT NULL")
    return counted.groupBy("week_start", "channel").agg(F.sum("n_sourced").alias("n_sourced"), F.sum("n_placed").alias("n_placed"))


def channel_roi_weekly_stream(spark: SparkSession, events: DataFrame, candidates: DataFrame, costs: DataFrame,
                              output: str) -> DataFrame:
    """Run the stream to the end of the feed and return the weekly report.

    Events are first appended once each to a table of their own, which is then
    the source of the weekly counts: a restart resumes both where they stopped,
    and each micro-batch replaces the table of weekly counts, which is small.
    """
    base = output.rstrip("/")
    load_distinct_events(spark, events, f"{base}/events", f"{base}/_checkpoint_events")
    distinct = (spark.readStream.schema(STAGE_EVENTS).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet").parquet(f"{base}/events"))
    channels = candidates.select("candidate_id", upper_channel("source_channel").alias("channel"))

    writer = (first_weeks(distinct).writeStream.outputMode("complete")
              .foreachBatch(lambda weeks, _: write_dataset(weekly_counts(weeks, channels), f"{base}/weeks"))
              .option("checkpointLocation", f"{base}/_checkpoint_first_weeks"))
    run_to_end(writer)
    weeks = read_dataset(spark, f"{base}/weeks")
    spend = "n_sourced * cost_per_sourced_gbp"
    return priced(weeks, costs).select("week_start", "channel", "n_sourced", "n_placed", F.expr(spend).alias("total_spend_gbp"),
                                       ratio_round(spend, "n_placed", 1, 0).alias("cost_per_hire_gbp"))
