"""Approximate reports for dashboards at scale: sketches instead of exact distinct counts and sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import canonical_channel, upper_channel
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def approx_distinct_by_channel(t: HiringTables, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct sourced and placed candidates per upper-cased channel.

    Each channel keeps two HyperLogLog sketches (``hll_sketch_agg``) instead
    of shuffling candidate ids for an exact count. With ``lg_config_k`` 16
    the relative standard error is about 0.4%, so an estimate lies well
    within 2% of the true count; a channel with no placed candidate gets
    exactly 0. The sketches are mergeable, so partial results per file or
    per day can be combined later without rescanning events.
    """
    ev = t.stage_events.where(F.col("stage").isin("Sourced", "Placed")).select("candidate_id", "stage")
    cand = t.candidates.select("candidate_id", upper_channel("source_channel").alias("channel"))
    sourced = F.when(F.col("stage") == "Sourced", F.col("candidate_id"))
    placed = F.when(F.col("stage") == "Placed", F.col("candidate_id"))
    agg = ev.join(cand, "candidate_id").groupBy("channel").agg(
        F.hll_sketch_agg(sourced, lg_config_k).alias("_s"),
        F.hll_sketch_agg(placed, lg_config_k).alias("_p"),
        F.count(sourced).alias("_any_sourced"))
    return (agg.where(F.col("_any_sourced") > 0)
            .select("channel", F.hll_sketch_estimate("_s").cast("double").alias("approx_sourced"),
                    F.hll_sketch_estimate("_p").cast("double").alias("approx_placed"))
            .transform(sort_small, F.desc("approx_sourced"), "channel"))


def approx_salary_quantiles(t: HiringTables, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of expected salary per canonical channel.

    ``percentile_approx`` keeps a bounded sketch per channel; ``accuracy``
    10000 bounds the rank error at 0.01% of the channel's rows.
    """
    c = t.candidates.where(F.col("expected_salary").isNotNull()).select(
        canonical_channel("source_channel").alias("channel"), "expected_salary")
    q = F.percentile_approx("expected_salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (c.groupBy("channel").agg(F.count("*").alias("n"), q.alias("q"))
            .select("channel", "n", *[F.col("q")[i].cast("double").alias(n)
                                      for i, n in enumerate(["p25", "p50", "p75", "p90"])])
            .transform(sort_small, F.asc_nulls_first("channel")))
