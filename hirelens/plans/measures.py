"""BI measures re-expressed as grouped aggregates.

A measure is a scalar evaluated under a report's filters; here each slice
of a report is a group, so a measure sliced by channel or recruiter is one
aggregation with that grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import ratio_round, sentence_case
from hirelens.operators.events import count_name
from hirelens.plans.marts import mart_channel_roi, mart_funnel, mart_recruiters
from hirelens.schemas import FUNNEL_STAGES
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def _rate(num, den) -> F.Column:
    """``100 * num / den`` as a double, 0 when ``den`` is 0."""
    return F.when(F.col(den) == 0, F.lit(0.0)).otherwise(F.col(num).cast("double") * 100.0 / F.col(den))


def _drop(a: str, b: str) -> F.Column:
    return F.when(F.col(a) == 0, F.lit(0.0)).otherwise((F.col(a) - F.col(b)).cast("double") * 100.0 / F.col(a))


def stage_measures(t: HiringTables, by: str | None = None, denominator: str = "sourced") -> DataFrame:
    """Stage counts, rates and drop-offs, over all events or per ``by`` (``'channel'`` or ``'recruiter'``).

    Counts are distinct events per stage. ``denominator='all_rows'`` divides
    the rates by all events instead of the Sourced events.
    """
    ev = t.stage_events
    keys: list[str] = []
    if by == "channel":
        cand = t.candidates.select("candidate_id", sentence_case("source_channel").alias("source_channel"))
        ev = ev.join(cand, "candidate_id")
        keys = ["source_channel"]
    elif by is not None:
        keys = [by]
    distinct = ev.select(*keys, "stage_id", "stage").distinct()
    counts = distinct.groupBy(*keys).agg(
        F.count("*").alias("_all"),
        *[F.count_if(F.col("stage") == s).alias(count_name(s)) for s in FUNNEL_STAGES])
    renamed = counts.select(*keys, "_all", *[F.col(count_name(s)).alias(s.lower()) for s in FUNNEL_STAGES])
    den = "sourced" if denominator == "sourced" else "_all"
    out = renamed.select(
        *keys, "sourced", "screened", "interviewed", "offered", "placed",
        _rate("placed", den).alias("placement_rate_pct"),
        _rate("screened", den).alias("screened_rate_pct"),
        _rate("interviewed", den).alias("interviewed_rate_pct"),
        _rate("offered", den).alias("offer_rate_pct"),
        _drop("screened", "interviewed").alias("screened_to_interviewed_drop_pct"),
        _drop("interviewed", "offered").alias("interviewed_to_offered_drop_pct"),
        _drop("offered", "placed").alias("offered_to_placed_drop_pct"),
        F.format_string("%.1f%%", ratio_round("placed", den, 100, 1)).alias("_label_raw"),
        F.col(den).alias("_den"))
    label = F.when(F.col("_den") == 0, F.lit("0.0%")).otherwise(F.col("_label_raw"))
    return out.select(
        *keys, "sourced", "screened", "interviewed", "offered", "placed",
        "placement_rate_pct", "screened_rate_pct", "interviewed_rate_pct", "offer_rate_pct",
        (F.lit(100.0) - F.col("screened_rate_pct")).alias("sourced_to_screened_drop_pct"),
        "screened_to_interviewed_drop_pct", "interviewed_to_offered_drop_pct", "offered_to_placed_drop_pct",
        label.alias("placement_rate_label"))


def cost_measures_by_channel(t: HiringTables, currency: str = "£") -> DataFrame:
    """Sourcing cost, cost per hire, its label and the ROI index per channel and overall.

    The overall row has a NULL channel. The ROI index divides the unweighted
    mean cost per hire of all channels by the row's cost per hire; above 1
    means cheaper than average.
    """
    mart = mart_channel_roi(t, ordered=False).select("source_channel", "total_sourcing_cost", "placed", "cost_per_hire")
    per = mart.groupBy("source_channel").agg(
        F.coalesce(F.sum("total_sourcing_cost"), F.lit(0)).cast("long").alias("total_sourcing_cost"),
        F.sum("placed").cast("long").alias("placed"))
    overall = mart.agg(
        F.coalesce(F.sum("total_sourcing_cost"), F.lit(0)).cast("long").alias("total_sourcing_cost"),
        F.coalesce(F.sum("placed"), F.lit(0)).cast("long").alias("placed")
    ).select(F.lit(None).cast("string").alias("source_channel"), "total_sourcing_cost", "placed")
    mean_cph = mart.agg(F.avg("cost_per_hire").alias("_mean_cph"))
    rows = per.unionByName(overall).crossJoin(mean_cph)
    cph = F.when(F.col("placed") == 0, F.lit(None).cast("double")).otherwise(
        F.col("total_sourcing_cost").cast("double") / F.col("placed"))
    whole = ratio_round("total_sourcing_cost", "placed", 1, 0)
    label = F.when(whole.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(currency), F.format_number(whole, 0)))
    roi = F.when(cph.isNull() | (cph == 0), F.lit(None).cast("double")).otherwise(F.col("_mean_cph") / cph)
    return (rows.select("source_channel", "total_sourcing_cost", "placed", cph.alias("cost_per_hire"),
                        label.alias("cost_per_hire_label"), roi.alias("roi_index"))
            .transform(sort_small, F.asc_nulls_last("source_channel")))


def summary_measures(t: HiringTables, order: str = "asc") -> DataFrame:
    """Mean recruiter days to fill, the cheapest channel per hire and the stage with the worst drop-off.

    ``order='desc'`` picks the dearest channel instead. Each pick is a
    min-by aggregate over a small mart, which yields one row even when the
    mart is empty.
    """
    days = mart_recruiters(t, ordered=False).agg(F.avg("avg_days_to_fill").alias("avg_days_to_fill"))
    roi = mart_channel_roi(t, ordered=False)
    cost = F.col("cost_per_hire") if order == "asc" else -F.col("cost_per_hire")
    best = roi.agg(F.min_by("source_channel", F.struct(F.col("cost_per_hire").isNull(), cost,
                                                       F.col("source_channel"))).alias("best_channel"))
    funnel = mart_funnel(t, ordered=False)
    worst = funnel.agg(F.min_by("stage", F.struct(F.col("drop_off_pct").isNull(), -F.col("drop_off_pct"),
                                                  F.col("stage"))).alias("worst_drop_stage"))
    return days.crossJoin(best).crossJoin(worst)
