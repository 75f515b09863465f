"""BI tables: candidate, fact, channel, funnel, recruiter and monthly tables.

They read the raw tables (double entries kept) and, unlike the funnel
reports, count events (``rows(S)``: distinct ``stage_id`` per stage) for the
stage columns. Channels are sentence-cased as the BI model shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import pct, ratio_round, sentence_case, stage_order, strip_white
from hirelens.operators.events import count_name, dealt_by, distinct_events
from hirelens.operators.joins import broadcast_if_small
from hirelens.schemas import CANDIDATE_COLUMNS, EVENT_COLUMNS, FUNNEL_STAGES
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small

_COUNTED = ["Screened", "Interviewed", "Offered", "Placed"]


def _ordered(df: DataFrame, ordered: bool, *cols) -> DataFrame:
    """The mart in its report order, or unordered when another report aggregates it further."""
    return sort_small(df, *cols) if ordered else df


def mart_candidates(t: HiringTables) -> DataFrame:
    """Raw candidates with the sentence-cased channel."""
    return t.candidates.select(*[sentence_case(c).alias(c) if c == "source_channel" else F.col(c)
                                 for c in CANDIDATE_COLUMNS])


def mart_stage_events(t: HiringTables) -> DataFrame:
    """Distinct events joined to their candidate, with the raw channel and the stage position 1..6."""
    ev = distinct_events(t.stage_events).select(*EVENT_COLUMNS)
    cand = t.candidates.select("candidate_id", "source_channel")
    return ev.join(cand, "candidate_id").select(*EVENT_COLUMNS, "source_channel",
                                                stage_order("stage").cast("int").alias("stage_order"))


def candidate_event_counts(events: DataFrame, stages=_COUNTED) -> DataFrame:
    """Per candidate: distinct events of each stage in ``stages`` (``rows_<stage>``), any stage text counted."""
    ev = events.select("candidate_id", "stage_id", "stage").distinct()
    return ev.groupBy("candidate_id").agg(*[F.count_if(F.col("stage") == s).alias(count_name(s)) for s in stages])


def mart_channel_roi(t: HiringTables, cost_match: str = "normalised", ordered: bool = True) -> DataFrame:
    """Per sentence-cased channel: candidates with any event, event counts, cost and rates.

    A channel's cost is the cost row whose name equals it after stripping
    white space and ignoring case (``cost_match='exact'`` requires the
    names to be equal as written).
    """
    per_cand = candidate_event_counts(t.stage_events)
    cand = t.candidates.select("candidate_id", sentence_case("source_channel").alias("source_channel"))
    agg = per_cand.join(cand, "candidate_id").groupBy("source_channel").agg(
        F.count("*").alias("total_sourced"),
        *[F.sum(count_name(s)).cast("long").alias(s.lower()) for s in _COUNTED])
    if cost_match == "exact":
        key, cost_key = F.col("source_channel"), F.col("channel")
    else:
        key, cost_key = F.lower(strip_white("source_channel")), F.lower(strip_white("channel"))
    costs = (t.channel_costs.select(cost_key.alias("_key"), F.col("cost_per_sourced").cast("long").alias("cost"))
             .groupBy("_key").agg(F.max("cost").alias("cost_per_sourced")))
    out = agg.withColumn("_key", key).join(broadcast_if_small(costs, sized_by=t.channel_costs), "_key", "left")
    total_cost = (F.col("total_sourced") * F.col("cost_per_sourced")).cast("long")
    return out.select(
        "source_channel", "total_sourced", "screened", "interviewed", "offered", "placed",
        "cost_per_sourced", total_cost.alias("total_sourcing_cost"),
        ratio_round("total_sourced * cost_per_sourced", "placed", 1, 2).alias("cost_per_hire"),
        pct("screened", "total_sourced").alias("screened_rate"),
        pct("interviewed", "total_sourced").alias("interviewed_rate"),
        pct("offered", "total_sourced").alias("offered_rate"),
        pct("placed", "total_sourced").alias("placement_rate"),
    ).transform(_ordered, ordered, F.asc_nulls_first("source_channel"))


def mart_funnel(t: HiringTables, ordered: bool = True) -> DataFrame:
    """Events per funnel stage with the drop-off from the previous stage present.

    The window runs over at most five rows, one per funnel stage.
    """
    ev = distinct_events_by_stage(t.stage_events, FUNNEL_STAGES)
    order = stage_order("stage").cast("int")
    rows = ev.select("stage", F.col("n").alias("candidate_count"), order.alias("stage_order")).where("candidate_count > 0")
    prev = F.lag("candidate_count").over(Window.orderBy("stage_order"))
    return (rows.withColumn("_prev", prev)
            .select("stage", "candidate_count", "stage_order",
                    ratio_round("_prev - candidate_count", "_prev", 100, 1).alias("drop_off_pct"))
            .transform(_ordered, ordered, "stage_order"))


def distinct_events_by_stage(events: DataFrame, stages) -> DataFrame:
    """(stage, n): distinct ``stage_id`` per stage among ``stages``."""
    return (events.where(F.col("stage").isin(list(stages))).select("stage", "stage_id").distinct()
            .groupBy("stage").agg(F.count("*").alias("n")))


def mart_recruiters(t: HiringTables, ordered: bool = True) -> DataFrame:
    """Per recruiter: candidates, event counts, placement rate and mean first-sourced-to-last-placed days.

    Days are measured per (recruiter, vacancy) with a placement, from the
    earliest Sourced to the latest Placed event, then averaged per recruiter.
    """
    ev = t.stage_events
    dealt = dealt_by(ev.select("recruiter", "candidate_id", "stage_id", "stage"), ["recruiter", "candidate_id"], sized_by=ev)
    per_cand = (dealt.distinct().groupBy("recruiter", "candidate_id")
                .agg(*[F.count_if(F.col("stage") == s).alias(count_name(s))
                       for s in ("Placed", "Screened", "Interviewed")]))
    counts = per_cand.groupBy("recruiter").agg(
        F.count("*").alias("total_candidates"),
        F.sum(count_name("Placed")).cast("long").alias("placements"),
        F.sum(count_name("Screened")).cast("long").alias("screened"),
        F.sum(count_name("Interviewed")).cast("long").alias("interviewed"))
    spans = (ev.where(F.col("stage").isin("Sourced", "Placed")).groupBy("recruiter", "role_id").agg(
        F.min(F.when(F.col("stage") == "Sourced", F.col("stage_date"))).alias("first_sourced"),
        F.max(F.when(F.col("stage") == "Placed", F.col("stage_date"))).alias("last_placed"))
        .where(F.col("last_placed").isNotNull())
        .withColumn("days", F.datediff("last_placed", "first_sourced").cast("long"))
        .groupBy("recruiter").agg(F.sum("days").alias("day_sum"), F.count("days").alias("day_count")))
    return (counts.join(spans, "recruiter", "left")
            .select("recruiter", "total_candidates", "placements", "screened", "interviewed",
                    pct("placements", "total_candidates").alias("placement_rate_pct"),
                    ratio_round("day_sum", "day_count").alias("avg_days_to_fill"))
            .transform(_ordered, ordered, "recruiter"))


def mart_monthly(t: HiringTables) -> DataFrame:
    """Sourced and Placed events per first-of-month date; months with neither are absent."""
    ev = (t.stage_events.where(F.col("stage").isin("Sourced", "Placed"))
          .select("stage_id", "stage", F.trunc("stage_date", "month").alias("year_month")).distinct())
    return (ev.groupBy("year_month").agg(
        F.count_if(F.col("stage") == "Sourced").alias("sourced"),
        F.count_if(F.col("stage") == "Placed").alias("placed"))
        .transform(sort_small, "year_month"))


MARTS = {
    "mart_candidates": mart_candidates,
    "mart_stage_events": mart_stage_events,
    "mart_channel_roi": mart_channel_roi,
    "mart_funnel": mart_funnel,
    "mart_recruiters": mart_recruiters,
    "mart_monthly": mart_monthly,
}
