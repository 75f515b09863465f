"""Sourcing cost and return: cost per hire by channel.

Spend for a channel is its number of sourced candidates times the cost of
sourcing one candidate; cost per hire is spend divided by placed candidates.
Events are first reduced to one row per candidate (which stages it reached),
then joined to the candidate table, so the join and the final aggregation
work on candidates, not on raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import month_text, pct, ratio_round, strip_white, upper_channel
from hirelens.operators.events import candidate_stage_flags, flag_name, sum_flags
from hirelens.operators.joins import broadcast_if_small, vacancy_dimension
from hirelens.schemas import DEFAULT_FALLBACK_COST
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small

_SOURCED_PLACED = ["Sourced", "Placed"]


def priced(agg: DataFrame, costs: DataFrame, unknown="drop") -> DataFrame:
    """Attach ``cost_per_sourced_gbp`` to per-channel counts.

    ``unknown`` decides what happens to a channel without a cost: ``'drop'``
    removes it, ``'null'`` keeps it without a cost, a number charges that.
    """
    c = costs.select(F.upper(F.col("channel")).alias("channel"),
                     F.col("cost_per_sourced").cast("long").alias("cost_per_sourced_gbp"))
    how = "inner" if unknown == "drop" else "left"
    out = agg.join(broadcast_if_small(c), "channel", how)
    if unknown not in ("drop", "null"):
        out = out.withColumn("cost_per_sourced_gbp",
                             F.coalesce("cost_per_sourced_gbp", F.lit(int(unknown)).cast("long")))
    return out


def _roi_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    spend = "n_sourced * cost_per_sourced_gbp"
    return df.select(
        *keys,
        F.col("n_sourced").cast("long").alias("n_sourced"),
        F.col("n_placed").cast("long").alias("n_placed"),
        pct("n_placed", "n_sourced").alias("placement_rate_pct"),
        F.col("cost_per_sourced_gbp").cast("long").alias("cost_per_sourced_gbp"),
        F.expr(f"CAST({spend} AS BIGINT)").alias("total_spend_gbp"),
        ratio_round(spend, "n_placed", 1, 0).alias("cost_per_hire_gbp"),
    )


def channel_counts(t: HiringTables, channel=upper_channel) -> DataFrame:
    """Distinct sourced and placed candidates per channel.

    ``channel`` maps the candidate's ``source_channel`` to its group label.
    Events without a candidate row are dropped; a NULL label is its own group.
    """
    flags = candidate_stage_flags(t.stage_events, (), _SOURCED_PLACED)
    cand = t.candidates.select("candidate_id", channel("source_channel").alias("channel"))
    per = sum_flags(flags.join(cand, "candidate_id"), ["channel"], _SOURCED_PLACED)
    return per.select("channel", F.col("n_sourced"), F.col("n_placed"))


def channel_roi(t: HiringTables, costs: DataFrame | None = None, unknown="drop") -> DataFrame:
    """Cost per hire per upper-cased channel, cheapest first; channels without hires last.

    Output: channel, n_sourced, n_placed, placement_rate_pct,
    cost_per_sourced_gbp, total_spend_gbp, cost_per_hire_gbp.
    """
    costs = t.channel_costs if costs is None else costs
    out = _roi_columns(priced(channel_counts(t), costs, unknown), ["channel"])
    return sort_small(out, F.asc_nulls_last("cost_per_hire_gbp"), "channel")


def channel_roi_rank(t: HiringTables, costs: DataFrame | None = None, nulls: str = "last") -> DataFrame:
    """Channels numbered 1, 2, ... by cost per hire, cheapest first.

    Channels without hires come after every number unless ``nulls='first'``;
    ties go to the channel name. The window runs over one row per priced
    channel, a table bounded by the cost list.
    """
    roi = channel_roi(t, costs)
    cost = F.asc_nulls_first("cost_per_hire_gbp") if nulls == "first" else F.asc_nulls_last("cost_per_hire_gbp")
    w = Window.orderBy(cost, F.col("channel"))
    return (roi.select(F.row_number().over(w).cast("int").alias("roi_rank"), "channel", "n_sourced",
                       "n_placed", "total_spend_gbp", "cost_per_hire_gbp")
            .transform(sort_small, "roi_rank"))


def channel_roi_by_industry(t: HiringTables, costs: DataFrame | None = None) -> DataFrame:
    """Cost per hire per (industry of the event's vacancy, upper-cased channel).

    Events are reduced to (candidate, vacancy) pairs before the vacancy join,
    which keeps a mass-hiring vacancy from dominating one join task.
    """
    costs = t.channel_costs if costs is None else costs
    pairs = candidate_stage_flags(t.stage_events, ["role_id"], _SOURCED_PLACED)
    roles = vacancy_dimension(t.vacancies, t.hiring_firms, ["role_id", "industry"])
    cand = t.candidates.select("candidate_id", upper_channel("source_channel").alias("channel"))
    per_candidate = pairs.join(roles, "role_id").groupBy("industry", "candidate_id").agg(
        *[F.max(flag_name(s)).alias(flag_name(s)) for s in _SOURCED_PLACED])
    agg = sum_flags(per_candidate.join(cand, "candidate_id"), ["industry", "channel"], _SOURCED_PLACED)
    out = _roi_columns(priced(agg, costs), ["industry", "channel"])
    return (out.select("industry", "channel", "n_sourced", "n_placed", "placement_rate_pct", "cost_per_hire_gbp")
            .transform(sort_small, "industry", F.asc_nulls_last("cost_per_hire_gbp"), "channel"))


def _cost_key(c) -> F.Column:
    return F.lower(strip_white(c))


def channel_roi_scenario(
    t: HiringTables,
    overrides: dict[str, int] | DataFrame | None = None,
    fallback: int = DEFAULT_FALLBACK_COST,
) -> DataFrame:
    """What-if cost per hire as the dashboard shows it.

    Candidates are taken as given (the dashboard passes resolved candidates:
    canonical channel, double entries dropped). A channel's cost is its
    override, else its cost-table entry, else ``fallback``; names match after
    stripping white space, ignoring case. Channels without hires are dropped.
    """
    spark = t.spark
    flags = candidate_stage_flags(t.stage_events, (), _SOURCED_PLACED)
    cand = (t.candidates.where(F.col("source_channel").isNotNull())
            .select("candidate_id", F.col("source_channel").alias("channel")))
    agg = sum_flags(flags.join(cand, "candidate_id"), ["channel"], _SOURCED_PLACED)
    agg = agg.where(F.col("n_placed") > 0).withColumn("key", _cost_key("channel"))
    base = t.channel_costs.select(_cost_key("channel").alias("key"),
                                  F.col("cost_per_sourced").cast("long").alias("base_cost"))
    if overrides is None:
        over = spark.createDataFrame([], "key string, override_cost long")
    elif isinstance(overrides, DataFrame):
        over = overrides.select(_cost_key(overrides.columns[0]).alias("key"),
                                F.col(overrides.columns[1]).cast("long").alias("override_cost"))
    else:
        rows = [(k, int(v)) for k, v in overrides.items()]
        over = spark.createDataFrame(rows, "channel string, cost long").select(
            _cost_key("channel").alias("key"), F.col("cost").alias("override_cost"))
    over = over.groupBy("key").agg(F.max("override_cost").alias("override_cost"))
    base = base.groupBy("key").agg(F.max("base_cost").alias("base_cost"))
    priced = (agg.join(broadcast_if_small(base, sized_by=t.channel_costs), "key", "left")
              .join(broadcast_if_small(over), "key", "left")
              .withColumn("cost_per_sourced_gbp",
                          F.coalesce("override_cost", "base_cost", F.lit(int(fallback)).cast("long"))))
    out = _roi_columns(priced, ["channel"])
    return sort_small(out, F.asc_nulls_last("cost_per_hire_gbp"), "channel")


def channel_roi_monthly(t: HiringTables, costs: DataFrame | None = None) -> DataFrame:
    """Cost per hire per (month first sourced, upper-cased channel).

    A candidate belongs to the month of its earliest Sourced event and counts
    as a hire of that month if it was placed at any date.
    """
    costs = t.channel_costs if costs is None else costs
    ev = t.stage_events.where(F.col("stage").isin(_SOURCED_PLACED))
    per = ev.groupBy("candidate_id").agg(
        F.min(F.when(F.col("stage") == "Sourced", F.col("stage_date"))).alias("first_sourced"),
        F.max((F.col("stage") == "Placed").cast("int")).alias("placed"))
    per = per.where(F.col("first_sourced").isNotNull())
    cand = t.candidates.select("candidate_id", upper_channel("source_channel").alias("channel"))
    agg = (per.join(cand, "candidate_id")
           .groupBy(month_text("first_sourced").alias("month"), "channel")
           .agg(F.count("*").alias("n_sourced"), F.sum("placed").alias("n_placed")))
    out = _roi_columns(priced(agg, costs), ["month", "channel"])
    return (out.select("month", "channel", "n_sourced", "n_placed", "total_spend_gbp", "cost_per_hire_gbp")
            .transform(sort_small, "month", "channel"))
