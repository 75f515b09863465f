"""Funnel conversion: how many candidates reach each stage, overall and per channel.

Every count of candidates comes from per-candidate stage flags
(``candidate_stage_flags``): one aggregation keyed by candidate, whose flags
are then summed. This gives all six distinct counts from a single shuffle,
where a distinct count per stage would plan one expansion of the rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import pct, upper_channel
from hirelens.operators.events import candidate_stage_flags, sum_flags
from hirelens.operators.joins import broadcast_if_small
from hirelens.schemas import ALL_STAGES, FUNNEL_STAGES
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def _n(stage: str) -> str:
    return "n_" + stage.lower()


def stage_totals(events: DataFrame, stages=ALL_STAGES) -> DataFrame:
    """One row: distinct candidates per stage over all events, ``n_<stage>`` columns."""
    return sum_flags(candidate_stage_flags(events, (), stages), [], stages)


def _stage_rows(totals: DataFrame, stages, value: str = "n", extra=()) -> DataFrame:
    """Unpivot the one-row totals into (stage, stage_order, n) rows, keeping ``extra`` expressions."""
    cells = ", ".join(f"'{s}', {i}, {_n(s)}" for i, s in enumerate(stages, 1))
    return totals.selectExpr(f"stack({len(stages)}, {cells}) as (stage, stage_order, {value})", *extra)


def funnel_overview(t: HiringTables) -> DataFrame:
    """Distinct candidates per stage (Rejected included) and their share of the sourced.

    Stages without events are left out; the result is empty if nobody was
    sourced. Rates above 100 are possible because stages are counted
    independently.
    """
    totals = stage_totals(t.stage_events)
    rows = _stage_rows(totals, ALL_STAGES, extra=["n_sourced as sourced"])
    return (rows.where((F.col("n") > 0) & (F.col("sourced") > 0))
            .select("stage", F.col("n").cast("long").alias("n_candidates"),
                    pct("n", "sourced").alias("pct_of_sourced"), "stage_order")
            .transform(sort_small, "stage_order").drop("stage_order"))


def step_conversion(t: HiringTables) -> DataFrame:
    """Conversion between adjacent funnel stages where both stages have events."""
    totals = stage_totals(t.stage_events, FUNNEL_STAGES)
    pairs = list(zip(FUNNEL_STAGES, FUNNEL_STAGES[1:]))
    cells = ", ".join(f"{i}, '{a}', '{b}', {_n(a)}, {_n(b)}" for i, (a, b) in enumerate(pairs))
    rows = totals.selectExpr(f"stack({len(pairs)}, {cells}) as (step, from_stage, to_stage, from_count, to_count)")
    return (rows.where((F.col("from_count") > 0) & (F.col("to_count") > 0))
            .transform(sort_small, "step")
            .select("from_stage", "to_stage",
                    F.col("from_count").cast("long").alias("from_count"),
                    F.col("to_count").cast("long").alias("to_count"),
                    pct("to_count", "from_count").alias("step_conversion_pct")))


def funnel_table(t: HiringTables) -> DataFrame:
    """The five funnel steps, always five rows, with share of sourced and step conversion.

    A step without events shows 0 candidates. The first step's conversion is 100.0.
    """
    totals = stage_totals(t.stage_events, FUNNEL_STAGES).na.fill(0)
    cells = ", ".join(
        f"'{s}', {i}, {_n(s)}, {_n(FUNNEL_STAGES[i - 2]) if i > 1 else 'NULL'}"
        for i, s in enumerate(FUNNEL_STAGES, 1))
    rows = totals.selectExpr(
        f"stack({len(FUNNEL_STAGES)}, {cells}) as (stage, stage_order, candidates, previous)", "n_sourced")
    step = F.when(F.col("stage_order") == 1, F.lit(100.0)).otherwise(pct("candidates", "previous"))
    return (rows.transform(sort_small, "stage_order")
            .select("stage", F.col("candidates").cast("long").alias("candidates"),
                    pct("candidates", "n_sourced").alias("pct_of_sourced"),
                    step.alias("step_conversion")))


def _channel_reach(t: HiringTables, channel) -> DataFrame:
    flags = candidate_stage_flags(t.stage_events)
    cand = t.candidates.select("candidate_id", channel.alias("channel"))
    return sum_flags(flags.join(cand, "candidate_id"), ["channel"])


def channel_placement_rate(t: HiringTables) -> DataFrame:
    """Placement rate per upper-cased channel, for channels with a sourced candidate."""
    per = _channel_reach(t, upper_channel("source_channel"))
    return (per.where(F.col("n_sourced") >= 1)
            .select("channel", F.col("n_sourced").alias("total_sourced"),
                    F.col("n_placed").alias("total_placed"),
                    pct("n_placed", "n_sourced").alias("placement_rate_pct"))
            .transform(sort_small, F.desc_nulls_last("placement_rate_pct"), "channel"))


def channel_stage_rates(t: HiringTables) -> DataFrame:
    """Per upper-cased channel, each later stage as a share of the sourced candidates."""
    per = _channel_reach(t, upper_channel("source_channel"))
    return (per.select("channel", F.col("n_sourced").alias("sourced"),
                       *[pct(_n(s), "n_sourced").alias("pct_" + s.lower()) for s in FUNNEL_STAGES[1:]])
            .transform(sort_small, F.desc_nulls_last("pct_placed"), "channel"))


def channel_stage_counts(t: HiringTables) -> DataFrame:
    """Zero-filled table of distinct candidates per channel and funnel stage.

    Candidates are taken as given (the pipeline passes the cleaned table);
    candidates with a NULL channel are left out.
    """
    flags = candidate_stage_flags(t.stage_events)
    cand = t.candidates.where(F.col("source_channel").isNotNull()).select("candidate_id", "source_channel")
    per = sum_flags(flags.join(cand, "candidate_id"), ["source_channel"])
    return (per.select("source_channel",
                       *[F.col(_n(s)).alias(s.lower()) for s in FUNNEL_STAGES],
                       pct("n_placed", "n_sourced").alias("placement_rate_pct"))
            .transform(sort_small, F.desc_nulls_last("placement_rate_pct"), "source_channel"))


def role_title_funnel(t: HiringTables) -> DataFrame:
    """Distinct candidates reaching each funnel stage per vacancy title, with the placement rate.

    Each event counts towards the title of its own vacancy; events of an
    unknown vacancy are left out. A candidate who reached a stage on two
    vacancies with the same title counts once for that title. Titles with no
    sourced candidate get a NULL rate. The vacancy lookup is broadcast only
    when the vacancy table is within the broadcast bound.
    """
    titles = broadcast_if_small(t.vacancies.select("role_id", "role_title"), sized_by=t.vacancies)
    ev = t.stage_events.select("candidate_id", "role_id", "stage").join(titles, "role_id")
    per = sum_flags(candidate_stage_flags(ev, ["role_title"], FUNNEL_STAGES), ["role_title"], FUNNEL_STAGES)
    return (per.select("role_title", *[F.col(_n(s)).alias(s.lower()) for s in FUNNEL_STAGES],
                       pct("n_placed", "n_sourced").alias("placement_rate_pct"))
            .transform(sort_small, F.desc_nulls_last("placement_rate_pct"), "role_title"))


def detect_stages(t: HiringTables) -> DataFrame:
    """Funnel stages present, numbered in funnel order.

    If no funnel stage occurs, every distinct stage text is listed in binary
    order instead. Both windows run over the distinct stage texts, a table
    the size of the stage vocabulary.
    """
    present = t.stage_events.select("stage").distinct()
    order = F.create_map(*[x for i, s in enumerate(FUNNEL_STAGES, 1) for x in (F.lit(s), F.lit(i))])
    funnel = present.where(F.col("stage").isin(FUNNEL_STAGES)).withColumn("o", F.try_element_at(order, F.col("stage")))
    any_funnel = funnel.agg((F.count("*") > 0).alias("any_funnel"))
    ranked_funnel = funnel.select("stage", F.row_number().over(Window.orderBy("o")).alias("stage_order"))
    ranked_all = (present.where(F.col("stage").isNotNull())
                  .select("stage", F.row_number().over(Window.orderBy("stage")).alias("stage_order"))
                  .crossJoin(any_funnel).where(~F.col("any_funnel")).drop("any_funnel"))
    return (ranked_funnel.unionByName(ranked_all)
            .select("stage", F.col("stage_order").cast("int").alias("stage_order"))
            .transform(sort_small, "stage_order"))
