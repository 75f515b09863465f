"""Candidate journeys: furthest stage, stage-to-stage times by channel and recruiter, cohorts and feed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import canonical_channel, month_text, pct
from hirelens.operators.events import candidate_stage_flags, dealt_by, flag_name, known_stage_events
from hirelens.operators.joins import broadcast_if_small, vacancy_dimension
from hirelens.schemas import FUNNEL_STAGES
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def candidate_journey(t: HiringTables) -> DataFrame:
    """One row per candidate: furthest funnel stage, outcome, vacancies, recruiters and days in process."""
    ev = known_stage_events(t.stage_events).select("candidate_id", "role_id", "recruiter", "stage", "stage_date")
    ev = dealt_by(ev, ["candidate_id"], sized_by=t.stage_events)
    order = F.create_map(*[x for i, s in enumerate(FUNNEL_STAGES, 1) for x in (F.lit(s), F.lit(i))])
    names = F.array(*[F.lit(s) for s in FUNNEL_STAGES])
    # Each event once with its vacancy and once with its recruiter, so that both are counted without their pairs.
    measures = {"_furthest": F.max, "placed": F.max, "rejected": F.max, "first_date": F.min, "last_date": F.max}
    seen = ev.select("candidate_id", F.try_element_at(order, F.col("stage")).alias("_furthest"),
                     (F.col("stage") == "Placed").alias("placed"), (F.col("stage") == "Rejected").alias("rejected"),
                     F.col("stage_date").alias("first_date"), F.col("stage_date").alias("last_date"),
                     F.expr("stack(2, role_id, NULL, NULL, recruiter) AS (role_id, recruiter)"))
    for keys, counts in ((["candidate_id", "role_id", "recruiter"], []),
                         (["candidate_id"], [F.count("role_id").alias("n_roles"), F.count("recruiter").alias("n_recruiters")])):
        seen = seen.groupBy(*keys).agg(*[merge(name).alias(name) for name, merge in measures.items()], *counts)
    furthest = F.when(F.col("_furthest").isNull(), F.lit(None).cast("string")).otherwise(
        F.element_at(names, F.col("_furthest")))
    return seen.select("candidate_id", furthest.alias("furthest_stage"), "placed", "rejected", "n_roles",
                      "n_recruiters", "first_date", "last_date",
                      F.datediff("last_date", "first_date").cast("long").alias("days_in_process"))


def stage_transition_times(t: HiringTables) -> DataFrame:
    """Median and mean days between adjacent funnel stages per canonical channel.

    Per (candidate, vacancy), each stage's earliest date is taken; a pair of
    adjacent stages that are both present gives one day count.
    """
    ev = known_stage_events(t.stage_events, FUNNEL_STAGES)
    firsts = ev.groupBy("candidate_id", "role_id").agg(*[
        F.min(F.when(F.col("stage") == s, F.col("stage_date"))).alias(s.lower()) for s in FUNNEL_STAGES])
    pairs = list(zip(FUNNEL_STAGES, FUNNEL_STAGES[1:]))
    cells = ", ".join(f"'{a}', '{b}', datediff({b.lower()}, {a.lower()})" for a, b in pairs)
    steps = (firsts.selectExpr("candidate_id", f"stack({len(pairs)}, {cells}) as (from_stage, to_stage, days)")
             .where(F.col("days").isNotNull()))
    cand = t.candidates.select("candidate_id", canonical_channel("source_channel").alias("channel"))
    return (steps.join(cand, "candidate_id")
            .groupBy("channel", "from_stage").agg(
                F.first("to_stage").alias("to_stage"),
                F.count("*").alias("n_pairs"),
                F.median("days").cast("double").alias("median_days"),
                F.avg("days").cast("double").alias("mean_days"))
            .transform(sort_small, F.asc_nulls_first("channel"), "from_stage"))


def recruiter_stage_durations(t: HiringTables) -> DataFrame:
    """Median and mean days between adjacent funnel stages per recruiter who moved the candidate on.

    Per (candidate, vacancy), each stage's earliest event gives its date and
    recruiter (ties to the lowest ``stage_id``); a pair of adjacent stages
    that are both present gives one day count, credited to the recruiter of
    the later stage. Slow desks show up here, where the per-channel times
    only show slow sources.
    """
    ev = known_stage_events(t.stage_events, FUNNEL_STAGES)

    def earliest(stage: str):
        hit = F.col("stage") == stage
        value = F.when(hit, F.struct(F.col("stage_date").alias("d"), F.col("recruiter").alias("r")))
        return F.min_by(value, F.when(hit, F.struct("stage_date", "stage_id"))).alias(stage.lower())

    firsts = ev.groupBy("candidate_id", "role_id").agg(*[earliest(s) for s in FUNNEL_STAGES])
    pairs = list(zip(FUNNEL_STAGES, FUNNEL_STAGES[1:]))
    cells = ", ".join(f"'{a}', '{b}', datediff({b.lower()}.d, {a.lower()}.d), {b.lower()}.r" for a, b in pairs)
    steps = (firsts.selectExpr(f"stack({len(pairs)}, {cells}) as (from_stage, to_stage, days, recruiter)")
             .where(F.col("days").isNotNull()))
    return (steps.groupBy("recruiter", "from_stage").agg(
                F.first("to_stage").alias("to_stage"),
                F.count("*").alias("n_pairs"),
                F.median("days").cast("double").alias("median_days"),
                F.avg("days").cast("double").alias("mean_days"))
            .transform(sort_small, "recruiter", "from_stage"))


def cohort_conversion(t: HiringTables) -> DataFrame:
    """Per month of first sourcing: candidates and how many reached each later stage."""
    ev = known_stage_events(t.stage_events, FUNNEL_STAGES)
    per = ev.groupBy("candidate_id").agg(
        F.min(F.when(F.col("stage") == "Sourced", F.col("stage_date"))).alias("first_sourced"),
        *[F.max((F.col("stage") == s).cast("int")).alias(s.lower()) for s in FUNNEL_STAGES[1:]])
    agg = (per.where(F.col("first_sourced").isNotNull())
           .groupBy(month_text("first_sourced").alias("cohort"))
           .agg(F.count("*").alias("sourced"),
                *[F.sum(s.lower()).cast("long").alias(s.lower()) for s in FUNNEL_STAGES[1:]]))
    return (agg.select("cohort", "sourced", "screened", "interviewed", "offered", "placed",
                       pct("placed", "sourced").alias("placement_rate_pct"))
            .transform(sort_small, "cohort"))


def funnel_rollup(t: HiringTables) -> DataFrame:
    """Sourced and placed candidates per (industry, canonical channel), per industry and in total.

    Subtotals count distinct candidates. Within an industry a candidate has
    one channel, so industry rows add up the detail rows' candidate flags;
    the total is taken from per-candidate flags, as a candidate may appear
    in several industries.
    """
    stages = ["Sourced", "Placed"]
    pairs = candidate_stage_flags(t.stage_events, ["role_id"])
    roles = vacancy_dimension(t.vacancies, t.hiring_firms, ["role_id", "industry"])
    cand = t.candidates.select("candidate_id", canonical_channel("source_channel").alias("channel"))
    flags = [F.max(flag_name(s)).alias(flag_name(s)) for s in stages]
    per_industry = pairs.join(roles, "role_id").groupBy("industry", "candidate_id").agg(*flags)
    per = per_industry.join(cand, "candidate_id")
    sums = [F.sum(flag_name(s)).cast("long").alias("n_" + s.lower()) for s in stages]
    detail = per.groupBy("industry", "channel").agg(*sums).select(F.lit("detail").alias("level"), "industry",
                                                                  "channel", "n_sourced", "n_placed")
    industry = per.groupBy("industry").agg(*sums).select(F.lit("industry").alias("level"), "industry",
                                                         F.lit(None).cast("string").alias("channel"),
                                                         "n_sourced", "n_placed")
    total = (per.groupBy("candidate_id").agg(*flags).agg(*sums)
             .where(F.col("n_sourced").isNotNull())
             .select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("industry"),
                     F.lit(None).cast("string").alias("channel"), "n_sourced", "n_placed"))
    return detail.unionByName(industry).unionByName(total)


def late_event_profile(t: HiringTables) -> DataFrame:
    """Deliveries, distinct events and largest lag per (stage text, lateness band).

    The lag is the UTC calendar date of ``recorded_at`` minus ``stage_date``.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("recorded_at") / 86_400_000_000).cast("int"))
    lag = F.datediff(utc_day, F.col("stage_date")).cast("long")
    band = (F.when(F.col("lag_days") <= 1, "0-1").when(F.col("lag_days") <= 6, "2-6")
            .when(F.col("lag_days") <= 30, "7-30").otherwise("31+"))
    ev = t.stage_events.select("stage", "stage_id", lag.alias("lag_days")).withColumn("band", band)
    per_event = ev.groupBy("stage", "band", "stage_id").agg(F.count("*").alias("d"), F.max("lag_days").alias("m"))
    return (per_event.groupBy("stage", "band")
            .agg(F.sum("d").cast("long").alias("deliveries"), F.count("*").alias("events"),
                 F.max("m").alias("max_lag_days"))
            .transform(sort_small, "stage", "band"))
