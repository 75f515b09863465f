"""Time to fill: days from a vacancy's opening to its first placement.

A vacancy is filled when it has a ``Placed`` event; its fill date is the
earliest such event. The per-vacancy fill date is a min aggregate over the
``Placed`` events, so a mass-hiring vacancy collapses to one row inside each
task before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.columns import month_text, ratio_round, round_half_away
from hirelens.operators.events import first_placement_per_role, known_stage_events
from hirelens.operators.joins import broadcast_if_small
from hirelens.schemas import DEFAULT_AS_OF
from hirelens.sources.tables import HiringTables
from hirelens.operators.ordering import sort_small


def floored(days, floor_days: int | None):
    """Raise a day count below ``floor_days`` to it; NULL stays NULL."""
    days = F.col(days) if isinstance(days, str) else days
    if floor_days is None:
        return days
    return F.when(days < floor_days, F.lit(floor_days).cast("long")).otherwise(days)


def filled_vacancies(t: HiringTables, floor_days: int | None = None, require_firm: bool = True) -> DataFrame:
    """Filled vacancies with ``date_filled`` and ``days_to_fill``.

    With ``require_firm`` only vacancies whose firm exists are kept, and the
    firm's name and industry are attached.
    """
    filled = first_placement_per_role(t.stage_events)
    vac = t.vacancies.select("role_id", "client_id", "role_title", "date_opened")
    out = vac.join(filled, "role_id")
    if require_firm:
        firms = t.hiring_firms.select("client_id", "client_name", "industry")
        out = out.join(broadcast_if_small(firms), "client_id")
    days = F.datediff("date_filled", "date_opened").cast("long")
    return out.withColumn("days_to_fill", floored(days, floor_days))


def role_time_to_fill(t: HiringTables, floor_days: int | None = None) -> DataFrame:
    """Days from opening to first placement per filled vacancy, longest first."""
    return (filled_vacancies(t, floor_days)
            .select("role_id", "role_title", "client_name", "industry", "date_opened", "date_filled",
                    "days_to_fill")
            .orderBy(F.desc("days_to_fill"), "role_id"))


def _summary(t: HiringTables, key: str) -> DataFrame:
    filled = filled_vacancies(t)
    return (filled.groupBy(key).agg(
        F.count("*").alias("roles_filled"),
        ratio_round("sum(days_to_fill)", "count(*)").alias("avg_days_to_fill"),
        F.min("days_to_fill").alias("min_days"),
        F.max("days_to_fill").alias("max_days"))
        .transform(sort_small, F.desc("avg_days_to_fill"), key))


def time_to_fill_by_title(t: HiringTables) -> DataFrame:
    """Filled vacancies, mean, min and max days to fill per exact role title, slowest first."""
    return _summary(t, "role_title")


def time_to_fill_by_industry(t: HiringTables) -> DataFrame:
    """Filled vacancies, mean, min and max days to fill per client industry, slowest first."""
    return _summary(t, "industry")


def time_to_fill_monthly(t: HiringTables, floor_days: int | None = None) -> DataFrame:
    """Vacancies filled per month of first placement and their mean days to fill.

    Every filled vacancy counts, whether or not its firm exists. ``placements``
    counts vacancies filled, not hires.
    """
    filled = filled_vacancies(t, floor_days, require_firm=False)
    return (filled.groupBy(month_text("date_filled").alias("month"))
            .agg(F.count("*").alias("placements"),
                 ratio_round("sum(days_to_fill)", "count(*)").alias("avg_days_to_fill"))
            .transform(sort_small, "month"))


def open_roles_aging(t: HiringTables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Vacancies with no placement and no close date, with days open as of ``as_of``."""
    placed_roles = t.stage_events.where(F.col("stage") == "Placed").select("role_id").distinct()
    firms = t.hiring_firms.select("client_id", "client_name", "industry")
    vac = (t.vacancies.where(F.col("date_closed").isNull())
           .select("role_id", "client_id", "role_title", "date_opened")
           .join(broadcast_if_small(firms), "client_id")
           .join(placed_roles, "role_id", "left_anti"))
    return (vac.select("role_id", "role_title", "client_name", "industry", "date_opened",
                       F.datediff(F.to_date(F.lit(as_of)), "date_opened").cast("long").alias("days_open_so_far"))
            .orderBy(F.desc("days_open_so_far"), "role_id"))


def time_to_fill_distribution(t: HiringTables, floor_days: int | None = 1) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of days to fill, to 1 decimal.

    Quartiles interpolate linearly between order statistics.
    """
    d = filled_vacancies(t, floor_days).select(F.col("days_to_fill").cast("double").alias("d"))
    return d.agg(
        F.count("d").alias("n"),
        ratio_round("sum(d)", "count(d)").alias("mean"),
        round_half_away(F.stddev_samp("d")).alias("std"),
        round_half_away(F.min("d")).alias("min"),
        round_half_away(F.percentile("d", 0.25)).alias("p25"),
        round_half_away(F.percentile("d", 0.5)).alias("p50"),
        round_half_away(F.percentile("d", 0.75)).alias("p75"),
        round_half_away(F.max("d")).alias("max"),
    )


def time_to_fill_industry_median(t: HiringTables, floor_days: int | None = 1) -> DataFrame:
    """Filled vacancies, mean and exact median days to fill per industry, slowest mean first."""
    filled = filled_vacancies(t, floor_days)
    return (filled.groupBy("industry").agg(
        F.count("*").alias("roles_filled"),
        ratio_round("sum(days_to_fill)", "count(*)").alias("avg_days"),
        round_half_away(F.median("days_to_fill")).alias("median_days"))
        .transform(sort_small, F.desc("avg_days"), "industry"))


def approx_time_to_fill_percentiles(t: HiringTables, floor_days: int | None = 1,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to fill per industry.

    ``percentile_approx`` keeps a bounded sketch per group, so the cost does
    not depend on how many vacancies an industry has; ``accuracy`` 10000
    bounds the rank error at 0.01% of the group.
    """
    filled = filled_vacancies(t, floor_days)
    q = F.percentile_approx("days_to_fill", [0.5, 0.9], accuracy)
    return (filled.groupBy("industry").agg(F.count("*").alias("roles_filled"), q.alias("q"))
            .select("industry", "roles_filled",
                    F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"))
            .transform(sort_small, "industry"))


def vacancy_status(t: HiringTables) -> DataFrame:
    """One row per vacancy: filled, open or closed unfilled, with candidates worked.

    Events are reduced to (vacancy, candidate) pairs first, so the distinct
    counts per vacancy are sums over pairs and a hot vacancy is spread over
    tasks by candidate.
    """
    ev = known_stage_events(t.stage_events)
    pairs = ev.groupBy("role_id", "candidate_id").agg(
        F.max((F.col("stage") == "Placed").cast("int")).alias("placed"),
        F.min(F.when(F.col("stage") == "Placed", F.col("stage_date"))).alias("placed_date"))
    per_role = pairs.groupBy("role_id").agg(
        F.count("*").alias("n_candidates"), F.sum("placed").alias("n_placed"),
        F.min("placed_date").alias("date_filled"))
    out = t.vacancies.select("role_id", "date_closed").join(per_role, "role_id", "left")
    status = (F.when(F.col("date_filled").isNotNull(), "filled")
              .when(F.col("date_closed").isNull(), "open").otherwise("closed_unfilled"))
    return out.select("role_id", status.alias("status"), "date_filled",
                      F.coalesce("n_candidates", F.lit(0)).cast("long").alias("n_candidates"),
                      F.coalesce("n_placed", F.lit(0)).cast("long").alias("n_placed"))


def time_to_fill_survival(t: HiringTables, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of vacancies still unfilled after each number of days, per role title.

    Vacancies that closed unfilled or are still open count for as long as they
    were watched (the Kaplan-Meier estimate), which a mean over filled ones
    can't do. One row per title and number of days at which one was filled:
    ``n_at_risk`` vacancies were unfilled until then, ``n_filled`` of them were
    filled then. Vacancies are counted per title and day first, so the running
    product goes over calendar days and not over vacancies.
    """
    filled = first_placement_per_role(t.stage_events)
    end = F.coalesce("date_filled", "date_closed", F.lit(as_of).cast("date"))
    per_day = (t.vacancies.join(filled, "role_id", "left")
               .groupBy("role_title", F.greatest(F.datediff(end, "date_opened"), F.lit(1)).cast("long").alias("days"))
               .agg(F.count("*").alias("n"), F.count("date_filled").alias("n_filled")))
    title = Window.partitionBy("role_title")
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(title.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("n_filled") / F.col("n_at_risk")).over(title.orderBy("days"))
    return (at_risk.withColumn("share_unfilled", left).where("n_filled > 0")
            .select("role_title", "days", "n_at_risk", "n_filled", "share_unfilled"))
