"""Dashboard headline numbers and leaderboard flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.columns import pct, ratio_round
from hirelens.plans.funnel import stage_totals
from hirelens.plans.time_to_fill import filled_vacancies
from hirelens.sources.tables import HiringTables


def headline_kpis(t: HiringTables) -> DataFrame:
    """One row: sourced and placed candidates, placement rate, vacancies, firms and mean days to fill.

    Vacancies count when their firm exists, worked or not. The mean uses
    days floored at 1. Rate and mean are 0 when undefined. The row is a
    cross join of one-row aggregates.
    """
    totals = stage_totals(t.stage_events, ["Sourced", "Placed"]).select(
        F.coalesce("n_sourced", F.lit(0)).cast("long").alias("n_sourced"),
        F.coalesce("n_placed", F.lit(0)).cast("long").alias("n_placed"))
    firms = t.hiring_firms.select("client_id")
    roles = t.vacancies.join(firms.distinct(), "client_id", "left_semi").agg(F.count("*").alias("n_roles"))
    clients = firms.agg(F.count("*").alias("n_clients"))
    ttf = filled_vacancies(t, floor_days=1).agg(F.sum("days_to_fill").alias("_s"), F.count("*").alias("_c"))
    return (totals.crossJoin(roles).crossJoin(clients).crossJoin(ttf)
            .select("n_sourced", "n_placed",
                    F.coalesce(pct("n_placed", "n_sourced"), F.lit(0.0)).alias("place_rate"),
                    "n_roles", "n_clients",
                    F.coalesce(ratio_round("_s", "_c"), F.lit(0.0)).alias("avg_ttf")))


def leaderboard(report: DataFrame, metric: str, high_is_good: bool = True) -> DataFrame:
    """Rows with a non-NULL ``metric``, best first, every row tied for the best flagged ``is_best``."""
    rows = report.where(F.col(metric).isNotNull())
    best = rows.agg((F.max if high_is_good else F.min)(metric).alias("_best"))
    order = F.desc(metric) if high_is_good else F.asc(metric)
    return (rows.crossJoin(best).withColumn("is_best", F.col(metric) == F.col("_best")).drop("_best")
            .orderBy(order))
