"""Dashboard refresh and BI export: build report tables and write each as a dataset."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans import funnel, kpis, recruiters, roi, time_to_fill
from hirelens.plans.marts import MARTS
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.sources.tables import HiringTables


def dashboard_tables(t: HiringTables, overrides: dict[str, int] | None = None,
                     fallback: int = 30) -> dict[str, DataFrame]:
    """The six tables behind the dashboard, over the stored cleaned candidates or else resolved ones."""
    td = t.resolved()
    return {
        "headline_kpis": kpis.headline_kpis(td),
        "funnel_table": funnel.funnel_table(td),
        "time_to_fill_monthly": time_to_fill.time_to_fill_monthly(td, floor_days=1),
        "channel_roi_scenario": roi.channel_roi_scenario(td, overrides, fallback),
        "channel_stage_rates": funnel.channel_stage_rates(td),
        "recruiter_scorecard": recruiters.recruiter_scorecard(td, floor_days=1),
    }


def _shapes(spark, done: list[tuple[str, str]], name_col: str, with_cols: bool) -> DataFrame:
    """Row count (and column count) of each written dataset, read back from storage."""
    parts = []
    for name, path in done:
        df = read_dataset(spark, path)
        cols = [F.lit(name).alias(name_col), F.count("*").alias("n_rows")]
        if with_cols:
            cols.append(F.lit(len(df.columns)).cast("long").alias("n_cols"))
        parts.append(df.agg(*cols))
    return reduce(DataFrame.unionByName, parts)


def refresh_dashboard(t: HiringTables, output: str, overrides: dict[str, int] | None = None,
                      fallback: int = 30) -> DataFrame:
    """Write each dashboard table to ``<output>/<name>``; one row per table with its row count."""
    base = output.rstrip("/")
    done = []
    for name, df in dashboard_tables(t, overrides, fallback).items():
        write_dataset(df, f"{base}/{name}")
        done.append((name, f"{base}/{name}"))
    return _shapes(t.spark, done, "dataset", with_cols=False)


def export_marts(t: HiringTables, output: str, fmt: str = "parquet") -> DataFrame:
    """Write the six BI tables to ``<output>/<mart>``; one row per mart with its shape."""
    base = output.rstrip("/")
    done = []
    for name, build in MARTS.items():
        write_dataset(build(t), f"{base}/{name}", fmt)
        done.append((name, f"{base}/{name}"))
    return _shapes(t.spark, done, "mart", with_cols=True)
