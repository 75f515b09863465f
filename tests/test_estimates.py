"""Sketch-based reports stay within their stated error of the exact answer.

The exact answers are computed independently: DuckDB over the same Parquet
tables for distinct counts, and sorted per-group values for quantiles.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from hirelens import jobs
from hirelens.plans import time_to_fill
from hirelens.sources.tables import load_tables
from tests.compare import duckdb_rows
from tests.conftest import data_dir

EXACT_DISTINCT = """
SELECT upper(trim(c.source_channel, ' ')) AS channel,
       count(DISTINCT CASE WHEN e.stage = 'Sourced' THEN e.candidate_id END) AS sourced,
       count(DISTINCT CASE WHEN e.stage = 'Placed' THEN e.candidate_id END) AS placed
FROM stage_events e JOIN candidates c USING (candidate_id)
GROUP BY 1
HAVING count(CASE WHEN e.stage = 'Sourced' THEN 1 END) > 0
"""

SALARIES = "SELECT source_channel, expected_salary FROM candidates WHERE expected_salary IS NOT NULL"

CANONICAL = {"linkedin": "LinkedIn", "referral": "Referral", "job board": "Job Board",
             "agency database": "Agency Database", "cold outreach": "Cold Outreach"}


def canonical(raw):
    if raw is None:
        return None
    trimmed = raw.strip(" \t\u00a0")
    return CANONICAL.get(trimmed.lower(), trimmed)


def within_rank_error(value: float, ordered: np.ndarray, q: float, err: float = 0.01) -> bool:
    """``value`` lies between the exact quantiles at ``q - err`` and ``q + err``."""
    n = len(ordered)
    lo = ordered[max(0, math.floor((q - err) * n) - 1)]
    hi = ordered[min(n - 1, math.ceil((q + err) * n))]
    return lo <= value <= hi


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_two_percent(spark, scale):
    folder = data_dir(scale)
    _, rows = duckdb_rows(folder, EXACT_DISTINCT)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = {r["channel"]: (r["approx_sourced"], r["approx_placed"])
           for r in jobs.approx_distinct_by_channel(spark, folder).collect()}
    assert set(got) == set(exact)
    for channel, (s, p) in exact.items():
        gs, gp = got[channel]
        assert abs(gs - s) <= 0.02 * s, (channel, gs, s)
        assert (gp == 0) if p == 0 else abs(gp - p) <= 0.02 * p, (channel, gp, p)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_salary_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    _, rows = duckdb_rows(folder, SALARIES)
    by_channel: dict = {}
    for raw, salary in rows:
        by_channel.setdefault(canonical(raw), []).append(float(salary))
    got = jobs.approx_salary_quantiles(spark, folder).collect()
    assert {r["channel"] for r in got} == set(by_channel)
    for r in got:
        ordered = np.sort(np.array(by_channel[r["channel"]]))
        assert r["n"] == len(ordered)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert within_rank_error(r[col], ordered, q), (r["channel"], col, r[col])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_time_to_fill_percentiles_rank_error(spark, scale):
    folder = data_dir(scale)
    exact = time_to_fill.role_time_to_fill(load_tables(spark, folder), floor_days=1).toPandas()
    got = jobs.approx_time_to_fill_percentiles(spark, folder).collect()
    assert {r["industry"] for r in got} == set(exact["industry"])
    for r in got:
        ordered = np.sort(exact.loc[exact["industry"] == r["industry"], "days_to_fill"].to_numpy(dtype=float))
        assert r["roles_filled"] == len(ordered)
        assert within_rank_error(r["p50"], ordered, 0.5), (r["industry"], r["p50"])
        assert within_rank_error(r["p90"], ordered, 0.9), (r["industry"], r["p90"])
