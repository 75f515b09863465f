"""Jobs that write datasets: what is written reads back exactly as the report it was built from."""

from __future__ import annotations

from hirelens import jobs
from hirelens.plans import dashboard
from hirelens.sources.sinks import read_dataset
from hirelens.sources.tables import load_tables
from tests.compare import normalised
from tests.conftest import data_dir

MART_COLUMNS = {"mart_candidates": 6, "mart_stage_events": 8, "mart_channel_roi": 13, "mart_funnel": 4,
                "mart_recruiters": 7, "mart_monthly": 3}


def same_rows(written, built) -> None:
    assert written.columns == built.columns
    assert normalised(written.collect()) == normalised(built.collect())


def test_export_bi_marts_round_trip(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "marts")
    shapes = {r["mart"]: (r["n_rows"], r["n_cols"]) for r in jobs.export_bi_marts(spark, folder, out).collect()}
    assert set(shapes) == set(MART_COLUMNS)
    for name, n_cols in MART_COLUMNS.items():
        written = read_dataset(spark, f"{out}/{name}")
        built = getattr(jobs, name)(spark, folder)
        assert shapes[name] == (written.count(), n_cols)
        same_rows(written, built)
    again = {r["mart"]: r["n_rows"] for r in jobs.export_bi_marts(spark, folder, out).collect()}
    assert again == {k: v[0] for k, v in shapes.items()}


def test_erasing_twice_erases_nothing_more(spark, tmp_path):
    out = str(tmp_path / "erased")
    first = {r["table_name"]: r for r in jobs.candidate_erasure(spark, data_dir("odd"), out).collect()}
    assert all(r["rows_erased"] > 0 for r in first.values())
    again = {r["table_name"]: r for r in jobs.candidate_erasure(spark, out, str(tmp_path / "again")).collect()}
    assert {n: (r["rows_read"], r["rows_erased"]) for n, r in again.items()} == {n: (r["rows_kept"], 0) for n, r in first.items()}


def test_dashboard_datasets_round_trip(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "dashboard")
    counts = {r["dataset"]: r["n_rows"] for r in jobs.dashboard_datasets(spark, folder, out).collect()}
    built = dashboard.dashboard_tables(load_tables(spark, folder))
    assert set(counts) == set(built)
    for name, df in built.items():
        written = read_dataset(spark, f"{out}/{name}")
        assert counts[name] == written.count()
        same_rows(written, df)


def test_dashboard_cost_overrides_are_arguments(spark, tmp_path):
    folder = data_dir("sf0.01")
    base = {r["channel"]: r for r in jobs.channel_roi_scenario(spark, folder).collect()}
    channel = sorted(c for c in base if c is not None)[0]
    cheaper = {r["channel"]: r for r in jobs.channel_roi_scenario(spark, folder, overrides={channel: 1}).collect()}
    assert set(cheaper) == set(base)
    assert cheaper[channel]["cost_per_sourced_gbp"] == 1
    assert cheaper[channel]["total_spend_gbp"] == cheaper[channel]["n_sourced"]
    for other in set(base) - {channel}:
        assert cheaper[other] == base[other]
