"""Streaming jobs over a feed that arrives in several files and is stopped and restarted midway.

The feed is cut into four files in arrival order. The stream first sees
two of them, stops, then restarts on the same output and checkpoint after
the other two arrive, and once more with nothing new. Each time the table
it maintains must equal what the batch SQL gives over the whole feed.
"""

from __future__ import annotations

import datetime
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from hirelens import jobs
from hirelens.plans.sql import oracle_queries
from hirelens.sources.tables import load_tables
from hirelens.sources.sinks import read_dataset
from hirelens.streaming import alerts, feeds, stage_feed, weekly_roi
from tests.compare import assert_same_rows
from tests.conftest import data_dir

SQL = oracle_queries()
PARTS = 4


def feed_parts(source: str, order_by: list[str]) -> list:
    """The table at ``source`` sorted by ``order_by`` and cut into ``PARTS`` pieces."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order_by]))
    step = -(-table.num_rows // PARTS)
    return [table.slice(i * step, step) for i in range(PARTS)]


def deliver(parts: list, folder: str, prefix: str, first: int) -> None:
    """Write ``parts`` as files ``<prefix>_<n>.parquet`` with increasing modification times."""
    for i, part in enumerate(parts, start=first):
        path = os.path.join(folder, f"{prefix}_{i:03d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_event_load_survives_restart(spark, tmp_path, scale):
    folder = data_dir(scale)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    parts = feed_parts(f"{folder}/stage_events.parquet", ["recorded_at", "stage_id"])
    for batch, first in ((parts[:2], 0), (parts[2:], 2), ([], 4)):
        deliver(batch, feed, "stage_events", first)
        events = feeds.stage_event_stream(spark, feed, glob="stage_events_*.parquet")
        result = stage_feed.stage_event_stream_load(spark, events, out)
    assert_same_rows(result, folder, SQL["stage_event_stream_load"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_funnel_survives_restart(spark, tmp_path, scale):
    folder = data_dir(scale)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    parts = feed_parts(f"{folder}/stage_events.parquet", ["recorded_at", "stage_id"])
    for batch, first in ((parts[:2], 0), (parts[2:], 2), ([], 4)):
        deliver(batch, feed, "stage_events", first)
        events = feeds.stage_event_stream(spark, feed, glob="stage_events_*.parquet")
        result = stage_feed.weekly_funnel_stream(spark, events, out)
    assert_same_rows(result, folder, SQL["weekly_funnel_stream"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_slow_role_alerts_emit_once_across_restarts(spark, tmp_path, scale):
    folder = data_dir(scale)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    parts = feed_parts(f"{folder}/stage_events.parquet", ["recorded_at", "stage_id"])
    vacancies = load_tables(spark, folder).vacancies
    for batch, first in ((parts[:2], 0), (parts[2:], 2), ([], 4)):
        deliver(batch, feed, "stage_events", first)
        events = feeds.stage_event_stream(spark, feed, glob="stage_events_*.parquet")
        result = alerts.slow_role_alerts(spark, events, vacancies, out)
    assert_same_rows(result, folder, SQL["slow_role_alerts"])
    emitted = read_dataset(spark, f"{out}/alerts")
    assert emitted.count() == emitted.select("role_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_weekly_channel_cost_survives_restart(spark, tmp_path, scale):
    folder = data_dir(scale)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    tables = load_tables(spark, folder)
    parts = feed_parts(f"{folder}/stage_events.parquet", ["recorded_at", "stage_id"])
    for batch, first in ((parts[:2], 0), (parts[2:], 2), ([], 4)):
        deliver(batch, feed, "stage_events", first)
        events = feeds.stage_event_stream(spark, feed, glob="stage_events_*.parquet")
        result = weekly_roi.channel_roi_weekly_stream(spark, events, tables.candidates, tables.channel_costs, out)
    assert_same_rows(result, folder, SQL["channel_roi_weekly_stream"])


def test_a_late_event_moves_a_candidate_to_its_earlier_week(spark, tmp_path):
    # Made-up events: the second file holds an earlier Sourced event and a redelivery of the first.
    feed, at = str(tmp_path / "feed"), datetime.datetime(2024, 5, 1)
    os.makedirs(feed)
    columns = pq.read_schema(f"{data_dir('sf0.001')}/stage_events.parquet")
    rows = [(1, 7, 1, "r", "Sourced", datetime.date(2024, 3, 6), at), (2, 7, 1, "r", "Placed", datetime.date(2024, 3, 20), at),
            (1, 7, 1, "r", "Sourced", datetime.date(2024, 3, 6), at + datetime.timedelta(1)),
            (3, 7, 2, "r", "Sourced", datetime.date(2024, 2, 28), at + datetime.timedelta(2))]
    parts = [pa.Table.from_pylist([dict(zip(columns.names, r)) for r in part], columns) for part in (rows[:2], rows[2:])]
    candidates = spark.createDataFrame([(7, "referral ")], "candidate_id long, source_channel string")
    costs = spark.createDataFrame([("Referral", 10)], "channel string, cost_per_sourced long")
    seen = []
    for i, part in enumerate(parts):
        deliver([part], feed, "stage_events", i)
        events = feeds.stage_event_stream(spark, feed, glob="stage_events_*.parquet")
        report = weekly_roi.channel_roi_weekly_stream(spark, events, candidates, costs, str(tmp_path / "out"))
        seen.append(sorted((str(r.week_start), r.n_sourced, r.n_placed) for r in report.collect()))
    assert seen == [[("2024-03-04", 1, 0), ("2024-03-18", 0, 1)], [("2024-02-26", 1, 0), ("2024-03-18", 0, 1)]]


def test_first_weeks_of_candidates_need_no_python(spark, capsys):
    events = spark.sql("SELECT * FROM VALUES (1, 'Sourced', DATE'2024-03-06'), (1, 'Sourced', DATE'2024-02-28'), (1, 'Offered', DATE'2024-01-01'),"
                       " (2, 'Placed', DATE'2024-03-04') AS t(candidate_id, stage, stage_date)")
    weeks = weekly_roi.first_weeks(events)
    assert sorted(tuple(map(str, r)) for r in weeks.collect()) == [("1", "2024-02-26", "None"), ("2", "None", "2024-03-04")]
    weeks.explain()
    assert "Pandas" not in capsys.readouterr().out


def test_state_written_with_row_counts_is_continued_without_them(spark, tmp_path):
    counts, folder = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", data_dir("sf0.001")
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    os.makedirs(feed)
    parts = feed_parts(f"{folder}/stage_events.parquet", ["recorded_at", "stage_id"])
    for batch, first, counted in ((parts[:2], 0, "true"), (parts[2:], 2, None)):
        deliver(batch, feed, "stage_events", first)
        events = feeds.stage_event_stream(spark, feed, glob="stage_events_*.parquet")
        if counted:
            spark.conf.set(counts, counted)
        result = stage_feed.weekly_funnel_stream(spark, events, out)
    assert spark.conf.get(counts) == "false"
    assert_same_rows(result, folder, SQL["weekly_funnel_stream"])


def _as_folder(spark, source, target, table):
    """Store ``table`` as a folder of several part files and all other tables as they are."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name == f"{table}.parquet":
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{target}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{target}/{name}")
    return str(target)


@pytest.mark.parametrize("job, table", [("candidate_upsert_stream", "candidate_updates"), ("slow_role_alerts", "stage_events"),
                                        ("weekly_funnel_stream", "stage_events")])
def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path, job, table):
    source = data_dir("sf0.001")
    parts = _as_folder(spark, source, tmp_path / "parts", table)
    one = getattr(jobs, job)(spark, source, str(tmp_path / "one")).toPandas()
    many = getattr(jobs, job)(spark, parts, str(tmp_path / "many")).toPandas()
    assert len(one) and sorted(map(str, one.values.tolist())) == sorted(map(str, many.values.tolist()))


def test_interrupted_publication_is_repeated_from_the_staged_copy(spark, tmp_path):
    out = tmp_path / "upsert"
    expected = jobs.candidate_upsert_stream(spark, data_dir("sf0.001"), str(out)).toPandas()
    # The state after a stop between deleting and renaming a bucket: it is gone and the batch is not committed.
    bucket = spark.read.parquet(str(out / "_staged")).first()["bucket"]
    shutil.rmtree(out / "candidates" / f"bucket={bucket}")
    for name in os.listdir(out / "_checkpoint" / "commits"):
        os.remove(out / "_checkpoint" / "commits" / name)
    again = jobs.candidate_upsert_stream(spark, data_dir("sf0.001"), str(out)).toPandas()
    assert sorted(map(str, again.values.tolist())) == sorted(map(str, expected.values.tolist()))
