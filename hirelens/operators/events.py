"""Operators over the stage-event fact table.

The feed may deliver an event more than once; every delivery carries the same
``stage_id`` and content. Counts of events therefore count distinct
``stage_id`` values, while counts of candidates count distinct
``candidate_id`` values, for which repeats never matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.schemas import ALL_STAGES, EVENT_COLUMNS

# Events that one task groups at most, on average.
EVENTS_PER_TASK = 500_000


def dealt_by(events: DataFrame, keys: Sequence[str], sized_by: DataFrame | None = None) -> DataFrame:
    """``events`` with equal ``keys`` in one task each, in as many tasks as their number asks for.

    For groupings that keep about one entry per event in memory. The number of
    tasks after a shuffle is otherwise a fixed setting, so that each task's memory
    would grow with the table. Few events are returned as they are. ``sized_by``
    is a stored table that bounds their number.
    """
    tasks = -(-(events if sized_by is None else sized_by).count() // EVENTS_PER_TASK)
    return events.repartition(tasks, *keys) if tasks > events.sparkSession.sparkContext.defaultParallelism else events


def flag_name(stage: str) -> str:
    """Column name of the per-candidate flag for ``stage``."""
    return "has_" + stage.lower()


def count_name(stage: str) -> str:
    """Column name of the event count for ``stage``."""
    return "rows_" + stage.lower()


def known_stage_events(events: DataFrame, stages: Sequence[str] = ALL_STAGES) -> DataFrame:
    """Events whose stage text is exactly one of ``stages``; other text is ignored."""
    return events.where("stage IN (" + ", ".join(f"'{s}'" for s in stages) + ")")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``stage_id``: the delivery with the earliest ``recorded_at``.

    Implemented as an aggregation, so repeated deliveries are merged map-side
    before the shuffle on ``stage_id``.
    """
    others = [c for c in events.columns if c != "stage_id"]
    if "recorded_at" not in others:
        return events.dropDuplicates(["stage_id"])
    first = F.min_by(F.struct(*others), F.col("recorded_at"))
    return events.groupBy("stage_id").agg(first.alias("e")).select("stage_id", "e.*")


def candidate_stage_flags(
    events: DataFrame,
    keys: Sequence[str] = (),
    stages: Sequence[str] = ALL_STAGES,
) -> DataFrame:
    """One row per (``keys``, candidate) with a 0/1 flag per stage reached.

    Only events with one of ``stages`` count. Summing a flag over candidates
    gives the exact number of distinct candidates with that stage, so several
    distinct counts come out of one aggregation instead of one per stage.
    """
    ev = known_stage_events(events, stages)
    flags = [F.expr(f"max(CAST(stage = '{s}' AS INT)) AS {flag_name(s)}") for s in stages]
    return ev.groupBy(*keys, "candidate_id").agg(*flags)


def reach(events: DataFrame, keys: Sequence[str] = (), stages: Sequence[str] = ALL_STAGES) -> DataFrame:
    """Distinct candidates per stage within each group of ``keys``.

    Output: ``keys`` plus one ``n_<stage>`` column per stage.
    """
    flags = candidate_stage_flags(events, keys, stages)
    return sum_flags(flags, keys, stages)


def sum_flags(flags: DataFrame, keys: Sequence[str], stages: Sequence[str] = ALL_STAGES) -> DataFrame:
    """Add up per-candidate stage flags within each group of ``keys``."""
    sums = [F.expr(f"CAST(sum({flag_name(s)}) AS BIGINT) AS n_{s.lower()}")
            for s in stages if flag_name(s) in flags.columns]
    return flags.groupBy(*keys).agg(*sums)


def stage_rows(events: DataFrame, keys: Sequence[str] = (), stages: Sequence[str] = ALL_STAGES) -> DataFrame:
    """Distinct events per stage within each group of ``keys``.

    Output: ``keys`` plus one ``rows_<stage>`` column per stage. Repeated
    deliveries of a ``stage_id`` count once.
    """
    ev = known_stage_events(events, stages).select(*keys, "stage_id", "stage").distinct()
    counts = [F.expr(f"count_if(stage = '{s}') AS {count_name(s)}") for s in stages]
    return ev.groupBy(*keys).agg(*counts)


def placed_candidates(events: DataFrame) -> DataFrame:
    """Distinct ids of candidates with a stage exactly ``Placed``."""
    return events.where(F.col("stage") == "Placed").select("candidate_id").distinct()


def first_placement_per_role(events: DataFrame) -> DataFrame:
    """Earliest ``Placed`` stage date per ``role_id`` as ``date_filled``.

    A plain min aggregate: partial aggregation collapses a hot vacancy's
    events inside each task before the shuffle.
    """
    return (events.where(F.col("stage") == "Placed")
            .groupBy("role_id").agg(F.min("stage_date").alias("date_filled")))


def event_columns(events: DataFrame) -> list[Column]:
    """The six business columns of an event, without ``recorded_at``."""
    return [F.col(c) for c in EVENT_COLUMNS]
