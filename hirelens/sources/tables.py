"""Loading the hiring tables with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.cleaning import resolve_candidates
from hirelens.schemas import TABLE_SCHEMAS
from hirelens.sources.sinks import is_complete

# The cleaned candidates, stored beside the raw tables.
CLEANED = "candidates_clean"

_EXTENSIONS = {"parquet": ".parquet", "csv": ".csv", "json": ".json", "orc": ".orc"}


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one hiring table ``<location>/<name>.<ext>`` with its declared schema."""
    reader = spark.read.schema(TABLE_SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    return reader.load(f"{location.rstrip('/')}/{name}{_EXTENSIONS.get(fmt, '')}")


@dataclass(frozen=True)
class HiringTables:
    """The hiring tables a report reads.

    Tables are read lazily on first use, so a report that needs two tables
    never touches the others. ``frames`` holds tables given directly, for
    example a cleaned candidate table that replaces the raw one. Tables in
    ``newer``, a folder of the same form, take the place of those in ``location``.
    """

    spark: SparkSession
    location: str | None = None
    fmt: str = "parquet"
    frames: dict = field(default_factory=dict)
    newer: str | None = None

    def holder(self, name: str) -> str | None:
        """The folder whose complete table ``name`` is to be read, if any has it."""
        folders = [f for f in (self.newer, self.location) if f]
        return next((f for f in folders if is_complete(self.spark, f"{f.rstrip('/')}/{name}{_EXTENSIONS.get(self.fmt, '')}")), None)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.location is None:
                raise KeyError(f"table {name} was not given")
            folder = (self.holder(name) if self.newer else None) or self.location
            self.frames[name] = read_table(self.spark, folder, name, self.fmt)
        return self.frames[name]

    def resolved(self) -> "HiringTables":
        """A copy whose candidates are fit for reports.

        These are the cleaned table ``candidates_clean`` if the folder has one,
        else the raw candidates with canonical channels and without double
        entries. A table that is still being written doesn't count.
        """
        folder = self.holder(CLEANED)
        cleaned = read_table(self.spark, folder, CLEANED, self.fmt) if folder else resolve_candidates(self.candidates)
        return self.with_table("candidates", cleaned)

    def with_table(self, name: str, df: DataFrame) -> "HiringTables":
        """A copy of this bundle in which ``name`` is replaced by ``df``."""
        frames = dict(self.frames)
        frames[name] = df
        return replace(self, frames=frames)

    @property
    def hiring_firms(self) -> DataFrame:
        return self.table("hiring_firms")

    @property
    def vacancies(self) -> DataFrame:
        return self.table("vacancies")

    @property
    def candidates(self) -> DataFrame:
        return self.table("candidates")

    @property
    def stage_events(self) -> DataFrame:
        return self.table("stage_events")

    @property
    def channel_costs(self) -> DataFrame:
        return self.table("channel_costs")

    @property
    def candidate_updates(self) -> DataFrame:
        return self.table("candidate_updates")

    @property
    def placement_scores(self) -> DataFrame:
        return self.table("placement_scores")


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet", newer: str | None = None) -> HiringTables:
    """Bundle of the hiring tables stored as ``<location>/<table>.<ext>``, or in ``newer`` where that has them."""
    return HiringTables(spark=spark, location=location, fmt=fmt, newer=newer)


def tables_from_frames(spark: SparkSession, **frames: DataFrame) -> HiringTables:
    """Bundle of tables given as DataFrames, keyed by table name."""
    return HiringTables(spark=spark, frames=dict(frames))
