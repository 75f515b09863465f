"""Erasing deleted candidates from every table that holds rows about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.changes import latest_changes
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.sources.tables import HiringTables

ABOUT_CANDIDATES = ["candidates", "stage_events", "candidate_updates", "placement_scores"]


def erase_deleted_candidates(t: HiringTables, output: str) -> DataFrame:
    """Write the tables about candidates without those whose last change is a deletion; one row of counts per table.

    The result is a folder of tables like the one read, ``<output>/<table>.parquet``,
    to be put in its place. What to erase is always taken from the tables read,
    which stay as they are until then: a run that was stopped can start again
    at any point, although the erased change feed no longer names anyone.
    """
    gone = latest_changes(t.candidate_updates).where(F.col("op") == "delete").select("candidate_id")
    counts = []
    for name in ABOUT_CANDIDATES:
        path = f"{output.rstrip('/')}/{name}.parquet"
        write_dataset(t.table(name).join(gone, "candidate_id", "left_anti").select(*t.table(name).columns), path)
        read = t.table(name).agg(F.count("*").alias("rows_read"))
        kept = read_dataset(t.spark, path).agg(F.count("*").alias("rows_kept"))
        counts.append(read.crossJoin(kept).select(F.lit(name).alias("table_name"), "rows_read",
                                                  (F.col("rows_read") - F.col("rows_kept")).alias("rows_erased"), "rows_kept"))
    return reduce(DataFrame.unionByName, counts)
