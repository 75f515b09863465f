"""Ordering of report output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sort_small(df: DataFrame, *cols) -> DataFrame:
    """Sort a report whose size is bounded by a dimension (channels, recruiters, months, stages).

    The finished rows are moved to one partition by a small shuffle and
    sorted there, which skips the sampling pass of a distributed sort. The
    shuffle keeps the stages before it at full parallelism (a ``coalesce``
    would pull the last of them, such as the final aggregation, into one
    task). Reports that grow with the data (one row per vacancy or
    candidate) use ``orderBy`` instead.
    """
    return df.repartition(1).sortWithinPartitions(*cols)
