"""Reading corpus tables and cutting lineage with tables in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.session import checkpoint_dir, configure


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table stored at ``<location>/<name>.parquet`` (a file or a folder of parts)."""
    return configure(spark).read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/hirelens-llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it as read from there.

    The written table ends the lineage: a lost executor costs a re-read, not a
    recomputation, and later steps can scan it more than once.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ids sent to every executor at most (8 bytes each, before hashing); more are matched by a shuffle.
BROADCAST_IDS = 1_000_000


def sized(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table, marked for broadcast if it has at most ``BROADCAST_IDS`` rows.

    Meant for tables of a few numbers per row.
    """
    table = stored(df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_IDS else table


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows without an id stay."""
    return docs.join(sized(ids.distinct(), "dropped-ids"), "doc_id", "left_anti").select(*docs.columns)
