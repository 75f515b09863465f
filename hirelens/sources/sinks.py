"""Writing datasets so that a rerun replaces earlier or partial output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from hirelens.session import checkpoint_dir


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing whatever an earlier or interrupted run left there.

    Spark's commit protocol publishes the files only when the job succeeds,
    and overwrite mode makes a rerun produce the same dataset, never a
    second copy of its rows.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_dataset(spark, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by ``write_dataset``."""
    return spark.read.format(fmt).load(path)


def is_complete(spark, path: str) -> bool:
    """Whether ``path`` holds a dataset whose write has ended: a file, or a folder with Spark's success marker."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.isFile(hadoop.Path(path)) or files.exists(hadoop.Path(path, "_SUCCESS"))


def work_path(spark, name: str) -> str:
    """A fresh path for intermediate results below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/hirelens/work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder, as read from there.

    For results that one job uses several times: they are computed once, and a
    lost executor costs a re-read.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
