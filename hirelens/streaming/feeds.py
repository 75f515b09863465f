"""Streaming readers of the feeds, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import CANDIDATE_UPDATES, STAGE_EVENTS
from hirelens.session import configure


# Data a micro-batch takes at most, so that batches grow with the files and not their number.
BATCH_BYTES = 16 << 30


def _file_stream(spark: SparkSession, folder: str, schema, glob: str, max_files: int | None) -> DataFrame:
    reader = configure(spark).readStream.schema(schema).option("pathGlobFilter", glob)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(folder)


def table_files(spark: SparkSession, location: str, table: str) -> tuple[str, str]:
    """Folder and file pattern of ``<table>.parquet`` in ``location``, which may be one file or a folder of parts."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{table}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path.toString(), "*.parquet") if files.getFileStatus(path).isDirectory() else (location, f"{table}.parquet")


def stage_event_stream(spark: SparkSession, folder: str, glob: str = "stage_events*.parquet",
                       max_files: int | None = None) -> DataFrame:
    """Stage events arriving as Parquet files in ``folder`` (files matching ``glob``), oldest first."""
    return _file_stream(spark, folder, STAGE_EVENTS, glob, max_files)


def candidate_update_stream(spark: SparkSession, folder: str, glob: str = "candidate_updates*.parquet",
                            max_files: int | None = None) -> DataFrame:
    """Candidate changes arriving as Parquet files in ``folder`` (files matching ``glob``), in arrival order."""
    return _file_stream(spark, folder, CANDIDATE_UPDATES, glob, max_files)


def run_to_end(writer) -> None:
    """Start a stream that processes everything available now, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
