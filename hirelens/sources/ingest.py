"""Validated ingest: typed tables out, rows that break the source schema quarantined.

A row is quarantined when a column the source schema declares NOT NULL is
NULL, or when a stage event's stage is not one of the six stage names.
Repeated deliveries of a stage event collapse to the earliest one. Every
output is written in overwrite mode, so a rerun after an interruption
replaces partial output and never writes a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.events import distinct_events
from hirelens.schemas import ALL_STAGES, NOT_NULL_COLUMNS
from hirelens.sources.sinks import read_dataset, write_dataset
from hirelens.sources.tables import read_table

INGESTED_TABLES = ["hiring_firms", "vacancies", "candidates", "stage_events", "channel_costs"]


def broken_rule(table: str, df: DataFrame) -> F.Column:
    """Name of the first source-schema rule a row breaks, NULL for a valid row."""
    rule = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"not_null:{c}") for c in NOT_NULL_COLUMNS.get(table, [])]
    if table == "stage_events":
        checks.append((~F.col("stage").isin(ALL_STAGES), "stage_domain"))
    for cond, name in reversed(checks):
        rule = F.when(cond, F.lit(name)).otherwise(rule)
    return rule


def ingest_hiring_tables(spark: SparkSession, location: str, output: str, fmt: str = "parquet") -> DataFrame:
    """Load, validate and write the hiring tables; one row of counts per table.

    Writes ``<output>/<table>`` (typed, valid rows) and
    ``<output>/quarantine`` (table name, broken rule and the row as JSON).
    """
    base = output.rstrip("/")
    quarantined = []
    for name in INGESTED_TABLES:
        table = read_table(spark, location, name, fmt)
        raw = table.withColumn("_rule", broken_rule(name, table))
        valid = raw.where(F.col("_rule").isNull()).drop("_rule")
        if name == "stage_events":
            valid = distinct_events(valid)
        write_dataset(valid, f"{base}/{name}")
        quarantined.append(raw.where(F.col("_rule").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_rule").alias("rule"),
            F.to_json(F.struct(*[c for c in raw.columns if c != "_rule"])).alias("row")))
    write_dataset(reduce(DataFrame.unionByName, quarantined), f"{base}/quarantine")
    q = read_dataset(spark, f"{base}/quarantine").groupBy("table_name").agg(F.count("*").alias("rows_quarantined"))
    counts = []
    for name in INGESTED_TABLES:
        read = read_table(spark, location, name, fmt).agg(F.count("*").alias("rows_read"))
        written = read_dataset(spark, f"{base}/{name}").agg(F.count("*").alias("rows_written"))
        counts.append(read.crossJoin(written).select(F.lit(name).alias("table_name"), "rows_read", "rows_written"))
    stats = reduce(DataFrame.unionByName, counts).join(q, "table_name", "left")
    rq = F.coalesce("rows_quarantined", F.lit(0)).cast("long")
    return stats.select("table_name", "rows_read", rq.alias("rows_quarantined"),
                        (F.col("rows_read") - rq - F.col("rows_written")).alias("rows_collapsed"),
                        "rows_written")
