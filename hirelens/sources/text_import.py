"""Importing delimited text into a typed table, with malformed records set aside."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.columns import strict_date, strict_long
from hirelens.sources.sinks import write_dataset

CONVERSIONS = {T.LongType(): strict_long, T.DateType(): strict_date, T.StringType(): F.col}


def import_text(spark: SparkSession, source: str, schema: T.StructType, output: str, delimiter: str = ",") -> DataFrame:
    """Import the text files of ``source`` and return the typed rows as stored.

    The files have a header, fields in the order of ``schema`` and quotes (doubled
    inside) around text that needs them, line breaks included; an empty field
    is NULL unless quoted. Text is kept to the character. A record is malformed
    if it has too few or too many fields or if a number or date can't be
    converted; it never stops the import.

    One pass writes both tables, so that they always belong to the same run:
    ``<output>/malformed=false`` with the typed rows, and
    ``<output>/malformed=true`` with each malformed record as text and the
    reason. A rerun replaces both. Files are read whole by one task each, as
    records may span lines, so a large export should come in many files.
    """
    # Unlike any text in the files; tells a quoted empty text from an empty field.
    empty = uuid.uuid4().hex
    names = schema.fieldNames()
    text = T.StructType([T.StructField(n, T.StringType()) for n in names] + [T.StructField("_line", T.StringType())])
    rows = (spark.read.schema(text).options(
        header=True, enforceSchema=True, sep=delimiter, quote='"', escape='"', multiLine=True, lineSep="\n", nullValue="",
        emptyValue=empty, columnNameOfCorruptRecord="_line", mode="PERMISSIVE").csv(source)
        .replace(empty, "", names))
    typed = {f.name: CONVERSIONS[f.dataType](f.name) for f in schema}
    reasons = [F.when(F.col("_line").isNotNull(), "fields")] + [
        F.when(F.col(n).isNotNull() & c.isNull(), f"{schema[n].dataType.simpleString()}:{n}") for n, c in typed.items()]
    reason = F.coalesce(*reasons)
    record = F.when(reason.isNotNull(), F.coalesce("_line", F.to_json(F.struct(*names))))
    checked = rows.select(*[F.when(reason.isNull(), c).alias(n) for n, c in typed.items()], record.alias("record"),
                          reason.alias("reason"), reason.isNotNull().alias("malformed"))
    write_dataset(checked, output, partition_by=["malformed"])
    return imported(spark, schema, output)


def imported(spark: SparkSession, schema: T.StructType, output: str) -> DataFrame:
    """The typed rows of an import."""
    rows = T.StructType([*schema.fields, T.StructField("malformed", T.BooleanType())])
    return spark.read.schema(rows).parquet(output).where("NOT malformed").select(*schema.fieldNames())


def quarantined(spark: SparkSession, output: str) -> DataFrame:
    """``(record, reason)`` of the malformed records of an import.

    The record is its line if the number of fields is wrong, else its fields as
    JSON. The reason is ``fields``, or the type and column that failed.
    """
    return spark.read.schema("record string, reason string, malformed boolean").parquet(output).where("malformed").select("record", "reason")
