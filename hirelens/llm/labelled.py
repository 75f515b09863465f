"""Labelled documents for the classifiers: who may be learned from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of about ``limit`` labelled documents that are not held out.

    All of them if there are fewer; otherwise those whose hashed id falls below
    the share that ``limit`` is, so reruns agree. Null labels are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isNotNull() & ~held_out).dropDuplicates(["doc_id"])
    share = min(1.0, limit / max(1, known.count()))
    known = known.where((F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000 < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
