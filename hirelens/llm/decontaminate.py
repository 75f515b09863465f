"""Documents that contain benchmark items, found by their word shingles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.tables import read_table, sized, stored, without_ids

SHINGLE_WORDS = 5
# Items have at most 2 ** SIZE_CLASSES distinct shingles.
SIZE_CLASSES = 31


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, combine) -> Column:
    """``combine`` of every ``SHINGLE_WORDS`` neighbouring words of the array column; none if there are fewer."""
    n = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0))
    run = F.transform(words, lambda w, i: combine(w, *(F.get(F.col(words), i + k) for k in range(1, SHINGLE_WORDS))))
    return F.slice(run, F.lit(1), n)


def _sketch_size(n: Column, containment: float) -> Column:
    """Hashes to keep of an item of ``n`` shingles: as many as its size class may miss, and one more."""
    sizes = [2 ** (k + 1) - 1 for k in range(SIZE_CLASSES)]
    kept = [size - math.ceil(containment * size - 1e-9) + 1 for size in sizes]
    return F.element_at(F.array(*map(F.lit, kept)), F.floor(F.log2(n)).cast("int") + 1)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, item_shingles, shared_shingles, containment)`` of items found in documents.

    An item is found if at least ``containment`` of its distinct five-word
    shingles occur in the document, however long that is. Items are partitioned
    by size, and each is represented by its smallest shingle hashes: one more
    than an item of its size class can miss. A document that contains the item
    therefore has one of them among its own hashes. These candidates are
    verified on the shingles' text.

    Items of fewer than five words have no shingle and are never found; null
    and empty texts contain nothing. Repeated rows of a document or an item
    give one result per pair of ids. Items without an id are found like others,
    with one result for each different text. Other columns are ignored.
    """
    items = stored(items.select("item_id", _words(F.col("text")).alias("words")), "benchmark-words").select(
        "item_id", F.array_distinct(_shingles("words", lambda *w: F.concat_ws(" ", *w))).alias("item"))
    # Items are matched by a key of their text, as ids may be missing.
    items = stored(items.where(F.size("item") > 0).withColumn("key", F.xxhash64("item")), "benchmark-items")
    hashes = F.array_sort(F.transform("item", lambda s: F.xxhash64(s)))
    sketches = items.select(
        "key", F.explode(F.slice(hashes, F.lit(1), _sketch_size(F.size("item"), containment))).alias("hash")).distinct()

    docs = docs.select("doc_id", "text")
    # The outer form, as a plain explode adds a filter that splits the text again for every shingle.
    own = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", F.explode_outer(_shingles("words", lambda *w: F.xxhash64(F.concat_ws(" ", *w)))).alias("hash"))
    candidates = sized(own.join(sized(sketches, "benchmark-sketches"), "hash").select("doc_id", "key").distinct(),
                       "benchmark-candidates")

    # Written out, or the filter below would split the text again for every shingle.
    texts = stored(docs.join(candidates, "doc_id").select("doc_id", "key", _words(F.col("text")).alias("words")),
                   "candidate-texts").select("doc_id", "key", _shingles("words", lambda *w: F.concat_ws(" ", *w)).alias("own"))
    shared = texts.join(items, "key").select(
        "doc_id", "item_id", F.when(F.col("item_id").isNull(), F.col("key")).alias("unnamed"), F.size("item").alias("item_shingles"),
        F.size(F.array_intersect("item", "own")).alias("shared_shingles"))
    share = F.col("shared_shingles") / F.col("item_shingles")
    return shared.withColumn("containment", share).where(share >= containment - 1e-9).dropDuplicates(
        ["doc_id", "item_id", "unnamed"]).drop("unnamed")


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of a document in ``documents`` and an item of ``benchmark`` that it contains."""
    return contained_items(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item."""
    return without_ids(docs, contained_items(docs, items).select("doc_id"))
