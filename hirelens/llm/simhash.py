"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.components import components
from hirelens.llm.tables import read_table, stored, without_ids

SEED = 42
# Hashes whose bits are counted at once; bounds memory for long texts.
HASHES_AT_ONCE = 1 << 16


def bit_counts(text: str | None, shingle_words: int) -> tuple[np.ndarray, int]:
    """How many of the text's word-shingle hashes (XXH64, seed 42) have each bit set, highest bit first, and their number."""
    votes = np.zeros(64, np.int64)
    words = (text or "").encode().lower().split()
    if not words:
        return votes, 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    digest = xxhash.xxh64_intdigest
    for _ in range(0, n, HASHES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in islice(spans, HASHES_AT_ONCE)], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return votes, n


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit ``i`` is set if it is set in over half of the text's word-shingle hashes."""
    votes, n = bit_counts(text, shingle_words)
    return int(np.packbits(votes * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` with the 64 bits as a signed long; texts without words have 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values in ``fingerprint`` that differ in 1 to ``max_bits`` bits.

    Two fingerprints within ``max_bits`` differ by at most half as many bits in
    one of their 32-bit halves. So every fingerprint emits, for both halves, all
    variants of the half within that smaller ball; the shuffle on variants
    brings it together with the fingerprints that have the variant itself, and
    pairs are verified on all 64 bits. Of two halves that differ, only the one
    with a 0 in the lowest differing bit needs to emit.
    """
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(32), n)]
    halves = prints.select("fingerprint", F.posexplode(F.array(
        F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF))).alias("side", "half"))
    key = F.col("half").bitwiseXOR(F.col("mask")) * 2 + F.col("side")
    emitted = halves.withColumn("mask", F.explode(F.array(*map(F.lit, map(int, masks))).cast("array<long>"))).where(
        F.col("half").bitwiseAND(F.col("mask").bitwiseAND(-F.col("mask"))) == 0)
    left = emitted.select(key.alias("variant"), F.col("fingerprint").alias("a"))
    right = halves.select((F.col("half") * 2 + F.col("side")).alias("variant"), F.col("fingerprint").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    # Sizes are estimated from the stored fingerprints, without their variants, so the join could broadcast far more than it expects.
    return left.hint("merge").join(right, "variant").where(close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the
    document's own included. Equal fingerprints are one node of the graph, so
    copies cost no pairs. Null and empty texts have fingerprint 0 and are linked
    like any others. Repeated rows get equal results, an empty table an empty
    one, and other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    nodes = stored(nodes, "distinct-fingerprints")
    groups = components(close_pairs(nodes, max_bits))
    inside = groups.join(nodes.withColumnRenamed("fingerprint", "node"), "node")
    roots = groups.select("component").distinct().join(nodes.withColumnRenamed("fingerprint", "component"), "component")
    least = inside.select("component", "least_id").unionByName(roots).groupBy("component").agg(F.min("least_id").alias("group_id"))
    linked = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()).join(least, "component")
    named = nodes.join(linked.select(F.col("node").alias("fingerprint"), "group_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "least_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(read_table(spark, location, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicates(docs)
    return without_ids(docs, groups.where("doc_id != component_id").select("doc_id"))
