"""The best matching documents for each of many short texts, ranked by rare shared words.

Documents are indexed once: how often each holds the terms that are looked for.
Blocks of the index are then searched for every item, term after term, rarest
first. A document gets an accumulator for its score when a term first finds
it; once all terms still to come can't lift a new document into the best, no
more accumulators are made, and the ones there are only brought to their exact
scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.pieces import buffers, text_slices
from hirelens.llm.tables import read_table, stored

# Items are searched for in rounds with about so many characters of text, so that
# each round's terms fit the driver and every task.
ROUND_CHARACTERS = 20_000_000
# A block of the index that is searched at once ends after this many entries.
BLOCK_ENTRIES = 1 << 21
# What a term adds to a score is at most this often its weight.
SCALE = 1_000_000

_codes = np.arange(256)
IN_TERM = (_codes >= 128) | ((_codes >= 48) & (_codes < 58)) | (((_codes | 32) >= 97) & ((_codes | 32) <= 122))
LOWER = (_codes + 32 * ((_codes >= 65) & (_codes <= 90))).astype(np.uint8)


def terms_of(texts: pa.LargeStringArray) -> tuple[pa.StringArray, np.ndarray]:
    """All terms (runs of ASCII letters, digits and other characters, A-Z lower-cased) and each text's first, with the end."""
    data, offsets = buffers(texts)
    inside = np.zeros(len(data) + len(offsets) + 1, bool)
    # One place between texts keeps their terms apart.
    inside[np.arange(len(data)) + np.repeat(np.arange(1, len(offsets)), np.diff(offsets))] = IN_TERM[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    lengths = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    kept = LOWER[data[IN_TERM[data]]]
    terms = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(lengths), pa.py_buffer(kept)])
    return terms, np.searchsorted(starts, offsets + np.arange(len(offsets)))


@dataclass
class Items:
    """A round of items: all their terms, and per item its terms' numbers and how often it holds each."""

    vocabulary: pa.Array
    ids: list
    terms: list[np.ndarray]
    repeats: list[np.ndarray]


def _items(rows: DataFrame) -> Items:
    """Exactly repeated rows are one item; items with an equal id but different texts are ranked apart."""
    table = rows.select("item_id", "text").where("length(text) > 0").distinct().toArrow()
    terms, first = terms_of(table.column("text").combine_chunks().cast(pa.large_string()))
    coded = terms.dictionary_encode()
    numbers = coded.indices.to_numpy(zero_copy_only=False)
    parts = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:])]
    return Items(coded.dictionary, table.column("item_id").to_pylist(), [p[0] for p in parts], [p[1] for p in parts])


def _index(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's number of terms, and those in ``vocabulary`` with their occurrences."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                terms, first = terms_of(texts)
                number = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                pairs, counts = np.unique((doc * len(vocabulary) + number)[number >= 0], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs % max(1, len(vocabulary)), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


class Block:
    """Some documents with their entries ordered by term."""

    def __init__(self, rows: pa.Table, weights: np.ndarray, n_docs: int, n_terms: int):
        self.doc_ids = rows.column("doc_id").combine_chunks()
        terms = rows.column("terms").combine_chunks()
        n = rows.column("n").to_numpy()
        term = terms.flatten().to_numpy()
        tf = rows.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(n)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        long = 75 + 25 * n * n_docs // n_terms
        order = np.argsort(term, kind="stable")
        self.docs = doc[order]
        self.gains = (weights[term] * (1000 * SCALE * tf // (1000 * tf + 12 * long[doc])))[order]
        self.begin = np.searchsorted(term[order], np.arange(len(weights) + 1))
        # The most that each term adds in this block.
        filled = np.flatnonzero(np.diff(self.begin))
        self.most = np.zeros(len(weights), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.gains, self.begin[filled])

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, with exact scores; ``terms`` come rarest first.

        Documents that can't reach a score of ``least`` may be missing.
        """
        bounds = np.append(np.cumsum((self.most[terms] * repeats)[::-1])[::-1], 0)
        scores = np.zeros(len(self.doc_ids), np.int64)
        found = None
        for term, times, bound in zip(terms, repeats, bounds):
            begin, end = self.begin[term], self.begin[term + 1]
            if begin == end:
                continue
            if found is None and bound < max(least, self._kth(scores, k)):
                found = np.flatnonzero(scores)
            docs, gains = self.docs[begin:end], self.gains[begin:end]
            if found is None:
                scores[docs] += times * gains
            else:
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                hit = docs[at] == found
                scores[found[hit]] += times * gains[at[hit]]
                # Drop accumulators that can no longer come among the best.
                left = bound - times * self.most[term]
                found = found[scores[found] + left >= max(least, self._kth(scores[found], k))]
        found = np.flatnonzero(scores) if found is None else found
        found = found[scores[found] >= max(1, least, self._kth(scores[found], k))]
        return found, scores[found]

    @staticmethod
    def _kth(scores: np.ndarray, k: int) -> int:
        return np.partition(scores, -k)[-k] if len(scores) >= k else 0


def _search(index: DataFrame, items: Items, weights: np.ndarray, rarity: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of every task for each item, as ``(item, doc_id, score)``."""
    # Terms that no document holds, or that weigh nothing, add nothing.
    queries = []
    for terms, repeats in zip(items.terms, items.repeats):
        order = np.argsort(rarity[terms], kind="stable")
        order = order[weights[terms[order]] > 0]
        queries.append((terms[order], repeats[order]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries]

        def add(rows: list[pa.RecordBatch]) -> None:
            block = Block(pa.Table.from_batches(rows), weights, n_docs, n_terms)
            for i, (terms, repeats) in enumerate(queries):
                least = best[i][1][k - 1] if len(best[i][1]) >= k else 0
                found, scores = block.search(terms, repeats, k, least)
                if len(found):
                    ids = block.doc_ids.take(pa.array(found))
                    ids, scores, known = (np.concatenate(pair) for pair in zip(best[i], (
                        ids.fill_null(0).to_numpy(), scores, ids.is_valid().to_numpy(zero_copy_only=False))))
                    order = np.lexsort((ids, ~known, -scores))[:k]
                    best[i] = ids[order], scores[order], known[order]

        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(batch.column("terms").flatten())
            if entries >= BLOCK_ENTRIES:
                add(held)
                held, entries = [], 0
        if held:
            add(held)
        for i, (ids, scores, known) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), i, np.int32)), pa.array(ids, mask=~known), pa.array(scores)],
                                             ["item", "doc_id", "score"])

    return index.where(F.size("terms") > 0).mapInArrow(search, "item int, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best matching documents of every item, best first.

    A shared term counts by its rarity among all documents, and more the
    oftener a document of that length holds it. Equal scores rank by ``doc_id``,
    documents without an id last. Null texts and texts without terms match
    nothing; an empty table gives an empty result; repeated documents rank
    each. Exactly repeated items are one item.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = size // ROUND_CHARACTERS + 1
    found = [_ranked(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == i), k) for i in range(rounds)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, wanted = docs.sparkSession, _items(items)
    index = stored(_index(docs, wanted.vocabulary), "search-index")
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    rarity = np.zeros(len(wanted.vocabulary), np.int64)
    holding = index.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas()
    rarity[holding["term"]] = holding["count"]
    weights = np.where(rarity > 0, np.floor(1000 * np.log((2 * n_docs + 2) / (2 * rarity + 1))), 0).astype(np.int64)
    best = _search(index, wanted, weights, rarity, n_docs, n_terms, k)
    # Every task sends its own best; groups of tasks are ranked first, so that none gets them all.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in (["item", "group"], ["item"]):
        if "group" in keys:
            best = best.withColumn("group", F.spark_partition_id() % 64)
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    ids = spark.createDataFrame(list(enumerate(wanted.ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    return best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def documents_by_item(spark: SparkSession, location: str) -> DataFrame:
    """The 20 documents that match each ``benchmark`` item best."""
    return ranked(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
