"""Toxicity of whole texts from class-conditional Kneser-Ney word models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.labelled import fold, training_sample
from hirelens.llm.pieces import buffers, text_slices
from hirelens.llm.spans import mixed_bits, prefix_hashes, span_hashes
from hirelens.llm.tables import read_table, stored, without_ids

# At most about this many labelled documents are learned from.
TRAINING_DOCUMENTS = 20_000
# Discount: a word needs more distinct predecessors than this in a class to count for it.
DISCOUNT = 4.0
# Score change per unit of log-likelihood ratio, at the threshold.
SLOPE = 5.0
# The threshold is no lower: an expression is toxic only if it is e times likelier there.
LEAST_RATIO = 1.0
# Bytes of text that are hashed at once; bounds memory only.
SLICE_BYTES = 1 << 18
# Near copies agree on their smallest word-pair hash under each of this many hash functions.
MINIMA = 4
# Far apart in all bits, so that the hash functions are independent.
STEP = 0x9E3779B97F4A7C15
# Word pairs that a task gathers before it passes on the distinct ones; bounds memory only.
PAIRS_HELD = 1 << 19
# Bits of a pair's hash that are shuffled: of n distinct pairs, one in 2**40 / n is taken for another.
PAIR_BITS = 40

_codes = np.arange(256)
LOWER = (_codes + 32 * ((_codes >= 65) & (_codes <= 90))).astype(np.uint8)
IN_WORD = ((_codes | 32) >= 97) & ((_codes | 32) <= 122) & (_codes < 128) | (_codes >= 128)


def word_hashes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters, A-Z lower-cased) and the first word of each text, with the end."""
    data, offsets = buffers(texts)
    # A blank before every text and at the end keeps words apart.
    data = LOWER[np.insert(data, offsets, 32)]
    inside = IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts = edges[0::2]
    return span_hashes(prefix_hashes(data), starts, edges[1::2]), np.searchsorted(starts, offsets + np.arange(len(offsets)))


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of each word with class evidence, of all others, and the ratio that scores 0.5."""

    words: np.ndarray
    ratios: np.ndarray
    other: float
    threshold: float = np.inf

    def worst(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Per text, the highest ratio of toxic to ordinary log-likelihood per word that any expression in it reaches."""
        hashes, first = word_hashes(texts)
        ratios = np.full(len(hashes) + 1, -np.inf)
        if len(self.words) and len(hashes):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            ratios[:-1] = np.where(self.words[at] == hashes, self.ratios[at], self.other)
        worst = np.maximum.reduceat(ratios, first[:-1]) if len(first) > 1 else np.zeros(0)
        return np.where(np.diff(first) > 0, worst, self.other)

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        if not np.isfinite(self.threshold):
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-SLOPE * (self.worst(texts) - self.threshold)))


def _without_copies(sample: DataFrame) -> DataFrame:
    """One document of each set that agrees on all of its ``MINIMA`` smallest word-pair hashes.

    Two documents with a share ``s`` of their pairs in common do so with
    probability ``s ** MINIMA``: most near copies, but hardly ever documents that
    only have a phrase in common.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1), SLICE_BYTES):
                words, first = word_hashes(texts)
                filled = np.diff(first) > 0
                after = np.append(words, np.uint64(0))[1:]
                after[first[1:][filled] - 1] = 0
                pairs = mixed_bits(words * np.uint64(3) + after)
                least = np.zeros(len(texts), np.uint64)
                for k in range(1, MINIMA + 1):
                    hashes = np.append(mixed_bits(pairs + np.uint64(k * STEP % 2 ** 64)), np.uint64(2 ** 64 - 1))
                    smallest = np.where(filled, np.minimum.reduceat(hashes, first[:-1]), np.uint64(0))
                    least = mixed_bits(least * np.uint64(3) + smallest)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), texts.cast(pa.string()), batch.column(2).slice(row, len(texts)),
                     pa.array(least.view(np.int64))], ["doc_id", "text", "label", "sketch"])

    rows = sample.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInArrow(
        sketch, "doc_id long, text string, label int, sketch long")
    return rows.groupBy("sketch").agg(F.min_by(F.struct("doc_id", "text", "label"), "doc_id").alias("doc")).select("doc.*")


def _contexts(sample: DataFrame) -> DataFrame:
    """For each word of the sample, its distinct predecessors in toxic and in ordinary documents."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(0), SLICE_BYTES):
                words, first = word_hashes(texts)
                before = np.concatenate([[0], words[:-1]]).astype(np.uint64)[:len(words)]
                label = np.repeat(batch.column(1).slice(row, len(texts)).to_numpy(zero_copy_only=False), np.diff(first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), pa.array(before.view(np.int64)), pa.array(label.astype(np.int32))],
                    ["word", "before", "label"])

    rows = sample.select("text", F.col("label").cast("int")).mapInArrow(pairs, "word long, before long, label int")
    return rows.distinct().groupBy("word").agg(F.sum("label").cast("double").alias("toxic"),
                                               F.sum(1 - F.col("label")).cast("double").alias("ordinary"))


def _word_pairs(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every pair of a word and its predecessor as one long, as ``_shared_contexts`` describes; some repeat."""
    spare = np.uint64(64 - PAIR_BITS)
    held, size = [], 0
    for batch in batches:
        for _, texts in text_slices(batch.column(0), SLICE_BYTES):
            words, first = word_hashes(texts)
            before = np.append(np.uint64(0), words)[:-1]
            before[first[:-1][np.diff(first) > 0]] = 0
            place = np.searchsorted(known, words)
            found = (np.append(known, np.uint64(0))[place] == words) & (place < len(known))
            of_known = place.astype(np.uint64) << np.uint64(PAIR_BITS) | mixed_bits(before) >> spare
            of_other = mixed_bits(before * np.uint64(3) + words) >> spare | np.uint64(1 << 63)
            held.append(np.unique(np.where(found, of_known, of_other)))
            size += len(held[-1])
            if size >= PAIRS_HELD:
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(held)).view(np.int64))], ["pair"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(held)).view(np.int64))], ["pair"])


def _shared_contexts(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of distinct predecessors in all of ``docs``: of each of the sorted ``known`` word hashes, and of all words together.

    A pair of words is one long with ``PAIR_BITS`` of a hash, to keep the shuffle
    small: for known words their place and the predecessor's hash, for others
    the sign and a hash of both. The pairs of known words are counted exactly;
    of all others only the total matters, which a sketch gives (to about 1%) as
    the pairs pass by, without a shuffle.
    """
    others = Observation()
    seen = docs.select("text").mapInArrow(lambda batches: _word_pairs(batches, known), "pair long").observe(
        others, F.approx_count_distinct(F.when(F.col("pair") < 0, F.col("pair")), 0.01).alias("pairs"))
    rows = seen.where("pair >= 0").distinct().groupBy(F.shiftright("pair", PAIR_BITS).alias("place")).count().toPandas()
    counts = np.zeros(len(known), np.int64)
    counts[rows["place"].to_numpy()] = rows["count"].to_numpy()
    return counts, int(counts.sum()) + others.get["pairs"]


def fit(docs: DataFrame, labels: DataFrame, held_out: Column) -> ToxicityModel:
    """Learn from labelled documents (label 1: toxic) that are not ``held_out``.

    Kneser-Ney estimates a word's probability from the number of distinct words
    it follows, so repeated passages count once; of near copies one is used. Both classes discount these
    counts and fill up with the shared distribution of all documents: a word
    that is rare in a class says nothing there. One in four documents is kept
    from the counts to choose the threshold. Without both labels every score is 0.
    """
    sample = stored(_without_copies(training_sample(docs, labels, "toxic", held_out, TRAINING_DOCUMENTS)), "toxicity-sample")
    for_threshold = F.xxhash64("doc_id", F.lit(1)) % 4 == 0
    words = _contexts(sample.where(~for_threshold)).cache()
    kept = [F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in ("toxic", "ordinary")]
    sums = words.agg(F.sum("toxic"), F.sum("ordinary"), F.sum(kept[0]), F.sum(kept[1])).first()
    if not sums[0] or not sums[1]:
        words.unpersist()
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    # Words beyond the discount are at most the sample's predecessors divided by it.
    known = words.where(F.greatest("toxic", "ordinary") > DISCOUNT).toPandas()
    words.unpersist()
    known = known.assign(word=known["word"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    contexts, total_contexts = _shared_contexts(docs, known["word"].to_numpy())
    shared = contexts / total_contexts
    rest = [1 - sums[2] / sums[0], 1 - sums[3] / sums[1]]
    likely = [np.maximum(known[c] - DISCOUNT, 0) / total + left * shared
              for c, total, left in zip(("toxic", "ordinary"), sums, rest)]
    model = ToxicityModel(known["word"].to_numpy(), np.log(likely[0] / likely[1]).to_numpy(), float(np.log(rest[0] / rest[1])))

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(0), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(model.worst(texts)), batch.column(1).slice(row, len(texts))],
                                                 ["worst", "label"])

    seen = sample.where(for_threshold).select("text", F.col("label").cast("int")).mapInArrow(
        worst, "worst double, label int").toPandas()
    model.threshold = max(LEAST_RATIO, _threshold(seen["worst"].to_numpy(), seen["label"].to_numpy()))
    return model


def _threshold(values: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the highest F1, midway to the next value below it."""
    if not labels.any():
        return np.inf
    order = np.argsort(-values, kind="stable")
    values, hits = values[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(values) + 1) + labels.sum())
    f1[:-1][values[:-1] == values[1:]] = 0
    best = int(f1.argmax())
    return float(values[best] + values[min(best + 1, len(values) - 1)]) / 2


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every document: over 0.5 if an expression in it is far likelier in toxic texts.

    Toxic and ordinary log-likelihoods are compared per word, at the worst
    expression, so a long text can't dilute an insult. Null and empty texts
    score as texts of unknown words. Repeated rows score alike; an empty table
    gives an empty result; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(model.score(texts))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, location, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit(docs, read_table(spark, location, "labels"), held_out)
    return toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more."""
    model = fit(docs, labels, fold(F.col("doc_id"), 5) == 0)
    return without_ids(docs, toxicity(docs, model).where("score >= 0.5").select("doc_id"))
