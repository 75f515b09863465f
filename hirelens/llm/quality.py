"""Text quality by the votes of the most similar labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.labelled import fold, training_sample
from hirelens.llm.pieces import buffers, text_slices
from hirelens.llm.tables import read_table
from hirelens.llm.toxicity import word_hashes

# About so many labelled documents vote at most; their vectors go to every task.
VOTERS = 4_000
DIMENSIONS = 32
NEIGHBOURS = 10
# A neighbour's vote weighs its cosine to this power.
SHARPNESS = 4
SLICE_BYTES = 1 << 20
BLOCK = 512

# Cosines that differ by less than this are ties.
TIE = 1e-6
# Rounds of subspace iteration, and directions carried along beyond those kept.
ITERATIONS = 20
SPARE = 16

# Terms are pairs of neighbouring bytes, hashed, and words that repeat the word before them, which weigh more.
PAIR_TERMS = 4096
REPEAT_WEIGHT = 8 ** 0.5
PAIR_TERM = ((np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) >> np.uint64(20)).astype(np.int64)


def term_weights(texts: pa.LargeStringArray) -> np.ndarray:
    """Log-scaled term counts, one row per text."""
    data, offsets = buffers(texts)
    pairs = PAIR_TERM[(data[:-1].astype(np.int64) << 8) | data[1:]]
    words, first = word_hashes(texts)
    again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1])]) if len(words) else np.zeros(1, np.int64)
    counts = np.zeros((len(texts), PAIR_TERMS + 1), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
        if end - start > 1:
            counts[i, :PAIR_TERMS] = np.bincount(pairs[start:end - 1], minlength=PAIR_TERMS)
        if first[i + 1] - first[i] > 1:
            counts[i, PAIR_TERMS] = again[first[i + 1] - 1] - again[first[i]]
    return np.log1p(counts)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Projection from terms to latent dimensions, and the labelled documents there."""

    projection: np.ndarray
    voters: np.ndarray
    labels: np.ndarray

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Share of label 1 among each text's nearest labelled documents, weighted by similarity."""
        if not len(self.labels):
            return np.zeros(len(texts))
        scores, k = [], min(NEIGHBOURS, len(self.labels))
        for row in range(0, len(texts), BLOCK):
            cosines = _unit(term_weights(texts.slice(row, BLOCK)) @ self.projection) @ self.voters.T
            last = np.partition(cosines, -k, axis=1)[:, -k, None]
            votes = np.where(cosines >= last - TIE, np.maximum(cosines, 0) ** SHARPNESS + 1e-9, 0)
            scores.append(votes @ self.labels / votes.sum(axis=1))
        return np.clip(np.concatenate(scores), 0, 1).astype(np.float64)


def main_directions(terms: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """The directions in which weighted unit rows of ``terms`` extend most, by subspace iteration over blocks of rows."""
    def image(directions: np.ndarray) -> np.ndarray:
        total = np.zeros_like(directions)
        for row in range(0, len(terms), BLOCK):
            unit = _unit(terms[row:row + BLOCK] * weights)
            total += unit.T @ (unit @ directions)
        return total

    directions = np.random.default_rng(0).standard_normal((terms.shape[1], count + SPARE)).astype(np.float32)
    for _ in range(ITERATIONS):
        directions = np.linalg.qr(image(directions))[0]
    _, turned = np.linalg.eigh(directions.T @ image(directions))
    return directions @ turned[:, -count:]


def fit(docs: DataFrame, labels: DataFrame, held_out: Column, voters: int = VOTERS) -> QualityModel:
    """Latent-semantic vectors of about ``voters`` labelled documents that are not ``held_out``.

    The sample's terms are weighted by rarity and projected to the directions
    in which it varies most. Without labelled documents every score is 0.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1), SLICE_BYTES):
                rows = [r.tobytes() for r in term_weights(texts).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(rows, pa.binary()),
                                                  batch.column(2).slice(row, len(texts))], ["doc_id", "terms", "label"])

    sample = training_sample(docs, labels, "quality", held_out, voters)
    rows = sample.select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int")).mapInArrow(
        weigh, "doc_id long, terms binary, label int").toPandas().sort_values("doc_id")
    if rows.empty:
        return QualityModel(np.zeros((0, 0)), np.zeros((0, 0)), np.zeros(0))
    terms = np.stack([np.frombuffer(t, np.float16) for t in rows["terms"]])
    seen = np.count_nonzero(terms, axis=0)
    rarity = np.where(seen > 1, np.log((1 + len(terms)) / (1 + seen)) + 0.1, 0).astype(np.float32)
    rarity[PAIR_TERMS] *= REPEAT_WEIGHT
    projection = rarity[:, None] * main_directions(terms, rarity, DIMENSIONS)
    vectors = [_unit(terms[row:row + BLOCK].astype(np.float32) @ projection) for row in range(0, len(terms), BLOCK)]
    return QualityModel(projection, np.concatenate(vectors), rows["label"].to_numpy())


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` for every document: 1 if all similar labelled documents are good.

    Each whole text is compared with every labelled vector, block by block.
    Documents as near as the last of the neighbours vote too. Null and empty
    texts have no similar document: all votes count equally.
    Repeated rows score alike; an empty table gives an empty result; other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_slices(batch.column(1), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(model.score(texts))],
                                                 ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels`` outside the held-out quarter."""
    docs = read_table(spark, location, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit(docs, read_table(spark, location, "labels"), held_out)
    return quality(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                       (F.col("score") >= 0.7).cast("int").alias("predicted"))
