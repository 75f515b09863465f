"""Approximate nearest neighbours by inner product, over a forest of hash prefixes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tables import read_table, stored

TREES = 16
HASH_BITS = 64
SEED = 7
# Per prefix length, the bits of a hash after the prefix.
REST = np.array([(1 << (HASH_BITS - prefix)) - 1 for prefix in range(HASH_BITS + 1)], np.uint64)
# Candidates (counted once per tree) at which a search stops ascending, as a share of the shard.
CANDIDATE_SHARE = 1.5
# Rows of one search task: a forest over this many vectors serves this many queries.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 1_000


class PrefixForest:
    """Per tree, the rows sorted by a long hash string: the signs of random projections."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.planes = np.random.RandomState(SEED).standard_normal((TREES, vectors.shape[1], HASH_BITS))
        hashes = self._hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([np.packbits(vectors @ p > 0, axis=1).view(">u8")[:, 0].astype(np.uint64) for p in self.planes])

    def _below(self, hashes: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, where the sorted rows that share the query's first ``prefix`` bits start and end."""
        rest = REST[prefix]
        return (np.stack([np.searchsorted(s, h & ~rest, "left") for s, h in zip(self.sorted, hashes)]),
                np.stack([np.searchsorted(s, h | rest, "right") for s, h in zip(self.sorted, hashes)]))

    def _ranges(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and tree, the sorted rows that share the longest prefix at which enough candidates meet.

        All trees use the same prefix length. A shorter prefix never has fewer
        rows below it, so the length is found by halving; no bits, and so all
        rows, always suffice.
        """
        enough = CANDIDATE_SHARE * len(self.vectors)
        suffices, fails = np.zeros(hashes.shape[1], np.int64), np.full(hashes.shape[1], HASH_BITS + 1)
        while (fails - suffices > 1).any():
            prefix = (suffices + fails) // 2
            starts, ends = self._below(hashes, prefix)
            met = (ends - starts).sum(axis=0) >= enough
            suffices, fails = np.where(met, prefix, suffices), np.where(met, fails, prefix)
        return self._below(hashes, suffices)

    def search(self, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, the ``k`` candidates with the largest inner product (ties: the first rows) and the products."""
        low, high = self._ranges(self._hashes(queries))
        longest = np.linalg.norm(self.vectors, axis=1).max()
        at_once = max(1, queries.shape[1] // 2)  # then the products of two such blocks take no more memory than the vectors
        found = []
        for i, query in enumerate(queries):
            if i % at_once == 0:
                products = queries[i:i + at_once] @ self.vectors.T
            met = np.zeros(len(self.vectors), bool)
            for order, start, end in zip(self.order, low[:, i], high[:, i]):
                met[order[start:end]] = True
            rows = np.flatnonzero(met)
            if len(rows) > k:
                # The matrix product rounds otherwise than a single sum, so all within its error of the k-th are scored again.
                rough = products[i % at_once][rows]
                error = 4 * len(query) * np.finfo(float).eps * longest * np.linalg.norm(query) + np.finfo(float).tiny
                rows = rows[~(rough < np.partition(rough, -k)[-k] - error)]
            scores = np.einsum("ij,j->i", self.vectors[rows], query)
            if len(rows) > k:
                near = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[near], scores[near]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((rows[best], scores[best]))
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _usable(vector: Column) -> Column:
    """No null, infinite or NaN component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _dealt(column: str, n: int) -> Column:
    """One of ``n`` even parts, by hash."""
    return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")


def _every(n: int) -> Column:
    """A row for each of ``n`` parts."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for every query row the ``k`` nearest other rows that the forest finds.

    Nearness is the inner product in double precision; ties go to the smaller
    id. Equal vectors are searched for and found once: of each set the ``k + 1``
    smallest ids are kept, as no query can return more. The distinct vectors are
    dealt into shards by hash, every block of queries visits every shard, and
    the best of all shards are merged.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part, and neither do those whose length is not the most common one. Rows
    with equal id and vector are candidates once. An empty table gives an empty
    result; other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(_usable(F.col("embedding")))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("embedding") == (length["n"] if length else 0))

    def distinct(some: DataFrame) -> DataFrame:
        # Sorts compare vectors only where their codes are equal.
        return some.select("vec_id", "embedding").distinct().withColumn("code", F.xxhash64("embedding"))

    by_id = Window.partitionBy("code", "embedding").orderBy("vec_id")
    kept = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Both windows use one shuffle; a grouping by vector in place of the second would add another.
    sets = distinct(rows).withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1).select(
        "code", "embedding", "nth", F.collect_list("vec_id").over(kept).alias("ids"), F.min("vec_id").over(kept).alias("least_id")).where("nth = 1")
    # Distinct vectors can share their least id only if an id has several vectors.
    sets = stored(sets.select(F.xxhash64("least_id", "embedding").alias("set_id"), "least_id", "ids", "code", "embedding"), "vector-sets")
    queries = distinct(rows.where("is_query")).join(sets.select("set_id", "code", "embedding"), ["code", "embedding"]).select(
        F.col("vec_id").alias("query_id"), F.col("set_id").alias("query_set"))
    queries = stored(queries, "vector-queries")
    asked = sets.join(queries.select(F.col("query_set").alias("set_id")).distinct(), "set_id", "left_semi").select(
        F.col("set_id").alias("query_set"), F.col("embedding").alias("query"))

    shards = max(1, math.ceil(sets.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(asked.count() / BLOCK_QUERIES))
    held = sets.select("set_id", "least_id", "embedding", _dealt("set_id", shards).alias("shard"), _every(blocks).alias("block"))
    posed = asked.select("query_set", "query", _every(shards).alias("to_shard"), _dealt("query_set", blocks).alias("own_block"))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        names = ["query_set", "set_id", "score"]
        if not len(shard) or not len(block):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        shard = shard.sort_by([("least_id", "ascending"), ("set_id", "ascending")])
        found = PrefixForest(_matrix(shard["embedding"])).search(_matrix(block["query"]), k + 1)
        ids, asked_ids = shard["set_id"].to_numpy(), block["query_set"].to_numpy()
        return pa.table([np.repeat(asked_ids, [len(r) for r, _ in found]), ids[np.concatenate([r for r, _ in found])],
                         np.concatenate([s for _, s in found])], names)

    found = held.groupBy("shard", "block").cogroup(posed.groupBy("to_shard", "own_block")).applyInArrow(
        search, "query_set long, set_id long, score double")
    one = F.struct((-F.col("score")).alias("far"), F.col("vec_id"))
    each = found.join(sets.select("set_id", F.explode("ids").alias("vec_id")), "set_id").select("query_set", one.alias("one"))
    best = F.row_number().over(Window.partitionBy("query_set").orderBy("one"))
    best = each.withColumn("nth", best).where(F.col("nth") <= k + 1).groupBy("query_set").agg(
        F.sort_array(F.collect_list("one")).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return queries.join(best, "query_set").select("query_id", F.posexplode(others).alias("at", "one")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest of every 20th row of ``embeddings`` among all rows."""
    return nearest(read_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)
