"""Removing long passages that occur more than once in a corpus, byte for byte."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.pieces import buffers, text_slices
from hirelens.llm.spans import mixed_bits, prefix_hashes, span_hashes
from hirelens.llm.tables import read_table, sized, stored

PASSAGE_BYTES = 400
# Passages are brought together by the one stretch of this length in them with the smallest hash.
ANCHOR_BYTES = 100
SLICE_BYTES = 1 << 20
# A position takes this many bits beside its hash; texts beyond are worked on in overlapping pieces.
POSITION_BITS = 24
# Suffixes are sorted together for about this many bytes of text, and at most about this many at a time.
SORT_BYTES = 4 << 20
SORT_SUFFIXES = 1 << 20
# Different segments of one anchor that a task sorts at most; passages of more common anchors are grouped by digest.
ANCHOR_SEGMENTS = 10_000


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from running minima within blocks of that width."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all passages in texts that lie end to end.

    Every passage (``PASSAGE_BYTES`` from any start) is assigned the leftmost
    smallest-hashed stretch in it, so equal passages have equal anchors at the
    same distance. The passages of one anchor start next to each other. Returns
    the anchors' hashes and positions and their passages' first and last starts.
    """
    hashes, places, firsts, lasts = [], [], [], []
    step = (1 << POSITION_BITS) - PASSAGE_BYTES
    for at in range(0, max(0, len(data) - PASSAGE_BYTES + 1), step):
        part = data[at:at + step + PASSAGE_BYTES - 1]
        prefix = prefix_hashes(part)
        begin = np.arange(len(part) - ANCHOR_BYTES + 1)
        stretch = span_hashes(prefix, begin, begin + ANCHOR_BYTES)
        low = np.uint64((1 << POSITION_BITS) - 1)
        least = _window_minima((mixed_bits(stretch) & ~low) | begin.astype(np.uint64), PASSAGE_BYTES - ANCHOR_BYTES + 1)
        position = (least & low).astype(np.int64)
        # Passages may not cross from one text into the next.
        crossing = np.zeros(len(position) + 1, np.int64)
        inner = offsets[(offsets > at) & (offsets < at + len(part))] - at
        np.add.at(crossing, np.clip(inner - PASSAGE_BYTES + 1, 0, len(position)), 1)
        np.add.at(crossing, np.clip(inner, 0, len(position)), -1)
        starts = np.flatnonzero(np.cumsum(crossing[:-1]) == 0)
        if not len(starts):
            continue
        new = np.flatnonzero(np.concatenate([[True], (np.diff(starts) > 1) | (np.diff(position[starts]) != 0)]))
        hashes.append(stretch[position[starts[new]]])
        places.append(position[starts[new]] + at)
        firsts.append(starts[new] + at)
        lasts.append(starts[np.append(new[1:], len(starts)) - 1] + at)
    if not hashes:
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(firsts), np.concatenate(lasts)


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in text_slices(batch.column(1), SLICE_BYTES):
            data, offsets = buffers(texts)
            hashes, place, first, last = anchors(data, offsets)
            at = np.searchsorted(offsets, first, "right") - 1
            ids = batch.column(0).slice(row, len(texts)).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(hashes.view(np.int64)), pa.array((place - first).astype(np.int32)),
                 pa.array(first - offsets[at]), pa.array(last - offsets[at])], ["doc_id", "anchor", "ahead", "first", "last"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text under each anchor's passages."""
    for batch in batches:
        for doc_id, text, found in zip(*(batch.column(c) for c in range(3))):
            data, found = text.as_py().encode(), found.as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()] * len(found)), pa.array([x["anchor"] for x in found]),
                 pa.array([x["ahead"] for x in found], pa.int32()), pa.array([x["first"] for x in found]),
                 pa.array([data[x["first"]:x["last"] + PASSAGE_BYTES] for x in found], pa.binary())],
                ["doc_id", "anchor", "ahead", "first", "segment"])


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes of ``data`` at ``starts`` share their first ``PASSAGE_BYTES`` with another of them.

    Suffixes are sorted by the hash of that prefix, taken from the prefix hashes
    of the text, which puts equal ones next to each other. Collisions are told
    apart by the bytes: neighbours at the same distance as the pair before them
    extend its match by one byte, so each common extension is compared once.
    """
    order = np.argsort(keys := span_hashes(prefix_hashes(data), starts, starts + PASSAGE_BYTES), kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    left, right = starts[order[same]], starts[order[same + 1]]
    by_left = np.lexsort((left, right - left))
    left, right, same = left[by_left], right[by_left], same[by_left]
    repeated = np.zeros(len(starts), bool)
    runs = np.flatnonzero(np.concatenate([[True], (np.diff(left) != 1) | (np.diff(right) != 1)])) if len(left) else []
    for begin, end in zip(runs, np.append(runs[1:], len(left)).astype(np.int64)):
        a, b, n = left[begin], right[begin], end - begin + PASSAGE_BYTES - 1
        if np.array_equal(data[a:a + n], data[b:b + n]):
            repeated[order[same[begin:end]]] = repeated[order[same[begin:end] + 1]] = True
        else:
            for i in range(begin, end):
                if np.array_equal(data[left[i]:left[i] + PASSAGE_BYTES], data[right[i]:right[i] + PASSAGE_BYTES]):
                    repeated[order[same[i]]] = repeated[order[same[i] + 1]] = True
    return repeated


def _match_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches among segments that arrive sorted by anchor; anchors are never split."""
    held, size = [], 0

    def match() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        segments = rows["segment"].cast(pa.large_binary()).combine_chunks()
        offsets = np.frombuffer(segments.buffers()[1], np.int64)[segments.offset:segments.offset + len(segments) + 1]
        data = np.frombuffer(segments.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        counts = np.diff(offsets) - PASSAGE_BYTES + 1
        segment = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        inside = (np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
        # Equal passages are equally far ahead of their anchor, so each range of distances is sorted alone.
        ahead = np.repeat(rows["ahead"].to_numpy(), counts) - inside
        step = max(1, (PASSAGE_BYTES - ANCHOR_BYTES + 1) * SORT_SUFFIXES // max(1, len(segment)))
        found = []
        for low in range(0, PASSAGE_BYTES - ANCHOR_BYTES + 1, step):
            some = np.flatnonzero((ahead >= low) & (ahead < low + step))
            found.append(some[repeated_starts(data, offsets[segment[some]] + inside[some])])
        found = np.sort(np.concatenate(found))
        new = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (np.diff(segment[found]) != 0)])) if len(found) else found
        begin, end = found[new], found[np.append(new[1:], len(found)) - 1] if len(found) else found
        ids, first = rows["doc_id"].to_numpy(), rows["first"].to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[segment[begin]]), pa.array(first[segment[begin]] + inside[begin]),
             pa.array(first[segment[end]] + inside[end] + PASSAGE_BYTES)], ["doc_id", "start", "end"])

    for batch in batches:
        if not len(batch):
            continue
        anchor = batch.column(1).to_numpy()
        if size >= SORT_BYTES:
            # An anchor may go on in this batch.
            rest = int(np.searchsorted(anchor, held[-1].column(1)[-1].as_py(), "right"))
            if rest < len(anchor):
                held.append(batch.slice(0, rest))
                batch = batch.slice(rest)
                yield match()
                held, size = [], 0
        held.append(batch)
        size += batch.nbytes
    if held:
        yield match()


def _passage_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of every passage in the segments."""
    for batch in batches:
        for doc_id, first, segment in zip(*(batch.column(c).to_pylist() for c in range(3))):
            data = memoryview(segment)
            digests = [blake2b(data[i:i + PASSAGE_BYTES], digest_size=16).digest() for i in range(len(data) - PASSAGE_BYTES + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id] * len(digests)), pa.array(np.arange(first, first + len(digests))), pa.array(digests, pa.binary())],
                ["doc_id", "start", "digest"])


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated stretches, as bytes."""
    for batch in batches:
        for doc_id, text, found in zip(*(batch.column(c) for c in range(3))):
            data, kept, at, removed, spans = text.as_py().encode(), [], 0, 0, 0
            reach = -1
            for x in sorted(found.as_py(), key=lambda x: x["start"]):
                if x["start"] > reach:
                    kept.append(data[at:x["start"]])
                    spans += 1
                removed += max(0, x["end"] - max(reach, x["start"]))
                reach = at = max(reach, x["end"])
            kept.append(data[at:])
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc_id.as_py()]), pa.array([removed]), pa.array([spans]), pa.array([b"".join(kept)], pa.binary())],
                ["doc_id", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, anchor_segments: int = ANCHOR_SEGMENTS) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    Every byte is removed that lies in a stretch of ``PASSAGE_BYTES`` bytes which
    also starts anywhere else, in the same text or another. ``kept`` is the rest
    as bytes, null where nothing was removed.

    Copies of a whole text are judged once. In the distinct texts every passage
    has an anchor; only text around anchors that occur twice is shuffled, equal
    stretches of it once, and sorted by suffix and compared. Where a very common
    passage begins or ends, its anchor has as many different surroundings as the
    passage has copies. Anchors with more than ``anchor_segments`` of them are
    not sorted in one task: their passages are counted by digest instead.

    Null texts count as empty. Rows without an id are left out; repeated rows
    are copies. Other columns are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    digests = stored(docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("digest")),
                     "text-digests")
    texts = stored(digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                                                 F.first("n_bytes").alias("n_bytes")), "distinct-texts")
    judged = texts.where(F.col("n_bytes") >= PASSAGE_BYTES)
    first = docs.join(sized(judged.select("doc_id"), "judged-texts"), "doc_id", "left_semi")

    found = stored(first.mapInArrow(_find_anchors, "doc_id long, anchor long, ahead int, first long, last long"), "anchors")
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = found.join(twice, "anchor").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "ahead", "first", "last")).alias("found"))
    segments = first.join(shared, "doc_id").select("doc_id", "text", "found").mapInArrow(
        _cut_segments, "doc_id long, anchor long, ahead int, first long, segment binary")
    segments = stored(segments.withColumn("digest", F.unhex(F.md5("segment"))), "shared-segments")
    # Of equal segments, which are repeated as a whole, one is enough for the others to be compared with.
    times = segments.groupBy("digest").agg(F.min(F.struct("doc_id", "first", "anchor")).alias("one"), F.count("*").alias("times"))
    times = stored(times, "distinct-segments")
    ones = times.select("one.*")
    common = sized(ones.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > anchor_segments).select("anchor"), "common-anchors")

    def different(how: str) -> DataFrame:
        """One of each set of equal segments, of the common anchors (``left_semi``) or all others (``left_anti``)."""
        return ones.join(common, "anchor", how).select("doc_id", "first").join(segments.join(common, "anchor", how), ["doc_id", "first"])

    stretches = different("left_anti").select("doc_id", "anchor", "ahead", "first", "segment").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_match_segments, "doc_id long, start long, end long")
    passages = stored(different("left_semi").select("doc_id", "first", "segment").mapInArrow(
        _passage_digests, "doc_id long, start long, digest binary"), "common-passages")
    again = passages.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    stretches = stretches.unionByName(passages.join(again, "digest").select(
        "doc_id", "start", (F.col("start") + PASSAGE_BYTES).alias("end")))
    whole = segments.select("doc_id", "first", "digest", F.octet_length("segment").alias("n")).join(
        times.where("times > 1").select("digest"), "digest").select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("n")).alias("end"))
    stretches = stored(stretches.unionByName(whole), "repeated-stretches").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("found"))
    alone = stretches.join(texts.where("copies = 1").select("doc_id"), "doc_id", "left_semi")
    cut = docs.join(alone, "doc_id").select("doc_id", "text", "found").mapInArrow(
        _keep_rest, "doc_id long, n_removed long, n_spans long, kept binary")

    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= PASSAGE_BYTES)
    whole = texts.where(copied).select("digest")
    rows = digests.join(whole.withColumn("copied", F.lit(True)), "digest", "left").join(cut, "doc_id", "left")
    return rows.select(
        "doc_id", "n_bytes", F.when(F.col("copied"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(F.col("copied"), 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept"), "digest")


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What remains of ``documents`` without repeated passages, as sizes and SHA-256 digests."""
    rows = without_repeats(read_table(spark, location, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.coalesce(F.sha2("kept", 256), "digest").alias("kept_sha256"))
