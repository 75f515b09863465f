"""Canonical length-limited Huffman codes over token ids, packed and unpacked with numpy."""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
# A bit offset is kept for every so many ids, so that many stretches decode side by side.
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0: the id does not occur), by package-merge: the best under the limit."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, leaves = weights, [np.ones(len(weights), bool)]
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        leaves.append(by_weight < len(weights))
    take = 2 * len(weights) - 2
    for is_leaf in reversed(leaves):
        n = int(is_leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), each one more than the last, widened as lengths grow."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    widths = lengths[order].astype(np.int64)
    spans = np.left_shift(np.int64(1), MAX_BITS - widths)
    codes[order] = (np.cumsum(spans) - spans) >> (MAX_BITS - widths)
    return codes


def pack(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, codes: np.ndarray
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts end to end, each from a new 32-bit word.

    Returns the words, where each text's words start, the bit offsets (within
    the text) of every ``STRIDE``-th id, and where each text's offsets start.
    """
    bits = lengths[ids].astype(np.int64)
    total = np.concatenate([[0], np.cumsum(bits)])
    first = np.concatenate([[0], np.cumsum((total[starts[1:]] - total[starts[:-1]] + 31) >> 5)])
    sizes = np.diff(starts)
    within = total[:-1] - np.repeat(total[starts[:-1]], sizes)
    at = within + np.repeat(first[:-1] << 5, sizes)
    words = np.zeros(int(first[-1]) + 1, np.uint64)
    if len(ids):
        shifted = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        word = at >> 5
        runs = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        words[word[runs]] += np.add.reduceat(shifted >> np.uint64(32), runs)
        words[word[runs] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), runs)
    marks = -(-sizes // STRIDE)
    mark_start = np.concatenate([[0], np.cumsum(marks)])
    nth = np.arange(mark_start[-1]) - np.repeat(mark_start[:-1], marks)
    offsets = within[np.repeat(starts[:-1], marks) + nth * STRIDE] if len(ids) else np.zeros(0, np.int64)
    return words[:-1].astype(np.uint32), first, offsets, mark_start


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of the next ``MAX_BITS`` bits, the id they begin with and its width."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spans = np.left_shift(np.int64(1), MAX_BITS - lengths[order].astype(np.int64))
    ids, widths = np.zeros(1 << MAX_BITS, np.uint32), np.ones(1 << MAX_BITS, np.int64)
    ids[: spans.sum()] = np.repeat(order, spans)
    widths[: spans.sum()] = np.repeat(lengths[order], spans)
    return ids, widths


def unpack(words: np.ndarray, marks: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Ids of a block. ``marks``: bit offset in the block of each stretch; ``sizes``: ids in each stretch."""
    ids, widths = table
    wide = np.concatenate([words, np.zeros(2, words.dtype)]).astype(np.uint64)
    wide = (wide[:-1] << np.uint64(32)) | wide[1:]
    order = np.argsort(-sizes, kind="stable")
    at, left = marks[order].astype(np.int64), sizes[order]
    out = np.zeros((len(marks), int(sizes.max(initial=0))), np.uint32)
    for step in range(out.shape[1]):
        live = int(np.searchsorted(-left, -step, "left"))
        now = at[:live]
        key = (wide[now >> 5] >> (64 - MAX_BITS - (now & 31)).astype(np.uint64)) & np.uint64((1 << MAX_BITS) - 1)
        key = key.astype(np.int64)
        out[:live, step] = ids[key]
        now += widths[key]
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return out[back][np.arange(out.shape[1]) < sizes[:, None]]
