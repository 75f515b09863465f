"""Token ids of many texts at the cost of their distinct pre-tokens.

Subword tokenizers first split a text into pre-tokens and then look up the
pieces of each one alone. Texts are therefore cut at places where every
supported split pattern ends a pre-token (before white space that follows a
visible character, and after a letter before ASCII punctuation or a digit; only
ASCII and Latin-1 characters are looked at). Each distinct cut-out is tokenized once per worker and its pieces are
joined back to every place where it occurs.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Texts are worked on in slices of about this many bytes, and a worker forgets
# its pieces once it knows this many pre-tokens; both bound memory only.
SLICE_BYTES = 1 << 20
KNOWN_PRE_TOKENS = 500_000
# New pre-tokens are tokenized so many at a time, parted by a special token.
TOGETHER = 256


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """``(first row, slice)`` of about ``size`` bytes each, at least one text; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, texts.slice(row, end - row)
        row = end


def buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (with the end of the last)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class PieceTable:
    """Ids of every pre-token met so far, for one tokenizer."""

    def __init__(self, definition: str):
        # Tasks already keep all cores busy, and every thread of the tokenizer would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        special = "".join(t.content for t in added.values()).encode()
        self.parting_id, self.parting = next((i, t.content) for i, t in added.items() if t.special)
        codes = np.arange(256)
        self.space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        self.visible = (codes > 32) & (codes < 127)
        self.letter = ((codes | 32) >= 97) & ((codes | 32) <= 122) & (codes < 128)
        # No cut where a special token's own text could be split.
        self.ends_word = self.visible & ~self.letter & ~np.isin(codes, list(special))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sorted positions at which a cut-out starts, ending with the length of ``data``."""
        starts = np.zeros(len(data) + 1, bool)
        if len(data):
            before, after = data[:-1], data[1:]
            # Latin-1 letters (and the signs for times and divide) take two bytes, the first of them C3.
            latin = np.zeros(len(before), bool)
            latin[1:] = data[:-2] == 0xC3
            sign = (before == 0x97) | (before == 0xB7)
            starts[1:-1] = (self.space[after] & (self.visible[before] | latin)) | (
                self.ends_word[after] & (self.letter[before] | (latin & ~sign)))
        starts[offsets] = True
        return np.flatnonzero(starts)

    def look_up(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """For each cut-out its number in this table, and for each text its first cut-out."""
        data, offsets = buffers(texts)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        cuts = self.cut(data, offsets)
        parts = pa.Array.from_buffers(pa.string(), len(cuts) - 1,
                                      [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(words) > KNOWN_PRE_TOKENS:
            self.forget()
        known = self.known
        new = [w for w in words if w not in known]
        if new:
            self.learn(new)
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        return numbers[coded.indices.to_numpy()], np.searchsorted(cuts, offsets)

    def learn(self, words: list[str]) -> None:
        """Tokenize words that are not known yet."""
        # A word that holds the parting token's own text goes last and alone.
        words = [w for w in words if self.parting not in w] + (odd := [w for w in words if self.parting in w])
        plain = words[:len(words) - len(odd)]
        runs = [self.parting.join(plain[i:i + TOGETHER]) for i in range(0, len(plain), TOGETHER)]
        lengths, ids = [self.lengths], [self.ids]
        for run in runs:
            encoded = self.tokenizer.encode_batch_fast([run], add_special_tokens=False)[0]
            found = np.array(encoded.ids + [self.parting_id], np.int32)
            ends = np.flatnonzero(found == self.parting_id)
            lengths.append(np.diff(ends, prepend=-1) - 1)
            ids.append(found[found != self.parting_id])
        for word in odd:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.int32)
            lengths.append(np.array([len(found)]))
            ids.append(found)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.lengths, self.ids = np.concatenate(lengths), np.concatenate(ids)

    def count(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Number of tokens of each text; no id is laid out."""
        numbers, first = self.look_up(texts)
        total = np.concatenate([[0], np.cumsum(self.lengths[numbers])])
        return total[first[1:]] - total[first[:-1]]

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids start (with the end of the last)."""
        numbers, first = self.look_up(texts)
        lengths = self.lengths[numbers]
        total = np.concatenate([[0], np.cumsum(lengths)])
        begin = np.concatenate([[0], np.cumsum(self.lengths)])[numbers]
        at = np.repeat(begin - total[:-1], lengths) + np.arange(total[-1])
        return self.ids[at], total[first]


@functools.lru_cache(maxsize=1)
def piece_table(definition: str) -> PieceTable:
    """One table per worker process, kept over its tasks."""
    return PieceTable(definition)
