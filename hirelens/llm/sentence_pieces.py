"""Encoding texts with a SentencePiece merge model, and decoding ids back to text.

Greedy merging has two properties that allow one pass over a text. Every prefix
of a text has exactly one last piece, and a sequence of pieces is the encoding
of its text if and only if each two neighbours are what their own text encodes
to. So a table over the prefixes is filled from left to right: of the pieces
that end at a place, the one that fits the last piece before it. The ids are
then read off backwards from the end.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hirelens.llm.pieces import PieceTable, text_slices
from hirelens.llm.tables import read_table

# Stands for a blank inside pieces.
BLANK = "▁"
# Tested pairs of pieces that a worker remembers; this bounds memory only.
PAIRS_KNOWN = 1_000_000


class MergePieces(PieceTable):
    """Ids of every word met so far, for one merge model with bytes for unknown characters.

    Texts are cut between characters whose bytes are neighbours in no piece:
    nothing merges across these places, so each cut-out encodes alone.
    """

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        normal = [i for i in range(len(pieces)) if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        byte_ids = [i for i in range(len(pieces)) if library.is_byte(i)]
        probe = "Ａ  b "
        if len(byte_ids) != 256 or library.decode(library.encode(probe)) != probe:
            raise ValueError("the model must keep texts as they are and have a piece for every byte")
        self.ends = library.bos_id(), library.eos_id()
        self.byte_ids = np.zeros(256, np.int32)
        self.byte_ids[[int(pieces[i][3:5], 16) for i in byte_ids]] = byte_ids
        self.id_of = {pieces[i]: i for i in normal}
        self.scores = {pieces[i]: library.get_score(i) for i in normal}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, tuple[list, list]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()

        apart = np.ones((256, 256), bool)
        for piece in self.id_of:
            data = np.frombuffer(piece.replace(BLANK, " ").encode(), np.uint8)
            apart[data[:-1], data[1:]] = False
        # A text may hold BLANK itself, in three bytes: its last and first byte join what a blank joins.
        apart[0x81] &= apart[32]
        apart[:, 0xE2] &= apart[:, 32]
        apart[:, 0x80:0xC0] = False
        self.apart = apart.ravel()

        surfaces = [b""] * len(pieces)
        surfaces[library.unk_id()] = " ⁇ ".encode()
        for i in normal:
            surfaces[i] = pieces[i].replace(BLANK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([byte])
        self.surface_starts = np.concatenate([[0], np.cumsum([len(s) for s in surfaces])])
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.starts_blank = np.zeros(len(pieces), bool)
        self.starts_blank[[i for i in normal if pieces[i][0] == BLANK]] = True
        self.silent = np.array([library.is_control(i) for i in range(len(pieces))])
        self.forget()

    def history(self, piece: str) -> tuple[list, list]:
        """How a piece came about: the score of each merge, with its first and with its last part until then.

        Neighbours with the best score merge first, the leftmost of equals. Both
        lists are empty if merging the piece's text gives something else.
        """
        known = self.histories.get(piece)
        if known is None:
            parts, first, last = list(piece), [], []
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in pairwise(parts)]
                best = max(scores)
                if best == -np.inf:
                    break
                first.append((best, parts[0]))
                last.append((best, parts[-1]))
                at = scores.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            done = [(-np.inf, piece)]
            known = self.histories[piece] = (first + done, last + done) if len(parts) == 1 else ([], [])
        return known

    def fits(self, left: str, right: str) -> bool:
        """Whether the two pieces stay apart when their joint text is merged."""
        known = self.fitting.get((left, right))
        if known is None:
            if len(self.fitting) >= PAIRS_KNOWN:
                self.fitting.clear()
            known = self.fitting[left, right] = self._stay_apart(self.history(left)[1], self.history(right)[0])
        return known

    def _stay_apart(self, left: list, right: list) -> bool:
        i = j = 0
        while left and right:
            (left_score, last), (right_score, first) = left[i], right[j]
            across = self.scores.get(last + first, -np.inf)
            if across > left_score and across >= right_score:
                return False
            if left_score == right_score == -np.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1
        return False

    def pieces_of(self, text: str) -> list[str]:
        """Pieces of a text whose blanks are written as ``BLANK``; unknown characters stand for themselves."""
        last, done = list(text), -1
        for end, piece in self.automaton.iter(text):
            before = end - len(piece)
            if end != done and (self.fits(last[before], piece) if before >= 0 else self.history(piece)[0]):
                last[end], done = piece, end
        found, end = [], len(text)
        while end:
            found.append(last[end - 1])
            end -= len(last[end - 1])
        return found[::-1]

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = np.zeros(len(data) + 1, bool)
        if len(data):
            starts[1:-1] = self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        starts[offsets] = True
        return np.flatnonzero(starts)

    def learn(self, words: list[str]) -> None:
        lengths, ids = [], []
        for word in words:
            count = len(ids)
            for piece in self.pieces_of(word.replace(" ", BLANK)):
                known = self.id_of.get(piece)
                ids.extend([known] if known is not None else self.byte_ids[list(piece.encode())])
            lengths.append(len(ids) - count)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.lengths = np.concatenate([self.lengths, np.array(lengths, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """As for any piece table; a text that isn't empty gets a blank in front, as the model expects."""
        blank = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
        return super().encode(pc.binary_join_element_wise(blank, texts, pa.scalar("", pa.large_string())))

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no text become U+FFFD each."""
        lengths = np.diff(self.surface_starts)[ids]
        starts = np.cumsum(lengths) - lengths
        data = self.surface_bytes[np.repeat(self.surface_starts[ids] - starts, lengths) + np.arange(lengths.sum())].tobytes()
        spoken = ids[~self.silent[ids]][:1]
        if len(spoken) and self.starts_blank[spoken[0]]:
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return _repaired(data)


def _repaired(data: bytes) -> str:
    """Text with one U+FFFD for each byte that belongs to no character."""
    parts = []
    while data:
        try:
            parts.append(data.decode())
            break
        except UnicodeDecodeError as error:
            parts += [data[:error.start].decode(), "�"]
            data = data[error.start + 1:]
    return "".join(parts)


@functools.lru_cache(maxsize=1)
def merge_pieces(model: bytes) -> MergePieces:
    """One table per worker process, kept over its tasks."""
    return MergePieces(model)


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids)``: the ids of every whole text between begin and end id, as little-endian 32-bit integers.

    A null text counts as empty and gets the begin and end id only. Repeated
    rows are encoded each, an empty table gives an empty result, and other
    columns are ignored. The model is read here and travels with the tasks.
    """
    model = Path(model_file).read_bytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_pieces(model)
        begin, end = (np.array([i], "<u4").tobytes() for i in table.ends)
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ids, offsets = table.encode(texts)
                data = ids.astype("<u4").tobytes()
                rows = [begin + data[4 * a:4 * b] + end for a, b in pairwise(offsets.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text of every row of ``encoded``, or of ids from elsewhere in the same form.

    Begin and end ids have no text. Null ids give a null text.
    """
    model = Path(model_file).read_bytes()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_pieces(model)
        for batch in batches:
            for i in range(0, len(batch), 64):
                part = batch.slice(i, 64)
                texts = [None if ids is None else table.decode(np.frombuffer(ids, "<u4")) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, text string")


def document_round_trips(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, how many ids it has and digests of the ids and of the text they decode to."""
    model_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    ids = encoded(read_table(spark, location, "documents"), model_file)
    return decoded(ids, model_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
