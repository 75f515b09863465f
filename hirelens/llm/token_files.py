"""Token ids of a corpus as compact files in document order, and reading them back.

Layout below the output folder:

``codebook``  one row: the code length of every id (``uint8``), which alone
              defines the canonical Huffman code.
``blocks``    one row per block of whole documents in ascending id order:
              ``part`` and ``block`` (order), ``start`` (ids before the block in
              its part), ``doc_ids``, ``n_tokens`` (per document), ``payload``
              (32-bit words, each document from a new word) and ``marks`` (bit
              offset in the block of every 256th id of a document).

Blocks are decoded independently of each other.
"""

from __future__ import annotations

import os
from binascii import crc32
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm import huffman
from hirelens.llm.pieces import piece_table, text_slices
from hirelens.llm.tables import read_table, stored, work_path

BLOCK_TOKENS = 1 << 19
# Where null document ids sort.
FIRST_ID = -(1 << 63)


def _cut_up(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """The bytes of ``data`` as one binary value per stretch between ``starts``."""
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * data.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(values: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Packed numbers of all values end to end, and where each value starts (with the end of the last)."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(kind)
    return data, (offsets - offsets[0]) // np.dtype(kind).itemsize


def _encode(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``(doc_id, tokens)`` with the ids as packed unsigned 16- or 32-bit integers, end id included."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        width = np.uint16 if table.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ids, starts = table.encode(texts)
                ids = np.insert(ids, starts[1:], end_id).astype(width)
                tokens = _cut_up(ids, starts + np.arange(len(starts)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), tokens], ["doc_id", "tokens"])

    return docs.mapInArrow(encode, "doc_id long, tokens binary")


def _id_counts(tokens: DataFrame, vocabulary: int, width: type) -> np.ndarray:
    """How often each id occurs in the whole corpus; at most one row per id reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The workers that tokenized can let their pre-tokens go.
        piece_table.cache_clear()
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column(0), width)[0], minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = tokens.select("tokens").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, output: str,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text, end it with ``end_id`` and write the ids in ascending document order.

    The ids are kept once in the shared work folder, counted there for the
    code, packed per document and only then shuffled, as packed bits, to the
    part that holds their document id. A null text is empty: it has only its
    end id. Null document ids come first. Documents with equal ids follow each
    other. An empty table gives files without blocks. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    table = piece_table(definition)
    vocabulary = max(table.tokenizer.get_vocab_size(), end_id + 1)
    width = np.uint16 if table.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    docs = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    tokens = stored(_encode(docs, definition, end_id), "token-ids")
    lengths = huffman.code_lengths(_id_counts(tokens, vocabulary, width))
    codes = huffman.canonical_codes(lengths)
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").write.parquet(f"{output}/codebook")

    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 10_000)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 512):
                rows = batch.slice(row, 512)
                ids, starts = _joined(rows.column(1), width)
                sizes = np.diff(starts)
                words, first, marks, mark = huffman.pack(ids, starts, lengths, codes)
                part = np.searchsorted(cuts, rows.column(0).fill_null(FIRST_ID).to_numpy(), "right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), rows.column(0), pa.array(sizes), _cut_up(words, first), _cut_up(marks, mark)],
                    ["part", "doc_id", "n_tokens", "payload", "marks"])

    packed = tokens.mapInArrow(pack, "part int, doc_id long, n_tokens long, payload binary, marks binary")
    ordered = packed.repartition("part").sortWithinPartitions("part", "doc_id", "payload")
    ordered.mapInArrow(_blocks, "part int, block int, start long, total long, doc_ids array<long>, n_tokens array<long>, "
                                "payload binary, marks binary").write.parquet(f"{output}/blocks")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join sorted documents into blocks of about ``BLOCK_TOKENS`` ids; a block stays within its part."""
    part, block, start, held, size, bits = None, 0, 0, [], 0, 0

    def close() -> pa.RecordBatch:
        doc_ids, sizes, payload, marks = zip(*held)
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([start]), pa.array([size]),
             pa.array([doc_ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
             pa.array([b"".join(payload)]), pa.array([np.concatenate(marks).tobytes()])],
            ["part", "block", "start", "total", "doc_ids", "n_tokens", "payload", "marks"])

    for batch in batches:
        for at, doc_id, n, payload, marks in zip(*(c.to_pylist() for c in batch.columns)):
            if held and (at != part or size + n > BLOCK_TOKENS):
                yield close()
                start, block, held, size, bits = start + size, block + 1, [], 0, 0
            if at != part:
                part, block, start = at, 0, 0
            held.append((doc_id, n, payload, np.frombuffer(marks, np.int64) + bits))
            size, bits = size + n, bits + 8 * len(payload)
    if held:
        yield close()


def read_token_files(spark: SparkSession, path: str, value: str = "ids binary",
                     of: Callable[[np.ndarray], object] = np.ndarray.tobytes) -> DataFrame:
    """Every document of the files: ``(doc_id, start, n_tokens, <value>)``.

    ``start`` is the number of ids of all documents before it. ``of`` makes the
    last column, declared by ``value``, from a document's ids; by default they
    are returned whole, as packed little-endian ``uint32``.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codebook").first()[0], np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for part, start, doc_ids, sizes, payload, marks in zip(*(c.to_pylist() for c in batch.columns)):
                sizes = np.array(sizes, np.int64)
                stretches = -(-sizes // huffman.STRIDE)
                each = np.full(stretches.sum(), huffman.STRIDE)
                each[np.cumsum(stretches) - 1] = sizes - (stretches - 1) * huffman.STRIDE
                ids = huffman.unpack(np.frombuffer(payload, np.uint32), np.frombuffer(marks, np.int64), each, table)
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part, np.int32)), pa.array(doc_ids, pa.int64()),
                     pa.array(start + ends - sizes), pa.array(sizes),
                     pa.array([of(ids[end - n:end]) for end, n in zip(ends, sizes)])],
                    ["part", "doc_id", "start", "n_tokens", value.split()[0]])

    # One row per part, so the running total stays small whatever the corpus.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("total").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    rows = blocks.select("part", "start", "doc_ids", "n_tokens", "payload", "marks").mapInArrow(
        decode, f"part int, doc_id long, start long, n_tokens long, {value}")
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", value.split()[0])


def tokenized_documents(spark: SparkSession, location: str, output: str | None = None,
                        tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and check them: a CRC-32 of every document's ids as read back."""
    return tokenized(read_table(spark, location, "documents"), output, tokenizer_dir)


def tokenized(docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of ``docs``, each text ended by id 2, written below ``output`` and read back as digests."""
    spark = docs.sparkSession
    path = output or work_path(spark, "token-files")
    write_token_files(docs, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", 2, path)
    return read_token_files(spark, path, "ids_crc32 long", lambda ids: crc32(ids.astype("<u4").tobytes()))
