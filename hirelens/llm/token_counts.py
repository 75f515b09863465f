"""Token counts of whole texts, for context limits and training budgets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hirelens.llm.pieces import buffers, piece_table, text_slices
from hirelens.llm.tables import read_table


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``(id, n_bytes, n_tokens, over_limit)``.

    Pieces are counted once per distinct pre-token of a worker and joined to the
    pre-tokens of each text; only the sums leave the task, so there is no
    shuffle. A null text counts as empty (0 tokens), an empty table gives an
    empty result, repeated rows are counted each, and other columns are ignored.
    The tokenizer's definition is read here and travels with the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                tokens = table.count(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.diff(buffers(texts)[1])),
                     pa.array(tokens), pa.array(tokens > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    counted = rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents`` under the lower-casing word BPE of ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, location, "documents"), f"{folder}/word_bpe_49k.json")
