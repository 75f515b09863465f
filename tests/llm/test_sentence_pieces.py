"""Piece encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from hirelens.llm import sentence_pieces
from hirelens.llm.tables import read_table
from tests.conftest import data_dir

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table():
    with open(MODEL, "rb") as file:
        return sentence_pieces.MergePieces(file.read())


def test_random_texts_encode_like_the_library(library, table):
    rng = random.Random(2)
    letters = list("ab  eth\n\t▁▁ éÁ你好😀ﬀ\x00<>s/0x_-.,'1́ЁсIiQ�")
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.vocab_size())]
    texts = ["".join(rng.choices(kind, k=rng.randint(0, most))) for kind, most in ((letters, 40), (pieces, 12)) for _ in range(4000)]
    ids, offsets = table.encode(pa.array(texts, pa.large_string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == library.encode(texts)


def test_random_ids_decode_like_the_library(library, table):
    rng = random.Random(3)
    for _ in range(8000):
        ids = [rng.randrange(rng.choice([262, library.vocab_size()])) for _ in range(rng.randint(0, 8))]
        assert table.decode(np.array(ids, np.int64)) == library.decode(ids), ids


def test_documents_encode_and_decode_like_the_library(spark, library):
    docs = read_table(spark, data_dir("odd"), "documents").select("doc_id", "text")
    # Made-up texts: a very long one, one without blanks, and one of blanks only.
    more = spark.createDataFrame([(-1, "long words here " * 60_000), (-2, "x" * 100_000), (-3, " " * 50), (-4, ""), (-4, "")], docs.schema)
    docs = docs.union(more)
    ids = sentence_pieces.encoded(docs, MODEL)
    rows = sentence_pieces.decoded(ids, MODEL).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == docs.count()
    for row in rows:
        want = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.text == library.decode(want)
    assert sentence_pieces.decoded(ids.limit(0), MODEL).count() == 0
    assert sentence_pieces.encoded(docs.limit(0), MODEL).count() == 0


def test_other_models_are_refused():
    with pytest.raises(Exception):
        sentence_pieces.MergePieces(b"no model")
