"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hirelens.llm import ranked_search
from hirelens.llm.tables import read_table
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def best_by_item(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = {doc_id: t for doc_id, text in docs if (t := terms(text))}
    size, n_terms, rarity = len(held), sum(t.total() for t in held.values()), Counter(w for t in held.values() for w in t)
    want = []
    for item_id, text in items:
        scores = []
        for doc_id, own in held.items():
            m = 75 + 25 * own.total() * size // n_terms
            score = sum(times * math.floor(1000 * math.log((2 * size + 2) / (2 * rarity[w] + 1))) * (10 ** 9 * own[w] // (1000 * own[w] + 12 * m))
                        for w, times in terms(text).items() if own[w])
            scores += [(-score, doc_id)] if score else []
        want += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(want)


@pytest.mark.parametrize("entries", [1 << 21, 2000])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_items_equal_scoring_every_document(spark, monkeypatch, scale, entries):
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    docs, items = (read_table(spark, data_dir(scale), name) for name in ("documents", "benchmark"))
    got = sorted(tuple(r) for r in ranked_search.documents_by_item(spark, data_dir(scale)).collect())
    assert got == best_by_item([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()], 20)


def test_ties_copies_and_odd_rows(spark, monkeypatch):
    # Made-up texts: many copies, odd separators, null and empty texts, one very long text, terms in nearly all documents.
    rng = random.Random(4)
    words = ["the", "élan", "Zoë", "x1", "rare", "tree", "\x80", "日本"] + [f"w{i}" for i in range(40)]
    texts = ["The élan--x1_tree", None, "", " \t", "日本rare Rare"] + ["the same tree"] * 70 + [
        "/".join(rng.choices(words, [20, 9] + [1] * (len(words) - 2), k=rng.randint(1, 60))) for _ in range(300)] + ["the tree " * 90_000]
    docs = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    items = [(1, "the tree, the TREE same"), (2, None), (3, ""), (4, "unseen"), (5, "rare w3 w9 the the the"), (6, "".join(f"{w}." for w in words)), (None, "zoë")]
    frame = spark.createDataFrame([(*d, 0, "clash") for d in docs], "doc_id long, text string, n int, terms string").repartition(3)
    wanted = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for characters in (1000, 20):
        monkeypatch.setattr(ranked_search, "ROUND_CHARACTERS", characters)
        got = ranked_search.ranked(frame, wanted, 5).fillna(-1, ["item_id"]).collect()
        assert sorted(tuple(r) for r in got) == best_by_item(docs, [(-1 if i is None else i, t) for i, t in items], 5)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.ranked(docs.limit(0), items).count() == 0
    assert ranked_search.ranked(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in ranked_search.ranked(docs.union(docs.selectExpr("CAST(NULL AS BIGINT)", "'a c'")), items, 1).select("doc_id").collect()] == [(1,)]
