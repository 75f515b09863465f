"""The filter audit against a plain count of every order, and its shares against their definition."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from hirelens.llm import filter_audit
from hirelens.llm.tables import read_table
from tests.conftest import data_dir


def plain_audit(docs: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """``docs`` holds (doc_id, text, lang), each doc_id once."""
    seen, failed = {}, {}
    for doc_id, text, _ in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed[doc_id] = {f for f, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}.items() if fails}
        seen[text] = doc_id
    want, shares = {}, Counter()
    parts = {}
    for doc_id, _, lang in docs:
        parts.setdefault(lang or "", []).append(doc_id)
    for part, ids in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                left -= gone
                shares[part, f] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(f in failed[i] for i in ids) - len(gone), sum(failed[i] == {f} for i in ids),
                    *[sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def as_dict(frame) -> dict[tuple, tuple]:
    rows = [tuple(r) for r in frame.collect()]
    found = {r[:3]: r[3:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_documents_equal_a_plain_count(spark, scale):
    docs = [tuple(r) for r in read_table(spark, data_dir(scale), "documents").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, data_dir(scale), "labels").collect()}
    assert as_dict(filter_audit.document_filter_audit(spark, data_dir(scale))) == plain_audit(docs, labels)


def test_copies_over_parts_and_odd_rows(spark):
    # Made-up texts: copies in several languages, null and empty texts, one very long text.
    long = "word " * 300_000
    docs = [(9, "same $", "en"), (3, "same $", "de"), (5, "same $", None), (7, None, "en"), (8, "", ""), (2, long, "en"), (4, long, "en"), (6, "ONE", "de")]
    labels = {3: (1, None), 9: (0, 1), 4: (1, 1)}
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, lang string, digest string, good int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    assert as_dict(filter_audit.audit(filter_audit.failures(frame, marks), "ABCDE")) == plain_audit(docs, labels)
    # Rows repeated as a whole share their id, so none is a copy of the other; a row without an id comes last.
    again = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, "a", "x")], "doc_id long, text string, lang string")
    assert {r.failed >> 4: r.documents for r in filter_audit.failures(again, marks).collect()} == {0: 2, 1: 1}
    assert filter_audit.audit(filter_audit.failures(again.limit(0), marks), "ABCDE").count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5])
def test_shares_are_the_mean_over_all_orders(n):
    value = [(s * 7919) % 31 if s else 0 for s in range(1 << n)]
    want = [0] * n
    for order in permutations(range(n)):
        before = 0
        for f in order:
            want[f] += value[before | 1 << f] - value[before]
            before |= 1 << f
    assert [sum(w * v for w, v in zip(row, value)) for row in filter_audit.shapley_weights(n)] == want
