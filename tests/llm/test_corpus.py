"""Corpus operators against brute force, exact round trips and held-out labels.

All texts in the small tables are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc
from binascii import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from hirelens.llm import (decontaminate, huffman, mixing, neighbours, quality, repeats, simhash, token_counts, token_files,
                          toxicity, url_rules)
from hirelens.llm.tables import read_table
from tests.conftest import data_dir

WORDS = [a + b for a in ("ba", "ko", "li", "nu", "re", "sa", "té", "vo") for b in ("do", "fi", "ga", "hu", "jä", "me", "pi", "x")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, ids string, hash string"


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty, blank and very long texts, ties, copies, odd white space, special strings, clashing columns."""
    shared = prose(0, 120)
    texts = [None, "", " \n\t", "one", "Two words", prose(1, 60_000), prose(2, 300), prose(2, 300), shared,
             "Start. " + shared + " End.", "x " + shared[:500], "a  b \n\nc  d \n", "is it's <|endoftext|> here? 12 é. é,",
             "same line\n" * 200, prose(3, 300), prose(3, 299) + " other", "\x00\x1c control   wide"]
    rows = [(i * 3 + 1, t, None, [None, "b", "a", "B"][i % 4], None, i, str(i), "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_token_counts_equal_the_tokenizer(spark, odd_docs):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    library, texts = Tokenizer.from_file(path), texts_of(odd_docs)
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(odd_docs, path).collect()}
    want = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in texts.items()}
    assert got == {i: (len(texts[i].encode()), n, n > 2048) for i, n in want.items()}


def test_token_files_give_back_every_id(spark, odd_docs, tmp_path):
    path, texts = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", texts_of(odd_docs)
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(odd_docs, path, 2, str(tmp_path / "files"))
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "files")).collect()}
    for doc_id in sorted(texts):
        ids = library.encode(texts[doc_id], add_special_tokens=False).ids + [2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    digests = token_files.tokenized(odd_docs).select("doc_id", "ids_crc32").collect()
    assert {r.doc_id: r.ids_crc32 for r in digests} == {i: crc32(bytes(r.ids)) for i, r in got.items()}


def test_code_lengths_are_optimal_and_limited():
    assert sorted(huffman.code_lengths(np.array([5, 9, 12, 13, 16, 45, 0]))[:6]) == [1, 3, 3, 3, 4, 4]
    steep = huffman.code_lengths(2 ** np.arange(40, dtype=np.int64))
    assert steep.max() <= huffman.MAX_BITS and sum(2.0 ** -steep.astype(float)) <= 1


def test_near_duplicates_equal_all_pairs(spark, odd_docs):
    texts = texts_of(odd_docs)
    prints = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    groups = {i: i for i in texts}
    for _ in texts:
        groups = {i: min(groups[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 3) for i in texts}
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert got == {i: (prints[i], groups[i]) for i in texts}


def test_every_shingle_of_a_long_text_is_counted():
    words = prose(4, 2 * simhash.HASHES_AT_ONCE + 100).encode().split()
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)], np.uint64)
    votes, n = simhash.bit_counts(b" ".join(words).decode(), 3)
    assert n == len(hashes)
    assert votes.tolist() == [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) for b in reversed(range(64))]


def test_close_pairs_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(30)]
    values = sorted({b ^ sum(1 << i for i in rng.sample(range(64), k)) for b in base for k in (0, 1, 2, 3, 4, 5)})
    signed = {v: v - 2 ** 64 if v >> 63 else v for v in values}
    pairs = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"), 3).collect()
    want = {tuple(sorted((signed[a], signed[b]))) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}
    assert {(r.a, r.b) for r in pairs} == want and len(pairs) == len(want)


def test_variants_of_fingerprints_are_not_broadcast(spark, capsys):
    simhash.close_pairs(spark.range(100).withColumnRenamed("id", "fingerprint"), 3).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("anchor_segments", [repeats.ANCHOR_SEGMENTS, 1])
def test_repeated_passages_equal_brute_force(spark, odd_docs, anchor_segments):
    texts = {i: t.encode() for i, t in texts_of(odd_docs).items()}
    seen = collections.Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    got = {r.doc_id: r for r in repeats.without_repeats(odd_docs, anchor_segments).collect()}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), (np.diff(gone, prepend=False) & gone).sum())
        assert (hashlib.sha256(row.kept).hexdigest() if row.kept is not None else row.digest) == hashlib.sha256(kept).hexdigest()


def test_contained_items_equal_brute_force(spark, odd_docs):
    items = [(1, prose(2, 40)), (2, prose(9, 40)), (3, prose(1, 45) + " and more"), (4, "too short"), (5, None), (6, prose(3, 9))]

    def runs(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return set(zip(*(words[k:] for k in range(5))))

    owned, sought = {d: runs(t) for d, t in texts_of(odd_docs).items()}, {i: runs(t) for i, t in items}
    want = {(d, i) for d, own in owned.items() for i, x in sought.items() if x and len(x & own) >= 0.8 * len(x)}
    found = decontaminate.contained_items(odd_docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and want


def test_items_without_an_id_are_found(spark):
    docs = spark.createDataFrame([(1, prose(2, 60) + " " + prose(3, 60)), (2, prose(4, 60)), (3, prose(5, 60))], "doc_id long, text string")
    items = spark.createDataFrame([(None, prose(2, 40)), (None, prose(2, 40)), (None, prose(3, 30)), (7, prose(4, 40)), (8, prose(4, 40))],
                                  "item_id long, text string")
    found = decontaminate.contained_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id or 0, r.item_shingles) for r in found) == [(1, 0, 26), (1, 0, 36), (2, 7, 36), (2, 8, 36)]
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [3]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mix_meets_its_targets(spark, scale):
    rows = mixing.mixed_documents(spark, data_dir(scale)).toPandas()
    again = mixing.mixed_documents(spark, data_dir(scale)).toPandas()
    assert rows.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    by = rows.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert by.target.sum() == pytest.approx(rows["size"].sum()) and (by.target <= 3 * by["size"] + 1e-6).all()
    assert (abs(by.taken - by.target) <= 0.01 * by.target + 5).all() and (rows.taken <= 3 * rows["size"]).all()


def test_url_rules(spark):
    urls = {1: None, 2: "no scheme", 3: "http://A.Example.NET/en/x?y#z", 4: "http://example.net", 5: "https://b.net/de",
            6: "http://x.example.com/de/1", 7: "http://x.org/fr/", 8: "http://xexample.com/de/", 9: "http://?q", 10: "http://a.org/en/#/fr/"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(pages).collect()}
    assert got == {
        1: ("", "", None, "allow"), 2: ("", "", None, "allow"), 3: ("a.example.net", "/en/x", "example.net/en/", "allow"),
        4: ("example.net", "", None, "allow"), 5: ("b.net", "/de", "net/", "block"),
        6: ("x.example.com", "/de/1", "example.com/de/", "block"), 7: ("x.org", "/fr/", "org/fr/", "allow"),
        8: ("xexample.com", "/de/", None, "allow"), 9: ("", "", None, "allow"), 10: ("a.org", "/en/", None, "allow")}


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.RandomState(3)
    vectors = np.round(rng.standard_normal((3000, 16)), 2)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3020, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, neighbours.F.col("vec_id") % 100 == 0).toPandas()
    assert got.groupby("query_id").size().eq(20).all() and got.query_id.nunique() == 30
    hits = 0
    for query, found in got.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:20]
        hits += np.isin(best, found.vec_id).sum()
        assert np.allclose(found.sort_values("rank").score, scores[found.sort_values("rank").vec_id])
    assert hits >= 0.9 * 600
    copies = [i for i in got[got.query_id == 0].sort_values("rank").vec_id if 100 <= i < 160]
    assert len(copies) > 5 and copies == list(range(100, 100 + len(copies)))


def test_equal_vectors_are_found_once_with_two_shuffles(spark, monkeypatch):
    # Made-up rows: copies under other ids, one also with negative zeros, a row that comes twice and ids that are null.
    rows = [(0, [1.0, 0.0]), (1, [1.0, -0.0]), (1, [1.0, -0.0]), (None, [1.0, 0.0]), (2, [0.0, 1.0]), (None, [0.5, 0.5]), (3, [2.0, 0.0])]
    table, plans = spark.createDataFrame(rows, "vec_id long, embedding array<double>"), {}
    stored = neighbours.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(neighbours, "stored", noted)
    got = neighbours.nearest(table, neighbours.F.col("vec_id") < 2, 2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 3, 2.0), (0, 2, 1, 1.0), (1, 1, 3, 2.0), (1, 2, 0, 1.0)]
    assert plans["vector-sets"].count("Exchange hashpartitioning") == 2


@np.errstate(over="ignore", invalid="ignore")
def test_forest_search_equals_scoring_each_candidate_alone(monkeypatch):
    rng, lookups, find = np.random.RandomState(5), [], np.searchsorted
    parts = rng.standard_normal((40, 16))
    # The same components in other orders: with a query of equal components their products differ by rounding only.
    near_ties = np.concatenate([rng.permutation(p)[None] for p in parts for _ in range(30)])
    for vectors in (near_ties, rng.randint(-2, 3, (900, 16)).astype(float) + 0.5, near_ties[:5], near_ties * 1e200):
        queries = np.concatenate([np.full((1, 16), 0.1), vectors[::20]])
        forest = neighbours.PrefixForest(vectors)
        monkeypatch.setattr(np, "searchsorted", lambda *a: lookups.append(a) or find(*a))
        low, high = forest._ranges(forest._hashes(queries))
        monkeypatch.undo()
        for i, (rows, scores) in enumerate(forest.search(queries, 21)):
            met = np.unique(np.concatenate([o[a:b] for o, a, b in zip(forest.order, low[:, i], high[:, i])]))
            alone = np.einsum("ij,j->i", vectors[met], queries[i])
            if np.isfinite(alone).all():
                best = np.lexsort((met, -alone))[:21]
                assert np.array_equal(rows, met[best]) and np.array_equal(scores, alone[best])
    # The prefix length is halved down, not tried bit by bit.
    assert len(lookups) <= 4 * 2 * neighbours.TREES * 8


def test_only_near_copies_are_merged_for_training(spark):
    texts = ["same phrase " + prose(i, 4) for i in range(40)] + [prose(50, 300)] * 3
    sample = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    assert sorted(r.doc_id for r in toxicity._without_copies(sample).collect()) == list(range(41))


def test_shared_word_contexts_come_from_all_documents(spark):
    texts = [prose(i, 6) + " zurk " + prose(i + 100, 6) if i % 2 else prose(i, 12) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    more = texts + [" zurk ".join(WORDS), None, ""]
    models = [toxicity.fit(spark.createDataFrame(list(enumerate(t)), "doc_id long, text string"), labels, neighbours.F.lit(False))
              for t in (texts, more)]
    assert models[1].ratios.max() < models[0].ratios.max()

    pairs = {p for t in more for w in [(t or "").split()] for p in zip([None] + w, w)}
    known = np.sort(toxicity.word_hashes(toxicity.pa.array(["zurk"], toxicity.pa.large_string()))[0])
    counts, total = toxicity._shared_contexts(spark.createDataFrame(list(enumerate(more)), "doc_id long, text string"), known)
    assert counts.tolist() == [sum(w == "zurk" for _, w in pairs)]
    assert total == pytest.approx(len(pairs), rel=0.03)


def test_word_pairs_are_passed_on_in_little_memory():
    letters = np.random.default_rng(1).integers(97, 123, (1000, 1500, 7), np.uint8)
    letters[:, :, 6] = 32
    texts = toxicity.pa.array([t.tobytes().decode() for t in letters])
    batches = [toxicity.pa.RecordBatch.from_arrays([texts.slice(i, 100)], ["text"]) for i in range(0, 1000, 100)]
    known = np.zeros(0, np.uint64)
    tracemalloc.start()
    rows = sum(len(batch) for batch in toxicity._word_pairs(iter(batches), known))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows >= 1_499_000
    assert peak < 50e6


def test_classifiers_on_held_out_documents(spark):
    labels = read_table(spark, data_dir("sf0.1"), "labels").toPandas()
    for found, label, least in ((toxicity.document_toxicity, "toxic", 0.95), (quality.document_quality, "quality", 0.97)):
        rows = found(spark, data_dir("sf0.1")).toPandas().merge(labels, on="doc_id")
        rows = rows[rows.held_out & rows[label].notna()]
        assert rows.score.between(0, 1).all() and (rows.predicted == rows[label]).mean() >= least


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    never = neighbours.F.lit(False)
    for frame in (mixing.mixed(docs), mixing.take_mix(docs), simhash.near_duplicates(docs), repeats.without_repeats(docs),
                  token_files.tokenized(docs), decontaminate.contained_items(docs, items), neighbours.nearest(vectors, never),
                  toxicity.toxicity(docs, toxicity.fit(docs, labels, never)), quality.quality(docs, quality.fit(docs, labels, never))):
        assert frame.count() == 0


def test_pipeline_stages_keep_documents_and_take_effect(spark):
    docs = read_table(spark, data_dir("sf0.01"), "documents")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data_dir("sf0.01")).cache()
        assert docs.columns == columns and 0 < docs.count() < kept, name
        kept = docs.count()
    assert corpus_pipeline.run(spark, data_dir("sf0.001")).count() > 0
