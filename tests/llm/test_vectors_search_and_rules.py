"""Whitening, ranked search and learnt rules against brute force. All rows are made up for the tests."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import jobs, lexical_search, quality_rules, whitening

VECTORS = "vec_id long, embedding array<float>, n string, component int"
DOCS = "doc_id long, text string, score int, rank string"
ITEMS = "item_id long, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_eigenvectors_of_clustered_and_split_matrices():
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.normal(size=(30, 30)))
    for values in (np.arange(30.0), np.repeat([5.0, 5.0 + 1e-12, 2, 1, 0], 6), np.append(np.full(3, 1e6), np.full(27, 1e-3))):
        for matrix in (q * values @ q.T, np.diag(values)):
            diagonal, side, turn = whitening.tridiagonal(matrix)
            found = whitening.leading_eigenvalues(diagonal, side, 8)
            vectors = whitening.eigenvectors(diagonal, side, found) @ turn.T
            size = values.max()
            assert np.allclose(found, np.sort(values)[::-1][:8], atol=1e-13 * size, rtol=0)
            assert np.allclose(vectors @ vectors.T, np.eye(8), atol=1e-12)
            assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * size)


def test_whitened_vectors_equal_a_direct_computation(spark):
    rng = np.random.default_rng(2)
    good = rng.normal(size=(300, 12)) * np.geomspace(1, 0.01, 12) + 3
    rows = [(i, [float(x) for x in v], "a", 1) for i, v in enumerate(good)]
    odd = [(900, None, "a", 1), (901, [1.0, None], "a", 1), (902, [float("nan")] * 12, "a", 1), (903, [float("inf")] * 12, "a", 1)]
    short, again = [(904, [1.5, 2.5], "a", 1)], [rows[0], (None, rows[1][1], "b", 2)]
    found = whitening.whiten(spark.createDataFrame(rows + odd + short + again, VECTORS).repartition(5)).toPandas()

    kept = [np.float32(r[1]).astype(float) for r in rows] + [np.append([1.5, 2.5], np.zeros(10))] + [np.float32(r[1]).astype(float) for r in again]
    x = np.floor(1024 * np.array(kept)).astype(np.int64) + 100_000
    n, away = len(x), len(x) * x - x.sum(0)
    values, vectors = np.linalg.eigh((away / n).T @ (away / n) / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = away / n @ vectors / np.sqrt(values)
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for at, vec_id in [(5, 5), (300, 904)]:
        mine = found[found.vec_id == vec_id].sort_values("component")
        assert (mine.deviation == (away[at] ** 2).sum()).all()
        assert np.allclose(mine.explained, values / ((away / n) ** 2).sum() * n, rtol=1e-9)
        assert np.allclose(abs(mine.whitened), abs(white[at]), atol=1e-9)
    assert found.vec_id.isna().sum() == 8 and (found.vec_id == 0).sum() == 16


@pytest.mark.parametrize("rows", [[], [(1, None, "a", 1)], [(1, [1.0, 2.0], "a", 1)], [(k, [1.0, 2.0], "a", 1) for k in range(3)], [(1, [], "a", 1)]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_a_deviation_beyond_64_bits_is_null(spark):
    rows = [(k, [float(10 ** (3 * k)), 1.0], "a", 1) for k in range(5)]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS), components=1).collect()
    assert len(found) == 5 and any(r.deviation is None for r in found) and all(r.whitened == r.whitened for r in found)


def ranked(docs, items, k):
    terms = {i: collections.Counter(TERM.findall(lower(t))) for i, t in docs}
    n, total = sum(bool(c) for c in terms.values()), sum(map(sum, (c.values() for c in terms.values())))
    df = collections.Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in terms.items():
            m = 50 + 50 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(TERM.findall(lower(text))) if c[t])
            scores += [(-score, i)] if score else []
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_best_documents_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    say = lambda n: " ".join(rng.choice(["a", "the", "É", "x1", "Und", "und", "gu", "日本"] + [f"w{rng.randrange(60)}"] * 4) for _ in range(n))
    texts = [say(rng.choice([3, 8, 30, 90])) for _ in range(400)]
    docs = list(enumerate(texts + texts[:30] + [None, "", " -- ", "a_b-c", "long " + say(30_000)]))
    items = [(i, say(12)) for i in range(12)] + [(20, " ".join(f"w{k}" for k in range(60)) + " " + say(40)), (21, None), (22, "absent"), (23, ".")]
    expected = ranked(docs, items, 7)
    rows = spark.createDataFrame([(i, t, 1, "r") for i, t in docs] + [(None, "w1 w2", 1, "r")], DOCS).repartition(3)
    asked = spark.createDataFrame([(i, t, 9) for i, t in items] + [(None, "w1", 9), (*items[0], 9)], ITEMS)
    assert sorted(map(tuple, lexical_search.best_documents(rows, asked, k=7).collect())) == expected
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 40)
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 50)
    monkeypatch.setattr(lexical_search, "MASKS", 3)
    assert sorted(map(tuple, lexical_search.best_documents(rows, asked, k=7).collect())) == expected


def test_ranked_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", 1, "r")], DOCS), spark.createDataFrame([(1, "a", 9)], ITEMS)
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        found = lexical_search.best_documents(d, i)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


def counts(text):
    w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
    repeated = {k + j for k in range(len(w) - 2) for j in range(3) if windows[tuple(w[k:k + 3])] > 1}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_text_counts_equal_brute_force(spark):
    rng = random.Random(6)
    texts = ["\n".join(" ".join(rng.choice(["a", "É#", "b*", "c", "|", "ab"]) for _ in range(rng.randrange(5))) for _ in range(rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "\n", "\n\n a \r\n a \r\n", "a\n", "\na", "x\na\nx", "a a a a", "日 " * 40_000]
    rows = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)], DOCS).coalesce(2)
    found = {r.doc_id: tuple(r)[1:6] for r in quality_rules.with_counts(rows).collect()}
    assert found == {i: counts(t) for i, t in enumerate(texts)}


def test_rules_cover_what_sets_bad_documents_apart():
    rng = np.random.default_rng(3)
    measures = {name: rng.random(3000) for name in ("a", "b", "c")}
    bad = (measures["a"] > 0.8) & (measures["b"] < 0.3) | (measures["c"] > 0.95)
    rules = quality_rules.learn(measures, bad)
    found = np.logical_or.reduce([quality_rules._covers(rule, measures) for rule in rules])
    assert 2 <= len(rules) <= 6 and (found == bad).mean() > 0.99
    assert quality_rules.learn(measures, np.zeros(3000, bool)) == []
    assert quality_rules.learn(measures, rng.random(3000) < 0.1) == []


def test_rules_tell_held_out_documents_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    judged = jobs.documents_by_rules(spark, folder)
    labelled = judged.join(jobs.read_table(spark, folder, "labels"), "doc_id").where(jobs.held_out()).where("NOT base_failed")
    right = labelled.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right[1] > 50 and right[0] >= 0.95
