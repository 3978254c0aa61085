"""The pipeline's stages on a small corpus whose survivors are known. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    say = lambda n: " ".join("".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."
    spoil = lambda text: " ".join(w + "%%%" for w in text.split())
    passage = say(40)
    good = {k: say(120) for k in range(60)}
    bad = {100 + k: spoil(say(120)) for k in range(60)}
    copies = {200: good[0], 201: good[0] + " more", 202: "well " + good[1]}
    leaks = {300: f"{say(60)} {passage} {say(60)}"}
    rows = [(*x, "en", 5) for x in (good | bad | copies | leaks).items()] + [(None, say(120), "en", 5), (0, good[0], "en", 5)]
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string, piece int").write.parquet(f"{out}/documents.parquet")
    labels = [(k, 1, 0) for k in good if k < 50] + [(k, 0, 0) for k in bad if k < 150]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda k: -1 if k is None else k)


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, folder)
    assert good.columns == docs.columns and ids(good) == [None, 0, *range(60), 200, 201, 202, 300]
    apart = corpus_pipeline.drop_near_duplicates(spark, good, folder)
    assert apart.columns == docs.columns and ids(apart) == [None, *range(60), 300]
    clean = corpus_pipeline.drop_benchmark_leaks(spark, apart, folder)
    assert clean.columns == docs.columns and ids(clean) == [None, *range(60)]
    packed = corpus_pipeline.pack_sequences(spark, clean, folder)
    assert set(ids(packed)) == {None, *range(60)}


def test_the_pipeline_packs_the_survivors(spark, folder):
    assert set(ids(corpus_pipeline.run(spark, folder))) == {None, *range(60)}


def test_stages_take_empty_tables(spark, folder):
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
