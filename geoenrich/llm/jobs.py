"""Named jobs over a corpus folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..storage import new_run_dir
from . import (backoff_scores, decontamination, id_matrices, jaccard_join, lexical_search, page_text, quality, quality_rules, slack_packing,
               vector_search, web_archive, whitening)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their ids: their labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, documents: DataFrame, folder: str) -> quality.AttentionModel:
    """A model of the quality labels, without those held out."""
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.train(documents, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    documents = read_table(spark, folder, "documents")
    scores = quality.score(documents, quality_model(spark, documents, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold items of the benchmark."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return backoff_scores.backoff_scores(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.similar_groups(read_table(spark, folder, "documents"))


def training_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as rows of token ids, ready for training."""
    return id_matrices.token_matrices(read_table(spark, folder, "documents"), tokenizer_file(), vocabulary=49_408)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into as few sequences as possible."""
    return slack_packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What a web archive of all pages holds of each, after writing it and reading it back."""
    path = new_run_dir(spark, "web-archive")
    web_archive.write_archive(read_table(spark, folder, "pages"), path)
    page = lambda record: F.split(record, ":")[2].cast("long")
    return web_archive.read_archive(spark, path).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    return vector_search.nearest_by_inner_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight strongest components, scaled to equal spread."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that best match each item of the benchmark."""
    return lexical_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay by rules learnt from the quality labels, without those held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    judged = quality_rules.judge(documents, quality_rules.train(documents, labels))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
