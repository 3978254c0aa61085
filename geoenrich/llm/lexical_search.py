"""Ranked search of documents by the terms they share with query texts.

A task reads its documents in blocks. For each query, a block's documents are grouped by which of the
query's terms they hold, as a bit mask. All documents of a mask score at most what its terms can
give in this block. The masks are evaluated from the highest such bound down, until no later one can
reach the scores already found, so most documents are never scored. Every task keeps only its best
documents for each query, and Spark merges these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shingles import span_hashes, text_chunks, word_spans
from .stored import stored

#: How strongly repeated terms saturate in longer documents, in hundredths.
LENGTH_SHARE = 50
#: Documents of a block, and masks evaluated at once.
BLOCK_ROWS, MASKS = 1024, 128
#: Query terms that one pass over the documents carries to every task; more queries take more passes.
TERMS_PER_PASS = 500_000

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of all terms, each row's first term) for runs of rows."""
    for start in range(0, len(texts), BLOCK_ROWS):
        for first, data, offsets in text_chunks(texts.slice(start, BLOCK_ROWS)):
            starts, ends, rows = word_spans(data, offsets, _BETWEEN_TERMS)
            yield start + first, span_hashes(data, starts, ends), rows


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, terms, rows in _terms(batch.column("text")):
            item = np.repeat(np.arange(len(rows) - 1), np.diff(rows)) + first
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(item)), pa.array(terms.view(np.int64))], ["item_id", "term"])


class _Queries:
    """The queries of one pass: their terms as places in a sorted vocabulary."""

    def __init__(self, found: pa.Table):
        items = found["item_id"].combine_chunks().dictionary_encode()
        owner = items.indices.to_numpy()
        order = np.argsort(owner, kind="stable")
        self.items = items.dictionary
        self.vocabulary, place = np.unique(found["term"].to_numpy().view(np.uint64), return_inverse=True)
        self.places = place[order]
        self.firsts = np.searchsorted(owner[order], np.arange(len(self.items) + 1))

    def postings(self, terms: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the vocabulary, document, occurrences), ordered, of the terms that queries ask for."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        hit, size = self.vocabulary[at] == terms, len(rows) - 1
        document = np.repeat(np.arange(size), np.diff(rows))
        pairs, times = np.unique(at[hit] * size + document[hit], return_counts=True)
        return pairs // size, pairs % size, times


def _counted(queries: _Queries):
    """What the weights need: documents holding each query term; under -1 documents with terms, under -2 all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, total = np.zeros(len(queries.vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, terms, rows in _terms(batch.column("text")):
                held += np.bincount(queries.postings(terms, rows)[0], minlength=len(held))
                texts, total = texts + int((np.diff(rows) > 0).sum()), total + len(terms)
        place = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(place, [-1, -2])), pa.array(np.append(held[place], [texts, total]))], ["place", "n"])
    return run


def _by_mask(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each column's group of equal columns, and one column of every group."""
    bits = np.packbits(held, axis=0)
    bits = np.vstack([bits, np.zeros((-len(bits) % 8, bits.shape[1]), np.uint8)])
    group = np.zeros(bits.shape[1], np.int64)
    for word in np.ascontiguousarray(bits.T).view(np.uint64).T:
        _, part = np.unique(word, return_inverse=True)
        _, example, group = np.unique(group * len(part) + part, return_index=True, return_inverse=True)
    return group, example


class _Best:
    """The k best documents found so far for one query."""

    def __init__(self, k: int):
        self.k, self.least = k, 1.0
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        keep = scores >= self.least
        if keep.any():
            ids, scores = np.append(self.ids, ids[keep]), np.append(self.scores, scores[keep])
            order = np.lexsort((ids, -scores))[:self.k]
            self.ids, self.scores = ids[order], scores[order]
            if len(order) == self.k:
                self.least = self.scores[-1]


def _searched(queries: _Queries, weights: np.ndarray, texts: int, total: int, k: int):
    def search(best: _Best, asked: np.ndarray, begins: np.ndarray, documents: np.ndarray, gains: np.ndarray, ids: np.ndarray) -> None:
        counts = begins[asked + 1] - begins[asked]
        asked, counts = asked[counts > 0], counts[counts > 0]
        if not len(asked):
            return
        firsts = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(begins[asked] - firsts, counts)
        document, gain = documents[at], gains[at]
        held = np.zeros((len(asked), len(ids)), bool)
        held[np.repeat(np.arange(len(asked)), counts), document] = True
        group, example = _by_mask(held)
        bounds = np.maximum.reduceat(gain, firsts) @ held[:, example]
        order = np.argsort(-bounds)
        turn = np.empty(len(order), np.int64)
        turn[order] = np.arange(len(order)) // MASKS
        turn = turn[group]
        for now in range(-(-len(order) // MASKS)):
            if bounds[order[now * MASKS]] < best.least:
                break
            chosen = turn == now
            part = chosen[document]
            best.add(ids[chosen], np.bincount(document[part], gain[part], len(ids))[chosen])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [_Best(k) for _ in queries.items]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, terms, rows in _terms(batch.column("text")):
                place, document, times = queries.postings(terms, rows)
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * np.diff(rows) * texts // max(total, 1)
                gains = (weights[place] * (1_000_000_000 * times // (1000 * times + 20 * length[document]))).astype(float)
                begins = np.searchsorted(place, np.arange(len(weights) + 1))
                for k_item, best in enumerate(found):
                    search(best, queries.places[queries.firsts[k_item]:queries.firsts[k_item + 1]], begins, document, gains, ids[first:first + len(rows) - 1])
        item = np.repeat(np.arange(len(found)), [len(b.ids) for b in found])
        yield pa.RecordBatch.from_arrays(
            [queries.items.take(pa.array(item)), pa.array(np.concatenate([b.ids for b in found])),
             pa.array(np.concatenate([b.scores for b in found]).astype(np.int64))], ["item_id", "doc_id", "score"])
    return run


def best_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents (doc_id, text) that best match each item (item_id, text).

    Terms are compared with A-Z lower-cased. A term weighs floor(1000 * ln((2N + 2) / (2d + 1))), where N
    documents have terms and d hold this one. Its occurrences count the less the more there are and the
    longer the document is next to the average; a score is the sum over the item's distinct terms, in
    whole numbers. Ranks start at 1; equal scores are ordered by doc_id; scores of 0 are left out.

    Null texts have no terms. Rows with a null id are neither found nor counted, nor ask. Repeated
    documents are found once for each row; items with the same item_id ask together. Other columns are
    ignored. Without documents or terms the result is empty.
    """
    spark, id_type = documents.sparkSession, items.schema["item_id"].dataType.simpleString()
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    asked = stored(items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("string").alias("text"))
                   .mapInArrow(_item_terms, f"item_id {id_type}, term long").distinct(), "query-terms")
    passes = 1 + asked.count() // TERMS_PER_PASS
    found = spark.createDataFrame([], f"item_id {id_type}, doc_id long, score long")
    for number in range(passes):
        terms = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow()
        if not len(terms):
            continue
        queries = _Queries(terms)
        counts = dict(texts.select("text").mapInArrow(_counted(queries), "place long, n long").groupBy("place").agg(F.sum("n")).collect())
        n = counts.get(-1, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(p, 0) + 1))) for p in range(len(queries.vocabulary))])
        found = found.union(texts.mapInArrow(_searched(queries, weights, n, counts.get(-2, 0), k), found.schema))
    order = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
