"""Scores documents with a word n-gram language model of the whole corpus, by stupid backoff.

A word's score is how often it followed the words before it, among all times that these occurred.
If it never did elsewhere, a shorter context is tried, at a fixed discount. Every occurrence is left
out of the counts that rate it, so a text is judged by the rest of the corpus.

Documents are dealt into batches. A batch sends each of its distinct n-grams once, with its count, to
the part of the count table that the n-gram's hash belongs to, and gets the corpus count back. So a
frequent n-gram costs one entry per batch, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix, text_chunks, word_hashes
from .stored import stored

#: Characters of a batch, and of the texts whose n-grams meet in one part of the count table.
BATCH_CHARACTERS = 5_000_000
PART_CHARACTERS = 6_000_000
#: Bytes of text hashed at once.
CHUNK_BYTES = 1_000_000

_U = np.uint64


def hash_bytes(characters: int, order: int) -> int:
    """How many bytes of its hash an n-gram is sent by: so many that fewer than one in 10,000 shares them with another."""
    return min(8, -(-((order * characters + 1).bit_length() + 13) // 8))


def _key(hashes: np.ndarray, size: int) -> np.ndarray:
    """The first `size` bytes of the hashes, never all 0; the others are 0 and aren't sent."""
    last = _U(1 << (64 - 8 * size))
    return np.maximum(hashes & ~(last - _U(1)), last)


def _ngrams(texts: pa.Array, order: int, size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each row's first word, and per order the hash of the n-gram that ends at each word (0: none does)."""
    words, rows = [], [np.zeros(1, np.int64)]
    for _, data, offsets in text_chunks(texts, CHUNK_BYTES):
        found, at = word_hashes(data, offsets)
        words.append(found)
        rows.append(at[1:] + rows[-1][-1])
    words, rows = np.concatenate(words) if words else np.zeros(0, _U), np.concatenate(rows)
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    grams, whole = [_key(words, size)], words
    for n in range(2, order + 1):
        whole = np.append(_U(0), mix(whole[:-1] * _U(5) + words[1:])) if len(words) else words
        grams.append(np.where(place < n - 1, _U(0), _key(whole, size)))
    return rows, grams


def _planes(values: np.ndarray, size: int) -> bytes:
    """The first `size` bytes of the numbers, highest ones first, all numbers' first bytes, then all second ones.

    The high bytes of sorted hashes and of counts hardly change, so shuffles compress them.
    """
    return values.astype(">u8").view(np.uint8).reshape(-1, 8).T[:size].tobytes()


def _from_planes(data: bytes, size: int) -> np.ndarray:
    planes = np.zeros((8, len(data) // size), np.uint8)
    planes[:size] = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(_U)


def _sent(order: int, bits: int, size: int):
    """The batch's distinct n-grams with their counts, one row for each order and part of the table."""
    schema = pa.schema([("part", pa.int32()), ("batch", pa.int64()), ("n", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])

    def run(table: pa.Table) -> pa.Table:
        out, batch = [], table["batch"][0].as_py()
        for n, grams in enumerate(_ngrams(table["text"], order, size)[1], 1):
            values, counts = np.unique(grams[grams > 0], return_counts=True)
            cuts = np.searchsorted(values >> _U(64 - bits), np.arange((1 << bits) + 1).astype(_U))
            out += [(p, batch, n, _planes(values[a:b], size), _planes(counts[a:b], 8))
                    for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if b > a]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), schema.types)] if out else [pa.array([], t) for t in schema.types], schema=schema)
    return run


def _counted(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the counts of a part of the table, and answers every batch in the order it asked."""
    held: dict[tuple[int, int], list[tuple]] = {}
    for batch in batches:
        for part, whose, n, grams, counts in zip(*(x.to_pylist() for x in batch.columns)):
            held.setdefault((part, n), []).append((whose, grams, counts))
    for part, n in list(held):
        rows = held.pop((part, n))
        grams = np.concatenate([_from_planes(x[1], size) for x in rows])
        counts = np.concatenate([_from_planes(x[2], 8) for x in rows]).astype(np.int64)
        order = np.argsort(grams)
        ranked = grams[order]
        new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        totals = np.empty(len(grams), np.int64)
        totals[order] = np.add.reduceat(counts[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        ends = np.cumsum([len(x[2]) // 8 for x in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in rows]), pa.array([n] * len(rows), pa.int32()), pa.array([part] * len(rows), pa.int32()),
             pa.array([_planes(x, 8) for x in np.split(totals, ends[:-1])], pa.binary())], ["batch", "n", "part", "totals"])


def _scored(order: int, size: int, discount: float, id_type: pa.DataType):
    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        rows, grams = _ngrams(texts["text"], order, size)
        answers: dict[int, list[tuple[int, bytes]]] = {}
        for n, part, data in zip(*(totals[k].to_pylist() for k in ("n", "part", "totals"))):
            answers.setdefault(n, []).append((part, data))
        total = len(grams[0])
        others = []  # how often each n-gram occurs besides this time
        for n, own in enumerate(grams, 1):
            here, found = own > 0, np.zeros(total, np.int64)
            if here.any():
                counts = np.concatenate([_from_planes(x, 8) for _, x in sorted(answers[n])]).astype(np.int64)
                found[here] = counts[np.unique(own[here], return_inverse=True)[1]] - 1
            others.append(found)
        logs, open_, steps = np.zeros(total), np.ones(total, bool), np.zeros(total)
        for n in range(order, 1, -1):
            hit = open_ & (others[n - 1] > 0)
            at = np.flatnonzero(hit)
            logs[at] = np.log(others[n - 1][at] / others[n - 2][at - 1])
            open_ &= ~hit
            steps += open_ & (grams[n - 1] > 0)
        logs[open_] = np.log(np.maximum(others[0][open_], 1))
        logs += steps * np.log(discount)
        sums = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x)])[rows])
        return pa.Table.from_arrays([texts["doc_id"].cast(id_type), pa.array(np.diff(rows)), pa.array(sums(logs)), pa.array(sums(open_).round().astype(np.int64))],
                                    names=["doc_id", "n_words", "log_score", "n_single"])
    return run


def backoff_scores(documents: DataFrame, *, order: int = 3, discount: float = 0.4) -> DataFrame:
    """(doc_id, n_words, log_score, perplexity) for every row of `documents` (doc_id, text).

    log_score is the sum of the natural logarithms of the words' scores. For a word w after the
    context c, the longest of up to order - 1 words in the same document for which c w occurs
    elsewhere too, the score is discount ** (contexts tried before) * (count(c w) - 1) / (count(c) - 1).
    Without any such context it is discount ** (contexts tried) * (count(w) - 1) / (words of the
    corpus - 1), where a word that occurs nowhere else counts as if it occurred once.
    perplexity is exp(-log_score / n_words).

    Words are cut at white space, with A-Z lower-cased. Null and blank texts have no words, a
    log_score of 0 and a null perplexity. Repeated rows count and are scored each; rows without an
    id too; other columns are ignored; an empty table gives an empty result.
    """
    docs = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    characters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(20, (characters // PART_CHARACTERS).bit_length())
    size = hash_bytes(characters, order)
    dealt = docs.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + characters // BATCH_CHARACTERS)))
    totals = (dealt.groupBy("batch").applyInArrow(_sent(order, max(1, bits), size), "part int, batch long, n int, grams binary, counts binary")
              .repartition(max(1, 1 << bits), "part").mapInArrow(partial(_counted, size), "batch long, n int, part int, totals binary"))
    from pyspark.sql.pandas.types import to_arrow_type

    scores = stored(dealt.groupBy("batch").cogroup(totals.groupBy("batch"))
                    .applyInArrow(_scored(order, size, discount, to_arrow_type(docs.schema["doc_id"].dataType)), f"doc_id {kind}, n_words long, log_score double, n_single long"), "scores")
    words = scores.agg(F.sum("n_words")).first()[0] or 0
    total = F.col("log_score") - F.col("n_single") * F.log(F.lit(float(max(words - 1, 1))))
    return scores.select("doc_id", "n_words", total.alias("log_score")).withColumn(
        "perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
