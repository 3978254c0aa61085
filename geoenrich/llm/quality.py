"""Rates how well documents are written, with attention over their passages.

A document is a bag of passages. Each passage is encoded from how it is written: its mix of letters,
signs and spaces, its word lengths and its repetitions. A gate learns from document labels alone
which passages matter; the document's score comes from the mean of the encoded passages, weighted
by this attention. So one spoiled part can decide about a long text, and no passage needs a label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import mix, span_hashes, text_chunks, word_spans

#: Words of a passage.
PASSAGE_WORDS = 64
#: Training uses at most this many labelled documents, those with the smallest hashes of their ids,
#: of at most this many characters each. Scoring has no limits.
MAX_TRAINING_DOCUMENTS = 6_000
MAX_TRAINING_CHARACTERS = 500_000

#: Classes of bytes whose shares describe a passage: each ASCII sign by itself, the rest by kind.
_CLASSES = np.full(256, 0)
_CLASSES[ord("a"):ord("z") + 1] = 1
_CLASSES[ord("A"):ord("Z") + 1] = 2
_CLASSES[ord("0"):ord("9") + 1] = 3
_CLASSES[128:] = 4
_CLASSES[[9, 10, 13]] = 5
_SIGNS = [k for k in range(33, 127) if not chr(k).isalnum()]
_CLASSES[_SIGNS] = np.arange(6, 6 + len(_SIGNS))
_N_CLASSES = 6 + len(_SIGNS)
FEATURES = _N_CLASSES + 6


def passage_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, features of every passage, each row's first passage) for runs of rows.

    A row without words has one passage, with all features 0.
    """
    for first, data, offsets in text_chunks(texts):
        starts, ends, rows = word_spans(data, offsets)
        counts = np.diff(rows)
        passages = np.concatenate([[0], np.cumsum(np.maximum(1, -(-counts // PASSAGE_WORDS)))])
        row = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(starts)) - rows[row]
        whose = passages[row] + place // PASSAGE_WORDS
        total, features = passages[-1], np.zeros((passages[-1], FEATURES), np.float32)
        if len(starts):
            heads = np.flatnonzero(np.concatenate([[True], whose[1:] != whose[:-1]]))
            begin, end = starts[heads], np.append(starts[heads[1:]], len(data))
            end = np.minimum(end, offsets[row[heads] + 1])
            of_byte = np.zeros(len(data) + 1, np.int64)
            np.add.at(of_byte, begin, whose[heads] - np.concatenate([[0], whose[heads[:-1]]]))
            of_byte = np.cumsum(of_byte[:-1])
            shares = np.bincount(of_byte * _N_CLASSES + _CLASSES[data], minlength=total * _N_CLASSES).reshape(total, -1)
            features[whose[heads], :_N_CLASSES] = np.sqrt(shares[whose[heads]] / np.maximum(end - begin, 1)[:, None])
            words = span_hashes(data, starts, ends)
            n = np.maximum(np.bincount(whose, minlength=total), 1)
            share = lambda which: np.bincount(whose, which, total) / n
            new_here, new_in_text = np.zeros(len(words)), np.zeros(len(words))
            new_here[np.unique(words ^ mix(whose.astype(np.uint64)), return_index=True)[1]] = 1
            new_in_text[np.unique(words ^ mix(row.astype(np.uint64)), return_index=True)[1]] = 1
            again = np.zeros(len(words))
            again[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
            features[:, _N_CLASSES:] = np.stack([share(new_here), share(new_in_text), share(again), share(ends - starts) / 10,
                                                 n / PASSAGE_WORDS, np.log1p(counts)[np.searchsorted(passages, np.arange(total), "right") - 1] / 10], 1)
            features[np.repeat(counts == 0, np.diff(passages))] = 0
        yield first, features, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class AttentionModel:
    """Weights of the encoder, the attention gate and the final score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, passages: np.ndarray, rows: np.ndarray) -> dict[str, np.ndarray]:
        w, bag = self.weights, np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        h = np.tanh(passages @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        e = np.exp(e - np.maximum.reduceat(e, rows[:-1])[bag])
        a = e / np.add.reduceat(e, rows[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, rows[:-1])
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z, "score": _sigmoid(z @ w["score"] + w["bias"])}

    def scores(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """One score from 0 to 1 per document; rows are the documents' first passages, and the end."""
        return self._forward((features - self.mean) / self.scale, rows)["score"]

    @classmethod
    def fitted(cls, features: np.ndarray, rows: np.ndarray, labels: np.ndarray, *, width: int = 16, steps: int = 400,
               rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> "AttentionModel":
        """Learns from documents' labels (0 or 1) by gradient descent on the log loss."""
        rng, size = np.random.default_rng(seed), features.shape[1]
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        rate_of = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
        weights = {"encode": draw(size, width), "encode_bias": np.zeros(width), "tanh": draw(width, width), "gate": draw(width, width),
                   "attend": draw(width), "score": np.zeros(width), "bias": np.array(np.log(rate_of / (1 - rate_of)))}
        if not len(labels):
            return cls(np.zeros(size), np.ones(size), weights)
        model = cls(features.mean(0), features.std(0) + 0.02, weights)
        x, (first, second) = (features - model.mean) / model.scale, ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            o, w = model._forward(x, rows), model.weights
            error = (o["score"] - labels) / len(labels)
            to_z = error[:, None] * w["score"]
            to_a = (to_z[o["bag"]] * o["h"]).sum(1)
            to_e = o["a"] * (to_a - np.add.reduceat(o["a"] * to_a, rows[:-1])[o["bag"]])
            to_t = to_e[:, None] * w["attend"] * o["g"] * (1 - o["t"] ** 2)
            to_g = to_e[:, None] * w["attend"] * o["t"] * o["g"] * (1 - o["g"])
            to_h = (o["a"][:, None] * to_z[o["bag"]] + to_t @ w["tanh"].T + to_g @ w["gate"].T) * (1 - o["h"] ** 2)
            slopes = {"encode": x.T @ to_h, "encode_bias": to_h.sum(0), "tanh": o["h"].T @ to_t, "gate": o["h"].T @ to_g,
                      "attend": (o["t"] * o["g"]).T @ to_e, "score": o["z"].T @ error, "bias": error.sum()}
            for k, slope in slopes.items():
                slope = slope + decay * w[k] * (w[k].ndim > 0)
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope ** 2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return model


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, features, rows in passage_features(batch.column("text")):
            data = [features[a:b].tobytes() for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, len(data)), pa.array(data, pa.binary())], ["label", "data"])


def train(documents: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fits a model on `documents` (doc_id, text) with `labels` (doc_id, label: 0 or 1).

    Null labels and ids are left out. The sample is bounded by MAX_TRAINING_DOCUMENTS and
    MAX_TRAINING_CHARACTERS. Without any labelled document all scores are 0.5.
    """
    sample = (labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_DOCUMENTS))
    rows = (documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
            .where(f"text IS NULL OR length(text) <= {MAX_TRAINING_CHARACTERS}").orderBy("doc_id", "label").select("label", "text"))
    bags = rows.mapInArrow(_encoded, "label int, data binary").toArrow()
    features = [np.frombuffer(x.as_buffer(), np.float32).reshape(-1, FEATURES) for x in bags["data"]]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in features])]).astype(int)
    return AttentionModel.fitted(np.concatenate(features) if features else np.zeros((0, FEATURES)), starts, bags["label"].to_numpy().astype(float))


def score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """(doc_id, score) for every row of `documents` (doc_id, text); higher means label 1 is likelier.

    Whole texts are rated. Null and blank texts get the score of a text without words. Repeated
    rows and rows without an id are rated like others; other columns are ignored; an empty table
    gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, rows in passage_features(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(rows) - 1), pa.array(model.scores(features, rows))],
                                                 ["doc_id", "score"])
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(documents: DataFrame, model: AttentionModel, least: float = 0.5) -> DataFrame:
    """The rows of `documents` whose text scores at least `least`, with all their columns."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, features, rows in passage_features(batch.column(at).cast(pa.string())):
                yield batch.slice(first, len(rows) - 1).filter(pa.array(model.scores(features, rows) >= least))
    return documents.mapInArrow(run, documents.schema)
