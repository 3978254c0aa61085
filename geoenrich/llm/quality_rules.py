"""Decides by readable rules which documents stay, with rules learnt from labelled documents.

Each document is first reduced to counts: words, signs, repeated lines and the like. A decision list
is then learnt from labels by sequential covering: a rule grows by the threshold that best tells bad
documents from good ones, until it covers no good one; it is pruned on documents it hasn't seen; the
documents it covers are set aside, and the next rule starts. The list becomes one CASE expression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shingles import mix, span_hashes, text_chunks, word_spans

#: Learning uses at most this many labelled documents, those with the smallest hashes of their ids.
MAX_TRAINING_DOCUMENTS = 20_000
#: A rule must be right about this share of the unseen documents it covers.
LEAST_PRECISION = 0.9

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words", "n_capitals", "n_marks"]

#: What rules may test, as SQL over the counts.
MEASURES = {
    "characters per word": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "share of repeated lines": "n_dup_lines / greatest(n_lines, 1)",
    "share of words in repeated runs": "n_repeat_words / greatest(n_words, 1)",
    "share of distinct words": "n_distinct_words / greatest(n_words, 1)",
    "share of capitals": "n_capitals / greatest(word_chars, 1)",
    "marks per word": "n_marks / greatest(n_words, 1)",
}


def _class(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


_SYMBOLS, _CAPITALS, _MARKS = _class(b"#*$%&|<>"), _class(bytes(range(65, 91))), _class(b"!?.,;:")
_SPACES = _class(b" \t\n\v\f\r")


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is the first of its kind in its row, and whether its row holds it again."""
    _, first, kind, times = np.unique(keys ^ mix(rows.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True)
    new = np.zeros(len(keys), bool)
    new[first] = True
    return new, times[kind] > 1


def text_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, one row of COUNTS per text) for runs of texts."""
    for start, data, offsets in text_chunks(texts):
        size = len(offsets) - 1

        def per_row(of_byte: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(of_byte)])[offsets])

        starts, ends, rows = word_spans(data, offsets)
        words, row = span_hashes(data, starts, ends, lower=False), np.repeat(np.arange(size), np.diff(rows))
        new_words, _ = _repeats(words, row)

        inside = np.flatnonzero(row[2:] == row[:-2]) if len(row) > 2 else np.zeros(0, np.int64)
        runs = mix(mix(mix(words[inside]) + words[inside + 1]) + words[inside + 2])
        again = inside[_repeats(runs, row[inside])[1]]
        repeated = np.zeros(len(words), bool)
        for k in range(3):
            repeated[again + k] = True

        from_ = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
        from_ = from_[from_ < len(data)]
        to = np.append(from_[1:], len(data)) if len(from_) else from_
        to = to - (data[to - 1] == 10)
        solid = np.concatenate([[0], np.cumsum(~_SPACES[data])])
        spoken = solid[to] > solid[from_]
        from_, to = from_[spoken], to[spoken]
        line_row = np.searchsorted(offsets, from_, "right") - 1
        new_lines, _ = _repeats(span_hashes(data, from_, to, lower=False), line_row)

        count = lambda which, flags: np.bincount(which[flags], minlength=size)
        yield start, np.stack([
            np.diff(rows), per_row(~_SPACES[data] & ((data & 0xC0) != 0x80)), per_row(_SYMBOLS[data]), count(line_row, ~new_lines),
            count(row, repeated), np.bincount(line_row, minlength=size), count(row, new_words), per_row(_CAPITALS[data]), per_row(_MARKS[data])], 1)


def with_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, *COUNTS) of every row of `documents` (doc_id, text); a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, counts in text_counts(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(counts)), *map(pa.array, counts.T.astype(np.int64))], ["doc_id", *COUNTS])
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Texts that no rule needs to judge: under 50 words, or over half of them in repeated runs."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


@dataclass(frozen=True)
class Test:
    """One threshold: the measure is at least `value`, or below it."""

    measure: str
    at_least: bool
    value: float

    def holds(self, measures: dict[str, np.ndarray]) -> np.ndarray:
        return (measures[self.measure] >= self.value) == self.at_least

    def condition(self) -> Column:
        found = F.expr(MEASURES[self.measure])
        return found >= self.value if self.at_least else found < self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<'} {self.value:.4g}"


Rule = tuple[Test, ...]


def _covers(rule: Rule, measures: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([t.holds(measures) for t in rule] or [np.ones(len(next(iter(measures.values()))), bool)])


def _best_test(measures: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Test | None]:
    """The threshold that gains most: bad documents kept, times how much likelier bad ones become."""
    best, before = (1e-9, None), np.log2(bad.mean())
    for name, values in measures.items():
        order = np.argsort(values, kind="stable")
        sorted_, wrong = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(sorted_[1:] > sorted_[:-1]) + 1
        below, total = wrong[cut - 1], wrong[-1]
        for at_least, p, n in ((False, below, cut), (True, total - below, len(values) - cut)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
            if len(gain) and gain.max() > best[0]:
                k = cut[gain.argmax()]
                best = gain.max(), Test(name, at_least, float((sorted_[k - 1] + sorted_[k]) / 2))
    return best


def learn(measures: dict[str, np.ndarray], bad: np.ndarray, seed: int = 5) -> list[Rule]:
    """Rules that cover bad documents, the first found first. Two thirds of the documents grow rules, the rest prune them."""
    grows, rules = np.random.default_rng(seed).random(len(bad)) < 2 / 3, []
    left = np.ones(len(bad), bool)
    pick = lambda which: {k: v[which] for k, v in measures.items()}
    while (left & grows & bad).any():
        rule, now = (), left & grows
        while not bad[now].all():
            _, test = _best_test(pick(now), bad[now])
            if test is None:
                break
            rule += (test,)
            now = now & test.holds(measures)
        worth = []
        for length in range(1, len(rule) + 1):
            seen = _covers(rule[:length], measures) & left & ~grows
            p, n = int((seen & bad).sum()), int((seen & ~bad).sum())
            worth.append(((p - n) / max(p + n, 1), p / max(p + n, 1)))
        if not worth:
            break
        length = int(np.argmax([w[0] for w in worth]))
        if worth[length][1] < LEAST_PRECISION:
            break
        rules.append(rule[:length + 1])
        left &= ~_covers(rules[-1], measures)
    return rules


def train(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learns rules from `documents` (doc_id, text) and `labels` (doc_id, label: 0 bad, 1 good).

    Null ids and labels are left out, as are documents that fail without any rule. The sample is bounded
    by MAX_TRAINING_DOCUMENTS. Without bad documents there are no rules.
    """
    sample = (labels.where("label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(MAX_TRAINING_DOCUMENTS))
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = with_counts(chosen).where(~base_failed()).join(F.broadcast(sample), "doc_id").orderBy("doc_id", "label", *COUNTS)
    found = rows.select("label", *[F.expr(sql).alias(name) for name, sql in MEASURES.items()]).toArrow()
    return learn({name: found[name].to_numpy() for name in MEASURES}, found["label"].to_numpy() == 0)


def verdict(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that holds for a document's counts, null where none does."""
    case = F
    for number, rule in enumerate(rules, 1):
        case = case.when(reduce(and_, [test.condition() for test in rule]), F.lit(number))
    return case if rules else F.lit(None).cast("int")


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, *COUNTS, base_failed, kept, rule) of every row of `documents` (doc_id, text).

    `kept` is false where `base_failed` is true or a rule holds; `rule` is that rule's number. Null
    and blank texts have no words and fail. Repeated rows and null ids are judged like others;
    other columns are ignored; an empty table gives an empty result.
    """
    judged = with_counts(documents).withColumn("base_failed", base_failed())
    judged = judged.withColumn("rule", F.when(~F.col("base_failed"), verdict(rules)))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule")
