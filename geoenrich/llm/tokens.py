"""Token ids of Arrow string columns, encoding each distinct word once per Python worker."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .shingles import span_hashes, text_chunks, word_spans

#: ASCII letters, and the signs that a tokenizer may part from them. Not among these are the apostrophe,
#: which some tokenizers keep with letters (it's), and the signs that special tokens consist of.
_LETTERS, _SIGNS = np.zeros(256, bool), np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_SIGNS[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True

#: Distinct words whose ids a worker keeps; past it the worker starts anew. This changes only the cost.
MAX_WORDS = 2_000_000
#: New words encoded together, and bytes of text handled at once: they bound the memory besides.
RUN_WORDS, CHUNK_BYTES = 2_000, 1_000_000

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across ASCII white space.

    Its ids of a text are then those of the text's words one after another. Where the tokenizer also keeps
    letters and signs apart, or lower-cases, fewer different pieces are left to encode.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self._tokenizer.get_vocab_size()
        plain = all(x.content.startswith("<|") for x in self._tokenizer.get_added_tokens_decoder().values())
        splitter, normalizer = self._tokenizer.pre_tokenizer, self._tokenizer.normalizer
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.vocabulary, bool)
        if suffix:
            self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._parts = plain and splitter is not None and len(splitter.pre_tokenize_str("ab%.cd=e")) == 5
        self._lowers = plain and normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self._forget()

    def _forget(self) -> None:
        self._known = np.zeros(0, np.uint64)
        self._starts = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has."""
        found = [x.ids for x in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)

    def _run_of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, encoded as one text, which costs half as much.

        Each has one id that ends a word, if the vocabulary has such ids; otherwise they are encoded one by one.
        """
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self._ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._each(words)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self._known) > MAX_WORDS:
            self._forget()
        alpha = np.array([w.isalpha() for w in words], bool) & self._parts
        hashes = np.concatenate([hashes[alpha], hashes[~alpha]])
        ids, counts = [self._ids], []
        for which, encoded in ((alpha, self._run_of_words), (~alpha, self._each)):
            chosen = [words[k] for k in np.flatnonzero(which)]
            for k in range(0, len(chosen), RUN_WORDS):  # an encoding takes far more memory than its ids
                found = encoded(chosen[k:k + RUN_WORDS])
                ids.append(found[0])
                counts.append(found[1])
        counts = np.concatenate(counts)
        starts = len(self._ids) + np.cumsum(counts) - counts
        self._ids = np.concatenate(ids)
        order = np.argsort(hashes)
        at = np.searchsorted(self._known, hashes[order])
        self._known = np.insert(self._known, at, hashes[order])
        self._starts = np.insert(self._starts, at, starts[order])
        self._counts = np.insert(self._counts, at, counts[order])

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every piece to encode, and each row's first piece."""
        starts, ends, rows = word_spans(data, offsets)
        if not self._parts or not len(starts):
            return starts, ends, rows
        letter, sign = _LETTERS[data], _SIGNS[data]
        inside = (letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])
        inside[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False  # where a row ends, its last word does
        cuts = np.flatnonzero(inside) + 1
        starts, ends = np.sort(np.append(starts, cuts), kind="stable"), np.sort(np.append(ends, cuts), kind="stable")
        return starts, ends, np.searchsorted(starts, offsets)

    def _folded(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The text in lower case, if the tokenizer makes it so; pieces that may hold special tokens stay as they are."""
        if not self._lowers:
            return data
        out = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint8)
        for at in np.unique(np.searchsorted(starts, np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|"))), "right") - 1):
            out[starts[at]:ends[at]] = data[starts[at]:ends[at]]
        return out

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, ids of all rows, row offsets) for runs of rows; nulls count as empty texts."""
        for start, data, offsets in text_chunks(texts, CHUNK_BYTES):
            starts, ends, rows = self._pieces(data, offsets)
            words, first, place = np.unique(span_hashes(self._folded(data, starts, ends), starts, ends, lower=False), return_index=True, return_inverse=True)
            new = np.ones(len(words), bool)
            if len(self._known):
                new = self._known[np.minimum(np.searchsorted(self._known, words), len(self._known) - 1)] != words
            if new.any():
                kept = len(self._known)
                raw = data.tobytes()
                spell = lambda which: [raw[starts[k]:ends[k]].decode("utf-8", "replace") for k in first[which]]
                self._learn(words[new], spell(new))
                if len(self._known) < kept + new.sum():  # it started anew
                    self._learn(words[~new], spell(~new))
            at = np.searchsorted(self._known, words)
            begins, counts = self._starts[at][place], self._counts[at][place]
            ends_at = np.concatenate([[0], np.cumsum(counts)])
            ids = self._ids[np.arange(ends_at[-1]) + np.repeat(begins - ends_at[:-1], counts)]
            yield start, ids, ends_at[rows]


def encoder(tokenizer_file: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
