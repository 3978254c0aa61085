"""The word encoder against the tokenizer itself. The texts are made up to try what sets words apart."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from geoenrich.llm.jobs import tokenizer_file
from geoenrich.llm.tokens import WordEncoder

ODD = ["a^b ^ ~x `` {} = @ \\ ^", "̀abc x́ é% %̸", "<|endoftext|> <|ENDOFTEXT|> A<|endoftext|>%b B<|startoftext|>.", "", " \n\t", "日本^語 ~ `",
       "İstanbul ǅ ﬁn K ß", "a b c​d", "x'll 'S it's !'s %'re a%'b '", "%b", "a%", "≠x a≠", "a_b-c/d1.5e3,f", "x<|endoftext|", "Ω%ω. Σς", "word" * 500]


@pytest.mark.parametrize("run", [3, 2_000])
def test_ids_equal_the_tokenizers(monkeypatch, run):
    monkeypatch.setattr("geoenrich.llm.tokens.RUN_WORDS", run)
    rng = random.Random(8)
    letters = "aAbeE.,%é'1<| \n"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(500)]
    tokenizer, encoder = Tokenizer.from_file(tokenizer_file()), WordEncoder(tokenizer_file())
    for _ in range(2):  # the second time from what it has learnt
        for first, ids, offsets in encoder.encode(pa.array([*texts, None])):
            for k in range(len(offsets) - 1):
                text = [*texts, ""][first + k]
                assert ids[offsets[k]:offsets[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
