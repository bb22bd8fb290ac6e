"""Ids of words put together equal those of the whole text."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from ledgerflow.llm.tokens import WordTokenizer, default_tokenizer, tokenizer_json

PIECES = (
    ["a", "É", "é", "ab", "WE'LL", "i'm", "'", "'s", "'S", "'re", "!", "_", "-", "’s", "1", "²", "½", "٣", "漢", "字", "😀"]
    + [" ", " ", " ", "\n", "\t", "\x00", "\x0b", "\x1c", "\x85", " ", "​", " ", "﻿", "̀", "क्", "ก็"]
    + ["Σ", "σ", "ς", "İ", "ß", "ﬁ", "ǅ", "ŉ", "K", "ſ", "Å", "<|endoftext|>", "<|"]
)


def test_ids_equal_those_of_whole_texts():
    draw = random.Random(3)
    definition = tokenizer_json(default_tokenizer())
    words, whole = WordTokenizer(definition), Tokenizer.from_str(definition)
    texts = ["", " ", "word " * 5000, *("".join(draw.choices(PIECES, k=draw.randrange(12))) for _ in range(20_000))]
    for first in range(0, len(texts), 500):
        part = texts[first : first + 500]
        found = [np.frombuffer(ids, dtype=words.dtype).tolist() for ids in words.encode(part)]
        assert found == [whole.encode(text, add_special_tokens=False).ids for text in part]
    assert words.encode([]) == [] and words.encode(["", " "]) == [b"", b""]
