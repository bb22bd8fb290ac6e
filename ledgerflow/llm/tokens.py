"""Fast tokenising of whole texts with a published tokenizer file."""

from __future__ import annotations

import functools
import os
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker process keeps them between tasks, in about 60 MB.
MAX_REMEMBERED_WORDS = 250_000
# What the tokenizer parts from the letters and digits around it.
MARKS = r"('s|'t|'re|'ve|'m|'ll|'d|[^\s\x0B\x{85}\p{Z}\p{L}\p{N}]+)"
# Byte-level models write a byte as the character of that number, or if it doesn't
# print, as one of the characters from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [byte for byte in range(256) if byte not in _PRINTED]
_LETTERS = [chr(byte if byte in _PRINTED else 256 + _HIDDEN.index(byte)) for byte in range(256)]


def _prepared(text: str) -> tuple[str, bool]:
    """The text, and whether its marks can be cut off before it is tokenized.

    Case is dropped then, so that fewer words are different. Texts with special
    tokens, characters that would be composed, or a capital sigma stay whole.
    """
    if "<|" in text or "\N{GREEK CAPITAL LETTER SIGMA}" in text or not unicodedata.is_normalized("NFC", text):
        return text, False
    return text.lower().replace("\n", " "), True


def tokenizer_json(path: str) -> str:
    """Contents of a tokenizer file, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The word-based tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Tokenizes the different words of texts once and remembers their ids.

    Only for byte-level tokenizers that drop case and white space and treat words,
    numbers and marks on their own; the ids then equal those of the whole text. Ids
    are kept as little-endian bytes, two or four to an id.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        if word.isalpha() and (word.islower() if word.isascii() else word == word.lower() and unicodedata.is_normalized("NFC", word)):
            # Nothing is left to normalize or split here.
            letters = word if word.isascii() else "".join(map(_LETTERS.__getitem__, word.encode()))
            ids = [token.id for token in self.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = self.words[word] = struct.pack(f"<{len(ids)}{self.code}", *ids)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if len(self.words) > MAX_REMEMBERED_WORDS:
            self.words.clear()
        prepared = [_prepared(text) for text in texts]
        column, cut = pa.array([text for text, _ in prepared], pa.large_string()), pa.array([cut for _, cut in prepared], pa.bool_())
        parted = pc.if_else(cut, pc.replace_substring_regex(column, MARKS, r" \1 "), column)
        words = pc.split_pattern(parted, " ")
        coded = words.flatten().dictionary_encode()
        known = self.words
        ids = [known.get(word) or self._word(word) for word in coded.dictionary.to_pylist()]
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, places, data = joined.buffers()
        if data is None:
            return [b""] * len(texts)
        edges = np.frombuffer(places, dtype=np.int64)[words.offsets.to_numpy()].tolist()
        view = memoryview(data)
        return [bytes(view[low:high]) for low, high in zip(edges[:-1], edges[1:], strict=True)]


@functools.lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so words are remembered."""
    return WordTokenizer(definition)
