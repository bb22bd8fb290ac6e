"""Language of documents from a conditional random field over their words.

Every word of a text is labelled with a language, so a text may switch between
languages. What a word looks like (its ends, its letter trigrams, and the word
itself if it is in the lexicon of the training texts) speaks for a language;
learned transitions tie neighbouring words together. The forward-backward
algorithm gives each word's probabilities, and a document takes the language
that its words hold most of on average.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import sample_by
from ledgerflow.sources.tables import read_folder_table

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
# A chain is a run of this many words; longer texts are several chains.
CHAIN_WORDS = 64
BATCH_CHARS = 1 << 21
MAX_REMEMBERED_WORDS = 400_000
SLOT_BITS = 20


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each feature slot in ``slots``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, feature slot) of the features of each word.

    These are the word itself, its letter trigrams, its first three and its
    last three letters. ``^`` and ``$`` mark the ends of a word.
    """
    lengths = np.array([len(word) + 2 for word in words])
    starts = np.cumsum(lengths) - lengths
    text = "".join(f"^{word}$" for word in words)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    step = np.uint64(0x100000001B3)
    triples = (codes[:-2] * step + codes[1:-1]) * step + codes[2:]
    whole_triples = np.flatnonzero(owner[:-2] == owner[2:])
    fours = triples[:-1] * step + codes[3:]
    ends = np.flatnonzero((owner[:-3] == owner[3:]) & ((codes[:-3] == ord("^")) | (codes[3:] == ord("$"))))
    place = np.arange(len(codes)) - starts[owner]
    spread = (place.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    lexicon = np.add.reduceat((codes + np.uint64(77)) * spread ^ (spread >> np.uint64(29)), starts)
    mixed = np.concatenate([triples[whole_triples], fours[ends], lexicon]) * np.uint64(0x9E3779B97F4A7C15)
    owners = np.concatenate([owner[whole_triples], owner[ends], np.arange(len(words))])
    return owners, (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``values`` of equal ``rows``, for each column."""
    return np.stack([np.bincount(rows, column, minlength=size) for column in values.T], axis=1)


def forward_backward(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word probabilities (chain, word, language) and expected transition counts.

    ``scores`` are the words' log scores; ``real`` marks words, as chains are
    padded at their end.
    """
    emitted = np.exp(scores - scores.max(axis=2, keepdims=True))
    moves = np.exp(transitions)
    forward, backward = emitted.copy(), np.ones_like(emitted)
    forward[:, 0] /= forward[:, 0].sum(axis=1, keepdims=True)
    length = scores.shape[1]
    for t in range(1, length):
        forward[:, t] *= forward[:, t - 1] @ moves
        forward[:, t] /= forward[:, t].sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(length - 2, -1, -1):
        ahead = emitted[:, t + 1] * backward[:, t + 1]
        onward = ahead @ moves.T
        pair_total = (forward[:, t] * onward).sum(axis=1, keepdims=True)
        expected += moves * ((forward[:, t] * real[:, t + 1, None] / pair_total).T @ ahead)
        backward[:, t] = np.where(real[:, t + 1, None], onward / onward.sum(axis=1, keepdims=True), 1.0)
    joint = forward * backward
    return joint / joint.sum(axis=2, keepdims=True), expected


def fit(texts: list[str], languages: list[str], rounds: int = 30, run_words: int = 40) -> LanguageModel:
    """Learn weights and transitions from texts of known language.

    The texts are cut into runs of ``run_words`` words, which are shuffled and
    joined, so that chains switch language and transitions can be learned.
    """
    names = tuple(sorted(set(languages)))
    numbers: dict[str, int] = {}
    runs = []
    for text, language in zip(texts, languages, strict=True):
        words = np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(text.lower())], dtype=np.int64)
        runs += [(words[i : i + run_words], names.index(language)) for i in range(0, len(words), run_words)]
    if not runs:
        return LanguageModel((), np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros((0, 0)))
    order = np.random.default_rng(7).permutation(len(runs))
    ids = np.concatenate([runs[i][0] for i in order])
    labels = np.concatenate([np.full(len(runs[i][0]), runs[i][1]) for i in order])
    chains = -(-len(ids) // CHAIN_WORDS)
    ids, labels = (np.resize(x, chains * CHAIN_WORDS).reshape(chains, CHAIN_WORDS) for x in (ids, labels))

    rows, slots = word_features(list(numbers))
    slots, columns = np.unique(slots, return_inverse=True)
    size = len(names)
    truth = np.eye(size)[labels]
    seen_moves = np.einsum("cti,ctj->ij", truth[:, :-1], truth[:, 1:])
    real = np.ones(ids.shape, dtype=bool)
    weights, transitions = np.zeros((len(slots), size)), np.zeros((size, size))
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        scores = _sums(rows, weights[columns], len(numbers))
        found, expected = forward_backward(scores[ids], real, transitions)
        gap = (truth - found).reshape(-1, size)
        by_word = _sums(ids.ravel(), gap, len(numbers))
        slope = _sums(columns, by_word[rows], len(slots)) / len(gap) - 1e-7 * weights
        move_slope = (seen_moves - expected) / len(gap) - 1e-5 * transitions
        squares += slope**2
        move_squares += move_slope**2
        weights += 0.3 * slope / np.sqrt(squares)
        transitions += 0.3 * move_slope / np.sqrt(move_squares)
    return LanguageModel(names, slots, weights.astype(np.float32), transitions)


class WordMemory:
    """Scores of the words met so far; row 0 stands for padding."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.weights = np.zeros((1 << SLOT_BITS, len(model.languages)), np.float32)
        self.weights[model.slots] = model.weights
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1, len(self.model.languages)))

    def ids(self, texts_words: list[list[str]]) -> np.ndarray:
        if len(self.rows) > MAX_REMEMBERED_WORDS:
            self.clear()
        new = list(set().union(*texts_words) - self.rows.keys())
        if new:
            first = len(self.rows) + 1
            self.rows.update(zip(new, range(first, first + len(new)), strict=True))
            rows, slots = word_features(new)
            self.scores = np.concatenate([self.scores, _sums(rows, self.weights[slots], len(new))])
        return np.array([self.rows[word] for words in texts_words for word in words], dtype=np.int64)


def _batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def predict(texts: Iterable[str | None], memory: WordMemory) -> Iterator[tuple[str, float]]:
    """(language, its share of the text's words) for each whole text."""
    model = memory.model
    for batch in _batches(texts):
        words = [WORD.findall(text.lower()) for text in batch]
        words = [found if any(map(str.isalpha, text)) else [] for text, found in zip(batch, words, strict=True)]
        counts = np.array([len(found) for found in words])
        if not model.languages or not counts.sum():
            yield from ((UNKNOWN, 0.0) for _ in batch)
            continue
        chains = -(-counts // CHAIN_WORDS)
        starts = np.cumsum(chains) - chains
        place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        ids = np.zeros(chains.sum() * CHAIN_WORDS, dtype=np.int64)
        ids[np.repeat(starts * CHAIN_WORDS, counts) + place] = memory.ids(words)
        ids = ids.reshape(-1, CHAIN_WORDS)
        real = ids > 0
        found, _ = forward_backward(memory.scores[ids], real, model.transitions)
        by_chain = (found * real[:, :, None]).sum(axis=1)
        owner = np.repeat(np.arange(len(batch)), chains)
        shares = np.stack([np.bincount(owner, by_chain[:, k], minlength=len(batch)) for k in range(by_chain.shape[1])], axis=1)
        shares /= np.maximum(counts, 1)[:, None]
        best = shares.argmax(axis=1)
        for i, n in enumerate(counts):
            yield (model.languages[best[i]], min(1.0, float(shares[i, best[i]]))) if n else (UNKNOWN, 0.0)


def fit_on_documents(docs: DataFrame, max_per_language: int = 200) -> LanguageModel:
    """Learn from documents with a known ``lang``.

    At most ``max_per_language`` documents of each language are read, those
    whose id has the smallest hashes.
    """
    known = docs.where("lang is not null").select("doc_id", "lang")
    chosen = sample_by(known, "lang", max_per_language).select("doc_id", F.col("lang").alias("known"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "known").collect()
    return fit([row.text or "" for row in rows], [row.known for row in rows])


def detected_language(text: Column | str, model: LanguageModel) -> Column:
    """Column struct(lang, score): language of each whole text, ``und`` without letters."""

    @F.pandas_udf("lang string, score double")
    def detect(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = WordMemory(model)
        for part in parts:
            yield pd.DataFrame(list(predict(part, memory)), columns=["lang", "score"])

    return detect(text)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, judged by its whole text.

    A third of the ids is held out: the model learns from the others only.
    Columns: doc_id, held_out, lang_pred (``und`` for NULL or letterless text),
    score (share of the words that are in that language, 0 to 1).
    """
    docs = read_folder_table(spark, folder, "documents")
    held_out = F.expr("crc32(cast(doc_id as string)) % 3 = 1")
    model = fit_on_documents(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), detected_language("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
