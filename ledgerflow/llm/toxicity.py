"""Toxicity scores from a linear classifier over character n-grams.

A document is the set of its character n-grams. Each n-gram counts with its
naive Bayes log-count ratio (how much more often toxic documents hold it than
others do), and a logistic regression learns how to weigh these ratios.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import sample_by
from ledgerflow.sources.tables import read_folder_table

NGRAM_SIZES = (5,)
SLOT_BITS = 20
MIN_SCORE = 0.3
# Texts of at most this many characters are scored together.
BATCH_CHARS = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by n-gram slot; n-grams in other slots weigh nothing."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def _presence(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document number, n-gram slot) of every n-gram a text holds, each once.

    With ``wanted``, a flag by slot, only n-grams in flagged slots are returned.
    """
    lower = [text.lower() for text in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(lower)), [len(text) for text in lower])
    pairs = []
    mixed = codes.copy()
    for size in range(2, max(NGRAM_SIZES) + 1):
        if len(codes) < size:
            break
        mixed = mixed[:-1] * np.uint64(0x100000001B3) + codes[size - 1 :]
        if size not in NGRAM_SIZES:
            continue
        slots = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        at = np.arange(len(slots)) if wanted is None else np.flatnonzero(wanted[slots])
        at = at[owner[at] == owner[at + size - 1]]
        pairs.append((owner[at] << SLOT_BITS) | slots[at])
    unique = np.unique(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
    return unique >> SLOT_BITS, unique & ((1 << SLOT_BITS) - 1)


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


def fit(texts: list[str], toxic: np.ndarray, min_docs: int = 3, min_ratio: float = 1.0, rounds: int = 150) -> ToxicityModel:
    """Learn from labelled texts; ``toxic`` holds 0 or 1 for each.

    N-grams found in fewer than ``min_docs`` texts, or whose log-count ratio is
    within ``min_ratio`` of 0, are left out. Without both labels the model
    scores every text alike.
    """
    toxic = np.asarray(toxic, dtype=np.float64)
    if len(toxic) == 0 or toxic.min() == toxic.max():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 20.0 * float(toxic.mean() - 0.5) if len(toxic) else -20.0)
    counts = np.zeros((2, 1 << SLOT_BITS))
    # Slots by document, and how many each document has: half the size of pairs.
    seen, held, first = [], [], 0
    for batch in _batches(texts):
        docs, slots = _presence(batch)
        for label in (0, 1):
            counts[label] += np.bincount(slots[toxic[docs + first] == label], minlength=1 << SLOT_BITS)
        seen.append(slots.astype(np.int32))
        held.append(np.bincount(docs, minlength=len(batch)))
        first += len(batch)
    smoothed = counts + 1.0
    ratio = np.log(smoothed[1] / (toxic.sum() + 2)) - np.log(smoothed[0] / ((1 - toxic).sum() + 2))
    wanted = (counts.sum(axis=0) >= min_docs) & (np.abs(ratio) >= min_ratio)
    column = np.cumsum(wanted) - 1
    owners = np.split(np.arange(first, dtype=np.int32), np.cumsum([len(part) for part in held])[:-1])
    docs = np.concatenate([np.repeat(own, part)[wanted[slots]] for own, part, slots in zip(owners, held, seen)])
    slots = np.concatenate([slots[wanted[slots]] for slots in seen])
    columns, values = column[slots], ratio[slots]
    weights = _logistic(docs, columns, values, toxic, int(wanted.sum()), rounds)
    return ToxicityModel(np.flatnonzero(wanted), weights[:-1] * ratio[wanted], float(weights[-1]))


def _logistic(docs, columns, values, toxic, width: int, rounds: int, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression on sparse rows by Adam; the last weight is the bias."""
    weights = np.zeros(width + 1)
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, rounds + 1):
        margin = np.bincount(docs, values * weights[columns], minlength=len(toxic)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(columns, values * error[docs], minlength=width), error.sum())
        slope[:-1] += penalty * weights[:-1] / max(width, 1)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def score_texts(texts: Iterable[str | None], model: ToxicityModel) -> np.ndarray:
    """Probability of the toxic label for each whole text."""
    by_slot = np.zeros(1 << SLOT_BITS, np.float32)
    by_slot[model.slots] = model.weights
    wanted = by_slot != 0
    scores = [np.empty(0)]
    for batch in _batches(texts):
        docs, slots = _presence(batch, wanted)
        margin = np.bincount(docs, by_slot[slots], minlength=len(batch)) + model.bias
        scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
    return np.concatenate(scores)


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_toxic: int = 1500, max_other: int = 3000) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic 0 or 1) marks.

    At most ``max_toxic`` toxic and ``max_other`` other documents are read, those
    whose id has the smallest hashes, so the fit costs the same at any corpus size.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    chosen = sample_by(marked.where("toxic = 1"), "toxic", max_toxic).unionByName(
        sample_by(marked.where("toxic = 0"), "toxic", max_other)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic").collect()
    return fit([row.text or "" for row in rows], np.array([row.toxic for row in rows], dtype=float))


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Column with the toxicity, 0 to 1, of each whole text; NULL counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts, model))

    return score(text)


def learnable(labels: DataFrame) -> DataFrame:
    """Labels outside the fixed quarter of ids that is held out for testing."""
    return labels.where("crc32(cast(doc_id as string)) % 4 != 2")


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.

    Columns: doc_id, held_out (the document took no part in learning), score (0
    to 1), predicted (1 from a score of 0.3). NULL and empty texts are scored
    like any text without n-grams.
    """
    docs = read_folder_table(spark, folder, "documents")
    model = fit_on_labels(docs, learnable(read_folder_table(spark, folder, "labels")))
    return docs.select(
        "doc_id",
        F.expr("crc32(cast(doc_id as string)) % 4 = 2").alias("held_out"),
        toxicity_score("text", model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without those that score as toxic; labels come from ``folder``."""
    model = fit_on_labels(docs, learnable(read_folder_table(spark, folder, "labels")))
    return docs.where(toxicity_score("text", model) < MIN_SCORE)
