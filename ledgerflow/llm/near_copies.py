"""Near copies: documents whose sets of word n-grams have a high Jaccard similarity.

Texts with the same words count as one. MinHash values, banded, bring together
the texts that may be similar. Their pairs are then compared value by value: a
pair is dropped as soon as the posterior probability that it reaches the
threshold falls below a tolerance. What remains is verified on the n-gram sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.tables import hash_filter, keep, where_in_filter, without_ids
from ledgerflow.sources.tables import read_folder_table

NGRAM_WORDS = 5
SIMILARITY = 0.8
# A pair at the threshold shares none of 32 bands of 5 values with odds of 3e-6.
BANDS = 32
BAND_VALUES = 5
# MinHash values compared at a time, and the least probability to go on.
STEP_VALUES = 32
TOLERANCE = 1e-6
BATCH_ROWS = 256
# Words are hashed in stretches of about so many bytes, however long a text is.
STRETCH_BYTES = 1 << 17
# Candidates are compared in blocks of so many documents.
BLOCK_ROWS = 1024
FEATURES_AT_ONCE = 1024

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 32, BANDS * BAND_VALUES, dtype=np.uint32) | np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _hash_stretch(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, hash) of every word in ``data``."""
    letters = np.flatnonzero(~_SPACES[data])
    if not len(letters):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    first = np.flatnonzero(np.diff(letters, prepend=-2) > 1)
    place = np.arange(len(letters)) - np.repeat(first, np.diff(first, append=len(letters)))
    spread = (place.astype(np.uint64) + np.uint64(1)) * _MIX
    spread ^= spread >> np.uint64(29)
    hashes = np.add.reduceat((data[letters].astype(np.uint64) + np.uint64(1)) * (spread | np.uint64(1)), first) * _MIX
    return letters[first], hashes ^ (hashes >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every word, in order; case doesn't count."""
    parts = [(text or "").lower().encode("utf-8", "surrogatepass") + b" " for text in texts]
    ends = np.cumsum([len(part) for part in parts])
    joined = b"".join(parts)
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    start = 0
    while start < len(joined):
        # Every text ends with a space, so a stretch never ends within a word.
        end = joined.find(b" ", min(start + STRETCH_BYTES, len(joined) - 1)) + 1
        found, hashed = _hash_stretch(np.frombuffer(joined, np.uint8, end - start, start))
        places.append(found + start)
        hashes.append(hashed)
        start = end
    return np.searchsorted(ends, np.concatenate(places), side="right"), np.concatenate(hashes)


def ngram_hashes(owner: np.ndarray, words: np.ndarray, size: int = NGRAM_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every n-gram; texts with fewer words are one n-gram."""
    counts = np.bincount(owner) if len(owner) else np.empty(0, np.int64)
    ends = np.cumsum(counts)
    lengths = np.maximum(counts - size + 1, np.minimum(counts, 1))
    texts = np.repeat(np.arange(len(counts)), lengths)
    starts = np.arange(len(texts)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + (ends - counts)[texts]
    mixed = np.zeros(len(texts), dtype=np.uint64)
    for step in range(size):
        at = starts + step
        inside = at < ends[texts]
        mixed = mixed * np.uint64(0x100000001B3) + np.where(inside, words[np.minimum(at, max(len(words) - 1, 0))], np.uint64(1))
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return texts, mixed ^ (mixed >> np.uint64(32))


def minhashes(texts: np.ndarray, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text numbers, their MinHash values); texts without words are left out."""
    present, first = np.unique(texts, return_index=True)
    short = ngrams.astype(np.uint32)
    values = np.empty((len(present), len(_MULTIPLIERS)), dtype=np.uint32)
    for i, multiplier in enumerate(_MULTIPLIERS if len(present) else ()):
        values[:, i] = np.minimum.reduceat(short * multiplier, first)
    return present, values


def _band_keys(values: np.ndarray) -> np.ndarray:
    banded = values.reshape(len(values), BANDS, BAND_VALUES).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2]).copy()
    for i in range(BAND_VALUES):
        keys = (keys ^ banded[:, :, i]) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, words (hash of all words, NULL without any), bands (keys)."""
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH_ROWS):
            batch = whole.slice(start, BATCH_ROWS)
            owner, words = word_hashes(batch.column("text").to_pylist())
            present, values = minhashes(*ngram_hashes(owner, words))
            edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            same: list[bytes | None] = [None] * batch.num_rows
            for row in present:
                same[row] = hashlib.blake2b(words[edges[row] : edges[row + 1]].tobytes(), digest_size=16).digest()
            counts = np.zeros(batch.num_rows + 1, dtype=np.int32)
            counts[present + 1] = BANDS
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(_band_keys(values).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(same, pa.binary()), bands], names=["doc_id", "words", "bands"]
            )


def least_matches(compared: int, similarity: float, tolerance: float) -> int:
    """Fewest equal MinHash values among ``compared`` with which a pair stays.

    With every similarity equally likely at first, the probability of at least
    ``similarity`` after m matches is that of at most m hits in compared + 1 draws.
    """
    total = 0.0
    for matches in range(compared + 1):
        total += math.comb(compared + 1, matches) * similarity**matches * (1 - similarity) ** (compared + 1 - matches)
        if total >= tolerance:
            return matches
    return compared


def similar_pairs(texts: list[str | None], left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Matrix that marks the pairs (left, right) of texts at or above ``similarity``."""
    owners, ngrams = ngram_hashes(*word_hashes(texts))
    _, values = minhashes(owners, ngrams)
    matches = np.zeros((len(left), len(right)), dtype=np.int16)
    for i in range(STEP_VALUES):
        matches += values[left, i][:, None] == values[right, i]
    a, b = np.nonzero(matches >= least_matches(STEP_VALUES, similarity, TOLERANCE))
    found = matches[a, b]
    for first in range(STEP_VALUES, values.shape[1], STEP_VALUES):
        step = slice(first, first + STEP_VALUES)
        for part in range(0, len(a), 1 << 18):
            rows = slice(part, part + (1 << 18))
            found[rows] += (values[left[a[rows]], step] == values[right[b[rows]], step]).sum(axis=1, dtype=np.int16)
        stays = found >= least_matches(first + STEP_VALUES, similarity, TOLERANCE)
        a, b, found = a[stays], b[stays], found[stays]
    result = np.zeros(matches.shape, dtype=bool)
    if not len(a):
        return result

    # Exact sizes of the common parts, counted over the n-grams that texts share.
    used = np.zeros(len(texts), dtype=bool)
    used[left[a]] = used[right[b]] = True
    pairs = np.unique(np.stack([owners[used[owners]].astype(np.uint64), ngrams[used[owners]]]), axis=1)
    owner, (_, feature, texts_with) = pairs[0].astype(np.int64), np.unique(pairs[1], return_inverse=True, return_counts=True)
    sizes = np.bincount(owner, minlength=len(texts))
    shared = texts_with > 1
    column = (np.cumsum(shared) - 1)[feature]
    common = np.zeros(matches.shape, dtype=np.float32)
    for first in range(0, int(shared.sum()), FEATURES_AT_ONCE):
        here = shared[feature] & (column >= first) & (column < first + FEATURES_AT_ONCE)
        has = np.zeros((len(texts), min(FEATURES_AT_ONCE, int(shared.sum()) - first)), dtype=np.float32)
        has[owner[here], column[here] - first] = 1
        common += has[left] @ has[right].T
    overlap = common[a, b]
    result[a, b] = overlap >= similarity * (sizes[left[a]] + sizes[right[b]] - overlap) - 1e-6
    return result


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest member of each text's component in a symmetric matrix of links."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _compare(group: pa.Table) -> pa.Table:
    """Links and roots of the documents of one group of candidates.

    Documents are only compared within their component ``near``: all with each
    other where ``side`` is 0, else those of side 1 with those of side 2.
    """
    near, side = group.column("near").to_numpy(), group.column("side").to_numpy()
    order = np.argsort(near, kind="stable")
    ids, copies = group.column("doc_id").to_numpy(), group.column("copies").to_numpy()
    texts = group.column("text")
    links, roots = np.zeros(len(ids), dtype=np.int64), ids.copy()
    for rows in np.split(order, np.flatnonzero(np.diff(near[order])) + 1):
        if len(rows) < 2:
            continue
        members = texts.take(pa.array(rows)).to_pylist()
        left, right = np.flatnonzero(side[rows] == 1), np.flatnonzero(side[rows] == 2)
        everyone = np.arange(len(rows))
        linked = np.zeros((len(rows), len(rows)), dtype=bool)
        if side[rows[0]]:
            linked[np.ix_(left, right)] = similar_pairs(members, left, right, SIMILARITY)
            linked |= linked.T
        else:
            linked = similar_pairs(members, everyone, everyone, SIMILARITY)
            np.fill_diagonal(linked, False)
        links[rows] = linked @ copies[rows]
        roots[rows] = ids[rows[_roots(linked)]]
    return pa.table({"doc_id": ids, "links": links, "root": roots})


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, links.

    ``links`` counts the other documents whose sets of five-word n-grams have a
    Jaccard similarity of at least 0.8 with the document's. ``class_id`` is the
    smallest doc_id among the documents that such links connect. A text of fewer
    than five words is one n-gram. Documents without words, NULL texts included,
    have no links. Rows with a NULL doc_id are left out; rows that repeat under
    one doc_id with equal texts count as copies of each other.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = keep(docs.mapInArrow(_sketch, "doc_id long, words binary, bands array<long>"), "sketches")
    texts = keep(
        sketches.where("words is not null")
        .groupBy("words")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    banded = texts.select("first_id", F.explode("bands").alias("band"))
    shared = keep(
        banded.groupBy("band").agg(F.min("first_id").alias("leader"), F.max("first_id").alias("last")).where("leader < last"),
        "shared-bands",
    )
    # Most bands occur once; a bitmap of the others keeps them out of the join.
    often = where_in_filter(banded, F.col("band"), hash_filter(shared, F.col("band")))
    candidates = components(often.join(shared, "band").select(F.col("first_id").alias("a"), F.col("leader").alias("b")))
    placed = candidates.unionByName(candidates.select(F.col("b").alias("a"), "b").distinct()).withColumnsRenamed(
        {"a": "doc_id", "b": "near"}
    )
    # Components larger than a block are split into parts, and all parts of a
    # component meet in pairs. The small ones are compared several to a group.
    sizes = placed.groupBy("near").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    groups = -(-placed.count() // BLOCK_ROWS) or 1
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    members = keep(
        placed.join(sizes, "near")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            "doc_id",
            "near",
            F.expr("case when own = other then 0 when own < other then 1 else 2 end").alias("side"),
            F.when(F.col("parts") == 1, F.pmod(F.xxhash64("near"), F.lit(groups)))
            .otherwise(F.xxhash64("near", F.least("own", "other"), F.greatest("own", "other")))
            .alias("group"),
        )
        .join(texts.select(F.col("first_id").alias("doc_id"), "copies"), "doc_id"),
        "candidates",
    )
    suspects = where_in_filter(docs, F.col("doc_id"), hash_filter(members, F.col("doc_id")))
    compared = keep(
        suspects.join(members, "doc_id").groupBy("group").applyInArrow(_compare, "doc_id long, links long, root long"),
        "compared",
    )
    classes = components(compared.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("doc_id").agg(F.sum("links").alias("links"))
    by_text = keep(
        texts.select("words", "first_id", "copies")
        .join(links.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .join(classes.withColumnsRenamed({"a": "first_id", "b": "class_id"}), "first_id", "left")
        .select(
            "words",
            F.coalesce("class_id", "first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        ),
        "text-classes",
    )
    wordless = sketches.where("words is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("links")
    )
    return (
        sketches.where("words is not null").join(by_text, "words").select("doc_id", "class_id", "links").unionByName(wordless)
    )


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents; see :func:`near_copies`."""
    return near_copies(read_folder_table(spark, folder, "documents"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document, the one with the smallest id, of each class.

    Documents without words, NULL texts included, and those without a doc_id stay.
    """
    dropped = keep(near_copies(docs).where("doc_id != class_id").select("doc_id").distinct(), "dropped-near-copies")
    return without_ids(docs, dropped)
