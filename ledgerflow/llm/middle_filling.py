"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at the ends of two of its units (words with the white space before
them). The cuts are given as counts of units. A Fenwick tree over fixed blocks of
the texts' bytes counts units and code points, so a cut is found by descending
the tree to its block and reading no more than that block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_folder_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 256
BATCH_ROWS = 512
# Of 100 texts, so many are rearranged, and of 100 of those, so many begin with the suffix.
REARRANGED = 50
SUFFIX_FIRST = 80

_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class BlockCounts:
    """Fenwick tree of units and code points over blocks of joined UTF-8 texts."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        """``ends`` are the places after each text that isn't empty."""
        space = _SPACES[data]
        last = np.zeros(len(data), dtype=bool)
        last[:-1] = ~space[:-1] & space[1:]
        last[ends - 1] = True
        self.blocks = -(-len(data) // BLOCK_BYTES)
        # By block and byte: does a unit end here, does a code point begin here?
        self.marks = np.zeros((2, self.blocks * BLOCK_BYTES), dtype=np.uint8)
        self.marks[0, : len(data)], self.marks[1, : len(data)] = last, (data & 0xC0) != 0x80
        self.marks = self.marks.reshape(2, self.blocks, BLOCK_BYTES)
        sums = np.zeros((2, self.blocks + 1), dtype=np.int64)
        np.cumsum(self.marks.sum(axis=2, dtype=np.int64), axis=1, out=sums[:, 1:])
        node = np.arange(self.blocks + 1)
        self.tree = sums - sums[:, node - (node & -node)]

    def before(self, places: np.ndarray) -> np.ndarray:
        """(units, code points) up to each place."""
        node, within = np.divmod(places, BLOCK_BYTES)
        inside = np.arange(BLOCK_BYTES) < within[:, None]
        found = (self.marks[:, np.minimum(node, self.blocks - 1)] * inside).sum(axis=2, dtype=np.int64)
        while node.any():
            found += self.tree[:, node]
            node = node & (node - 1)
        return found

    def cut(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, code points before it) where each number of units, at least 1, ends."""
        node, found = np.zeros(len(units), dtype=np.int64), np.zeros((2, len(units)), dtype=np.int64)
        step = 1 << self.blocks.bit_length() >> 1
        while step:
            ahead = np.minimum(node + step, self.blocks)
            sums = found + self.tree[:, ahead]
            further = (node + step <= self.blocks) & (sums[0] < units)
            node, found = np.where(further, ahead, node), np.where(further, sums, found)
            step >>= 1
        within = (np.cumsum(self.marks[0, node], axis=1, dtype=np.int64) < (units - found[0])[:, None]).sum(axis=1) + 1
        chars = (self.marks[1, node] * (np.arange(BLOCK_BYTES) < within[:, None])).sum(axis=1, dtype=np.int64)
        return node * BLOCK_BYTES + within, found[1] + chars


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts, given with two draws ``a`` and ``b``, and put them into their form."""
    for whole in batches:
        for first in range(0, whole.num_rows, BATCH_ROWS):
            batch = whole.slice(first, BATCH_ROWS)
            texts = [text.encode() for text in batch.column("text").to_pylist()]
            forms = batch.column("form").to_pylist()
            edges = np.cumsum([0, *map(len, texts)])
            joined = b"".join(texts)
            units = np.zeros(len(texts), dtype=np.int64)
            places, chars = np.tile(edges[:-1], (2, 1)), np.zeros((2, len(texts)), dtype=np.int64)
            if joined:
                counts = BlockCounts(np.frombuffer(joined, dtype=np.uint8), edges[1:][np.diff(edges) > 0])
                before = counts.before(edges)
                units = np.diff(before[0])
                draws = np.stack([batch.column(name).to_numpy() for name in "ab"]) % (units + 1)
                draws.sort(axis=0)
                cut, row = np.nonzero(draws)
                places[cut, row], chars[cut, row] = counts.cut(before[0][row] + draws[cut, row])
                chars[cut, row] -= before[1][row]
            outputs = []
            for text, form, start, low, high in zip(texts, forms, edges.tolist(), *places.tolist(), strict=False):
                prefix, middle, suffix = text[: low - start], text[low - start : high - start], text[high - start :]
                if form == "psm":
                    text = b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])
                elif form == "spm":
                    text = b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])
                outputs.append(text)
            plain = np.array([form == "plain" for form in forms], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(units),
                    batch.column("form"),
                    pa.array(chars[0], mask=plain),
                    pa.array(chars[1] - chars[0], mask=plain),
                    pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` counts the units of the text. The form is psm (prefix, suffix, middle),
    spm (suffix, prefix, middle) or plain, which leaves the text as it is and has
    no counts of code points. It follows from the seed and doc_id, as do the cuts,
    so repeated rows agree. Texts that are NULL (taken as empty), empty or contain
    a marker stay plain. A NULL doc_id draws as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    a, b, share, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    form = (
        F.when((F.col("text") == "") | (share % 100 >= REARRANGED) | marked, "plain")
        .when(order % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )
    return (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", form.alias("form"), a.alias("a"), b.alias("b"))
        .mapInArrow(_rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")
    )


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # The first part is empty, as a rearranged text begins with a marker.
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged, with digests of the result and of the text restored from it.

    Columns: doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256.
    """
    return fill_in_middle(read_folder_table(spark, folder, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
