"""The jobs over table folders against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import pytest
from tokenizers import Tokenizer

from ledgerflow.llm.exact_copies import run_exact_copies
from ledgerflow.llm.mixing import run_source_mix
from ledgerflow.llm.repeated_passages import run_repeated_passages
from ledgerflow.llm.token_totals import run_token_totals
from ledgerflow.llm.tokens import default_tokenizer
from ledgerflow.llm.vector_search import run_vector_search
from ledgerflow.session import work_folder


def _texts(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def test_exact_copies_equal_grouping(spark, odd):
    groups = collections.defaultdict(list)
    for r in _texts(spark, odd):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    expected = sorted(
        (doc, min(ids), len(ids), doc == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc in ids
    )
    assert sorted(map(tuple, run_exact_copies(spark, odd).collect())) == expected


def test_planted_passages_are_removed_and_others_stay(spark, documents):
    """Passages of over 50 words, long enough to be repeats, stand in two documents each."""
    draw = random.Random(12)
    words = lambda n: " ".join("".join(draw.choices("abcdefghijklmnop", k=8)) for _ in range(n))
    passages = [words(60) for _ in range(10)]
    texts = [f"{words(100)} | {passages[i % 10]} | {words(40)}" for i in range(20)] + [words(300) for _ in range(20)]
    folder = work_folder(spark, "planted-passages")
    documents([(i, text, "en", "a") for i, text in enumerate(texts)]).write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in run_repeated_passages(spark, folder).collect()}
    for i, text in enumerate(texts):
        # The separators around a passage repeat with it.
        passage = f" | {passages[i % 10]} | " if i < 20 else ""
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(text), len(passage), int(i < 20))
        kept = text.replace(passage, "") if passage else text
        assert rows[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_every_source_gives_its_target(spark, odd):
    sources = {r.doc_id: r.source for r in _texts(spark, odd)}
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in _texts(spark, odd)}
    taken, targets = collections.Counter(), {}
    for r in run_source_mix(spark, odd).collect():
        assert r.size == words[r.doc_id] and r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        targets[sources[r.doc_id]] = r.target
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    assert sum(taken.values()) == pytest.approx(sum(words.values()), abs=len(targets))


def test_token_totals_equal_whole_texts(spark, small):
    tokenizer, totals = Tokenizer.from_file(default_tokenizer()), collections.Counter()
    for r in _texts(spark, small):
        totals[r.source, r.lang] += len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)
    assert {(r.source, r.lang): r.tokens for r in run_token_totals(spark, small).collect()} == totals


def test_vector_search_rounds_and_leaves_out_broken_vectors(spark):
    draw = random.Random(2)
    vectors = {i: [draw.uniform(-1, 1) for _ in range(4)] for i in range(45)}
    vectors |= {50: None, 51: [1.0, None, 0.0, 0.0], 60: [math.nan, 1.0, 1.0, 1.0], 61: [math.inf, 1.0, 1.0, 1.0]}
    folder = work_folder(spark, "vectors")
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.vec_id < 50}
    whole = {i: [math.floor(64 * x) for x in vector] for i, vector in stored.items()}
    expected = set()
    for query in (0, 20, 40):
        scores = {i: sum(a * b for a, b in zip(whole[query], vector, strict=True)) for i, vector in whole.items() if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        expected |= {(query, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r)[:4] for r in run_vector_search(spark, folder).collect()} == expected
