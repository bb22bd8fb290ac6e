"""Shards, mixes, packing, token totals, search and classifiers."""

from __future__ import annotations

import collections
import os
import uuid
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerflow.llm import language, mixing, packing, token_totals, toxicity, vector_search
from ledgerflow.llm.sharding import run_document_shards, shard_by_size
from ledgerflow.llm.tokens import default_tokenizer, tokenizer_json
from ledgerflow.session import work_folder


def test_shards_are_contiguous_and_near_equal(spark, small):
    rows = run_document_shards(spark, small).orderBy("doc_id").collect()
    shards = [r.shard for r in rows]
    assert shards == sorted(shards) and set(shards) == set(range(40))
    sizes = np.bincount(shards, [r.size for r in rows])
    assert abs(sizes - sizes.mean()).max() <= max(r.size for r in rows)
    for shard in range(40):
        assert [r.slot for r in rows if r.shard == shard] == list(range(shards.count(shard)))


def test_few_and_no_rows_to_shard(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (None, 7)], "id long, size long")
    assert shard_by_size(rows, "size", ["id"], 10).count() == 3
    assert shard_by_size(rows.where("size < 0"), "size", ["id"], 10).count() == 0


def _targets(sizes, weights):
    """Share by weight, cap at three times the size, and share the excess again."""
    targets, capped = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = {s: weights[s] for s in sizes if s not in capped}
        targets = {s: 3.0 * sizes[s] if s in capped else left * free[s] / sum(free.values()) for s in sizes}
        over = {s for s in free if targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        capped |= over


def test_mix_meets_targets(documents):
    words = {"a": 90, "b": 3000, "c": 40, None: 700}
    docs = documents([(i * 4 + j, "w " * (n // 10), None, s) for j, (s, n) in enumerate(words.items()) for i in range(10)])
    expected = _targets(words, {"a": 5, "b": 2, "c": 1, None: 5})
    rows = mixing.taken_words(mixing.with_words(docs)).collect()
    assert len(rows) == 40 and all(r.taken <= 3 * r.size for r in rows)
    for source, target in expected.items():
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 1


def test_mix_interleaves_sources(documents):
    docs = documents([(i, "w " * 1000, None, "ab"[i % 2]) for i in range(100)])
    _, pieces = mixing.mix_sources(mixing.with_words(docs))
    half = pieces.agg(F.max("slot")).first()[0] // 2
    taken = {r.source_no: r.words for r in pieces.where(F.col("slot") < half).groupBy("source_no").agg(F.sum("taken").alias("words")).collect()}
    assert taken[0] / taken[1] == pytest.approx(5 / 2, rel=0.02)


def test_mix_of_odd_rows(spark, odd_documents, no_documents):
    assert mixing.taken_words(mixing.with_words(odd_documents)).count() == odd_documents.count()
    assert mixing.taken_words(mixing.with_words(no_documents)).count() == 0
    assert mixing.mix_documents(spark, odd_documents.withColumn("uses", F.lit(0)), "").columns[-1] == "uses"


def test_mixed_documents_repeat_as_the_mix_uses_them(spark, documents):
    words = {"a": 30, "b": 900, "c": 40, None: 300}
    docs = documents([(i * 4 + j, "w " * (n // 10 + i), None, s) for j, (s, n) in enumerate(words.items()) for i in range(10)])
    expected = {r.doc_id: -(-r.taken // r.size) for r in mixing.taken_words(mixing.with_words(docs)).collect()}
    found = collections.Counter(r.doc_id for r in mixing.mix_documents(spark, docs, "").collect())
    assert {doc: found[doc] for doc in expected} == expected and len(set(expected.values())) > 2


def test_packing_is_complete(odd_documents, no_documents):
    definition = tokenizer_json(default_tokenizer())
    pieces = packing.pack_documents(odd_documents.dropDuplicates(["doc_id"]), definition).collect()
    tokenizer = Tokenizer.from_str(definition)
    for row in odd_documents.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) == len(ids) == own[0].doc_tokens
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist()
        assert sum(n for _, n in inside) <= 2048
    assert packing.pack_documents(no_documents, definition).count() == 0


def test_small_sources_are_packed_evenly(monkeypatch, documents):
    """Sources that share a queue have their share in both halves of the sequences."""
    monkeypatch.setattr(packing, "MAX_QUEUES", 3)
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 1000)
    sources = ["large"] * 300 + ["next"] * 200 + [f"small{i % 6}" for i in range(240)] + [f"single{i}" for i in range(60)]
    docs = documents([(i, "one two three " * 10, None, source) for i, source in enumerate(sources)])
    pieces = packing.pack_documents(docs, tokenizer_json(default_tokenizer()), 256).collect()
    half = max(p.sequence_id for p in pieces) / 2
    lengths, early = dict.fromkeys(range(len(sources)), 0), dict.fromkeys(sources, 0)
    for p in pieces:
        lengths[p.doc_id] += p.length
        early[p.source] += p.length * (p.sequence_id < half)
    assert all(lengths[p.doc_id] == p.doc_tokens for p in pieces) and min(lengths.values()) > 0
    for source in ("large", "next", *(f"small{i}" for i in range(6))):
        assert early[source] / (sources.count(source) * lengths[0]) == pytest.approx(0.5, abs=0.06)
    assert sum(early[f"single{i}"] for i in range(60)) / (60 * lengths[0]) == pytest.approx(0.5, abs=0.2)
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in inside] == np.cumsum([0, *(n for _, n in inside)])[:-1].tolist()


def test_token_totals_follow_changes(spark):
    store = work_folder(spark, "totals-test") + uuid.uuid4().hex
    schema = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    first = spark.createDataFrame([("a", "en", "t", None, 10), ("a", "en", "t", None, 5), (None, None, "t", None, 0)], schema)
    second = spark.createDataFrame([("a", "en", "t", 10, None), ("a", "en", "t", 5, 7), ("b", "en", "t", None, 10)], schema)
    assert token_totals.read_totals(spark, store).count() == 0
    for changes, batch in ((first, "1"), (second, "2"), (first, "1"), (second, "2")):
        token_totals.commit_changes(changes, store, batch)
    found = {tuple(r) for r in token_totals.read_totals(spark, store).collect()}
    assert found == {("a", "en", "t", 1, 7), ("b", "en", "t", 1, 10), (None, None, "t", 1, 0)}


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 16)
    draw = np.random.default_rng(1)
    vectors = draw.integers(-2, 3, (70, 6)) * draw.integers(0, 2, (70, 6))
    vectors[40:] = vectors[40]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = vector_search.search(rows, rows.where("id % 10 = 0"), 5).collect()
    expected = set()
    for query in range(0, 70, 10):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(70), -scores)) if i != query][:5]
        expected |= {(query, rank + 1, i, scores[i]) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.search(rows.where("id < 0"), rows).count() == 0


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(3)
    scores, moves = draw.normal(size=(1, 4, 3)), draw.normal(size=(3, 3))
    found, expected = language.forward_backward(scores, np.ones((1, 4), bool), moves)
    paths = np.stack(np.meshgrid(*[range(3)] * 4, indexing="ij"), axis=-1).reshape(-1, 4)
    weight = np.exp(scores[0, range(4), paths].sum(axis=1) + moves[paths[:, :-1], paths[:, 1:]].sum(axis=1))
    weight /= weight.sum()
    assert found[0, 2, 1] == pytest.approx(weight[paths[:, 2] == 1].sum())
    assert expected[0, 2] == pytest.approx(((paths[:, :-1] == 0) & (paths[:, 1:] == 2)).sum(axis=1) @ weight)


def test_language_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.run_document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_language_of_odd_texts(odd_documents):
    model = language.fit(["the cat and the dog", "der hund und die katze"] * 20, ["en", "de"] * 20)
    texts = [r.text for r in odd_documents.collect()]
    found = list(language.predict([*texts, "the dog"], language.WordMemory(model)))
    assert found[-1][0] == "en" and [found[i][0] for i in (3, 4, 5)] == ["und"] * 3
    nothing = language.WordMemory(language.fit([], []))
    assert list(language.predict(["word"], nothing)) == [("und", 0.0)]


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.run_toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    caught = np.array([r.predicted for r in rows], dtype=bool)
    assert caught[toxic].mean() > 0.65 and caught[~toxic].mean() < 0.06


def test_toxicity_without_labels_or_texts(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_on_labels(odd_documents, none)
    assert odd_documents.where(toxicity.toxicity_score("text", model) < 0.3).count() == odd_documents.count()


def test_pipeline_runs_through(spark, small):
    pieces = corpus_pipeline.run(spark, small)
    assert pieces.count() > 0 and "sequence_id" in pieces.columns
