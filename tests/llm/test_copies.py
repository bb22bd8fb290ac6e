"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import collections
import random
import uuid

import numpy as np
import pytest

from ledgerflow.llm import near_copies as near
from ledgerflow.llm import repeated_passages
from ledgerflow.llm.components import components
from ledgerflow.llm.exact_copies import drop_exact_copies, mark_exact_copies
from ledgerflow.llm.repeated_passages import PASSAGE_BYTES, _compare, remove_repeated_passages
from ledgerflow.llm.suffix_arrays import common_prefixes, repeated_starts, suffix_array


def test_exact_copies_of_odd_rows(odd_documents):
    rows = {r.doc_id: r for r in mark_exact_copies(odd_documents).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10}
    assert rows[8].group_size == 2 and rows[8].kept and not rows[5].kept


def test_exact_copies_ignore_kinds_of_white_space(documents):
    docs = documents([(3, "a \t b", None, None), (2, "a\nb", None, None), (1, "a b ", None, None)])
    assert {(r.doc_id, r.keep_id, r.group_size) for r in mark_exact_copies(docs).collect()} == {(3, 2, 2), (2, 2, 2), (1, 1, 1)}


def test_dropping_copies_keeps_extra_columns(spark, odd_documents):
    docs = odd_documents.selectExpr("*", "1 as keep_id", "2 as class_id")
    for drop in (drop_exact_copies, near.drop_near_copies):
        left = drop(spark, docs, "")
        assert left.columns == docs.columns
        assert 1 in {r.doc_id for r in left.collect()}


def _brute_near(texts):
    sets = {}
    for doc, text in texts.items():
        words = (text or "").lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = collections.Counter()
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                links[a] += 1
    return {doc: links[doc] for doc in sets}


@pytest.mark.parametrize("block", [1024, 8])
def test_near_copies_equal_brute_force(monkeypatch, documents, block):
    """Small blocks split the group of near copies over several comparisons."""
    monkeypatch.setattr(near, "BLOCK_ROWS", block)
    draw = random.Random(4)
    base = [draw.choice("abcdefghij") * 3 + str(i) for i in range(80)]
    texts = {}
    for doc in range(60):
        words = list(base) if doc < 40 else [f"{doc}-{i}" for i in range(doc)]
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"edit{draw.random()}"
        texts[doc] = " ".join(words)
    texts |= {100: None, 101: "", 102: "one two", 103: "One  two"}
    rows = near.near_copies(documents([(doc, text, None, None) for doc, text in texts.items()])).collect()
    assert {r.doc_id: r.links for r in rows} == _brute_near(texts)
    assert {r.class_id for r in rows if r.doc_id in (102, 103)} == {102}


def test_pairs_below_the_tolerance_are_dropped():
    assert near.least_matches(32, 0.8, 1e-6) < 0.8 * 32
    assert near.least_matches(160, 0.8, 1e-6) > near.least_matches(32, 0.8, 1e-6)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(70, 60), (60, 65)], "a long, b long")
    found = {r.a: r.b for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 51)} | {65: 60, 70: 60}


def test_suffix_array_orders_all_suffixes():
    draw = random.Random(2)
    for size in range(2, 60):
        text = np.array([draw.randrange(2, 5) for _ in range(size)] + [0], dtype=np.uint16)
        assert suffix_array(text, size).tolist() == sorted(range(size + 1), key=lambda i: text[i:].tolist())


def test_common_prefixes_equal_brute_force():
    """In the first text, a repeat follows two different symbols that are neighbours in the order."""
    draw = random.Random(5)
    texts = [[3, 4, 5, 1, 2, 4, 5, 1, 0], *([draw.randrange(1, 5) for _ in range(size)] + [0] for size in range(2, 60))]
    for text in texts:
        order = sorted(range(len(text)), key=lambda i: text[i:])
        previous, shared = common_prefixes(np.array(text, dtype=np.uint16), np.array(order))
        for before, place in zip(order[:-1], order[1:], strict=True):
            equal = [a == b for a, b in zip(text[before:], text[place:], strict=False)]
            assert previous[place] == before and shared[place] == equal.index(False)


def test_repeated_starts_within_and_across_strings():
    assert [found.tolist() for found in repeated_starts([b"abcab", b"xbc", b""], 2)] == [[0, 1, 3], [1], []]


def test_repeated_passages_equal_brute_force(documents):
    draw = random.Random(9)
    letters = "abcdefghij klmnopé"
    passage = "".join(draw.choice(letters) for _ in range(900))
    other = lambda n: "".join(draw.choice(letters) for _ in range(n))
    texts = {
        1: other(300) + passage + other(50),
        2: passage[100:700] + other(500),
        3: other(700) + passage[:350],
        4: "ab" * 600,
        5: None,
        6: passage,
        7: passage,
        8: other(100),
    }
    _check_passages(documents, texts)


def _check_passages(documents, texts):
    data = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = collections.Counter(t[i : i + PASSAGE_BYTES] for t in data.values() for i in range(len(t) - PASSAGE_BYTES + 1))
    rows = {r.doc_id: r for r in remove_repeated_passages(documents([(d, t, None, None) for d, t in texts.items()])).collect()}
    for doc, text in data.items():
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - PASSAGE_BYTES + 1):
            if seen[text[i : i + PASSAGE_BYTES]] > 1:
                gone[i : i + PASSAGE_BYTES] = True
        assert bytes(rows[doc].kept) == bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
        assert rows[doc].n_removed == gone.sum()


def test_segments_around_a_common_line_are_split(monkeypatch, tmp_path, documents):
    """Nearly all passages share most of the line, yet no comparison holds all of them."""
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)

    def compare(shard):
        (tmp_path / uuid.uuid4().hex).write_text(str(sum(len(text.as_py()) for text in shard.column("bytes"))))
        return _compare(shard)

    monkeypatch.setattr(repeated_passages, "_compare", compare)
    draw = random.Random(6)
    other = lambda n: "".join(draw.choice("abcdefghij klm") for _ in range(n))
    line = other(380)
    texts = {doc: other(300) + line + other(300) for doc in range(150)}
    texts |= {200: texts[0][100:800], 201: other(90) + texts[1][290:720], 202: "-" * 3000 + line, 203: "-" * 2500}
    _check_passages(documents, texts)
    sizes = [int(path.read_text()) for path in tmp_path.iterdir()]
    assert max(sizes) < 60_000


def test_empty_tables(no_documents):
    for job in (mark_exact_copies, near.near_copies, remove_repeated_passages):
        assert job(no_documents).count() == 0
