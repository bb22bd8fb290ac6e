"""Texts with their middle moved to the end, against a version by regular expression."""

from __future__ import annotations

import hashlib
import re

import pytest

from ledgerflow.llm import middle_filling
from ledgerflow.llm.middle_filling import fill_in_middle, restored, run_fill_in_middle


def _expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) of one text."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    a, b, share, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or share % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if order % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("block", [3, 256])
def test_middles_equal_plain_cuts(monkeypatch, documents, odd_documents, block):
    monkeypatch.setattr(middle_filling, "BLOCK_BYTES", block)
    texts = [" été\t€uro \n", "  ", "a", "x <S> y", "\x0bß  b c d　e 😀 f ", "word " * 700, None, ""]
    docs = odd_documents.unionByName(documents([(100 + i, texts[i % 8], None, None) for i in range(160)]))
    rows = fill_in_middle(docs).withColumn("again", restored("output", "form")).collect()
    wanted = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id, r.again) for r in rows) == wanted
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:6] == _expected(r.doc_id, r.again)


def test_no_documents_and_clashing_columns(no_documents, odd_documents):
    assert fill_in_middle(no_documents).count() == 0
    assert fill_in_middle(odd_documents.selectExpr("*", "1 as form", "2 as a", "3 as n")).count() == odd_documents.count()


def test_digests_of_all_documents(spark, small):
    rows = run_fill_in_middle(spark, small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        *counts, output = _expected(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == counts
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
