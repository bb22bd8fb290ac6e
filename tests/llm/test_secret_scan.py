"""Secrets found in texts. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from ledgerflow.llm.secret_scan import find_secrets, run_secret_scan, span_list

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def _named(text):
    """The spans that a name or their form gives away, as text."""
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{('assign', 'access', 'hex')[kind]}:{first}:{end}" for first, kind, end in sorted(spans))


def _without_others(spans):
    return ",".join(span for span in spans.split(",") if not span.startswith("other"))


def test_named_secrets_equal_plain_matching(documents, odd_documents):
    draw = random.Random(8)
    pieces = [
        "token", "Secret", "API_KEY", "apikey", "=", ":", " ", '"', "'", "é€😀", "\n", "short", "0123456789abcdef", "AKIA",
        "ABCDEFGHIJ1234", "hunter2hunter2", "/+_.=-", "deadbeef",
    ]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(300)]
    texts += ["secret=token: abcdefghijklmnop", "token=" * 3000, "AKIAAKIA" * 9 + " " + "ab12" * 5000, None]
    docs = odd_documents.unionByName(documents([(100 + i, text, None, "s") for i, text in enumerate(texts)]))
    rows = find_secrets(docs.selectExpr("*", "1 as row", "2 as kind")).select("doc_id", span_list("spans").alias("spans")).collect()
    expected = sorted((r.doc_id, _named(r.text)) for r in docs.collect())
    assert sorted((r.doc_id, _without_others(r.spans)) for r in rows) == expected


def test_owners_separate_examples_from_live_secrets(documents):
    example, live, bare = "Example1234Key5678", "Live9876Key5432abc", "sk_Abc123Def456Ghi789Jkl"
    docs = [(i, f"password: {example} and manual_Xyz987Uvw654Rst321", None, f"owner{i}/tool") for i in range(5)]
    docs += [(10 + i, f"password: {live}\nbare {bare}!", None, f"owner1/tool{i}") for i in range(4)]
    docs += [(20, f"see https://x.example/{bare} or {bare}@mail.example, {'xyz' * 9} {'1' * 30}", None, None)]
    rows = {r.doc_id: r.spans for r in find_secrets(documents(docs)).collect()}
    assert [(s.owners, s.live) for s in rows[0]] == [(5, False)]
    assert [(s.kind, s.repositories, s.owners, s.live) for s in rows[11]] == [(0, 4, 1, True), (3, 4, 1, True)]
    assert [(s.first, s.end) for s in rows[11]] == [(0, 28), (34, 34 + len(bare))]
    assert [(s.kind, s.live) for s in rows[20]] == [(2, False)]


def test_secrets_of_all_documents(spark, data_root, no_documents):
    assert find_secrets(no_documents).count() == 0
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = run_secret_scan(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts) and sum(r.n_assign for r in rows) > 0
    for r in rows:
        named = _named(texts[r.doc_id])
        assert _without_others(r.spans) == named and r.base_sha256 == hashlib.sha256(named.encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [named.count(kind) for kind in ("assign", "access", "hex")]
