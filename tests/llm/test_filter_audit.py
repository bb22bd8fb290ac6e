"""The audit of filters against filters applied one after another."""

from __future__ import annotations

import itertools
import random
import re

from ledgerflow.llm.filter_audit import audit_orders, failed_combinations, run_filter_audit
from ledgerflow.llm.tables import hash_filter, where_in_filter

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _failures(docs):
    """The filters that each document fails, document by document."""
    found = []
    for doc_id, text, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A"} if len(words) < 200 else set()
        failed |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        failed |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        failed |= {"D"} if re.search("[#$%&*|]", text) else set()
        earlier = doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in docs)
        found.append(failed | ({"E"} if earlier else set()))
    return found


def _audit(docs, labels):
    failures, expected = _failures(docs), {}
    for part in {lang or "" for _, _, lang, _ in docs}:
        here = [(doc[0], failed) for doc, failed in zip(docs, failures, strict=True) if (doc[2] or "") == part]
        removed_ever = dict.fromkeys("ABCDE", 0)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = here
            for step, letter in enumerate(order, 1):
                gone = [doc for doc, failed in left if letter in failed]
                left = [row for row in left if letter not in row[1]]
                failing = [failed for _, failed in here if letter in failed]
                removed_ever[letter] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(len(f) == 1 for f in failing),
                    sum(labels.get(doc, (0, 0))[0] == 1 for doc in gone), sum(labels.get(doc, (0, 0))[1] == 1 for doc in gone),
                )
        for (name, order, step), counts in list(expected.items()):
            if name == part:
                expected[name, order, step] = (*counts, removed_ever[order[step - 1]])
    return expected


def test_audit_equals_filters_applied_in_turn(spark, documents):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    docs = [(None, "same", "en", None), (None, "same", "en", None), (900, None, None, None), (901, "", None, None), (902, "same", "", None)]
    for doc in range(120):
        text = " ".join(draw.choices(words[: draw.choice([40, 300])], k=draw.choice([20, 199, 200, 260])))
        text = text.upper() if draw.random() < 0.3 else text
        text += draw.choice(["", "", "\n#", " |"])
        docs.append((doc, text, draw.choice(["en", "de", None]), None))
    docs += [(200 + i, docs[draw.randrange(60)][1], "en", None) for i in range(80)] + docs[-3:]
    labels = {doc: (draw.choice([0, 1, None]), draw.randrange(2)) for doc in range(0, 250, 2)}
    table = spark.createDataFrame([(doc, *marks) for doc, marks in labels.items()], "doc_id long, quality int, toxic int")
    rows = audit_orders(failed_combinations(documents(docs), table)).collect()
    found = {(r.part, r.filter_order, r.step): (*(r[name] for name in COUNTS), r.shapley) for r in rows}
    assert found == _audit(docs, labels) and len(rows) == len(found)


def test_audit_of_no_documents_and_extra_columns(spark, no_documents, odd_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failed_combinations(no_documents, labels)).count() == 0
    docs = odd_documents.selectExpr("*", "1 as part", "2 as failed", "3 as text_hash", "4 as slot")
    assert audit_orders(failed_combinations(docs, labels)).count() == 4 * 600


def test_audit_of_all_documents(spark, small):
    docs = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang", "source").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    rows = run_filter_audit(spark, small).collect()
    assert {(r.part, r.filter_order, r.step): (*(r[name] for name in COUNTS), r.shapley) for r in rows} == _audit(docs, labels)


def test_hash_filter_misses_none(spark):
    rows = spark.range(3000).selectExpr("id", "id as slot", "id as bits")
    bitmap = hash_filter(rows.where("id % 3 = 0"), rows.id)
    inside = {r.id for r in where_in_filter(rows, rows.id, bitmap).collect()}
    outside = {r.id for r in where_in_filter(rows, rows.id, bitmap, inside=False).collect()}
    assert set(range(0, 3000, 3)) <= inside and len(inside) < 1010 and inside | outside == set(range(3000)) and not inside & outside
    assert where_in_filter(rows, rows.id, hash_filter(rows.where("id < 0"), rows.id)).count() == 0
