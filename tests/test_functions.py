"""Column functions checked against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import io
import json
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerflow.functions.numbers import parse_plain_number
from ledgerflow.functions.text import csv_record, json_object, utf8_text
from pyspark.sql.types import DecimalType, IntegerType


def test_csv_record_round_trips_through_python_csv(spark):
    rows = [
        (1, Decimal("-5.00"), "plain"),
        (2, None, ""),
        (3, Decimal("0.10"), ' padded "quoted", text '),
        (4, Decimal("12.00"), "line\nbreak"),
        (None, Decimal("1.00"), None),
    ]
    df = spark.createDataFrame(rows, "n int, amount decimal(18,2), text string")
    lines = [r[0] for r in df.select(csv_record(df, ["n", "amount", "text"])).collect()]
    assert lines[0] == "1,-5.00,plain"
    assert lines[1] == '2,,""'
    assert lines[4] == ",1.00,"
    for line, (n, amount, text) in zip(lines, rows):
        parsed = next(csv.reader(io.StringIO(line)))
        assert parsed[0] == ("" if n is None else str(n))
        assert parsed[1] == ("" if amount is None else str(amount))
        assert parsed[2] == ("" if text is None else text)


def test_utf8_text_matches_python_replacement(spark):
    # Byte strings made up for the test, including broken UTF-8.
    samples = [b"ok \xc3\xa9", b"bad \xff\xfe x", b"cut \xe2\x82", b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r[0] for r in df.select(utf8_text(F.col("b"))).collect()]
    want = [None if s is None else s.decode("utf-8", "replace") for s in samples]
    assert got == want


def test_plain_number_parsing(spark):
    texts = ["12", "-3", "+4", " 5", "1e3", "7.5", "", None, "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ints = [r[0] for r in df.select(parse_plain_number(F.col("t"), IntegerType())).collect()]
    assert ints == [12, -3, None, None, None, None, None, None, None]
    decs = ["1.25", "1.2", "1.", "1.255", "-0.50", "12"]
    df = spark.createDataFrame([(t,) for t in decs], "t string")
    got = [r[0] for r in df.select(parse_plain_number(F.col("t"), DecimalType(18, 2))).collect()]
    assert got == [Decimal("1.25"), Decimal("1.20"), None, None, Decimal("-0.50"), Decimal("12.00")]


def test_json_object_keeps_microseconds_and_values(spark):
    df = spark.sql(
        "SELECT CAST(1 AS BIGINT) AS a, CAST(2.50 AS DECIMAL(18,2)) AS b, "
        "TIMESTAMP'2024-03-01 00:00:28.779080' AS time, CAST(NULL AS STRING) AS c"
    )
    obj = json.loads(df.select(json_object(["a", "b", "time", "c"])).first()[0])
    assert obj["a"] == 1 and Decimal(str(obj["b"])) == Decimal("2.50")
    assert obj["time"].startswith("2024-03-01T00:00:28.779080")
    assert obj.get("c") is None


def test_endpoints_keep_secrets_out_of_their_text(monkeypatch):
    from ledgerflow.sources.index import SearchIndex
    from ledgerflow.sources.topics import Topic

    # Connection values made up for the test.
    monkeypatch.setenv("LEDGERFLOW_INDEX_NODES", "https://index.example:9243")
    monkeypatch.setenv("LEDGERFLOW_INDEX_USER", "indexer")
    monkeypatch.setenv("LEDGERFLOW_INDEX_PASSWORD", "not-a-real-secret")
    index = SearchIndex.from_environment("deposits")
    assert index.options["es.net.http.auth.pass"] == "not-a-real-secret"
    assert "not-a-real-secret" not in repr(index) and "not-a-real-secret" not in str(index)
    assert "indexer" in repr(index)
    topic = Topic("t", options={"kafka.sasl.jaas.config": "made-up password=x"})
    assert "made-up" not in repr(topic)
