"""Ingest rules on hand-made payloads, one change from a base payload at a time.

The payloads are made up for the test.
"""

import json
from datetime import datetime, timezone

from clickmart.operators import ingest

BASE = {"event_id": "e1", "event_type": "page_view", "user_id": "u1",
        "timestamp": "2026-03-01T10:15:30.123999+00:00"}


def _with(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc, ensure_ascii=False).encode()


CASES = [
    ("base", _with(), None),
    ("mixed case", _with(event_type="Product_View"), None),
    ("unknown type", _with(event_type="refund"), None),
    ("no type", _with(event_type=...), "missing_field"),
    ("no user", _with(user_id=...), "missing_field"),
    ("no time", _with(timestamp=...), "missing_field"),
    ("numeric type", _with(event_type=7), "bad_event_type"),
    ("null type", _with(event_type=None), "bad_event_type"),
    ("null user", _with(user_id=None), None),
    ("numeric user", _with(user_id=42), None),
    ("nulls", _with(referrer=None, device=None, price=None), None),
    ("price text", _with(price="12.5"), None),
    ("price junk", _with(price="abc"), "bad_price"),
    ("price bool", _with(price=True), "bad_price"),
    ("offset zone", _with(timestamp="2026-03-01T01:00:00+03:00"), None),
    ("no fraction", _with(timestamp="2026-03-01T10:15:30+00:00"), None),
    ("bad time", _with(timestamp="nope"), "bad_timestamp"),
    ("year only", _with(timestamp="2026"), "bad_timestamp"),
    ("null time", _with(timestamp=None), "bad_timestamp"),
    ("day first", _with(timestamp="31/03/2026 10:00"), "bad_timestamp"),
    ("extra key", _with(campaign="spring"), None),
    ("stale processed_at", _with(processed_at="2020-01-01 00:00:00.000"), None),
    ("truncated", b'{"event_id": "e1", "event_type', "bad_json"),
    ("array", b"[1]", "bad_json"),
    ("two objects", _with() + _with(), "bad_json"),
    ("two objects in a list's place", _with() + b"," + _with(), "bad_json"),
    ("text after the object", _with() + b" junk", "bad_json"),
    ("closed list after the object", _with() + b"]", "bad_json"),
    ("line break after the time", _with(timestamp="2026-03-01T10:15:30Z\n"), "bad_timestamp"),
    ("price beyond any double", _with(price="1e400"), "bad_price"),
    ("small number", _with(product_id=0).replace(b'"product_id": 0', b'"product_id": 1e-7'), None),
    ("long number", _with(product_id=int("12345" * 10)), None),
    ("whole number with exponent", _with(product_id=0).replace(b'"product_id": 0', b'"product_id": 12E2'), None),
    ("null", b"null", "bad_json"),
    ("empty", b"", "bad_json"),
    ("repeated key", b'{"event_id":"e1","event_type":"page_view","event_type":"x","user_id":"u1",'
                     b'"timestamp":"2026-03-01T10:15:30Z"}', "bad_json"),
    ("pretty", json.dumps(BASE, indent=2).encode(), None),
    ("escaped", _with(user_id="Ж").decode().replace("Ж", "\\u0416").encode(), None),
]


def _run(spark):
    rows = [(bytearray(v), "t", 0, i) for i, (_, v, _) in enumerate(CASES)]
    rows.append((bytearray(CASES[0][1]), "t", 0, len(CASES)))  # same payload again: two rows
    wire = spark.createDataFrame(rows, "value binary, topic string, partition int, offset bigint")
    now = "2026-04-01 12:00:00.123456"
    clean = ingest.conform(ingest.classify_messages(wire), now, keep=("offset",))
    rejected = {r.offset: r.reason for r in ingest.rejects(ingest.classify_messages(wire)).collect()}
    return {r.offset: r for r in clean.collect()}, rejected


def test_reasons(spark):
    kept, rejected = _run(spark)
    for i, (name, _, reason) in enumerate(CASES):
        if reason is None:
            assert i in kept and i not in rejected, name
        else:
            assert rejected.get(i) == reason, name
    assert len(kept) == sum(1 for c in CASES if c[2] is None) + 1


def test_defaults_and_values(spark):
    kept, _ = _run(spark)
    by = {name: kept[i] for i, (name, _, reason) in enumerate(CASES) if reason is None}
    base = by["base"]
    assert base.timestamp.astimezone(timezone.utc) == datetime(2026, 3, 1, 10, 15, 30, 123000, tzinfo=timezone.utc)
    assert (base.referrer, base.device, base.price, base.session_id) == ("direct", "unknown", 0.0, "")
    assert base.product_id is None and base.category_id is None
    assert base.processed_at.astimezone(timezone.utc) == datetime(2026, 4, 1, 12, 0, 0, 123000, tzinfo=timezone.utc)
    assert by["mixed case"].event_type == "product_view"
    assert by["null user"].user_id == "" and by["numeric user"].user_id == "42"
    assert (by["nulls"].referrer, by["nulls"].device, by["nulls"].price) == (None, "", None)
    assert by["price text"].price == 12.5
    assert by["offset zone"].timestamp.astimezone(timezone.utc) == datetime(2026, 2, 28, 22, 0, tzinfo=timezone.utc)
    assert by["stale processed_at"].processed_at == base.processed_at
    assert [by[n].product_id for n in ("small number", "long number", "whole number with exponent")] == ["0.0000001", "12345" * 10, "1200"]
    assert by["escaped"].user_id == "Ж"
