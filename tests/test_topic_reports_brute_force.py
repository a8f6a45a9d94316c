"""Topic-level reports that need JSON decoding, against plain-Python versions."""

import json
from collections import Counter, defaultdict
from datetime import timezone

from clickmart.operators import ingest
from clickmart.plans import wire
from clickmart.schemas import RAW_EVENT_COLUMNS
from clickmart.sources.tables import read_table
from tests.plain_ingest import _no_repeats, _Repeated, classify, parse_time


def _messages(spark, tables_dir):
    seen = {}
    for r in read_table(spark, tables_dir, "wire_events").collect():
        seen[(r.topic, r.partition, r.offset)] = r
    return list(seen.values())


def _doc(value):
    if value is None:
        return None
    try:
        d = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=_no_repeats)
    except (UnicodeDecodeError, ValueError, _Repeated):
        return None
    return d if isinstance(d, dict) else None


def test_reject_counts_keys_and_skew(spark, odd_dir):
    msgs = _messages(spark, odd_dir)
    want_reasons, want_keys = Counter(), Counter()
    skew = defaultdict(lambda: [0, 0, None])
    for m in msgs:
        reason, _ = classify(m.value)
        if reason:
            want_reasons[(m.timestamp.astimezone(timezone.utc).date(), reason)] += 1
        doc = _doc(m.value)
        if doc is None:
            continue
        for k in doc:
            if k not in RAW_EVENT_COLUMNS:
                want_keys[k] += 1
        t = parse_time(doc.get("timestamp"))
        if t is not None and isinstance(doc.get("user_id"), str):
            ahead = (t - m.timestamp.astimezone(timezone.utc)).total_seconds()
            s = skew[doc["user_id"]]
            s[0] += 1
            s[1] += ahead > 60
            s[2] = ahead if s[2] is None else max(s[2], ahead)
    wire_df = read_table(spark, odd_dir, "wire_events")
    got = {(r.receipt_date, r.reason): r.messages for r in ingest.reject_reason_counts(wire_df).collect()}
    assert got == dict(want_reasons)
    got = {r.key_name: r.messages for r in wire.unexpected_payload_keys(wire_df).collect()}
    assert got == dict(want_keys)
    got = {r.user_id: (r.messages, r.ahead, round(r.max_ahead_s, 3))
           for r in wire.clock_skew_report(wire_df).collect()}
    want = {u: (s[0], s[1], round(s[2], 3)) for u, s in skew.items() if s[1] > 0}
    assert got == want


def test_days_by_payload_time_and_by_broker_time(spark, odd_dir):
    want = defaultdict(lambda: [0, 0, 0])
    for m in _messages(spark, odd_dir):
        reason, row = classify(m.value)
        by_payload = None if reason else parse_time(_doc(m.value)["timestamp"]).date()
        doc, by_record = _doc(m.value), None
        # With the broker's time any payload time will do, so a valid one is put in.
        if doc is not None and classify(json.dumps(doc | {"timestamp": "2026-03-01T00:00:00Z"}).encode())[0] is None:
            by_record = m.timestamp.astimezone(timezone.utc).date()
        for day in {by_payload, by_record} - {None}:
            want[day][0] += day == by_payload
            want[day][1] += day == by_record
            want[day][2] += by_payload == by_record
    got = {r.event_date: [r.payload_events, r.record_events, r.same_day]
           for r in wire.event_time_sources(read_table(spark, odd_dir, "wire_events")).collect()}
    assert got == dict(want)
    clean, _ = ingest.ingest_events(read_table(spark, odd_dir, "wire_events"), time_source="record")
    assert clean.count() == sum(n for _, n, _ in want.values())


def test_tap_lines_hold_the_cleaned_rows(spark, odd_dir):
    wire_df = read_table(spark, odd_dir, "wire_events")
    clean, _ = ingest.ingest_events(wire_df, now="2026-04-01 00:00:00")
    lines = [json.loads(r.line) for r in ingest.tap_lines(clean).collect()]
    assert len(lines) == clean.count()
    assert all(ln["processed_at"] == "2026-04-01 00:00:00.000" for ln in lines)
    assert all(len(ln["timestamp"]) == 23 for ln in lines)
    assert all(v is not None for ln in lines for v in ln.values())
