"""The Spark ingest rules against the plain-Python statement of them."""

import os
from datetime import timezone

import pytest

from clickmart.operators import ingest
from clickmart.schemas import RAW_EVENT_COLUMNS
from clickmart.sources.tables import read_table
from clickmart.testing import diff_rows
from tests.plain_ingest import classify

COLUMNS = [c for c in RAW_EVENT_COLUMNS if c != "processed_at"]


def _expected(spark, tables_dir):
    wire = read_table(spark, tables_dir, "wire_events").select(
        "topic", "partition", "offset", "value").dropDuplicates(["topic", "partition", "offset"])
    kept, rejected = [], []
    for r in wire.toLocalIterator():
        reason, row = classify(r["value"])
        if reason is None:
            kept.append(tuple(row[c] for c in COLUMNS))
        else:
            rejected.append((r["topic"], r["partition"], r["offset"], reason))
    return kept, rejected


def _utc(rows):
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(timezone.utc) if hasattr(v, "astimezone") else v for v in r))
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_ingest_matches_plain_python(spark, data_root, which):
    tables_dir = os.path.join(data_root, which)
    kept, rejected = _expected(spark, tables_dir)
    clean, rej = ingest.ingest_events(read_table(spark, tables_dir, "wire_events"),
                                      now="2026-04-01 00:00:00")
    got = [tuple(r[c] for c in COLUMNS) for r in clean.collect()]
    assert diff_rows(_utc(got), kept) is None
    got_rej = [(r["topic"], r["partition"], r["offset"], r["reason"]) for r in rej.collect()]
    assert diff_rows(got_rej, rejected) is None


def test_ingest_job_stores_the_kept_rows(spark, odd_dir):
    from clickmart import jobs

    clean, _ = ingest.ingest_events(read_table(spark, odd_dir, "wire_events"))
    stored = jobs.ingest_events(spark, odd_dir)
    got = [tuple(r[c] for c in COLUMNS) for r in stored.collect()]
    want = [tuple(r[c] for c in COLUMNS) for r in clean.collect()]
    assert diff_rows(got, want) is None
