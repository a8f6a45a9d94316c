"""Publishing then ingesting gives the stored rows back; search normalisation."""

import os

from pyspark.sql import functions as F

from clickmart.operators import ingest
from clickmart.plans.activity import top_search_queries
from clickmart.plans.text import normalize_search
from clickmart.schemas import RAW_EVENT_COLUMNS
from clickmart.sources.publish import publish_events
from clickmart.sources.tables import read_table
from clickmart.testing import diff_rows


def test_publish_then_ingest_round_trips(spark, odd_dir):
    stored = read_table(spark, odd_dir, "stored_events")
    messages = publish_events(stored).withColumn("topic", F.lit("raw_events")) \
        .withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    clean, rejected = ingest.ingest_events(messages, now="2026-04-01 00:00:00", dedupe=False)
    assert rejected.count() == 0
    cols = [c for c in RAW_EVENT_COLUMNS if c != "processed_at"]
    expected = stored.select(
        *[F.coalesce(F.col(c), F.lit("direct")).alias(c) if c == "referrer"
          else F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c == "price" else F.col(c)
          for c in cols])
    assert diff_rows([tuple(r) for r in clean.select(*cols).collect()],
                     [tuple(r) for r in expected.collect()]) is None


def test_normalisation_ignores_case_and_spacing():
    # Made-up search texts for the test.
    assert normalize_search("  Платье   ЛЕТНЕЕ\t") == "платье летнее"
    assert normalize_search("Café") == normalize_search("café")


def test_top_searches_match_brute_force(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    stored = read_table(spark, tables_dir, "stored_events")
    counts, users = {}, {}
    for r in stored.where("event_type = 'search' AND search_query IS NOT NULL").collect():
        q = normalize_search(r.search_query)
        if q:
            counts[q] = counts.get(q, 0) + 1
            users.setdefault(q, set()).add(r.user_id)
    ranked = sorted(counts, key=lambda q: (-counts[q], q))[:20]
    expected = [(i + 1, q, counts[q], len(users[q])) for i, q in enumerate(ranked)]
    got = [tuple(r) for r in top_search_queries(stored).orderBy("rank").collect()]
    assert got == expected
