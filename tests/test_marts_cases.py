"""Mart rules on a small hand-built case: two load batches, late events, bucket edges."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickmart.operators import marts
from clickmart.schemas import LOADED_EVENT_SCHEMA


def _row(batch, ts, user, etype, device, cat, brand, price):
    t = datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)
    return (f"e{batch}-{ts}", etype, t, user, "", None, None, cat, "Name" if cat else None, brand,
            price, None, "direct", None, device, t, batch)


ROWS = [
    _row(1, "2026-03-01 10:05:00", "u1", "page_view", "desktop", None, None, 0.0),
    _row(1, "2026-03-01 10:10:00", "u1", "product_view", "desktop", "cat_a", "Acme", 100.0),
    _row(1, "2026-03-01 10:20:00", "u1", "add_to_cart", "desktop", "cat_a", "Acme", 100.0),
    _row(1, "2026-03-01 10:59:59.999", "u1", "checkout", "desktop", "cat_a", "Acme", 100.0),
    _row(1, "2026-03-01 11:00:00", "u2", "checkout", "mobile", "cat_a", "Bolt", None),
    _row(2, "2026-03-01 10:30:00", "u2", "checkout", "desktop", "cat_a", "Acme", 50.5),
    _row(2, "2026-03-01 10:40:00", "u1", "checkout", "desktop", "cat_a", "Acme", 100.0),
    _row(2, "2026-03-02 00:00:00", "u3", "add_to_wishlist", "tablet", "cat_b", "Bolt", 20.0),
]


def _events(spark):
    return spark.createDataFrame(ROWS, LOADED_EVENT_SCHEMA)


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_summary(spark):
    out = marts.daily_events_summary(_events(spark))
    rows = {(str(r.event_date), r.event_type, r.device): (r.event_count, r.unique_users)
            for r in out.collect()}
    assert len(rows) == 6
    assert rows[("2026-03-01", "checkout", "desktop")] == (3, 2.0)
    day = marts.unique_users_rollup(marts.daily_summary_states(_events(spark)))
    assert {str(r.event_date): r.users for r in day.collect()}["2026-03-01"] == 2.0


def test_category_and_brand(spark):
    cat = marts.category_stats(_events(spark))
    got = {(str(r.event_date), r.category_id): (r.views_count, r.cart_adds, r.purchases, r.total_revenue)
           for r in cat.collect()}
    assert got == {("2026-03-01", "cat_a"): (1, 1, 4, 250.5), ("2026-03-02", "cat_b"): (0, 0, 0, 0.0)}
    brand = marts.brand_stats(_events(spark))
    got = {(str(r.event_date), r.brand): (r.views_count, r.cart_adds, r.purchases, r.total_revenue)
           for r in brand.collect()}
    assert got[("2026-03-01", "Acme")] == (1, 1, 3, 250.5)
    assert got[("2026-03-01", "Bolt")] == (0, 0, 1, 0.0)
    assert got[("2026-03-02", "Bolt")] == (0, 0, 0, 0.0)


def test_funnel_and_merge_drops_zero_rows(spark):
    funnel = marts.conversion_funnel(_events(spark))
    got = {r.event_hour.strftime("%m-%d %H"): (r.page_views, r.product_views, r.add_to_cart, r.checkouts)
           for r in funnel.collect()}
    assert got == {"03-01 10": (1, 1, 1, 3), "03-01 11": (0, 0, 0, 1), "03-02 00": (0, 0, 0, 0)}
    partials = marts.build_mart(_events(spark), marts.CONVERSION_FUNNEL, by=("batch_id",))
    merged = marts.merge_mart(partials, marts.CONVERSION_FUNNEL)
    assert len(merged.collect()) == 2


def test_any_batch_split_gives_the_same_marts(spark):
    events = _events(spark)
    whole = marts.merge_mart(marts.build_mart(events, marts.CATEGORY_STATS), marts.CATEGORY_STATS)
    for split in (F.lit(0), F.col("batch_id"), F.hash("event_id") % 3):
        parts = marts.build_mart(events.withColumn("batch_id", split.cast("bigint")),
                                 marts.CATEGORY_STATS, by=("batch_id",))
        merged = marts.merge_mart(parts, marts.CATEGORY_STATS)
        cols = list(marts.CATEGORY_STATS.columns)
        assert _as_set(merged, cols) == _as_set(whole, cols)
        again = marts.merge_mart(merged, marts.CATEGORY_STATS)
        assert _as_set(again, cols) == _as_set(merged, cols)


def test_merged_states_count_a_user_once(spark):
    events = _events(spark)
    parts = marts.daily_summary_states(events, by=("batch_id",))
    merged = marts.estimate_daily_summary(marts.merge_daily_summary(parts))
    got = {(str(r.event_date), r.event_type, r.device): (r.event_count, r.unique_users)
           for r in merged.collect()}
    assert got[("2026-03-01", "checkout", "desktop")] == (3, 2.0)


def test_empty_user_id_is_counted(spark):
    rows = [_row(1, "2026-03-01 10:00:00", "", "page_view", "desktop", None, None, 0.0),
            _row(1, "2026-03-01 10:01:00", "u1", "page_view", "desktop", None, None, 0.0)]
    out = marts.daily_events_summary(spark.createDataFrame(rows, LOADED_EVENT_SCHEMA)).collect()
    assert out[0].unique_users == 2.0
