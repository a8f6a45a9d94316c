"""Reports stay exact when one key holds a third of the rows."""

from collections import Counter
from datetime import datetime, timedelta, timezone

from clickmart.plans import activity, audit
from clickmart.schemas import LOADED_EVENT_SCHEMA


def _rows():
    base = datetime(2026, 1, 5, tzinfo=timezone.utc)
    rows = []
    for i in range(3000):
        user = "crawler" if i % 3 == 0 else f"u{i % 97}"
        event_id = "" if i % 3 == 0 else f"e{i}"  # many rows share the empty id
        t = base + timedelta(minutes=i)
        rows.append((event_id, "page_view", t, user, "s1", None, None, None, None, None, 0.0,
                     "/", "direct", None, "desktop", t, i // 100))
    return rows


def test_hot_user_and_shared_event_id(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, LOADED_EVENT_SCHEMA).repartition(8)
    users = {r.user_id: r.events for r in activity.user_activity_summary(df).collect()}
    assert users == dict(Counter(r[3] for r in rows))
    per_day = Counter(r[2].date() for r in rows)
    crawler_day = Counter(r[2].date() for r in rows if r[3] == "crawler")
    hot = {(r.event_date, r.user_id): r.share for r in activity.hot_user_detection(df).collect()}
    assert {k for k in hot} == {(d, "crawler") for d in crawler_day}
    for (d, _), share in hot.items():
        assert abs(share - crawler_day[d] / per_day[d]) < 1e-12
    dup = {r.event_id: (r.rows, r.exact_copies) for r in audit.duplicate_event_report(df).collect()}
    assert dup == {"": (1000, 0)}
