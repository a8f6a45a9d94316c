"""Counter rates and current values on hand-built series."""

from datetime import datetime, timedelta, timezone

from clickmart.plans import monitoring
from clickmart.schemas import METRIC_SCHEMA

T0 = datetime(2026, 3, 28, 8, 0, tzinfo=timezone.utc)
SERIES = {
    "steady": [(5, 100), (20, 175), (35, 250), (50, 325)],
    "reset": [(5, 100), (20, 175), (35, 30), (50, 105)],
    "young": [(35, 10), (50, 85)],
    "single": [(50, 9)],
}


def _samples(spark, metric):
    rows = []
    for name, points in SERIES.items():
        for sec, value in points:
            rows.append((metric, name, "kind", "type", "h1", None, T0 + timedelta(seconds=sec), float(value)))
    rows.append(rows[0])  # a sample written twice counts once
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def test_rates_at_one_minute(spark):
    df = _samples(spark, "vector_component_received_events_total")
    at = T0 + timedelta(seconds=60)
    rates = monitoring.counter_rate(df, "vector_component_received_events_total", at, at)
    got = {r.component_id: round(r.rate, 9) for r in rates.collect()}
    assert got == {"steady": 5.0, "reset": 4.0, "young": 2.25}


def test_latest_values_and_staleness(spark):
    df = _samples(spark, "vector_component_errors_total")
    at = T0 + timedelta(seconds=60)
    total = monitoring.total_errors(df, at, at).collect()
    assert total[0].total_errors == 524.0
    late = T0 + timedelta(seconds=400)
    assert monitoring.total_errors(df, late, late).count() == 0


def test_increase_counts_resets(spark):
    df = _samples(spark, "vector_component_received_events_total")
    got = {r.component_id: (r.increase, r.resets) for r in monitoring.counter_increase_hourly(df).collect()}
    assert got["steady"] == (225.0, 0)
    assert got["reset"] == (180.0, 1)
    assert "single" not in got
