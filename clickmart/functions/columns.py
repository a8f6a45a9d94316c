"""Column expressions shared by the marts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nominal entries (log2) of the distinct-user sketches.  2^16 entries keep the
# count exact up to about 65,000 users and within 0.4% (one standard error)
# beyond; partial states and their unions must use the same value.
USER_SKETCH_LG_ENTRIES = 16


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_date(ts: str | Column = "timestamp") -> Column:
    """UTC calendar day of an instant (the session runs in UTC)."""
    return F.to_date(_col(ts))


def hour_start(ts: str | Column = "timestamp") -> Column:
    """Start of the UTC hour holding an instant."""
    return F.date_trunc("hour", _col(ts))


def month_start(ts: str | Column = "timestamp") -> Column:
    """First day of the UTC month holding an instant or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def count_where(cond: Column) -> Column:
    """Rows of the group matching a condition (0 when none do)."""
    return F.count_if(cond)


def sum_where(value: str | Column, cond: Column) -> Column:
    """Sum of a value over matching rows; a NULL value adds 0, no match gives 0."""
    return F.sum(F.when(cond, F.coalesce(_col(value).cast("double"), F.lit(0.0)))
                 .otherwise(F.lit(0.0)))


def pick_label(c: str | Column) -> Column:
    """A repeatable choice of one label per group: the smallest non-NULL value."""
    return F.min(_col(c))


def user_key(c: str | Column = "user_id") -> Column:
    """Sketch input for a user id.

    The sketch library skips empty strings, but '' is a real user id in the
    raw table, so every id gets the same one-character prefix first.
    """
    return F.concat(F.lit("u"), _col(c))


def users_state(c: str | Column = "user_id") -> Column:
    """Mergeable distinct-user state of a group (a binary theta sketch)."""
    return F.theta_sketch_agg(user_key(c), USER_SKETCH_LG_ENTRIES)


def users_union(state: str | Column) -> Column:
    """Union of distinct-user states over a group."""
    return F.theta_union_agg(_col(state), USER_SKETCH_LG_ENTRIES)


def users_estimate(state: str | Column) -> Column:
    """Distinct users held by a state, as a double."""
    return F.theta_sketch_estimate(_col(state)).cast("double")


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two instants in seconds, keeping microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def truncate_ms(ts: str | Column) -> Column:
    """An instant truncated to whole milliseconds."""
    return F.date_trunc("millisecond", _col(ts))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den)
