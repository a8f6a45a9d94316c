"""Reusable column expressions."""

from clickmart.functions.columns import (
    USER_SKETCH_LG_ENTRIES,
    count_where,
    event_date,
    hour_start,
    month_start,
    pick_label,
    safe_ratio,
    seconds_between,
    sum_where,
    truncate_ms,
    user_key,
    users_estimate,
    users_state,
    users_union,
)

__all__ = [
    "USER_SKETCH_LG_ENTRIES", "count_where", "event_date", "hour_start", "month_start",
    "pick_label", "safe_ratio", "seconds_between", "sum_where", "truncate_ms", "user_key",
    "users_estimate", "users_state", "users_union",
]
