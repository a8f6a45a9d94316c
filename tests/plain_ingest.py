"""A plain-Python statement of the ingest rules, used to check the Spark version.

It applies the rules message by message with the standard json module, so it
shares no code with the library.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", re.ASCII)
NUMERIC = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)


class _Repeated(Exception):
    pass


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated
    return dict(pairs)


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    m = re.match(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", text)
    day, clock, frac, zone = m.groups()
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        t = datetime.fromisoformat(f"{day}T{clock}").replace(microsecond=micros)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        from datetime import timedelta
        t = t - sign * timedelta(hours=hh, minutes=mm)
    t = t.replace(microsecond=(t.microsecond // 1000) * 1000)
    return t.replace(tzinfo=timezone.utc)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def classify(value: bytes | None):
    """(reason, row) for one message; row is the conformed dict when kept."""
    if value is None:
        return "bad_json", None
    try:
        doc = json.loads(bytes(value).decode("utf-8"), object_pairs_hook=_no_repeats)
    except (UnicodeDecodeError, ValueError, _Repeated):
        return "bad_json", None
    if not isinstance(doc, dict):
        return "bad_json", None
    if not all(k in doc for k in ("event_type", "user_id", "timestamp")):
        return "missing_field", None
    if not isinstance(doc["event_type"], str):
        return "bad_event_type", None
    ts = parse_time(doc["timestamp"])
    if ts is None:
        return "bad_timestamp", None
    price = doc.get("price", 0)
    if "price" in doc and price is not None:
        if isinstance(price, bool) or not isinstance(price, (int, float, str)):
            return "bad_price", None
        if isinstance(price, str):
            if not NUMERIC.match(price):
                return "bad_price", None
            price = float(price)
        else:
            price = float(price)
    row = {
        "event_id": _text(doc.get("event_id")) or "",
        "event_type": doc["event_type"].lower(),
        "timestamp": ts,
        "user_id": _text(doc.get("user_id")) or "",
        "session_id": _text(doc.get("session_id")) or "",
        "product_id": _text(doc.get("product_id")),
        "product_name": _text(doc.get("product_name")),
        "category_id": _text(doc.get("category_id")),
        "category_name": _text(doc.get("category_name")),
        "brand": _text(doc.get("brand")),
        "price": price,
        "url": _text(doc.get("url")),
        "referrer": _text(doc["referrer"]) if "referrer" in doc else "direct",
        "search_query": _text(doc.get("search_query")),
        "device": ("" if doc["device"] is None else _text(doc["device"])) if "device" in doc else "unknown",
    }
    return None, row
