"""Ingest rules: from raw topic messages to typed raw-table rows.

A message's value must be one UTF-8 JSON object without repeated keys.  It
must hold ``event_type``, ``user_id`` and ``timestamp`` (an explicit null
counts as present); ``event_type`` must be a string; ``timestamp`` must be
ISO-8601 text (date, ``T`` or space, ``hh:mm:ss``, optional fraction,
optional ``Z`` or ``+hh:mm``/``-hh:mm``; no zone means UTC); and a present,
non-null ``price`` must be a finite JSON number or numeric text.  A failing message
gets the first reason that applies, in that order: ``bad_json``,
``missing_field``, ``bad_event_type``, ``bad_timestamp``, ``bad_price``.

Kept messages are conformed to the 16 raw-table columns: ``event_type``
lower-cased (not trimmed); times truncated to milliseconds; NULL or absent
``event_id``/``user_id``/``session_id`` become ''; an absent ``referrer``
becomes 'direct', an absent ``device`` 'unknown' and a null one ''; an absent
``price`` becomes 0 while a null one stays NULL; numbers in text columns are
kept as decimal text; unknown keys are ignored.

Payloads are parsed once into a ``VARIANT`` (``try_parse_json``), which tells
an absent key from a null one and rejects repeated keys.  Every step is a
built-in expression, so the whole chain is one narrow, code-generated stage;
the only shuffle is the optional removal of re-read copies.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import truncate_ms
from clickmart.schemas import MESSAGE_ID, RAW_EVENT_COLUMNS

# ISO-8601 date-time text accepted as an event time.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
# Text accepted as a numeric price.
NUMERIC_TEXT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Variant types that are JSON numbers.
_NUMBER_TYPE_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

PAYLOAD = "_payload"      # the value decoded as UTF-8 text
DOC = "_doc"              # the parsed object, NULL unless the value is one JSON object
FIELDS = "_fields"        # the stored keys of the object, each as a VARIANT
EVENT_TIME = "_event_time"
REASON = "reject_reason"  # NULL for kept messages

# Payload keys read by ingest: the raw-table columns a payload may carry.
PAYLOAD_FIELDS = RAW_EVENT_COLUMNS[:-1]
_FIELDS_TYPE = "struct<" + ", ".join(f"{k} variant" for k in PAYLOAD_FIELDS) + ">"


def field(key: str) -> Column:
    """A top-level payload field as a VARIANT: SQL NULL when absent, a variant
    null when the payload holds an explicit null."""
    if key in PAYLOAD_FIELDS:
        return F.col(f"{FIELDS}.{key}")
    return F.try_variant_get(F.col(DOC), f"$.{key}", "variant")


def has(key: str) -> Column:
    return field(key).isNotNull()


def is_json_null(key: str) -> Column:
    return F.schema_of_variant(field(key)) == F.lit("VOID")


def text_field(key: str) -> Column:
    """A field as text: strings as is, booleans as their JSON text, numbers as
    decimal text with all their digits, without an exponent."""
    # Only numbers with an exponent or very many digits were parsed as doubles;
    # these are read again as the payload spells them.
    own = F.get_json_object(F.col(PAYLOAD), f"$.{key}")
    number = F.try_variant_get(field(key), "$", "double")
    whole, fraction = own.try_cast("decimal(38,0)"), own.try_cast("decimal(38,20)")
    exact = (F.when(own.rlike(r"^-?[0-9]+$"), own)
             .when(whole.cast("double") == number, whole.cast("string"))
             .when(fraction.cast("double") == number, F.regexp_replace(fraction.cast("string"), r"0+$", ""))
             .otherwise(own))
    return F.when(F.schema_of_variant(field(key)) == F.lit("DOUBLE"), exact).otherwise(F.try_variant_get(field(key), "$", "string"))


def evaluated_once(c: Column) -> Column:
    """Mark an expensive column so it is computed once per row.

    The optimizer copies a deterministic expression into every expression
    that reads it, and moves filters below the projection that computes it,
    which would parse a payload or extract its fields dozens of times.  An
    always-true partition-id test makes the column non-deterministic, so it is
    evaluated once where it is defined and its result is reused.
    """
    return F.when(F.spark_partition_id() >= 0, c)


def distinct_messages(wire: DataFrame) -> DataFrame:
    """Drop re-read copies: one row per (topic, partition, offset)."""
    return wire.dropDuplicates(list(MESSAGE_ID))


def decode_messages(wire: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded payload text, the parsed JSON object and its stored keys.

    Each step is its own column so the parse runs once per message and later
    expressions read its result instead of repeating it.
    """
    raw = F.col(value_col)
    # A parser stops after the first value, so the payload is put into an array
    # before its own hash: only a single JSON value leaves the hash in second place.
    mark = F.xxhash64(raw)
    parse = F.try_parse_json(F.when(F.is_valid_utf8(raw), F.concat(
        F.lit("["), raw.cast("string"), F.lit(","), mark.cast("string"), F.lit("]"))))
    parsed = wire.withColumn("_parsed", evaluated_once(parse))
    parsed = parsed.withColumn("_parsed", evaluated_once(F.when(
        F.try_variant_get("_parsed", "$[1]", "bigint") == mark, F.try_variant_get("_parsed", "$[0]", "variant"))))
    is_object = F.schema_of_variant(F.col("_parsed")).startswith("OBJECT")
    doc = (parsed.withColumn(PAYLOAD, F.make_valid_utf8(raw).cast("string"))
           .withColumn(DOC, F.when(is_object, F.col("_parsed"))).drop("_parsed"))
    # One extraction of all stored keys; each later test reads a small variant.
    return doc.withColumn(FIELDS, evaluated_once(F.try_variant_get(F.col(DOC), "$", _FIELDS_TYPE)))


def timestamp_text() -> Column:
    """The ``timestamp`` field when it is a string, else NULL."""
    return F.when(F.schema_of_variant(field("timestamp")) == F.lit("STRING"),
                  text_field("timestamp"))


def parse_event_time(text: Column) -> Column:
    """Event time from ISO-8601 text, in UTC, truncated to milliseconds; NULL if invalid."""
    shaped = text.rlike(ISO_TIMESTAMP_PATTERN)
    # Any number of fraction digits is valid text; only microseconds are kept.
    micros = F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")
    return F.when(shaped, truncate_ms(F.try_to_timestamp(micros)))


def event_time() -> Column:
    return parse_event_time(timestamp_text())


def _price_ok() -> Column:
    kind = F.schema_of_variant(field("price"))
    numeric_text = (kind == F.lit("STRING")) & text_field("price").rlike(NUMERIC_TEXT_PATTERN)
    # A number too large for a double would spoil every sum it enters.
    finite = F.abs(F.trim(text_field("price")).try_cast("double")) < F.lit(float("inf"))
    return (~has("price") | (kind == F.lit("VOID"))
            | ((kind.rlike(_NUMBER_TYPE_PATTERN) | numeric_text) & finite))


def reject_reason(time_source: str = "payload") -> Column:
    """The first failing rule of a decoded message, or NULL when it is kept.
    Needs the ``EVENT_TIME`` column unless the time is the topic record's."""
    from_payload = time_source == "payload"
    missing = ~(has("event_type") & has("user_id") & (has("timestamp") if from_payload else F.lit(True)))
    bad_type = F.schema_of_variant(field("event_type")) != F.lit("STRING")
    return (F.when(F.col(DOC).isNull(), F.lit("bad_json"))
            .when(missing, F.lit("missing_field"))
            .when(bad_type, F.lit("bad_event_type"))
            .when(F.col(EVENT_TIME).isNull() if from_payload else F.lit(False), F.lit("bad_timestamp"))
            .when(~_price_ok(), F.lit("bad_price")))


def classify_messages(wire: DataFrame, value_col: str = "value", time_source: str = "payload") -> DataFrame:
    """Decode every message, find its event time and add its reject reason
    (NULL when kept).

    The event time is the payload's ``timestamp`` or, with ``time_source="record"``,
    the broker's; then the payload needs none.
    """
    if time_source not in ("payload", "record"):
        raise ValueError(f"unknown time source: {time_source}")
    time = evaluated_once(event_time()) if time_source == "payload" else truncate_ms("timestamp")
    return (decode_messages(wire, value_col)
            .withColumn(EVENT_TIME, time)
            .withColumn(REASON, reject_reason(time_source)))


def distinct_outcomes(wire: DataFrame) -> DataFrame:
    """Identity, broker time and reject reason of each message, re-read copies once.
    Payloads are parsed where they are read; only these columns are shuffled."""
    return distinct_messages(classify_messages(wire).select(*MESSAGE_ID, "timestamp", REASON))


def resolve_now(now: datetime | str | None) -> Column:
    """The processing time of a run as a literal, truncated to milliseconds."""
    if now is None:
        now = datetime.now(timezone.utc)
    if isinstance(now, str):
        return truncate_ms(F.to_timestamp(F.lit(now)))
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    return truncate_ms(F.lit(now))


def conformed_columns(now: Column) -> list[Column]:
    """The 16 raw-table columns of a kept message, in table order."""
    def or_empty(key: str) -> Column:
        return F.coalesce(text_field(key), F.lit(""))

    def defaulted(key: str, absent: Column, null: Column) -> Column:
        return (F.when(~has(key), absent).when(is_json_null(key), null)
                .otherwise(text_field(key)))

    price = (F.when(~has("price"), F.lit(0.0)).when(is_json_null("price"), F.lit(None))
             .otherwise(F.trim(text_field("price")).try_cast("double")))
    exprs = {
        "event_id": or_empty("event_id"),
        "event_type": F.lower(text_field("event_type")),
        "timestamp": F.col(EVENT_TIME),
        "user_id": or_empty("user_id"),
        "session_id": or_empty("session_id"),
        "product_id": text_field("product_id"),
        "product_name": text_field("product_name"),
        "category_id": text_field("category_id"),
        "category_name": text_field("category_name"),
        "brand": text_field("brand"),
        "price": price.cast("double"),
        "url": text_field("url"),
        "referrer": defaulted("referrer", F.lit("direct"), F.lit(None).cast("string")),
        "search_query": text_field("search_query"),
        "device": defaulted("device", F.lit("unknown"), F.lit("")),
        "processed_at": now,
    }
    return [exprs[c].alias(c) for c in RAW_EVENT_COLUMNS]


def conform(classified: DataFrame, now: datetime | str | Column | None = None,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """Kept messages as typed raw-table rows (plus any ``keep`` columns)."""
    now_col = now if isinstance(now, Column) else resolve_now(now)
    return classified.where(F.col(REASON).isNull()).select(
        *conformed_columns(now_col), *[F.col(c) for c in keep])


def outcomes(classified: DataFrame, now: datetime | str | Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message once, with its 16 conformed columns, reason and identity (plus any ``keep`` columns).

    Persisting this lets one parse feed both the raw table (``reason`` NULL)
    and the quarantine; the payload text is kept only for rejects.
    """
    now_col = now if isinstance(now, Column) else resolve_now(now)
    return classified.select(
        *conformed_columns(now_col), F.col(REASON), "topic", "partition", "offset",
        F.when(F.col(REASON).isNotNull(), F.col(PAYLOAD)).alias("payload"), *keep)


def rejects(classified: DataFrame) -> DataFrame:
    """Rejected messages: identity, payload text and reason."""
    return classified.where(F.col(REASON).isNotNull()).select(
        "topic", "partition", "offset", F.col(PAYLOAD).alias("payload"),
        F.col(REASON).alias("reason"))


def ingest_events(wire: DataFrame, now: datetime | str | None = None,
                  dedupe: bool = True, time_source: str = "payload") -> tuple[DataFrame, DataFrame]:
    """The whole ingest chain: (clean rows, rejected messages).

    ``dedupe`` removes re-read copies of a (topic, partition, offset); turn it
    off only when the source guarantees each message once.  ``time_source`` is
    as in :func:`classify_messages`.
    """
    messages = distinct_messages(wire) if dedupe else wire
    classified = classify_messages(messages, time_source=time_source)
    return conform(classified, now), rejects(classified)


def reject_reason_counts(wire: DataFrame) -> DataFrame:
    """Distinct rejected messages per reason and UTC day of broker receipt."""
    return (distinct_outcomes(wire).where(F.col(REASON).isNotNull())
            .groupBy(F.to_date("timestamp").alias("receipt_date"), F.col(REASON).alias("reason"))
            .agg(F.count(F.lit(1)).alias("messages")))


def tap_lines(clean: DataFrame) -> DataFrame:
    """Each cleaned event as one JSON line; NULL fields left out, UTF-8 kept."""
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    cols = [F.date_format(c, fmt).alias(c) if c in ("timestamp", "processed_at") else F.col(c)
            for c in RAW_EVENT_COLUMNS]
    return clean.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "true"}).alias("line"))


def payload_keys() -> Column:
    """Top-level key names of a decoded object (NULL when the value is not one)."""
    return F.map_keys(F.try_variant_get(F.col(DOC), "$", "map<string,variant>"))
