"""Fixed schemas and vocabularies of the clickstream warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event types the shop's site emits.
KNOWN_EVENT_TYPES = (
    "page_view", "product_view", "add_to_cart", "add_to_wishlist",
    "remove_from_cart", "checkout", "search",
)

# Event types that carry product fields.
PRODUCT_EVENT_TYPES = (
    "product_view", "add_to_cart", "add_to_wishlist", "remove_from_cart", "checkout",
)

# Keys every payload must hold (an explicit null counts as present).
REQUIRED_KEYS = ("event_type", "user_id", "timestamp")

# Reject reasons, in the order they are tested; a message gets the first that applies.
REJECT_REASONS = ("bad_json", "missing_field", "bad_event_type", "bad_timestamp", "bad_price")

# The typed raw event table, in storage column order.
RAW_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_type", T.StringType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("session_id", T.StringType(), False),
    T.StructField("product_id", T.StringType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("category_id", T.StringType(), True),
    T.StructField("category_name", T.StringType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("referrer", T.StringType(), True),
    T.StructField("search_query", T.StringType(), True),
    T.StructField("device", T.StringType(), False),
    T.StructField("processed_at", T.TimestampType(), False),
])
RAW_EVENT_COLUMNS = tuple(f.name for f in RAW_EVENT_SCHEMA.fields)

# Raw rows as loaded: the 16 columns plus the load batch that wrote them.
LOADED_EVENT_SCHEMA = T.StructType(
    list(RAW_EVENT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType(), False)])
LOADED_EVENT_COLUMNS = tuple(f.name for f in LOADED_EVENT_SCHEMA.fields)

# Event-topic messages as a stream source delivers them.
WIRE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition", T.IntegerType(), False),
    T.StructField("offset", T.LongType(), False),
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("timestampType", T.IntegerType(), False),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.BinaryType(), True),
    ])), True),
])

# Identity of one topic message; re-reads repeat it with identical content.
MESSAGE_ID = ("topic", "partition", "offset")

REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("payload", T.StringType(), True),
    T.StructField("reason", T.StringType(), False),
])

# Nested product catalogue: one row per category.
CATALOG_SCHEMA = T.StructType([
    T.StructField("category_id", T.StringType(), True),
    T.StructField("category_name", T.StringType(), True),
    T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("url", T.StringType(), True),
    ])), True),
])

# Scraped metric samples of the ingest service.
METRIC_SCHEMA = T.StructType([
    T.StructField("metric", T.StringType(), False),
    T.StructField("component_id", T.StringType(), False),
    T.StructField("component_kind", T.StringType(), True),
    T.StructField("component_type", T.StringType(), True),
    T.StructField("host", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("value", T.DoubleType(), False),
])

# Metric names exported by the ingest service.
RECEIVED_EVENTS_METRIC = "vector_component_received_events_total"
SENT_EVENTS_METRIC = "vector_component_sent_events_total"
ERRORS_METRIC = "vector_component_errors_total"
CONSUMER_LAG_METRIC = "vector_kafka_consumer_lag"
