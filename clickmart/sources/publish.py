"""Writing events out as keyed JSON messages, as the shop's site publishes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.schemas import RAW_EVENT_COLUMNS

# Columns carried in a published payload: all raw columns before processed_at.
PUBLISHED_COLUMNS = RAW_EVENT_COLUMNS[:-1]


def publish_events(events: DataFrame, key: str = "user_id") -> DataFrame:
    """One ``(key, value)`` message per event row, repeats included.

    The key is the user id's UTF-8 bytes.  The value is a UTF-8 JSON object
    with one key per non-NULL field (NULL fields are left out), the event time
    as ISO-8601 UTC text with milliseconds and an explicit ``+00:00`` offset,
    and the price as a JSON number; non-ASCII text is written unescaped.
    """
    iso = F.concat(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+00:00"))
    fields = [iso.alias(c) if c == "timestamp" else F.col(c) for c in PUBLISHED_COLUMNS]
    body = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return events.select(F.encode(F.col(key), "UTF-8").alias("key"),
                         F.encode(body, "UTF-8").alias("value"))


def write_messages(messages: DataFrame, path: str | None = None, topic: str = "raw_events",
                   kafka_options: dict[str, str] | None = None) -> None:
    """Send messages to the event topic, or keep them as a Parquet folder.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) the rows go
    to ``topic`` through Spark's Kafka sink, which partitions by key, so one
    user's messages share a partition.  Otherwise they are written to ``path``.
    """
    if kafka_options:
        writer = messages.select("key", "value").write.format("kafka").option("topic", topic)
        for k, v in kafka_options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.select("key", "value").write.mode("errorifexists").parquet(path)
