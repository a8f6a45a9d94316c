"""Messages and progress rows, followed as two streams into a log for the reports on reading."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.plans import reading
from clickmart.schemas import METRIC_SCHEMA

_MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp, day date"
_PROGRESS = ("stream_id string, batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, "
             "committed_at timestamp, day date")


@dataclass(frozen=True)
class ReadingLog:
    """What has arrived of either stream so far.

    The file sink writes each micro-batch once, also after a restart.  Reports are
    computed from all that is there, so what arrives late corrects them.
    """

    root: str

    def follow(self, messages: DataFrame, progress: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start to write both streams to the log; ``trigger`` as for ``DataStreamWriter.trigger``."""
        slim = messages.select("topic", "partition", "offset", "timestamp", F.to_date("timestamp").alias("day"))
        rows = {"messages": slim, "progress": progress.withColumn("day", F.to_date("committed_at"))}
        return [stream.writeStream.format("parquet").option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                .partitionBy("day").trigger(**trigger).start(f"{self.root}/{name}") for name, stream in rows.items()]

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return (spark.read.schema(_MESSAGES).parquet(f"{self.root}/messages"),
                spark.read.schema(_PROGRESS).parquet(f"{self.root}/progress"))

    def publish_lags(self, spark: SparkSession, metrics: str) -> DataFrame:
        """The lags so far; also written as gauge samples to the metric table."""
        lags = reading.consumer_lags(*self.read(spark))
        reading.lag_samples(lags).select(*METRIC_SCHEMA.names).write.mode("append").parquet(metrics)
        return lags
