"""clickmart: a Spark engine for an online shop's clickstream.

It validates and cleans raw JSON event messages (in batch or as a stream),
stores them in a day-partitioned raw table, maintains four incrementally
merged marts, answers reports over the events, and computes the ingest
service's own throughput, error and lag metrics.
"""

__version__ = "0.1.0"
