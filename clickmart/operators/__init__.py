"""Row-level and relational operators: ingest rules, marts, lookups, time series."""
