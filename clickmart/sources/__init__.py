"""Readers and writers: tables, the catalogue, delimited files, the raw table."""
