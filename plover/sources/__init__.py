"""Readers and writers at the edges of the jobs: Parquet tables, catalog tables,
text corpora, JDBC tables and message envelopes."""
