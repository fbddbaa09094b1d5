"""plover: warehouse reports, social feeds, wide-column cells, document indices,
event-stream ingestion and text counting, expressed as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame; reading and writing sit at
the edges (``plover.sources``) so batch and streaming share the same transforms.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
