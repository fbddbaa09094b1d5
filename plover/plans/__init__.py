"""End-to-end jobs. Each ``*_job(spark, base)`` reads the tables under ``base`` and
returns a DataFrame; the transforms they compose take and return DataFrames."""
