"""Publishing keyed messages: to a Kafka topic, or to Parquet when no broker is configured."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, bootstrap_servers: str | None = None, path: str | None = None,
            options: dict | None = None) -> None:
    """Write ``(topic, key, value)`` rows (plus any other columns, offline) to a topic or a folder."""
    if bootstrap_servers:
        writer = (messages.select("topic", "key", "value").write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers))
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save()
    elif path:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give bootstrap_servers to publish to a topic, or path to publish offline")
