"""Sinks for window results: message topics, with a folder fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish_records(
    records: DataFrame,
    topic: str,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
) -> None:
    """Publish ``topic``/``record_key``/``value`` rows to a message broker, or,
    when no broker is configured, write them to ``folder`` as JSON lines.

    The broker path needs the Spark Kafka connector on the classpath.
    """
    if bootstrap_servers:
        (
            records.selectExpr("CAST(record_key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder to write the records to")
    records.write.json(folder)
