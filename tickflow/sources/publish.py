"""Encode trades as keyed JSON log records and publish them.

A record's key is the symbol's UTF-8 bytes and its value a JSON object with
all seven trade fields, nulls written as ``null`` (Spark omits null fields by
default, so ``ignoreNullFields`` is turned off).

Two targets are supported: a Parquet trade log (``key``, ``value`` and a
provenance key used to make reruns append nothing twice), and a Kafka topic
through Spark's Kafka sink with all-replica acknowledgement. The Kafka
connector is not bundled with PySpark; its options are built here and the
write fails loudly (it is never silently skipped) when the connector or a
broker is unavailable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.schemas import TRADE_FIELDS


def trade_json(prefix: str = "") -> Column:
    """JSON text of the seven trade fields, nulls written out."""
    return F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in TRADE_FIELDS]), {"ignoreNullFields": "false"})


def encode_records(trades: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``(key, value)`` byte records of trades, keyed by symbol; ``extra`` columns are kept."""
    return trades.select(
        *(extra or []),
        F.encode(F.col("symbol"), "UTF-8").alias("key"),
        F.encode(trade_json(), "UTF-8").alias("value"),
    )


def kafka_options(bootstrap_servers: str, topic: str, linger_ms: int = 10) -> dict[str, str]:
    """Producer options of the live feed: all-replica acknowledgement and a short linger."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.linger.ms": str(linger_ms),
        "kafka.enable.idempotence": "true",
    }


def kafka_source_options(bootstrap_servers: str, topic_pattern: str, starting_offsets: str = "latest", group_prefix: str = "tickflow") -> dict[str, str]:
    """Consumer options: topics by pattern from a chosen offset, new partitions found automatically."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": topic_pattern,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_prefix,
        "failOnDataLoss": "true",
    }


def publish_to_kafka(records: DataFrame, options: dict[str, str]) -> None:
    """Batch-publish ``(key, value)`` records; any failed delivery fails the job."""
    records.select("key", "value").write.format("kafka").options(**options).save()
