"""Streaming inputs: landed files by default, a Kafka topic pattern when configured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import stream_table


def trade_log_stream(
    spark: SparkSession,
    data_dir: str | None = None,
    kafka: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The trade log as a stream of ``topic, partition, offset, log_time, key, value`` records.

    With ``kafka`` options (see :func:`tickflow.sources.publish.kafka_source_options`)
    records come from topics matching a pattern; otherwise from log files
    landing under ``data_dir``.
    """
    if kafka is not None:
        raw = spark.readStream.format("kafka").options(**kafka).load()
        return raw.select("topic", "partition", "offset", F.col("timestamp").alias("log_time"), "key", "value")
    return stream_table(spark, data_dir, "trade_log", max_files_per_trigger)
