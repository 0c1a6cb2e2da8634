"""Gaps in per-symbol sequences (trade ids, event times) without one task per symbol.

A dominant symbol can hold a large share of all trades, so these operators
never order a whole symbol in one window. Values are cut into blocks; each
block is ordered on its own (a block holds a bounded number of distinct
values), and neighbouring non-empty blocks are joined through a small
per-block summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def silences(trades: DataFrame, threshold_ms: int = 300_000, key: str = "symbol", time_col: str = "event_time") -> DataFrame:
    """Consecutive distinct times ``a < b`` of a key with ``b - a > threshold_ms``.

    With blocks of ``threshold_ms`` no two values of one block can be further
    apart than the threshold, so only the last value of a non-empty block and
    the first of the next can bound a silence; only block summaries are ordered.
    """
    block = max(int(threshold_ms), 1)
    b = (
        trades.where(F.col(time_col).isNotNull())
        .groupBy(key, F.floor(F.col(time_col) / F.lit(block)).alias("_blk"))
        .agg(F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    )
    nxt = F.lead("_lo").over(Window.partitionBy(key).orderBy("_blk"))
    return (
        b.withColumn("_next", nxt)
        .where(F.col("_next") - F.col("_hi") > F.lit(threshold_ms))
        .select(
            key,
            F.col("_hi").alias("silence_start"),
            F.col("_next").alias("silence_end"),
            (F.col("_next") - F.col("_hi")).alias("gap_ms"),
        )
    )


def id_gaps(ids: DataFrame, key: str = "symbol", id_col: str = "trade_id", block_size: int = 1 << 16) -> DataFrame:
    """Consecutive distinct ids ``a < b`` of a key with ``b > a + 1`` and the count missing.

    Ids are cut into blocks of ``block_size``; a block holds at most that many
    distinct ids, so ordering within a block is bounded whatever the key's size.
    """
    d = (
        ids.where(F.col(id_col).isNotNull())
        .select(key, F.col(id_col).alias("_id"), F.floor(F.col(id_col) / F.lit(block_size)).alias("_blk"))
        .distinct()
    )
    inside = d.withColumn("_next", F.lead("_id").over(Window.partitionBy(key, "_blk").orderBy("_id"))).select(
        key, "_id", "_next"
    )
    blocks = d.groupBy(key, "_blk").agg(F.min("_id").alias("_lo"), F.max("_id").alias("_hi"))
    across = blocks.withColumn("_next", F.lead("_lo").over(Window.partitionBy(key).orderBy("_blk"))).select(
        key, F.col("_hi").alias("_id"), "_next"
    )
    pairs = inside.where(F.col("_next").isNotNull()).unionByName(across.where(F.col("_next").isNotNull()))
    return pairs.where(F.col("_next") > F.col("_id") + F.lit(1)).select(
        key,
        F.col("_id").alias("after_id"),
        F.col("_next").alias("before_id"),
        (F.col("_next") - F.col("_id") - F.lit(1)).alias("missing"),
    )
