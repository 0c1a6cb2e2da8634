"""Candle roll-ups, gap filling and daily summaries.

Coarse candles are rolled up from one-minute candles that carry the ordering
key of their first and last trade, so the raw trades are aggregated once and
every coarser resolution reads the (much smaller) candle table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.market import trade_order, volatility, vwap
from tickflow.functions.time import DAY_MS, instant_ms, utc_day
from tickflow.operators.ordered import next_value_after

MINUTE_MS = 60_000

# Chart resolutions and their lengths in milliseconds, finest first; each
# divides the next so that every one rolls up from the one before it.
RESOLUTIONS = [("1m", 60_000), ("5m", 300_000), ("15m", 900_000), ("1h", 3_600_000), ("1d", 86_400_000)]


def keyed_candles(trades: DataFrame, size_ms: int = MINUTE_MS) -> DataFrame:
    """Candles in epoch ms (``ws``) keeping the ordering keys of open and close."""
    order = trade_order(F.col("event_time"), F.col("trade_id"))
    ws = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(size_ms))
    return (
        trades.where(instant_ms(F.col("event_time")).isNotNull())
        .groupBy("symbol", ws.alias("ws"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.min(order).alias("open_key"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.max(order).alias("close_key"),
            F.sum("quantity").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def roll_up(candles: DataFrame, size_ms: int) -> DataFrame:
    """Combine keyed candles into coarser epoch-aligned candles of ``size_ms``."""
    ws = F.col("ws") - F.pmod(F.col("ws"), F.lit(size_ms))
    return candles.groupBy("symbol", ws.alias("ws")).agg(
        F.min_by("open", "open_key").alias("open"),
        F.min("open_key").alias("open_key"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "close_key").alias("close"),
        F.max("close_key").alias("close_key"),
        F.sum("volume").alias("volume"),
        F.sum("trades").alias("trades"),
    )


def multi_resolution(trades: DataFrame, resolutions=RESOLUTIONS) -> DataFrame:
    """Candles of every resolution in one table, each rolled up from the previous one."""
    (name, size), *rest = resolutions
    level = keyed_candles(trades, size)
    parts = [(name, size, level)]
    for name, size in rest:
        level = roll_up(level, size)
        parts.append((name, size, level))
    out = None
    for name, size, frame in parts:
        shaped = frame.select(
            F.lit(name).alias("resolution"),
            "symbol",
            F.timestamp_millis("ws").alias("window_start"),
            F.timestamp_millis(F.col("ws") + F.lit(size)).alias("window_end"),
            "open",
            "high",
            "low",
            "close",
            "volume",
            "trades",
        )
        out = shaped if out is None else out.unionByName(shaped)
    return out


def gap_filled(trades: DataFrame, chunk_ms: int = DAY_MS) -> DataFrame:
    """One-minute candles with every empty minute between a symbol's first and last
    candle filled flat at the previous close, volume 0.0.

    Candles are ordered a day at a time, with the next candle carried across
    days, so neither trades nor a whole symbol's history is ordered in one task.
    """
    c = keyed_candles(trades).select("symbol", "ws", "open", "high", "low", "close", "volume")
    c = next_value_after(c, ["symbol"], "ws", F.col("ws"), "_next", chunk_ms)
    # each candle stands for itself and the empty minutes after it: first cut into days, then into minutes
    end = F.coalesce(F.col("_next"), F.col("ws") + F.lit(MINUTE_MS)) - F.lit(MINUTE_MS)
    days = c.withColumn("_end", end).withColumn("_from", F.explode(F.sequence("ws", "_end", F.lit(DAY_MS))))
    last = F.least("_end", F.col("_from") + F.lit(DAY_MS - MINUTE_MS))
    minutes = days.withColumn("_minute", F.explode(F.sequence("_from", last, F.lit(MINUTE_MS))))
    filled = F.col("_minute") > F.col("ws")
    price = lambda name: F.when(filled, F.col("close")).otherwise(F.col(name)).alias(name)
    return minutes.select(
        "symbol",
        F.timestamp_millis("_minute").alias("window_start"),
        price("open"),
        price("high"),
        price("low"),
        "close",
        F.when(filled, F.lit(0.0)).otherwise(F.col("volume")).alias("volume"),
        filled.alias("filled"),
    )


def daily_summary(trades: DataFrame) -> DataFrame:
    """Per symbol and UTC day: OHLC, volume, VWAP, volatility, rows, distinct ids, activity span."""
    order = trade_order(F.col("event_time"), F.col("trade_id"))
    return (
        trades.where(instant_ms(F.col("event_time")).isNotNull())
        .groupBy("symbol", utc_day(F.col("event_time")).alias("day"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.sum("quantity").alias("volume"),
            vwap(F.col("price"), F.col("quantity")).alias("vwap"),
            volatility(F.col("price")).alias("volatility"),
            F.count(F.lit(1)).alias("trades"),
            F.count_distinct("trade_id").alias("distinct_ids"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def top_by_value(trades: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` symbols of highest traded value per UTC day; ties go to the smaller symbol."""
    per = (
        trades.where(instant_ms(F.col("event_time")).isNotNull())
        .groupBy(utc_day(F.col("event_time")).alias("day"), "symbol")
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("value"), F.count(F.lit(1)).alias("trades"))
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("value").desc(), F.col("symbol").asc()))
    return per.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("day", "rank", "symbol", "value", "trades")
