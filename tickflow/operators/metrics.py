"""The three metric families of the live job: cumulative, sliding and candle.

Each family is one ``groupBy().agg()`` so that all its fields come from one
pass, with map-side partial aggregation absorbing a dominant symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.market import candle_trend
from tickflow.functions.sums import exact_sum, total
from tickflow.operators.windows import candle_stats, sliding_by_panes, sliding_stats, windowed, with_event_ts
from tickflow.schemas import SLIDE_MS, WINDOW_MS


def cumulative_metrics(trades: DataFrame) -> DataFrame:
    """Running totals per symbol: volume, non-null trade ids, VWAP and newest event time.

    Sums are exact, so the same trades give the same digits in any order, batches or restarts.
    """
    price, quantity = F.col("price"), F.col("quantity")
    totals = trades.groupBy("symbol").agg(
        *exact_sum("volume", quantity),
        *exact_sum("value", price * quantity),
        F.count("trade_id").alias("trade_count"),
        F.max("event_time").alias("event_time"),
    )
    return totals.select(
        "symbol",
        total("volume").alias("volume"),
        "trade_count",
        F.try_divide(total("value"), total("volume")).alias("global_vwap"),
        "event_time",
    )


def sliding_metrics(trades: DataFrame, size_ms: int = WINDOW_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Per symbol and sliding window: vwap_1m, volume_1m, volatility_1m, spread_1m.

    Batch input is aggregated through panes (see :func:`sliding_by_panes`);
    a stream assigns each trade to its windows directly, so that trades
    arriving behind other windows still reach the windows left open.
    """
    names = {"vwap": "vwap_1m", "volume": "volume_1m", "volatility": "volatility_1m", "spread": "spread_1m"}
    if not trades.isStreaming:
        out = sliding_by_panes(trades, size_ms, slide_ms)
        return out.select("symbol", "window_start", "window_end", *[F.col(k).alias(v) for k, v in names.items()])
    stats = sliding_stats()
    src = trades if "ts" in trades.columns else with_event_ts(trades)
    return windowed(src, {names[k]: stats[k] for k in names}, size_ms, slide_ms)


def candles(trades: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per symbol and tumbling window: OHLCV in the store's field names."""
    stats = candle_stats()
    names = {
        "open": "open_1m",
        "high": "high_1m",
        "low": "low_1m",
        "close": "close_1m",
        "volume": "volume_1m_tumble",
    }
    src = trades if "ts" in trades.columns else with_event_ts(trades)
    out = windowed(src, {names[k]: stats[k] for k in names}, size_ms)
    return out.withColumnRenamed("window_end", "candle_end_time").select(
        "symbol", "window_start", "candle_end_time", *names.values()
    )


def with_trend(candle_rows: DataFrame, open_col: str = "open_1m", close_col: str = "close_1m") -> DataFrame:
    return candle_rows.withColumn("trend", candle_trend(F.col(open_col), F.col(close_col)))
