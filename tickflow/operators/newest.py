"""The newest metrics of every symbol: totals, and the last sliding window and candle that have closed.

Trades are read once, into five-second panes. A window is a whole number of
panes, so totals, the watermark and both windows follow from the panes, and
only the panes of a symbol's two newest closed windows are combined. Volumes and
traded values are added exactly, so that a rerun gives the same digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.market import trade_order
from tickflow.functions.sums import exact_sum, merged_sum, total
from tickflow.functions.time import floor_ms, instant_ms
from tickflow.schemas import SLIDE_MS, WINDOW_MS


def pane_summaries(trades: DataFrame) -> DataFrame:
    """One row per symbol and five-second pane; trades whose time is no instant share the null pane."""
    event = instant_ms(F.col("event_time"))
    price, quantity = F.coalesce("price", F.lit(0.0)), F.coalesce("quantity", F.lit(0.0))
    order = trade_order(event, F.col("trade_id"))
    return trades.groupBy("symbol", floor_ms(event, SLIDE_MS).alias("pane")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count("trade_id").alias("ids"),
        *exact_sum("volume", quantity),
        *exact_sum("value", price * quantity),
        F.max("event_time").alias("event_time"),
        F.max(event).alias("instant"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
        F.avg(price).alias("mean"),
        (F.var_pop(price) * F.count(F.lit(1))).alias("deviation"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
        F.min_by(price, order).alias("open"),
        F.max_by(price, order).alias("close"),
    )


def newest_closed(panes: DataFrame, delay_ms: int) -> DataFrame:
    """One row per symbol with its fourteen metrics, from the panes of all trades.

    The watermark is the greatest event time of all trades, those without a
    symbol included, minus ``delay_ms``. Windows that it has not closed, and
    symbols that have none, leave nulls. ``_sliding_end`` and ``_high_water``
    (ms) tell the end of the sliding window and the greatest event time.
    """
    high_water = panes.select(F.max("instant").alias("high_water")).scalar()
    slid, turned = (floor_ms(high_water - F.lit(delay_ms), size) for size in (SLIDE_MS, WINDOW_MS))
    pane = F.col("pane")
    named = panes.where(F.col("symbol").isNotNull())
    totals = named.groupBy("symbol").agg(
        *merged_sum("volume"),
        *merged_sum("value"),
        F.sum("ids").alias("trade_count"),
        F.max("event_time").alias("event_time"),
        F.max(F.when(pane < slid, pane)).alias("_slid"),
        F.max(F.when(pane < turned, pane)).alias("_turned"),
    )
    totals = totals.select(
        "symbol",
        total("volume").alias("volume"),
        "trade_count",
        F.try_divide(total("value"), total("volume")).alias("global_vwap"),
        "event_time",
        F.when(F.col("_slid").isNotNull(), F.least(F.col("_slid") + F.lit(WINDOW_MS), slid)).alias("_sliding_end"),
        (floor_ms(F.col("_turned"), WINDOW_MS) + F.lit(WINDOW_MS)).alias("_candle_end"),
    )

    def ending(end: str):
        return F.coalesce((pane >= F.col(end) - F.lit(WINDOW_MS)) & (pane < F.col(end)), F.lit(False))

    near = (
        named.join(totals.select("symbol", "_sliding_end", "_candle_end"), "symbol")
        .withColumns({"_in_slide": ending("_sliding_end"), "_in_candle": ending("_candle_end")})
        .where("_in_slide or _in_candle")
    )
    slide = lambda column: F.when(F.col("_in_slide"), column)
    candle = lambda column: F.when(F.col("_in_candle"), column)
    symbol = Window.partitionBy("symbol")  # at most twenty-four panes each
    count, mean = F.col("trades"), F.col("mean")
    center = F.try_divide(F.sum(slide(count * mean)).over(symbol), F.sum(slide(count)).over(symbol))
    near = near.withColumn("_center", center)
    spread = F.sum(slide(F.col("deviation") + count * F.pow(mean - F.col("_center"), 2)))
    trades = F.sum(slide(count))
    windows = near.groupBy("symbol").agg(
        *merged_sum("slid_value", "value", F.col("_in_slide")),
        *merged_sum("slid_volume", "volume", F.col("_in_slide")),
        *merged_sum("turned_volume", "volume", F.col("_in_candle")),
        F.when(trades > 1, F.sqrt(spread / (trades - 1))).when(trades == 1, F.lit(0.0)).alias("volatility_1m"),
        (F.max(slide(F.col("high"))) - F.min(slide(F.col("low")))).alias("spread_1m"),
        F.min_by("open", candle(F.col("first"))).alias("open_1m"),
        F.max(candle(F.col("high"))).alias("high_1m"),
        F.min(candle(F.col("low"))).alias("low_1m"),
        F.max_by("close", candle(F.col("last"))).alias("close_1m"),
    )
    windows = windows.select(
        "symbol",
        F.try_divide(total("slid_value"), total("slid_volume")).alias("vwap_1m"),
        total("slid_volume").alias("volume_1m"),
        "volatility_1m",
        "spread_1m",
        "open_1m",
        "high_1m",
        "low_1m",
        "close_1m",
        total("turned_volume").alias("volume_1m_tumble"),
    )
    return (
        totals.join(windows, "symbol", "left")
        .withColumns({"candle_end_time": F.timestamp_millis("_candle_end"), "_high_water": high_water})
        .drop("_candle_end")
    )
