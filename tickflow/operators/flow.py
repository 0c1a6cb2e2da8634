"""Who drives the price, and which prices move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.market import trade_order
from tickflow.functions.time import HOUR_MS, floor_ms, instant_ms
from tickflow.schemas import WINDOW_MS


def order_flow(trades: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Volume per symbol and window by the side that started the trade, with running totals.

    Totals run over a symbol's windows, not its trades.
    """
    event = instant_ms(F.col("event_time"))
    side = F.col("is_buyer_maker")
    volume = lambda of_side: F.coalesce(F.sum(F.when(of_side, F.col("quantity"))), F.lit(0.0))
    windows = (
        trades.where(F.col("event_time").isNotNull() & event.isNotNull())
        .groupBy("symbol", F.timestamp_millis(floor_ms(event, size_ms)).alias("window_start"))
        .agg(volume(~side).alias("buy_volume"), volume(side).alias("sell_volume"), volume(side.isNull()).alias("unknown_volume"))
    )
    so_far = Window.partitionBy("symbol").orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return windows.withColumns(
        {
            "buy_share": F.try_divide(F.col("buy_volume"), F.col("buy_volume") + F.col("sell_volume")),
            "total_buy_volume": F.sum("buy_volume").over(so_far),
            "total_sell_volume": F.sum("sell_volume").over(so_far),
        }
    )


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Relative price change of every symbol in each hour after its first one; 0 in hours without trades."""
    event, price = instant_ms(F.col("event_time")), F.col("price")
    priced = trades.where(event.isNotNull() & (price > 0) & (price < float("inf")))
    latest = F.max(F.struct(trade_order(event, F.col("trade_id")).alias("order"), "price"))
    closes = priced.groupBy("symbol", floor_ms(event, HOUR_MS).alias("hour")).agg(latest["price"].alias("close"))
    end = priced.select(floor_ms(F.max(event), HOUR_MS).alias("end")).scalar()
    hours = Window.partitionBy("symbol").orderBy("hour")
    closes = closes.withColumns(
        {
            "change": F.col("close") / F.lag("close").over(hours) - 1,
            "until": F.coalesce(F.lead("hour").over(hours) - F.lit(HOUR_MS), end),
        }
    )
    every = closes.select("symbol", "change", "hour", F.explode(F.sequence("hour", "until", F.lit(HOUR_MS))).alias("at"))
    traded = F.col("at") == F.col("hour")
    return every.where(~traded | F.col("change").isNotNull()).select(
        "symbol", F.col("at").alias("hour"), F.when(traded, F.col("change")).otherwise(F.lit(0.0)).alias("change")
    )


def return_correlations(returns: DataFrame) -> DataFrame:
    """Pearson correlation of every two symbols over the hours in which both have a return."""
    a = returns.select("hour", F.col("symbol").alias("symbol_a"), F.col("change").alias("a"))
    b = returns.select("hour", F.col("symbol").alias("symbol_b"), F.col("change").alias("b"))
    pairs = a.join(b, "hour").where(F.col("symbol_a") < F.col("symbol_b")).groupBy("symbol_a", "symbol_b")
    flat = (F.min("a") == F.max("a")) | (F.min("b") == F.max("b"))
    spread = F.stddev_pop("a") * F.stddev_pop("b")
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("a", "b"), spread)))
    return pairs.agg(F.count(F.lit(1)).alias("hours"), F.when(~flat, bounded).alias("correlation"))
