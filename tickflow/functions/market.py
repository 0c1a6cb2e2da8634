"""Market formulas as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vwap(price: Column, quantity: Column) -> Column:
    """Volume-weighted average price aggregate; null when the volume is 0."""
    return F.try_divide(F.sum(price * quantity), F.sum(quantity))


def volatility(price: Column) -> Column:
    """Sample standard deviation of prices (not returns); 0.0 for a single trade."""
    return F.coalesce(F.stddev_samp(price), F.lit(0.0))


# 2**63, the shift that makes every trade id non-negative, and 10**20, which
# leaves room below the event time for any shifted id (at most 2**64).
_ID_SHIFT = "9223372036854775808"
_TIME_SCALE = "100000000000000000000"


def trade_order(event_time: Column, trade_id: Column) -> Column:
    """Ordering key of trades: event time, then trade id with null first.

    Packed into one DECIMAL(38,0), ``event_time * 10**20 + (trade_id + 2**63 + 1)``
    with 0 for a null id, so that ``min_by``/``max_by`` keep a fixed-width
    buffer and Spark can use hash aggregation instead of sorting the trades.
    Event times that fit a timestamp (below about 9.2e15 ms) cannot overflow it.
    """
    shifted = trade_id.cast("decimal(20,0)") + F.lit(_ID_SHIFT).cast("decimal(20,0)") + F.lit(1)
    packed = event_time.cast("decimal(38,0)") * F.lit(_TIME_SCALE).cast("decimal(21,0)") + F.coalesce(
        shifted, F.lit(0).cast("decimal(20,0)")
    )
    return packed.cast("decimal(38,0)")


def candle_trend(open_: Column, close: Column) -> Column:
    """Pending for an open of 0.0, Bullish when close >= open (flat included), else Bearish."""
    return (
        F.when(open_ == F.lit(0.0), F.lit("Pending"))
        .when(close >= open_, F.lit("Bullish"))
        .otherwise(F.lit("Bearish"))
    )


def latency_band(latency_ms: Column) -> Column:
    """Colour band of a latency: green below 300 ms, yellow below 1000 ms, else red."""
    return (
        F.when(latency_ms < F.lit(300), F.lit("green"))
        .when(latency_ms < F.lit(1000), F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def clock_offset(start_ms: Column, end_ms: Column, server_ms: Column) -> Column:
    """Observer clock minus exchange clock from one round trip, 0 when the probe failed."""
    mid = F.floor((start_ms + end_ms) / F.lit(2)).cast("long")
    return F.coalesce(mid - server_ms, F.lit(0).cast("long"))
