"""Event-time window assignment and windowed aggregation.

Windows are ``[start, end)``, aligned to the epoch (UTC), and built with
``F.window`` on the TIMESTAMP ``ts`` so that the same operator serves batch
input and watermarked streams. Trades without an event time join no window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.market import trade_order, volatility, vwap
from tickflow.functions.time import instant_ms


def with_event_ts(trades: DataFrame) -> DataFrame:
    """Add ``ts``, the event time as a TIMESTAMP instant; null when no instant has that time."""
    return trades.withColumn("ts", F.timestamp_millis(instant_ms(F.col("event_time"))))


def duration(ms: int) -> str:
    return f"{ms} milliseconds"


def window_column(size_ms: int, slide_ms: int | None = None) -> Column:
    if slide_ms is None or slide_ms == size_ms:
        return F.window("ts", duration(size_ms))
    return F.window("ts", duration(size_ms), duration(slide_ms))


def candle_stats(
    price: str = "price", quantity: str = "quantity", event_time: str = "event_time", trade_id: str = "trade_id"
) -> dict[str, Column]:
    """OHLCV aggregates plus VWAP and row count; open/close follow (event_time, trade_id)."""
    order = trade_order(F.col(event_time), F.col(trade_id))
    p, q = F.col(price), F.col(quantity)
    return {
        "open": F.min_by(p, order),
        "high": F.max(p),
        "low": F.min(p),
        "close": F.max_by(p, order),
        "volume": F.sum(q),
        "vwap": vwap(p, q),
        "trades": F.count(F.lit(1)),
    }


def sliding_stats(price: str = "price", quantity: str = "quantity") -> dict[str, Column]:
    """VWAP, volume, price volatility, high-low range and row count of a window."""
    p, q = F.col(price), F.col(quantity)
    return {
        "vwap": vwap(p, q),
        "volume": F.sum(q),
        "volatility": volatility(p),
        "spread": F.max(p) - F.min(p),
        "trades": F.count(F.lit(1)),
    }


def windowed(
    trades: DataFrame,
    stats: dict[str, Column],
    size_ms: int,
    slide_ms: int | None = None,
    keys: tuple[str, ...] = ("symbol",),
) -> DataFrame:
    """Aggregate ``stats`` per key and window; one row per window holding a trade.

    ``trades`` must carry ``ts`` (see :func:`with_event_ts`), which may be
    watermarked on a stream.
    """
    timed = F.col("ts").isNotNull()
    if "event_time" in trades.columns:  # the scan can skip nulls of the column itself
        timed = F.col("event_time").isNotNull() & timed
    grouped = trades.where(timed).groupBy(*keys, window_column(size_ms, slide_ms).alias("window"))
    return grouped.agg(*[c.alias(n) for n, c in stats.items()]).select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *stats.keys(),
    )


def sliding_by_panes(
    trades: DataFrame, size_ms: int, slide_ms: int, keys: tuple[str, ...] = ("symbol",)
) -> DataFrame:
    """Sliding-window VWAP, volume, volatility, spread and trades built from panes.

    Trades are aggregated once into ``slide_ms`` panes (count, quantity,
    price*quantity, min, max, mean and squared deviations of price); each
    window then combines the ``size_ms / slide_ms`` panes it covers. The
    sample variance is merged from each pane's squared deviations plus its
    count times the squared distance of its mean from the window mean, which
    stays exact where raw sums of squares would cancel. Windows hold the same
    rows as :func:`windowed` with ``sliding_stats`` (``[start, end)``, epoch
    aligned, one row per window holding a trade). For batch input only: on a
    stream, late trades must still reach open windows directly.
    """
    if size_ms % slide_ms:
        return windowed(with_event_ts(trades) if "ts" not in trades.columns else trades, sliding_stats(), size_ms, slide_ms, keys)
    et = instant_ms(F.col("event_time"))
    pane = et - F.pmod(et, F.lit(slide_ms))
    p, q = F.col("price"), F.col("quantity")
    panes = (
        trades.where(et.isNotNull())
        .groupBy(*keys, pane.alias("_pane"))
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum(q).alias("_q"),
            F.sum(p * q).alias("_pq"),
            F.min(p).alias("_lo"),
            F.max(p).alias("_hi"),
            F.avg(p).alias("_mean"),
            (F.var_pop(p) * F.count(F.lit(1))).alias("_m2"),
        )
    )
    per_window = size_ms // slide_ms
    steps = F.sequence(F.lit(0), F.lit(per_window - 1))
    spread_out = panes.select("*", F.explode(steps).alias("_i")).withColumn(
        "_ws", F.col("_pane") - F.col("_i") * F.lit(slide_ms)
    )
    window = Window.partitionBy(*keys, "_ws")
    mean_w = F.sum(F.col("_n") * F.col("_mean")).over(window) / F.sum("_n").over(window)
    deviations = spread_out.withColumn("_mean_w", mean_w)
    agg = deviations.groupBy(*keys, "_ws").agg(
        F.sum("_n").alias("trades"),
        F.sum("_q").alias("volume"),
        F.try_divide(F.sum("_pq"), F.sum("_q")).alias("vwap"),
        (F.max("_hi") - F.min("_lo")).alias("spread"),
        F.sum(F.col("_m2") + F.col("_n") * F.pow(F.col("_mean") - F.col("_mean_w"), 2)).alias("_m2w"),
    )
    volatility = F.when(
        F.col("trades") > 1, F.sqrt(F.col("_m2w") / (F.col("trades") - F.lit(1)))
    ).otherwise(F.lit(0.0))
    return agg.select(
        *keys,
        F.timestamp_millis("_ws").alias("window_start"),
        F.timestamp_millis(F.col("_ws") + F.lit(size_ms)).alias("window_end"),
        "vwap",
        "volume",
        volatility.alias("volatility"),
        "spread",
        "trades",
    )


def closed(windows: DataFrame, watermark_ms: Column, end: str = "window_end") -> DataFrame:
    """Keep the windows whose end a watermark (epoch ms) has passed."""
    return windows.where(F.col(end) <= F.timestamp_millis(watermark_ms))


def final_watermark(trades: DataFrame, delay_ms: int) -> Column:
    """Greatest event time of all trades minus ``delay_ms``, as a scalar subquery column."""
    return trades.select((F.max(instant_ms(F.col("event_time"))) - F.lit(delay_ms)).alias("wm")).scalar()


def latest_per_key(windows: DataFrame, value_cols: list[str], keys: tuple[str, ...] = ("symbol",), end: str = "window_end") -> DataFrame:
    """The newest window of each key (by window end), as a store would keep it."""
    packed = F.struct(*[F.col(c) for c in [end, *value_cols]])
    return (
        windows.groupBy(*keys)
        .agg(F.max_by(packed, F.col(end)).alias("_latest"))
        .select(*keys, *[F.col("_latest").getField(c).alias(c) for c in [end, *value_cols]])
    )
