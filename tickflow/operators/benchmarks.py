"""Each trade beside the prices of the minute before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.time import HOUR_MS, floor_ms, instant_ms
from tickflow.operators.ordered import last_value_before
from tickflow.operators.windows import sliding_by_panes
from tickflow.schemas import SLIDE_MS, WINDOW_MS


def with_benchmark(trades: DataFrame) -> DataFrame:
    """Add ``benchmark_end``, ``vwap_1m``, ``volatility_1m`` and ``price_ratio`` to every trade with a symbol and an event time.

    The benchmark is the symbol's newest one-minute window that had ended by the
    trade's time. It depends on the trade's five-second pane alone, so it is found
    once per pane: the window ending where the pane begins or, after a quiet
    minute, the last one that still holds the newest trade before.
    """
    event = instant_ms(F.col("event_time"))
    timed = trades.where(F.col("symbol").isNotNull() & event.isNotNull()).withColumn("pane", floor_ms(event, SLIDE_MS))
    panes = timed.select("symbol", "pane").distinct()
    panes = last_value_before(panes, ["symbol"], "pane", F.col("pane"), "latest", HOUR_MS, inclusive=False)
    end = F.timestamp_millis(F.least("pane", F.col("latest") + F.lit(WINDOW_MS)))
    ends = panes.where("latest is not null").select("symbol", "pane", end.alias("benchmark_end"))
    windows = sliding_by_panes(timed, WINDOW_MS, SLIDE_MS).select(
        "symbol", F.col("window_end").alias("benchmark_end"), F.col("vwap").alias("vwap_1m"), F.col("volatility").alias("volatility_1m")
    )
    benchmarks = ends.join(windows, ["symbol", "benchmark_end"])
    ratio = F.when(F.col("vwap_1m") != 0.0, F.col("price") / F.col("vwap_1m"))
    return timed.join(benchmarks, ["symbol", "pane"], "left").withColumn("price_ratio", ratio).drop("pane")
