"""Metric and candle jobs over the typed trade archive (``trade_ticks``).

Rows that appear twice count twice and symbols are taken exactly as written.
Each job has a reference query for DuckDB beside it, used by the tests.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.market import candle_trend
from tickflow.functions.time import utc_day
from tickflow.operators import candles as candle_ops
from tickflow.operators import flow, metrics, sequences
from tickflow.operators.windows import candle_stats, closed, final_watermark, sliding_by_panes, windowed, with_event_ts
from tickflow.schemas import TRADE_FIELDS, WATERMARK_DELAY_MS
from tickflow.sources.sinks import job_output, overwrite_partitions, read_output, read_release, write_release
from tickflow.sources.tables import read_table

HOUR_MS = 3_600_000


def _ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_ticks")


def cumulative_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per symbol over every archived trade."""
    return metrics.cumulative_metrics(_ticks(spark, data_dir))


CUMULATIVE_METRICS_SQL = """
select symbol, sum(quantity) as volume, count(trade_id) as trade_count,
       sum(price * quantity) / nullif(sum(quantity), 0) as global_vwap,
       max(event_time) as event_time
from trade_ticks group by symbol
"""


def sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute windows sliding by five seconds: VWAP, volume, volatility, range."""
    return metrics.sliding_metrics(_ticks(spark, data_dir))


def _sliding_sql(size_ms: int, slide_ms: int, cols: str, where: str = "") -> str:
    n = size_ms // slide_ms
    return f"""
with w as (
  select t.*, (t.event_time // {slide_ms}) * {slide_ms} - r.i * {slide_ms} as ws
  from trade_ticks t cross join range({n}) r(i) where t.event_time is not null
)
select symbol, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + {size_ms}) * 1000) as window_end,
       {cols}
from w group by symbol, ws {where}
"""


SLIDING_COLUMNS_1M = """sum(price * quantity) / nullif(sum(quantity), 0) as vwap_1m, sum(quantity) as volume_1m,
       coalesce(stddev_samp(price), 0.0) as volatility_1m, max(price) - min(price) as spread_1m"""

SLIDING_METRICS_SQL = _sliding_sql(60_000, 5_000, SLIDING_COLUMNS_1M)


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV candles per symbol with their trend."""
    return metrics.with_trend(metrics.candles(_ticks(spark, data_dir)))


def _candle_sql(size_ms: int, cols: str, where: str = "") -> str:
    return f"""
with w as (select *, (event_time // {size_ms}) * {size_ms} as ws from trade_ticks where event_time is not null)
select symbol, make_timestamp(ws * 1000) as window_start, {cols}
from w group by symbol, ws {where}
"""


OPEN_SQL = "first(price order by event_time, trade_id nulls first)"
CLOSE_SQL = "last(price order by event_time, trade_id nulls first)"

CANDLE_COLUMNS_1M = f"""make_timestamp((ws + 60000) * 1000) as candle_end_time,
       {OPEN_SQL} as open_1m, max(price) as high_1m, min(price) as low_1m,
       {CLOSE_SQL} as close_1m, sum(quantity) as volume_1m_tumble"""

CANDLES_SQL = f"""
select *, case when open_1m = 0.0 then 'Pending' when close_1m >= open_1m then 'Bullish' else 'Bearish' end as trend
from ({_candle_sql(60_000, CANDLE_COLUMNS_1M)})
"""


def closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute candles a 3-second watermark has closed (whole-table watermark)."""
    ticks = _ticks(spark, data_dir)
    return closed(metrics.candles(ticks), final_watermark(ticks, WATERMARK_DELAY_MS), end="candle_end_time")


_WM_SQL = f"(select max(event_time) - {WATERMARK_DELAY_MS} from trade_ticks)"

CLOSED_CANDLES_SQL = _candle_sql(60_000, CANDLE_COLUMNS_1M, f"having ws + 60000 <= {_WM_SQL}")


def closed_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding one-minute windows a 3-second watermark has closed."""
    ticks = _ticks(spark, data_dir)
    return closed(metrics.sliding_metrics(ticks), final_watermark(ticks, WATERMARK_DELAY_MS))


CLOSED_SLIDING_METRICS_SQL = _sliding_sql(60_000, 5_000, SLIDING_COLUMNS_1M, f"having ws + 60000 <= {_WM_SQL}")


def candles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLCV candles with VWAP and trade count."""
    stats = candle_stats()
    out = windowed(with_event_ts(_ticks(spark, data_dir)), stats, HOUR_MS)
    return out.select("symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "vwap", "trades")


CANDLES_1H_SQL = _candle_sql(
    HOUR_MS,
    f"""make_timestamp((ws + {HOUR_MS}) * 1000) as window_end, {OPEN_SQL} as open, max(price) as high,
       min(price) as low, {CLOSE_SQL} as close, sum(quantity) as volume,
       sum(price * quantity) / nullif(sum(quantity), 0) as vwap, count(*) as trades""",
)


def sliding_metrics_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour windows sliding by five minutes: VWAP, volume, volatility, range, trades."""
    out = sliding_by_panes(_ticks(spark, data_dir), HOUR_MS, 300_000)
    return out.select("symbol", "window_start", "window_end", "vwap", "volume", "volatility", "spread", "trades")


SLIDING_METRICS_1H_SQL = _sliding_sql(
    HOUR_MS,
    300_000,
    """sum(price * quantity) / nullif(sum(quantity), 0) as vwap, sum(quantity) as volume,
       coalesce(stddev_samp(price), 0.0) as volatility, max(price) - min(price) as spread, count(*) as trades""",
)


def multi_resolution_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles at 1m, 5m, 15m, 1h and 1d in one table for charting."""
    return candle_ops.multi_resolution(_ticks(spark, data_dir))


MULTI_RESOLUTION_CANDLES_SQL = " union all ".join(
    f"""
select '{name}' as resolution, symbol, make_timestamp(ws * 1000) as window_start,
       make_timestamp((ws + {size}) * 1000) as window_end, {OPEN_SQL} as open, max(price) as high,
       min(price) as low, {CLOSE_SQL} as close, sum(quantity) as volume, count(*) as trades
from (select *, (event_time // {size}) * {size} as ws from trade_ticks where event_time is not null)
group by symbol, ws"""
    for name, size in [("1m", 60_000), ("5m", 300_000), ("15m", 900_000), ("1h", 3_600_000), ("1d", 86_400_000)]
)


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day: OHLC, volume, VWAP, volatility, trades, distinct ids, span."""
    return candle_ops.daily_summary(_ticks(spark, data_dir))


DAILY_SYMBOL_SUMMARY_SQL = f"""
select symbol, cast(make_timestamp((event_time // 86400000) * 86400000 * 1000) as date) as day,
       {OPEN_SQL} as open, max(price) as high, min(price) as low, {CLOSE_SQL} as close,
       sum(quantity) as volume, sum(price * quantity) / nullif(sum(quantity), 0) as vwap,
       coalesce(stddev_samp(price), 0.0) as volatility, count(*) as trades,
       count(distinct trade_id) as distinct_ids, min(event_time) as first_event, max(event_time) as last_event
from trade_ticks where event_time is not null group by 1, 2
"""


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """A continuous one-minute candle series per symbol; empty minutes carry the previous close."""
    return candle_ops.gap_filled(_ticks(spark, data_dir))


CANDLE_GAP_FILL_SQL = f"""
with c as (
  select symbol, (event_time // 60000) * 60000 as ws, {OPEN_SQL} as open, max(price) as high, min(price) as low,
         {CLOSE_SQL} as close, sum(quantity) as volume
  from trade_ticks where event_time is not null group by 1, 2
), span as (select symbol, min(ws) lo, max(ws) hi from c group by 1),
grid as (select s.symbol, g.ws from span s, lateral (select unnest(range(s.lo, s.hi + 1, 60000)) as ws) g)
select g.symbol, make_timestamp(g.ws * 1000) as window_start,
       coalesce(c.open, p.close) as open, coalesce(c.high, p.close) as high, coalesce(c.low, p.close) as low,
       coalesce(c.close, p.close) as close, coalesce(c.volume, 0.0) as volume, c.ws is null as filled
from grid g left join c on c.symbol = g.symbol and c.ws = g.ws
left join lateral (select c2.close from c c2 where c2.symbol = g.symbol and c2.ws < g.ws order by c2.ws desc limit 1) p on true
"""


def top_symbols_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five symbols of highest traded value per UTC day, with trade counts."""
    return candle_ops.top_by_value(_ticks(spark, data_dir), 5)


TOP_SYMBOLS_BY_VALUE_SQL = """
select day, cast(rank as integer) as rank, symbol, value, trades from (
  select *, row_number() over (partition by day order by value desc, symbol) as rank from (
    select cast(make_timestamp((event_time // 86400000) * 86400000 * 1000) as date) as day, symbol,
           sum(price * quantity) as value, count(*) as trades
    from trade_ticks where event_time is not null group by 1, 2))
where rank <= 5
"""


def trade_silences(spark: SparkSession, data_dir: str, threshold_ms: int = 300_000) -> DataFrame:
    """Stretches longer than ``threshold_ms`` without trades of a symbol."""
    return sequences.silences(_ticks(spark, data_dir), threshold_ms)


TRADE_SILENCES_SQL = """
select symbol, a as silence_start, b as silence_end, b - a as gap_ms from (
  select symbol, event_time as a, lead(event_time) over (partition by symbol order by event_time) as b
  from (select distinct symbol, event_time from trade_ticks where event_time is not null))
where b - a > 300000
"""


def metric_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile candle and sliding-window volumes with total volume; check open/close lie in range."""
    ticks = _ticks(spark, data_dir).where(F.col("event_time").isNotNull())
    windows_per_trade = 60_000 // 5_000
    total = ticks.groupBy("symbol").agg(F.sum("quantity").alias("total_volume"))
    c = metrics.candles(ticks)
    per_candle = c.groupBy("symbol").agg(
        F.sum("volume_1m_tumble").alias("candle_volume"),
        F.sum(
            F.when(
                (F.col("open_1m") < F.col("low_1m"))
                | (F.col("open_1m") > F.col("high_1m"))
                | (F.col("close_1m") < F.col("low_1m"))
                | (F.col("close_1m") > F.col("high_1m")),
                1,
            ).otherwise(0)
        )
        .cast("long")
        .alias("bad_candles"),
    )
    s = metrics.sliding_metrics(ticks).groupBy("symbol").agg(
        (F.sum("volume_1m") / F.lit(windows_per_trade)).alias("sliding_volume")
    )

    def near(a, b):
        return F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))

    return (
        total.join(per_candle, "symbol", "left")
        .join(s, "symbol", "left")
        .select(
            "symbol",
            "total_volume",
            "candle_volume",
            "sliding_volume",
            "bad_candles",
            (
                (F.col("bad_candles") == 0)
                & near(F.col("candle_volume"), F.col("total_volume"))
                & near(F.col("sliding_volume"), F.col("total_volume"))
            ).alias("ok"),
        )
    )


METRIC_CONSISTENCY_CHECK_SQL = f"""
with t as (select * from trade_ticks where event_time is not null),
c as (select symbol, (event_time // 60000) as m, {OPEN_SQL} as o, {CLOSE_SQL} as cl, min(price) lo, max(price) hi,
             sum(quantity) v from t group by 1, 2),
s as (select symbol, (event_time // 5000) * 5000 - r.i * 5000 as ws, sum(quantity) v
      from t cross join range(12) r(i) group by 1, 2)
select tot.symbol, tot.total_volume, cc.candle_volume, ss.sliding_volume, cc.bad_candles,
       cc.bad_candles = 0 and abs(cc.candle_volume - tot.total_volume) <= 1e-9 * greatest(abs(cc.candle_volume), abs(tot.total_volume))
       and abs(ss.sliding_volume - tot.total_volume) <= 1e-9 * greatest(abs(ss.sliding_volume), abs(tot.total_volume)) as ok
from (select symbol, sum(quantity) total_volume from t group by 1) tot
join (select symbol, sum(v) candle_volume,
             cast(sum(case when o < lo or o > hi or cl < lo or cl > hi then 1 else 0 end) as bigint) bad_candles
      from c group by 1) cc using (symbol)
join (select symbol, sum(v) / 12 sliding_volume from s group by 1) ss using (symbol)
"""


def candle_history(ticks: DataFrame) -> DataFrame:
    """One-minute candles with trade count, trend and UTC day, ready for a day-partitioned table."""
    stats = candle_stats()
    out = windowed(with_event_ts(ticks), stats, 60_000)
    return out.select(
        "symbol",
        "window_start",
        "window_end",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("trades").alias("trade_count"),
        candle_trend(F.col("open"), F.col("close")).alias("trend"),
        utc_day(F.unix_millis("window_start")).alias("day"),
    )


def backfill_candle_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive's one-minute candle history partitioned by day and return the stored table.

    A rerun replaces exactly the days it covers (dynamic partition overwrite).
    """
    out_dir = out_dir or job_output(spark, "candle_history", data_dir)
    history = candle_history(_ticks(spark, data_dir))
    overwrite_partitions(history, out_dir, ["day"])
    stored = read_output(spark, out_dir, history.schema)
    return stored.select(
        "symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "trade_count", "trend", "day"
    )


BACKFILL_CANDLE_HISTORY_SQL = f"""
select symbol, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + 60000) * 1000) as window_end,
       {OPEN_SQL} as open, max(price) as high, min(price) as low, {CLOSE_SQL} as close, sum(quantity) as volume,
       count(*) as trade_count,
       case when {OPEN_SQL} = 0.0 then 'Pending' when {CLOSE_SQL} >= {OPEN_SQL} then 'Bullish' else 'Bearish' end as trend,
       cast(make_timestamp((ws // 86400000) * 86400000 * 1000) as date) as day
from (select *, (event_time // 60000) * 60000 as ws from trade_ticks where event_time is not null)
group by symbol, ws
"""


def symbol_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols written differently from their canonical form (blanks trimmed, upper case).

    One row per written symbol that differs from its canonical form, with its
    rows, its event-time span, and how many rows carry the canonical spelling,
    so that feeds writing ' orinusdx' or 'ORINUSDX ' can be reconciled with 'ORINUSDX'.
    """
    ticks = _ticks(spark, data_dir)
    canonical = F.upper(F.trim(F.col("symbol")))
    per_symbol = ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")
    ).withColumn("canonical", canonical)
    exact = per_symbol.select(F.col("symbol").alias("canonical"), F.col("trades").alias("canonical_trades"))
    return (
        per_symbol.where(F.col("symbol") != F.col("canonical"))
        .join(exact, "canonical", "left")
        .select(
            "symbol",
            "canonical",
            "trades",
            "first_event",
            "last_event",
            F.coalesce("canonical_trades", F.lit(0).cast("long")).alias("canonical_trades"),
        )
    )


SYMBOL_VARIANTS_SQL = """
with s as (select symbol, count(*) as trades, min(event_time) as first_event, max(event_time) as last_event,
                  upper(trim(symbol)) as canonical from trade_ticks group by symbol)
select v.symbol, v.canonical, v.trades, v.first_event, v.last_event, coalesce(e.trades, 0) as canonical_trades
from s v left join s e on e.symbol = v.canonical
where v.symbol <> v.canonical
"""


# Letters a-z only, so that no other character of a symbol changes.
LOWER, UPPER = string.ascii_lowercase, string.ascii_uppercase


def curated(ticks: DataFrame) -> DataFrame:
    """Archive rows under one spelling per symbol, equal rows merged and counted in ``copies``.

    ``value_missing`` marks rows whose price or quantity the source lacked, which it writes as 0.0.
    """
    named = ticks.select(*TRADE_FIELDS).withColumn("symbol", F.translate(F.trim("symbol"), LOWER, UPPER))
    merged = named.groupBy(*TRADE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return merged.withColumn("value_missing", (F.col("price") == 0.0) | (F.col("quantity") == 0.0))


def curate_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned archive by UTC day and return it; a rerun replaces the whole table."""
    out_dir = out_dir or job_output(spark, "curated_archive", data_dir)
    table = curated(_ticks(spark, data_dir)).withColumn("day", utc_day(F.col("event_time")))
    write_release(spark, table, out_dir, ["day"])
    return read_release(spark, out_dir, table.schema).drop("day")


CURATE_ARCHIVE_SQL = """
select event_time, upper(trim(symbol, ' ')) as symbol, trade_id, price, quantity, trade_time, is_buyer_maker,
       count(*) as copies, price = 0.0 or quantity = 0.0 as value_missing
from trade_ticks group by all
"""


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer-started and seller-started volume per symbol and minute, with running totals."""
    return flow.order_flow(_ticks(spark, data_dir))


ORDER_FLOW_SQL = """
with w as (
  select symbol, (event_time // 60000) * 60000 as ws,
         coalesce(sum(quantity) filter (where not is_buyer_maker), 0.0) as buy_volume,
         coalesce(sum(quantity) filter (where is_buyer_maker), 0.0) as sell_volume,
         coalesce(sum(quantity) filter (where is_buyer_maker is null), 0.0) as unknown_volume
  from trade_ticks where event_time is not null group by 1, 2)
select symbol, make_timestamp(ws * 1000) as window_start, buy_volume, sell_volume, unknown_volume,
       buy_volume / nullif(buy_volume + sell_volume, 0.0) as buy_share,
       sum(buy_volume) over (partition by symbol order by ws) as total_buy_volume,
       sum(sell_volume) over (partition by symbol order by ws) as total_sell_volume
from w
"""


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the hourly price changes of every two symbols move together."""
    return flow.return_correlations(flow.hourly_returns(_ticks(spark, data_dir)))


RETURN_CORRELATIONS_SQL = """
with t as (select *, event_time // 3600000 as h from trade_ticks where event_time is not null and price > 0 and isfinite(price)),
closes as (select symbol, h, last(price order by event_time, trade_id nulls first, price) as close from t group by 1, 2),
hours as (select symbol, unnest(range(min(h), (select max(h) from t) + 1)) as h from t group by symbol),
filled as (
  select hours.symbol, hours.h, last_value(close ignore nulls) over (partition by hours.symbol order by hours.h) as close
  from hours left join closes on closes.symbol = hours.symbol and closes.h = hours.h),
returns as (
  select * from (select symbol, h, close / lag(close) over (partition by symbol order by h) - 1 as r from filled) where r is not null)
select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as hours,
       case when min(a.r) < max(a.r) and min(b.r) < max(b.r) then corr(a.r, b.r) end as correlation
from returns a join returns b on a.h = b.h and a.symbol < b.symbol group by 1, 2
"""
