"""Jobs over the keyed trade log (``trade_log``): audits, landing, deduplication and metrics.

Values are decoded strictly by name (see :mod:`tickflow.sources.trade_log`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.market import candle_trend
from tickflow.functions.time import hour_start, utc_day
from tickflow.operators import sequences
from tickflow.operators.benchmarks import with_benchmark
from tickflow.operators.watermark import record_watermarks
from tickflow.operators.windows import candle_stats, windowed, with_event_ts
from tickflow.schemas import TRADE_FIELDS, TRADE_LOG_SCHEMA, TRADE_SCHEMA, WATERMARK_DELAY_MS
from tickflow.sources.publish import encode_records, trade_json
from tickflow.sources.sinks import append_new, ensure_checkpoint_dir, job_output, overwrite_partitions, read_if_exists, read_output
from tickflow.sources.tables import read_table
from tickflow.sources.trade_log import LOG_POSITION, decode_log, log_trades


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_log")


def duplicate_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, trade_id) pairs carried by two or more log records, with copies and distinct payloads."""
    log = _log(spark, data_dir)
    decoded = decode_log(log, keep=["value"]).where(F.col("symbol").isNotNull() & F.col("trade_id").isNotNull())
    return (
        decoded.groupBy("symbol", "trade_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("value").alias("variants"))
        .where(F.col("copies") >= 2)
    )


def deduplicated(log: DataFrame) -> DataFrame:
    """One record per (symbol, non-null trade_id): the earliest by log time, then position.

    Records with a null trade_id are each their own group (keyed by their
    position), so one aggregation over one decode handles both kinds.
    """
    trades = log_trades(log, keep=LOG_POSITION + ["log_time"])
    fields = [c for c in TRADE_FIELDS if c not in ("symbol", "trade_id")]
    order_then_row = F.struct(
        *[F.col(c) for c in ["log_time", "topic", "partition", "offset"]], *[F.col(c) for c in fields]
    )
    unkeyed = F.when(F.col("trade_id").isNull(), F.struct(*[F.col(c) for c in LOG_POSITION]))
    cols = ["topic", "partition", "offset", "symbol", "event_time", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"]
    return (
        trades.groupBy("symbol", "trade_id", unkeyed.alias("_position"))
        .agg(F.min(order_then_row).alias("_first"))
        .select("symbol", "trade_id", "_first.*")
        .select(*cols)
    )


def dedup_trades(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the duplicate-free typed trade table (by UTC day of event time) and return it.

    A rerun over the same log rewrites the same days with the same rows.
    """
    out_dir = out_dir or job_output(spark, "dedup_trades", data_dir)
    table = deduplicated(_log(spark, data_dir)).withColumn("day", utc_day(F.col("event_time")))
    overwrite_partitions(table, out_dir, ["day"])
    return read_output(spark, out_dir, table.schema).drop("day")


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in each symbol's distinct trade ids on the log."""
    ids = decode_log(_log(spark, data_dir), keep=[]).where(F.col("symbol").isNotNull())
    return sequences.id_gaps(ids.select("symbol", "trade_id"))


def _timed_records(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    """Decoded log records with an event time, checkpointed to the shared folder.

    The watermark computation reads its records twice (per-instant maxima and
    the final join); the checkpoint lets both read typed columns instead of
    parsing the JSON values twice.
    """
    ensure_checkpoint_dir(spark)
    decoded = decode_log(_log(spark, data_dir)).where(F.col("event_time").isNotNull())
    return decoded.select(*cols).checkpoint(eager=True)


def late_trades(spark: SparkSession, data_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Records that reached the log behind the watermark of everything stored before them."""
    records = _timed_records(spark, data_dir, [*LOG_POSITION, "log_time", "symbol", "event_time"])
    marked = record_watermarks(records, delay_ms)
    return marked.where(F.col("event_time") < F.col("watermark_ms")).select(
        *LOG_POSITION,
        "symbol",
        "event_time",
        "watermark_ms",
        (F.col("watermark_ms") - F.col("event_time")).alias("behind_ms"),
    )


def log_offsets_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, offsets missing inside it, time span, keys."""
    log = _log(spark, data_dir)
    return (
        log.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("log_time").alias("first_log_time"),
            F.max("log_time").alias("last_log_time"),
            F.count_distinct("key").alias("symbols"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records"))
        .select("topic", "partition", "records", "min_offset", "max_offset", "missing", "first_log_time", "last_log_time", "symbols")
    )


LANDED_COLUMNS = ["topic", "partition", "offset", "event_time", "symbol", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"]
LANDED_SCHEMA = T.StructType([f for c in LANDED_COLUMNS for f in [*TRADE_LOG_SCHEMA, *TRADE_SCHEMA] if f.name == c])


def land(spark: SparkSession, log: DataFrame, table_dir: str, quarantine_dir: str) -> None:
    """Land log records as a typed table partitioned by UTC event date; quarantine the rest.

    Both writes skip positions already stored, so reruns and restarts write
    each (topic, partition, offset) once.
    """
    decoded = decode_log(log, keep=LOG_POSITION + ["value"])
    typed = decoded.where(F.col("is_object")).select(*LANDED_COLUMNS).withColumn(
        "event_date", utc_day(F.col("event_time"))
    )
    append_new(spark, typed, table_dir, ["event_date", *LOG_POSITION], ["event_date"])
    rejects = decoded.where(~F.col("is_object")).select(*LOG_POSITION, "value")
    append_new(spark, rejects, quarantine_dir, LOG_POSITION)


def land_trades(spark: SparkSession, data_dir: str, table_dir: str | None = None, quarantine_dir: str | None = None) -> DataFrame:
    """Land the trade topic once as a typed table; returns the landed table."""
    table_dir = table_dir or job_output(spark, "landed_trades", data_dir)
    quarantine_dir = quarantine_dir or job_output(spark, "landed_quarantine", data_dir)
    land(spark, _log(spark, data_dir), table_dir, quarantine_dir)
    return read_output(spark, table_dir, LANDED_SCHEMA).select(*LANDED_COLUMNS)


def republish_records(ticks: DataFrame) -> DataFrame:
    """Archive rows as ``(key, value)`` text records for the trade log."""
    return ticks.select(F.col("symbol").alias("key"), trade_json().alias("value"))


def republish_trades(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the archive to a Parquet trade log as keyed JSON records and return the records.

    Republishing appends again, as a producer would: each run writes a new
    batch folder under ``log_dir`` in one job, so a failed write fails the job
    and never leaves part of a batch. Use
    :func:`tickflow.sources.publish.publish_to_kafka` with
    :func:`tickflow.sources.publish.kafka_options` for a live topic.
    """
    log_dir = log_dir or job_output(spark, "republished_log", data_dir)
    batch_dir = f"{log_dir}/batch={uuid.uuid4().hex}"
    records = encode_records(read_table(spark, data_dir, "trade_ticks"))
    records.write.mode("errorifexists").parquet(batch_dir)
    stored = spark.read.parquet(batch_dir)
    return stored.select(F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value"))


def distinct_trades_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per symbol and UTC day: exact records and a HyperLogLog++ estimate of distinct trade ids."""
    decoded = decode_log(_log(spark, data_dir), keep=[]).where(
        F.col("event_time").isNotNull() & F.col("symbol").isNotNull()
    )
    return decoded.groupBy("symbol", utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.approx_count_distinct("trade_id", rsd).alias("distinct_ids")
    )


def ingest_latency(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Exchange-to-log lag per symbol and hour of log time: count, maximum, median and 99th percentile."""
    decoded = decode_log(_log(spark, data_dir), keep=["log_time"]).where(
        F.col("event_time").isNotNull() & F.col("symbol").isNotNull()
    )
    lag = F.unix_millis("log_time") - F.col("event_time")
    q = F.percentile_approx(lag, [0.5, 0.99], accuracy)
    return (
        decoded.groupBy("symbol", hour_start(F.unix_millis("log_time")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"), F.max(lag).alias("max_lag_ms"), q.alias("_q"))
        .select("symbol", "hour", "records", "max_lag_ms", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))
    )


def _marked_trades(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    """Log trades with an event time, each flagged ``_late`` when behind the watermark it saw."""
    cols = ["log_time", "event_time", "symbol", "trade_id", "price", "quantity"]
    marked = record_watermarks(_timed_records(spark, data_dir, cols), delay_ms).where(F.col("symbol").isNotNull())
    return marked.withColumns(
        {
            "price": F.coalesce("price", F.lit(0.0)),
            "quantity": F.coalesce("quantity", F.lit(0.0)),
            "_late": F.coalesce(F.col("event_time") < F.col("watermark_ms"), F.lit(False)),
        }
    )


def _candles_of(trades: DataFrame, with_late: bool) -> DataFrame:
    stats = candle_stats()
    stats = {k: stats[k] for k in ("open", "high", "low", "close", "volume", "trades")}
    if with_late:
        stats["late_records"] = F.count(F.when(F.col("_late"), 1))
        stats["emitted_volume"] = F.coalesce(F.sum(F.when(~F.col("_late"), F.col("quantity"))), F.lit(0.0))
    return windowed(with_event_ts(trades), stats, 60_000)


HISTORY_COLUMNS = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "volume", "trade_count", "trend", "day"]


def _as_history(candles: DataFrame) -> DataFrame:
    return candles.select(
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


def overwrite_corrected(spark: SparkSession, corrected: DataFrame, history_dir: str) -> None:
    """Replace the corrected candles in a day-partitioned candle history.

    Only the days holding a correction are rewritten: their stored candles
    without the corrected windows, plus the corrected candles. The days are
    checkpointed first, so the table is never read and overwritten by one job.
    """
    ensure_checkpoint_dir(spark)
    stored = read_if_exists(spark, history_dir)
    fixes = corrected.select(*HISTORY_COLUMNS)
    if stored is not None:
        touched = fixes.select("day").distinct()
        kept = (
            stored.join(touched, "day", "left_semi")
            .join(fixes.select("symbol", "window_start"), ["symbol", "window_start"], "left_anti")
            .select(*HISTORY_COLUMNS)
        )
        fixes = kept.unionByName(fixes)
    overwrite_partitions(fixes.checkpoint(eager=True), history_dir, ["day"])


def late_candle_corrections(
    spark: SparkSession, data_dir: str, history_dir: str | None = None, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """One-minute candles that lost late records in a live job: the full values and the emitted volume.

    The corrected candles are also written over the candle history at
    ``history_dir``; when that history does not exist yet it is first built
    from the candles a live job would have emitted (late records left out).
    """
    history_dir = history_dir or job_output(spark, "log_candle_history", data_dir)
    trades = _marked_trades(spark, data_dir, delay_ms).checkpoint(eager=True)
    if read_if_exists(spark, history_dir) is None:
        emitted = _candles_of(trades.where(~F.col("_late")), with_late=False)
        overwrite_partitions(_as_history(emitted), history_dir, ["day"])
    late = _candles_of(trades, with_late=True).where(F.col("late_records") > 0).checkpoint(eager=True)
    overwrite_corrected(spark, _as_history(late), history_dir)
    return late.select("symbol", "window_start", "late_records", "open", "high", "low", "close", "volume", "emitted_volume")


def trade_vs_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade's price against the one-minute VWAP and volatility known just before it."""
    ensure_checkpoint_dir(spark)
    cols = [*LOG_POSITION, "symbol", "event_time", "price", "quantity"]
    trades = log_trades(_log(spark, data_dir), keep=LOG_POSITION).select(*cols).checkpoint()
    return with_benchmark(trades).select(
        *LOG_POSITION, "symbol", "event_time", "price", "benchmark_end", "vwap_1m", "volatility_1m", "price_ratio"
    )


LOG_OFFSETS_SUMMARY_SQL = """
select topic, "partition", count(*) as records, min("offset") as min_offset, max("offset") as max_offset,
       max("offset") - min("offset") + 1 - count(*) as missing,
       timezone('UTC', min(log_time)) as first_log_time, timezone('UTC', max(log_time)) as last_log_time,
       count(distinct key) as symbols
from trade_log group by 1, 2
"""

# Log records whose value is one JSON object, with symbol and trade_id when of the right JSON type.
_LOG_OBJECTS_SQL = """
with v as (select *, try(decode(value)) as t from trade_log),
o as (
  select *, case when json_type(t, '$.symbol') = 'VARCHAR' then json_extract_string(t, '$.symbol') end as symbol,
         case when json_type(t, '$.trade_id') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.trade_id') as bigint) end as trade_id
  from v where t is not null and json_valid(t) and json_type(t) = 'OBJECT'
)
"""

DUPLICATE_TRADES_SQL = _LOG_OBJECTS_SQL + """
select symbol, trade_id, count(*) as copies, count(distinct value) as variants
from o where symbol is not null and trade_id is not null group by 1, 2 having count(*) >= 2
"""

TRADE_ID_GAPS_SQL = _LOG_OBJECTS_SQL + """
select symbol, a as after_id, b as before_id, b - a - 1 as missing from (
  select symbol, trade_id as a, lead(trade_id) over (partition by symbol order by trade_id) as b
  from (select distinct symbol, trade_id from o where symbol is not null and trade_id is not null))
where b > a + 1
"""

# Log records whose value is one JSON object, with the seven fields read by name and JSON type.
LOG_DECODED_SQL = """
with v as (select *, try(decode(value)) as t from trade_log),
objects as (select * from v where coalesce(case when json_valid(t) then json_type(t) = 'OBJECT' end, false)),
decoded as (
  select topic, "partition", "offset", log_time, key, value,
    case when json_type(t, '$.event_time') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.event_time') as bigint) end as event_time,
    case when json_type(t, '$.symbol') = 'VARCHAR' then json_extract_string(t, '$.symbol') end as symbol,
    case when json_type(t, '$.trade_id') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.trade_id') as bigint) end as trade_id,
    case when json_type(t, '$.price') in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(json_extract(t, '$.price') as double) end as price,
    case when json_type(t, '$.quantity') in ('BIGINT', 'UBIGINT', 'DOUBLE') then cast(json_extract(t, '$.quantity') as double) end as quantity,
    case when json_type(t, '$.trade_time') in ('BIGINT', 'UBIGINT') then try_cast(json_extract(t, '$.trade_time') as bigint) end as trade_time,
    case when json_type(t, '$.is_buyer_maker') = 'BOOLEAN' then cast(json_extract(t, '$.is_buyer_maker') as boolean) end as is_buyer_maker
  from objects),
log_trades as (
  select * replace (coalesce(price, 0.0) as price, coalesce(quantity, 0.0) as quantity)
  from decoded where symbol is not null)
"""

LAND_TRADES_SQL = LOG_DECODED_SQL + """
select topic, "partition", "offset", event_time, symbol, trade_id, price, quantity, trade_time, is_buyer_maker from decoded
"""

DEDUP_TRADES_SQL = LOG_DECODED_SQL + """
select topic, "partition", "offset", symbol, event_time, trade_id, price, quantity, trade_time, is_buyer_maker
from log_trades
qualify trade_id is null
     or row_number() over (partition by symbol, trade_id order by log_time, topic, "partition", "offset") = 1
"""

LATE_TRADES_SQL = LOG_DECODED_SQL + """
select topic, "partition", "offset", symbol, event_time, wm as watermark_ms, wm - event_time as behind_ms from (
  select *, max(event_time) over (order by log_time range between unbounded preceding and interval 1 microsecond preceding) - 3000 as wm
  from decoded where event_time is not null)
where event_time < wm
"""

LATE_CANDLE_CORRECTIONS_SQL = LOG_DECODED_SQL + """
, marked as (
  select *, coalesce(event_time < max(event_time) over (
           order by log_time range between unbounded preceding and interval 1 microsecond preceding) - 3000, false) as late
  from decoded where event_time is not null)
select symbol, make_timestamp(ws * 1000) as window_start, count(*) filter (where late) as late_records,
       first(p order by event_time, trade_id nulls first) as open, max(p) as high, min(p) as low,
       last(p order by event_time, trade_id nulls first) as close, sum(q) as volume,
       coalesce(sum(q) filter (where not late), 0.0) as emitted_volume
from (select *, (event_time // 60000) * 60000 as ws, coalesce(price, 0.0) as p, coalesce(quantity, 0.0) as q
      from marked where symbol is not null)
group by symbol, ws having count(*) filter (where late) > 0
"""

TRADE_VS_VWAP_SQL = LOG_DECODED_SQL + """
, timed as (select * from log_trades where event_time is not null),
windows as (
  select symbol, we, sum(price * quantity) / nullif(sum(quantity), 0) as vwap_1m, coalesce(stddev_samp(price), 0.0) as volatility_1m
  from (select *, (event_time // 5000) * 5000 + 60000 - r.i * 5000 as we from timed cross join range(12) r(i))
  group by symbol, we)
select t.topic, t."partition", t."offset", t.symbol, t.event_time, t.price, make_timestamp(w.we * 1000) as benchmark_end,
       w.vwap_1m, w.volatility_1m, t.price / nullif(w.vwap_1m, 0) as price_ratio
from timed t asof left join windows w on t.symbol = w.symbol and t.event_time >= w.we
"""
