"""Jobs that compare the feed, the trade log, the metric store and the dashboards, and mend what was lost between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.text import parse_double, parse_long
from tickflow.operators import health, store
from tickflow.operators.arrivals import count_newer
from tickflow.operators.metrics import cumulative_metrics
from tickflow.plans.feed import INGEST_FEED_SQL
from tickflow.plans.health import CLOCK_OFFSETS_SQL, IDLE_PERIODS_SQL
from tickflow.plans.log import LOG_DECODED_SQL
from tickflow.schemas import CUMULATIVE_FIELDS, KEY_SUFFIX
from tickflow.sources import feed
from tickflow.sources.metric_levels import read_entries
from tickflow.sources.publish import encode_records
from tickflow.sources.sinks import append_new, ensure_checkpoint_dir, job_output
from tickflow.sources.tables import read_table
from tickflow.sources.trade_log import decode_log, log_trades


def lost_trades(frames: DataFrame, log: DataFrame) -> DataFrame:
    """Trades that the feed delivered and no log record carries, each from the first frame that has it."""
    key = ["symbol", "trade_id"]
    logged = decode_log(log, keep=[]).select(*key).dropna()
    missing = feed.normalize_frames(frames).where(F.col("trade_id").isNotNull()).join(logged, key, "left_anti")
    rest = [c for c in feed.FEED_TRADE_COLUMNS if c not in key]
    first = missing.groupBy(*key).agg(F.min(F.struct(*rest)).alias("first"))  # frame_id comes first and is unique
    return first.select(*key, "first.*").select(*feed.FEED_TRADE_COLUMNS)


def recover_lost_trades(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the trades that never reached the log to ``log_dir``, keyed by symbol; returns them.

    A rerun appends only trades that ``log_dir`` does not hold yet.
    """
    ensure_checkpoint_dir(spark)
    log_dir = log_dir or job_output(spark, "recovered_trades", data_dir)
    lost = lost_trades(read_table(spark, data_dir, "feed_frames"), read_table(spark, data_dir, "trade_log")).checkpoint()
    append_new(spark, encode_records(lost, extra=["symbol", "trade_id"]), log_dir, ["symbol", "trade_id"])
    return lost


RECOVER_LOST_TRADES_SQL = LOG_DECODED_SQL + f"""
select f.* from ({INGEST_FEED_SQL}) f
where trade_id is not null and not exists (select 1 from decoded d where d.symbol = f.symbol and d.trade_id = f.trade_id)
qualify row_number() over (partition by f.symbol, f.trade_id order by frame_id) = 1
"""


def store_drift(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Compare each cumulative metric in the store with the total recomputed from the log.

    ``status`` is missing (not stored), orphan (no trade on the log), unparsable, match or drift.
    """
    totals = cumulative_metrics(log_trades(read_table(spark, data_dir, "trade_log"), keep=[]))
    doubles = totals.select(store.metric_key(F.col("symbol")).alias("key"), *[F.col(f).cast("double") for f in CUMULATIVE_FIELDS])
    expected = doubles.unpivot("key", CUMULATIVE_FIELDS, "field", "expected").where(F.col("expected").isNotNull())

    entries = read_entries(spark, store_dir) if store_dir else read_table(spark, data_dir, "metric_entries")
    wanted = F.col("key").endswith(KEY_SUFFIX) & F.col("field").isin(CUMULATIVE_FIELDS)
    stored = store.resolve(entries.where(wanted)).select("key", "field", F.col("value").alias("stored")).dropna()

    whole = F.col("field").isin("trade_count", "event_time")
    number = F.when(whole, parse_long(F.col("stored")).cast("double")).otherwise(parse_double(F.col("stored")))
    near = ~whole & (F.abs(number - F.col("expected")) <= F.lit(1e-9) * F.abs("expected"))
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("expected").isNull(), "orphan")
        .when(number.isNull(), "unparsable")
        .when(~F.isnan(number) & ((number == F.col("expected")) | near), "match")
        .otherwise("drift")
    )
    return expected.join(stored, ["key", "field"], "full").select("key", "field", "stored", "expected", status.alias("status"))


STORE_DRIFT_SQL = LOG_DECODED_SQL.rstrip() + """,
totals as (
  select symbol || '_volume_agg' as key, sum(quantity) as volume, count(trade_id)::double as trade_count,
         sum(price * quantity) / nullif(sum(quantity), 0) as global_vwap, max(event_time)::double as event_time
  from log_trades group by symbol),
expected as (unpivot totals on volume, trade_count, global_vwap, event_time into name field value expected),
stored as (
  select key, field, value as stored from metric_entries
  where key like '%\\_volume\\_agg' escape '\\' and field in ('volume', 'trade_count', 'global_vwap', 'event_time')
  qualify row_number() over (partition by key, field order by version desc) = 1),
both_sides as (
  select key, field, stored, expected,
         case when field in ('trade_count', 'event_time')
              then case when regexp_full_match(stored, '\\s*[+-]?[0-9]+\\s*') then try_cast(trim(stored) as bigint)::double end
              when regexp_full_match(stored, '\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\\s*')
              then try_cast(trim(stored) as double) end as number
  from expected full join (select * from stored where stored is not null) using (key, field))
select key, field, stored, expected,
       case when stored is null then 'missing' when expected is null then 'orphan' when number is null then 'unparsable'
            when isnan(number) then 'drift' when number = expected then 'match'
            when field in ('volume', 'global_vwap') and abs(number - expected) <= 1e-9 * abs(expected) then 'match'
            else 'drift' end as status
from both_sides
"""


def idle_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each idle period of a dashboard session was idle.

    ``stalled`` if the log held newer trades of the symbol by the period's end
    (on the exchange's clock), which the dashboard never showed; else ``quiet``.
    """
    probes = read_table(spark, data_dir, "clock_probes")
    periods = health.idle_periods(health.rate_polls(read_table(spark, data_dir, "feed_polls"), probes))
    offset = F.coalesce("offset_ms", F.lit(0))
    asked = periods.join(health.clock_offsets(probes), "observer", "left").select(
        "observer", "symbol", "start_poll_ms", "end_poll_ms", "event_time", (F.col("end_poll_ms") - offset).alias("until_ms")
    )
    log = log_trades(read_table(spark, data_dir, "trade_log"), keep=["log_time"])
    stored_ms = F.expr("(unix_micros(log_time) + 999) div 1000")  # rounded up: stored by then
    counted = count_newer(asked, log.select("symbol", "event_time", stored_ms.alias("stored_ms")))
    cause = F.when(F.col("newer_records") > 0, "stalled").otherwise("quiet")
    return counted.drop("until_ms").withColumn("cause", cause)


IDLE_CAUSES_SQL = LOG_DECODED_SQL.rstrip() + f""",
periods as ({IDLE_PERIODS_SQL}),
offsets as ({CLOCK_OFFSETS_SQL})
select p.observer, p.symbol, start_poll_ms, end_poll_ms, p.event_time, count(t.symbol) as newer_records,
       case when count(t.symbol) > 0 then 'stalled' else 'quiet' end as cause
from periods p left join offsets o on o.observer = p.observer
left join log_trades t on t.symbol = p.symbol and t.event_time > p.event_time
                      and epoch_us(t.log_time) <= (end_poll_ms - coalesce(offset_ms, 0)) * 1000
group by all
"""
