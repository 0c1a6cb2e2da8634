"""A candle history that stays complete: late trades revise their candle, and trades sent twice count once.

The stream's state keeps, for every trade id, the record that counts (the
earliest on the log) and the minutes in which any of its records fell. No
watermark drops a record, so a topic may lag by any time; the state grows with
the number of trades, spread over the cluster, and a disk-backed state store
(``spark.sql.streaming.stateStore.providerClass``) keeps it out of memory.

Each micro-batch stores what it learned about its trades and writes the candles
of the hours it touched anew from the stored trades. A batch that is repeated
after a failure writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.market import trade_order
from tickflow.functions.sums import exact_sum, total
from tickflow.functions.time import HOUR_MS, floor_ms, instant_ms
from tickflow.plans.log import LOG_DECODED_SQL
from tickflow.schemas import WATERMARK_DELAY_MS, WINDOW_MS
from tickflow.sources.sinks import job_output, overwrite_partitions, read_output
from tickflow.sources.trade_log import LOG_POSITION, log_trades
from tickflow.streaming.runner import await_all, start, write_batch
from tickflow.streaming.sources import trade_log_stream

POSITION = ["log_time", *LOG_POSITION]
CANDLES = "symbol string, window_ms bigint, open double, high double, low double, close double, volume double, trades bigint, hour bigint"
PROGRESS = "high_water bigint, batch_id bigint"


def counted_records(log_stream: DataFrame) -> DataFrame:
    """For every trade id the record that counts, the minutes of all its records and their greatest event time.

    Records without a trade id each stand for themselves.
    """
    trades = log_trades(log_stream, keep=POSITION, unnamed=True)
    event = instant_ms(F.col("event_time"))
    own = F.when(F.col("trade_id").isNull(), F.struct(*LOG_POSITION))
    return trades.groupBy("symbol", "trade_id", own.alias("record")).agg(
        F.min(F.struct(*POSITION, event.alias("event_time"), "price", "quantity")).alias("first"),
        F.collect_set(floor_ms(event, WINDOW_MS)).alias("minutes"),
        F.max(event).alias("newest"),
    )


def candles_of_hours(facts: DataFrame) -> DataFrame:
    """Candles from what is known of the trades of some hours; a minute that lost all its trades has a count of 0."""
    latest = facts.groupBy("hour", "window_ms", "symbol", "trade_id", "record").agg(
        F.max_by(F.struct("event_time", "price", "quantity", "counts"), "batch_id").alias("t")
    )
    price, counts = F.col("t.price"), F.col("t.counts")
    place = F.when(counts, F.struct(trade_order(F.col("t.event_time"), F.col("trade_id")).alias("order"), price.alias("price")))
    candles = latest.groupBy("hour", "symbol", "window_ms").agg(
        F.min(place)["price"].alias("open"),
        F.max(F.when(counts, price)).alias("high"),
        F.min(F.when(counts, price)).alias("low"),
        F.max(place)["price"].alias("close"),
        *exact_sum("volume", F.when(counts, F.col("t.quantity"))),
        F.count(F.when(counts, 1)).alias("trades"),
    )
    return candles.select("symbol", "window_ms", "open", "high", "low", "close", total("volume").alias("volume"), "trades", "hour")


def start_complete_candles(spark: SparkSession, log_stream: DataFrame, out_dir: str, **trigger):
    """Keep the candle history at ``out_dir`` complete while trades arrive."""

    def write(batch: DataFrame, batch_id: int) -> None:
        minute = F.explode("minutes").alias("window_ms")
        facts = batch.where(F.col("symbol").isNotNull()).select("symbol", "trade_id", "record", "first.*", minute).drop(*POSITION)
        counts = F.coalesce(floor_ms(F.col("event_time"), WINDOW_MS) == F.col("window_ms"), F.lit(False))
        facts = facts.withColumns({"counts": counts, "hour": floor_ms(F.col("window_ms"), HOUR_MS), "batch_id": F.lit(batch_id)})
        # by hour first and batch second, so that a repeated batch replaces its own files only
        overwrite_partitions(facts, f"{out_dir}/trades", ["hour", "batch_id"])
        stored = read_output(spark, f"{out_dir}/trades", facts.schema)
        hours = [row.hour for row in stored.where(F.col("batch_id") == batch_id).select("hour").distinct().collect()]
        if hours:
            overwrite_partitions(candles_of_hours(stored.where(F.col("hour").isin(hours))), f"{out_dir}/candles", ["hour"])
        write_batch(batch.agg(F.max("newest").alias("high_water")), f"{out_dir}/progress", batch_id)

    return start(counted_records(log_stream), f"{out_dir}/_checkpoint", output_mode="update", batch_fn=write, **trigger)


def complete_candles(spark: SparkSession, out_dir: str, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """The history's candles that the watermark has closed by now, each once and with all its trades so far."""
    high_water = read_output(spark, f"{out_dir}/progress", PROGRESS).select(F.max("high_water")).scalar()
    end = F.col("window_ms") + F.lit(WINDOW_MS)
    closed = read_output(spark, f"{out_dir}/candles", CANDLES).where((F.col("trades") > 0) & (end <= high_water - F.lit(delay_ms)))
    return closed.select(
        "symbol",
        F.timestamp_millis("window_ms").alias("window_start"),
        F.timestamp_millis(end).alias("candle_end_time"),
        F.col("open").alias("open_1m"),
        F.col("high").alias("high_1m"),
        F.col("low").alias("low_1m"),
        F.col("close").alias("close_1m"),
        F.col("volume").alias("volume_1m_tumble"),
        "trades",
    )


def complete_candles_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Bring the candle history up to the trade log's end and return its closed candles."""
    out_dir = out_dir or job_output(spark, "complete_candles_stream", data_dir)
    await_all([start_complete_candles(spark, trade_log_stream(spark, data_dir, kafka), out_dir)])
    return complete_candles(spark, out_dir)


COMPLETE_CANDLES_STREAM_SQL = LOG_DECODED_SQL + """
, counted as (
  select * from log_trades
  qualify trade_id is null
       or row_number() over (partition by symbol, trade_id order by log_time, topic, "partition", "offset") = 1)
select symbol, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + 60000) * 1000) as candle_end_time,
       first(price order by event_time, trade_id nulls first, price) as open_1m, max(price) as high_1m, min(price) as low_1m,
       last(price order by event_time, trade_id nulls first, price) as close_1m, sum(quantity) as volume_1m_tumble,
       count(*) as trades
from (select *, (event_time // 60000) * 60000 as ws from counted where event_time is not null)
group by symbol, ws having ws + 60000 <= (select max(event_time) - 3000 from decoded)
"""
