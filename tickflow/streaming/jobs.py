"""Streaming jobs.

Each ``start_*`` function starts the job's queries and returns them, for
continuous runs (``available_now=False`` with a processing-time trigger).
Each ``*_stream`` function runs the job over everything available now,
waits for it, and returns its final result table. Every query keeps its
progress in its own checkpoint folder, so a stopped job resumes with no
record lost or counted twice.
"""

from __future__ import annotations

import re

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from tickflow.operators import metrics, store
from tickflow.operators.health import RATED_COLUMNS, clock_offsets
from tickflow.operators.windows import latest_per_key, with_event_ts
from tickflow.plans.feed import INGEST_FEED_SQL, INGEST_LOG_SCHEMA, decoded_ingest_log
from tickflow.plans.health import MONITOR_FEED_HEALTH_SQL
from tickflow.plans.log import LOG_DECODED_SQL
from tickflow.plans.metric_store import AGGREGATE_COLUMNS, AGGREGATE_METRICS_SQL, FAMILY_KINDS, newest_closed_sql
from tickflow.functions.market import candle_trend, latency_band
from tickflow.functions.text import parse_double, parse_long
from tickflow.schemas import CANDLE_FIELDS, METRIC_FIELDS, SLIDING_FIELDS, WATERMARK_DELAY_MS
from tickflow.sources import feed
from tickflow.sources.publish import encode_records, kafka_options, kafka_source_options
from tickflow.sources.metric_levels import read_entries
from tickflow.sources.redis_sink import write_hashes
from tickflow.sources.sinks import job_output, read_output
from tickflow.sources.tables import read_table, stream_table
from tickflow.sources.trade_log import log_trades
from tickflow.streaming import session_state
from tickflow.streaming.runner import await_all, start, write_batch
from tickflow.streaming.sources import trade_log_stream

WATERMARK = f"{WATERMARK_DELAY_MS} milliseconds"


def _paths(spark: SparkSession, job: str, data_dir: str, out_dir: str | None) -> str:
    return out_dir or job_output(spark, job, data_dir)


# ---- cumulative totals -------------------------------------------------------------------


def start_cumulative(spark: SparkSession, log_stream: DataFrame, out_dir: str, **trigger):
    """Running totals per symbol in update mode; each micro-batch appends the revised rows."""
    totals = metrics.cumulative_metrics(log_trades(log_stream, keep=[]))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/revisions", batch_id)

    return start(totals, f"{out_dir}/_checkpoint", output_mode="update", batch_fn=write, name=None, **trigger)


def latest_revisions(revisions: DataFrame, key: str = "symbol") -> DataFrame:
    """The newest revision of every key (highest batch id)."""
    cols = [c for c in revisions.columns if c not in (key, "batch_id")]
    return (
        revisions.groupBy(key)
        .agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
        .select(key, *[F.col("_r").getField(c).alias(c) for c in cols])
    )


def cumulative_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Live running totals per symbol from the trade log stream; returns the final totals.

    Here and below, ``kafka`` options make the log a set of topics instead of landed files.
    """
    out_dir = _paths(spark, "cumulative_stream", data_dir, out_dir)
    await_all([start_cumulative(spark, trade_log_stream(spark, data_dir, kafka), out_dir)])
    final = latest_revisions(spark.read.parquet(f"{out_dir}/revisions"))
    return final.select("symbol", "volume", "trade_count", "global_vwap", "event_time")


# ---- closed windows ----------------------------------------------------------------------


def watermarked_trades(log_stream: DataFrame) -> DataFrame:
    return with_event_ts(log_trades(log_stream, keep=[])).withWatermark("ts", WATERMARK)


def start_candles(spark: SparkSession, log_stream: DataFrame, out_dir: str, **trigger):
    """Final one-minute candles appended once each, when the watermark closes them."""
    return start(metrics.candles(watermarked_trades(log_stream)), f"{out_dir}/_checkpoint", path=f"{out_dir}/candles", **trigger)


def candles_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    out_dir = _paths(spark, "candles_stream", data_dir, out_dir)
    await_all([start_candles(spark, trade_log_stream(spark, data_dir, kafka), out_dir)])
    return spark.read.parquet(f"{out_dir}/candles")


def start_sliding(spark: SparkSession, log_stream: DataFrame, out_dir: str, **trigger):
    """Final sliding one-minute windows appended once each, when the watermark closes them."""
    return start(
        metrics.sliding_metrics(watermarked_trades(log_stream)), f"{out_dir}/_checkpoint", path=f"{out_dir}/windows", **trigger
    )


def sliding_metrics_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    out_dir = _paths(spark, "sliding_metrics_stream", data_dir, out_dir)
    await_all([start_sliding(spark, trade_log_stream(spark, data_dir, kafka), out_dir)])
    return spark.read.parquet(f"{out_dir}/windows")


# ---- the metric store, continuously ------------------------------------------------------


def first_version(spark: SparkSession, store_dir: str, checkpoint: str) -> int:
    """The store version of a stream's first micro-batch: above all that the store held when the stream began.

    It is saved with the stream's progress. A stream that starts over with a new
    checkpoint thus still writes the newest versions, though batch ids begin at 0 again.
    """
    path, schema = f"{checkpoint}/first_version", "first_version bigint"
    saved = read_output(spark, path, schema).first()
    if saved is None:  # not begun, or broken off before the number was written
        newest = read_entries(spark, store_dir).agg(F.max("version")).first()[0]
        saved = spark.createDataFrame([(0 if newest is None else newest + 1,)], schema)
        saved.write.mode("overwrite").parquet(path)
        saved = saved.first()
    return saved.first_version


def start_metric_store(spark: SparkSession, make_stream, store_dir: str, checkpoint: str | None = None, **trigger):
    """Three queries (totals in update mode, sliding windows and candles in append mode)
    writing the metric store; within a batch only each symbol's newest window is written.

    Every micro-batch of a family has its own folder in the store, so a batch
    costs the same however much is stored. Windows also take in records without
    a symbol, which move the watermark, and leave them out when writing.
    """
    checkpoint = checkpoint or f"{store_dir}/_checkpoints"
    first = first_version(spark, store_dir, checkpoint)

    def writer(family: str, newest=lambda batch: batch):
        def write(batch: DataFrame, batch_id: int) -> None:
            named = newest(batch.where(F.col("symbol").isNotNull()))
            rows = store.to_metric_rows(named, FAMILY_KINDS[family], F.lit(first + batch_id))
            write_batch(rows, f"{store_dir}/family={family}/since={first}", batch_id)

        return write

    candle_values = [f for f in CANDLE_FIELDS if f != "candle_end_time"]
    timed = lambda: with_event_ts(log_trades(make_stream(), keep=[], unnamed=True)).withWatermark("ts", WATERMARK)
    write_sliding = writer("sliding", lambda batch: latest_per_key(batch, SLIDING_FIELDS))
    write_candles = writer("candle", lambda batch: latest_per_key(batch, candle_values, end="candle_end_time"))
    totals = metrics.cumulative_metrics(log_trades(make_stream(), keep=[]))
    return [
        start(totals, f"{checkpoint}/cumulative", output_mode="update", batch_fn=writer("cumulative"), **trigger),
        start(metrics.sliding_metrics(timed()), f"{checkpoint}/sliding", batch_fn=write_sliding, **trigger),
        start(metrics.candles(timed()), f"{checkpoint}/candles", batch_fn=write_candles, **trigger),
    ]


def store_as_metrics(entries: DataFrame) -> DataFrame:
    """The resolved store as one typed row per symbol, in the batch metric families' columns."""
    snap = store.snapshot(entries)
    ntz = F.to_timestamp_ntz(F.col("candle_end_time"), F.lit("yyyy-MM-dd HH:mm:ss.SSS"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    typed = {
        f: (parse_long(F.col(f)) if f in ("trade_count", "event_time") else parse_double(F.col(f)))
        for f in METRIC_FIELDS
        if f != "candle_end_time"
    }
    typed["candle_end_time"] = F.timestamp_millis(F.timestamp_diff("MILLISECOND", epoch, ntz))
    symbol = F.expr("substring(key, 1, length(key) - length('_volume_agg'))")
    return snap.select(symbol.alias("symbol"), *[typed[f].alias(f) for f in METRIC_FIELDS]).select(*AGGREGATE_COLUMNS)


def aggregate_metrics_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, kafka: dict[str, str] | None = None
) -> DataFrame:
    """Maintain the three metric families in the store from the log stream; returns the final state."""
    store_dir = _paths(spark, "metric_store_stream", data_dir, store_dir)
    await_all(start_metric_store(spark, lambda: trade_log_stream(spark, data_dir, kafka), store_dir))
    return store_as_metrics(read_entries(spark, store_dir))


# ---- feed ingest -------------------------------------------------------------------------


def start_ingest(
    spark: SparkSession, frames_stream: DataFrame, log_dir: str, quarantine_dir: str, checkpoint: str,
    kafka: dict[str, str] | None = None, **trigger,
):
    """Two queries: one appends normalized trades to the log, one quarantines rejected frames.

    Both write through Spark's file sink, which commits each micro-batch once.
    With ``kafka`` options the trades go to a topic instead of ``log_dir``.
    """
    classified = feed.classify_frames(frames_stream)
    records = encode_records(classified.where(F.col("status") == feed.TRADE), extra=["frame_id"])
    rejects = classified.where(F.col("status") == feed.REJECT).select("frame_id", "conn_id", "recv_time", "payload", "reason")
    if kafka is not None:
        log = start(records.drop("frame_id"), f"{checkpoint}/trades", kafka=kafka, **trigger)
    else:
        log = start(records, f"{checkpoint}/trades", path=log_dir, **trigger)
    return [log, start(rejects, f"{checkpoint}/rejects", path=quarantine_dir, **trigger)]


def ingest_feed_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Continuous feed normalization over landing frame files; returns the trade log decoded."""
    out_dir = _paths(spark, "ingest_feed_stream", data_dir, out_dir)
    frames = stream_table(spark, data_dir, "feed_frames")
    await_all(start_ingest(spark, frames, f"{out_dir}/log", f"{out_dir}/quarantine", f"{out_dir}/_checkpoint"))
    return decoded_ingest_log(read_output(spark, f"{out_dir}/log", INGEST_LOG_SCHEMA))


# ---- from the feed to the dashboard ------------------------------------------------------


def feed_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    broker: dict[str, str] | None = None,
    server: tuple[str, int] | None = None,
) -> DataFrame:
    """Run the application from raw frames to dashboard values, one typed row per symbol key.

    Frames become trades on the log, the log becomes metrics in the store, and
    the result is what the store then holds. A rerun goes on where the last one
    stopped. ``broker`` (``servers`` and ``topic``) puts the log on Kafka;
    ``server`` (host and port) also sends the current metrics to a key-value server.
    """
    out_dir = _paths(spark, "feed_to_dashboard", data_dir, out_dir)
    log_dir, store_dir = f"{out_dir}/log", f"{out_dir}/store"
    to_log = broker and kafka_options(broker["servers"], broker["topic"])
    frames = stream_table(spark, data_dir, "feed_frames")
    await_all(start_ingest(spark, frames, log_dir, f"{out_dir}/quarantine", f"{out_dir}/_checkpoints", kafka=to_log))

    def log() -> DataFrame:
        if broker:
            topic = kafka_source_options(broker["servers"], re.escape(broker["topic"]), "earliest")
            return trade_log_stream(spark, kafka=topic)
        return spark.readStream.schema(INGEST_LOG_SCHEMA).parquet(log_dir)

    await_all(start_metric_store(spark, log, store_dir))
    entries = read_entries(spark, store_dir)
    if server:
        write_hashes(store.resolve(entries), *server)
    return store.typed_snapshot(entries).withColumn("trend", candle_trend(F.col("open_1m"), F.col("close_1m")))


# ---- feed health -------------------------------------------------------------------------

RATED_SCHEMA = T.StructType(
    [
        T.StructField("observer", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("poll_ms", T.LongType()),
        T.StructField("event_time", T.LongType()),
        T.StructField("offset_ms", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("latency_ms", T.LongType()),
        T.StructField("idle_ms", T.LongType()),
    ]
)
SESSION_STATE = T.StructType(
    [
        T.StructField("last_event_time", T.LongType()),
        T.StructField("last_latency", T.LongType()),
        T.StructField("set_poll", T.LongType()),
        T.StructField("last_poll", T.LongType()),
    ]
)


def start_feed_health(
    spark: SparkSession, polls_stream: DataFrame, probes: DataFrame, out_dir: str, run: int | None = None, **trigger
):
    """Rate polls per (observer, symbol) session with state kept across micro-batches.

    A ``run`` number is stored with every poll that this run rates.
    """
    offsets = clock_offsets(probes).select("observer", "offset_ms")
    with_offset = polls_stream.join(offsets, "observer", "left").withColumn(
        "offset_ms", F.coalesce("offset_ms", F.lit(0).cast("long"))
    )
    cloudpickle.register_pickle_by_value(session_state)
    rated = with_offset.groupBy("observer", "symbol").applyInPandasWithState(
        session_state.rate_with_state, RATED_SCHEMA, SESSION_STATE, "append", GroupStateTimeout.NoTimeout
    )
    banded = rated.withColumn("band", latency_band(F.col("latency_ms")))
    if run is not None:
        banded = banded.withColumn("run", F.lit(run))
    return start(banded, f"{out_dir}/_checkpoint", path=f"{out_dir}/rated", **trigger)


def monitor_feed_health_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate dashboard polls continuously; returns every rated poll."""
    out_dir = _paths(spark, "feed_health_stream", data_dir, out_dir)
    polls = stream_table(spark, data_dir, "feed_polls")
    probes = read_table(spark, data_dir, "clock_probes")
    await_all([start_feed_health(spark, polls, probes, out_dir)])
    return spark.read.parquet(f"{out_dir}/rated").select(*RATED_COLUMNS)


# Final results of the streams over the whole log read as one micro-batch, stated in DuckDB SQL.
CUMULATIVE_STREAM_SQL = LOG_DECODED_SQL + """
select symbol, sum(quantity) as volume, count(trade_id) as trade_count,
       sum(price * quantity) / nullif(sum(quantity), 0) as global_vwap, max(event_time) as event_time
from log_trades group by symbol
"""

CANDLES_STREAM_SQL = LOG_DECODED_SQL + """
select symbol, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + 60000) * 1000) as candle_end_time,
       first(price order by event_time, trade_id nulls first) as open_1m, max(price) as high_1m, min(price) as low_1m,
       last(price order by event_time, trade_id nulls first) as close_1m, sum(quantity) as volume_1m_tumble
from (select *, (event_time // 60000) * 60000 as ws from log_trades where event_time is not null)
group by symbol, ws having ws + 60000 <= (select max(event_time) - 3000 from log_trades)
"""

SLIDING_METRICS_STREAM_SQL = LOG_DECODED_SQL + """
select symbol, make_timestamp(ws * 1000) as window_start, make_timestamp((ws + 60000) * 1000) as window_end,
       sum(price * quantity) / nullif(sum(quantity), 0) as vwap_1m, sum(quantity) as volume_1m,
       coalesce(stddev_samp(price), 0.0) as volatility_1m, max(price) - min(price) as spread_1m
from (select *, (event_time // 5000) * 5000 - r.i * 5000 as ws from log_trades cross join range(12) r(i)
      where event_time is not null)
group by symbol, ws having ws + 60000 <= (select max(event_time) - 3000 from log_trades)
"""

AGGREGATE_METRICS_STREAM_SQL = AGGREGATE_METRICS_SQL
INGEST_FEED_STREAM_SQL = INGEST_FEED_SQL
MONITOR_FEED_HEALTH_STREAM_SQL = MONITOR_FEED_HEALTH_SQL

_FEED_METRICS_SQL = newest_closed_sql(f"with log_trades as ({INGEST_FEED_SQL})", "(select max(event_time) from log_trades)")
FEED_TO_DASHBOARD_SQL = f"""
with m as ({_FEED_METRICS_SQL}),
typed as (
  select symbol || '_volume_agg' as key, """ + ", ".join(
    f"coalesce({f}, 0) as {f}" for f in METRIC_FIELDS if f != "candle_end_time"
) + """,
         coalesce(strftime(candle_end_time, '%Y-%m-%d %H:%M:%S.%g'), 'N/A') as candle_end_time from m)
select *, case when open_1m = 0.0 then 'Pending' when close_1m >= open_1m then 'Bullish' else 'Bearish' end as trend from typed
"""
