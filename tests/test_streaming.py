"""Streaming jobs: watermark behaviour per micro-batch, restarts, and agreement with batch jobs."""

import datetime
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import assert_same
from tickflow.operators import metrics
from tickflow.plans import feed as feed_jobs
from tickflow.schemas import FEED_FRAMES_SCHEMA, TRADE_LOG_SCHEMA
from tickflow.sources.tables import read_table
from tickflow.streaming import jobs
from tickflow.streaming.runner import await_all

T0 = 1704067200000
STAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def write_batches(folder, batches, start=0):
    """One Parquet file of trade-log records per micro-batch, with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = start * 100
    for i, batch in enumerate(batches, start=start):
        recs = []
        for et, price in batch:
            value = {"event_time": T0 + et, "symbol": "BTCUSDT", "trade_id": offset + 1, "price": price, "quantity": 1.0,
                     "trade_time": None, "is_buyer_maker": None}
            offset += 1
            recs.append({"topic": "t", "partition": 0, "offset": offset, "log_time": STAMP + datetime.timedelta(seconds=offset),
                         "key": b"BTCUSDT", "value": json.dumps(value).encode()})
        schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                            ("log_time", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])
        path = os.path.join(folder, f"batch-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(recs, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def log_stream(spark, folder):
    return spark.readStream.schema(TRADE_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def candles_of(spark, out):
    return sorted(
        ((r.candle_end_time.timestamp() * 1000 - T0) // 1000, r.open_1m, r.high_1m, r.low_1m, r.close_1m, r.volume_1m_tumble)
        for r in spark.read.parquet(f"{out}/candles").collect()
    )


# Made-up trades, one list per micro-batch: (event time offset, price).
WATERMARK_BATCHES = [[(1000, 100), (59000, 101)], [(62999, 102)], [(50000, 90)], [(63000, 103)], [(64000, 104)], [(40000, 500)], [(130000, 105)]]
WATERMARK_CANDLES = [(60, 100.0, 101.0, 90.0, 101.0, 3.0), (120, 102.0, 104.0, 102.0, 104.0, 3.0)]


def test_watermark_fixture(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_batches(src, WATERMARK_BATCHES)
    out = os.path.join(scratch_dir, "candles")
    await_all([jobs.start_candles(spark, log_stream(spark, src), out)])
    assert candles_of(spark, out) == WATERMARK_CANDLES
    totals_dir = os.path.join(scratch_dir, "totals")
    await_all([jobs.start_cumulative(spark, log_stream(spark, src), totals_dir)])
    (total,) = jobs.latest_revisions(spark.read.parquet(f"{totals_dir}/revisions")).collect()
    assert total.trade_count == 8 and total.volume == 8.0


def test_late_row_right_after_the_watermark_moves(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    write_batches(src, [[(1000, 100)], [(63000, 103)], [(40000, 500)], [(41000, 600)]])
    out = os.path.join(scratch_dir, "candles")
    await_all([jobs.start_candles(spark, log_stream(spark, src), out)])
    assert candles_of(spark, out) == [(60, 100.0, 500.0, 100.0, 500.0, 2.0)]


def test_restart_resumes_without_repeats(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "candles")
    totals_dir = os.path.join(scratch_dir, "totals")
    write_batches(src, WATERMARK_BATCHES[:3])
    await_all([jobs.start_candles(spark, log_stream(spark, src), out), jobs.start_cumulative(spark, log_stream(spark, src), totals_dir)])
    write_batches(src, WATERMARK_BATCHES[3:], start=3)
    await_all([jobs.start_candles(spark, log_stream(spark, src), out), jobs.start_cumulative(spark, log_stream(spark, src), totals_dir)])
    assert candles_of(spark, out) == WATERMARK_CANDLES
    (total,) = jobs.latest_revisions(spark.read.parquet(f"{totals_dir}/revisions")).collect()
    assert total.trade_count == 8


def split_by(spark, df, column, folder, parts=3):
    """Write ``df`` as ``parts`` files cut at quantiles of ``column``, oldest first."""
    cuts = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col(column) > bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col(column) <= bounds[i + 1])
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        files.append(path)
    return files


def test_ingest_stream_resumes_without_loss_or_repeats(spark, sf01, scratch_dir):
    frames = read_table(spark, sf01, "feed_frames")
    staged = split_by(spark, frames, "frame_id", os.path.join(scratch_dir, "staged"))
    live = os.path.join(scratch_dir, "live")
    os.makedirs(live)
    out = os.path.join(scratch_dir, "out")
    for i, path in enumerate(staged):
        os.rename(path, os.path.join(live, f"part-{i}"))
        stream = spark.readStream.schema(FEED_FRAMES_SCHEMA).option("recursiveFileLookup", "true").parquet(live)
        await_all(jobs.start_ingest(spark, stream, f"{out}/log", f"{out}/quarantine", f"{out}/_checkpoint"))
    got = feed_jobs.decoded_ingest_log(spark.read.parquet(f"{out}/log"))
    expected = feed_jobs.ingest_feed(spark, sf01, os.path.join(scratch_dir, "bl"), os.path.join(scratch_dir, "bq")).toPandas()
    assert assert_same(got, expected, ["frame_id"]) == len(expected)
