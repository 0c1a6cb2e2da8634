"""The complete candle history: late, repeated and lagging trades in any batches. All trades are made up."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tickflow.schemas import TRADE_LOG_SCHEMA
from tickflow.streaming import candle_history
from tickflow.streaming.runner import await_all

START = 1_772_409_600_000  # 2026-03-02 00:00 UTC


def record(topic, offset, logged, event_time, trade_id, price, symbol="AAA"):
    value = {"event_time": START + event_time, "symbol": symbol, "trade_id": trade_id, "price": price, "quantity": 1.0}
    moment = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=logged)
    return (topic, 0, offset, moment, b"AAA", json.dumps(value).encode())


RECORDS = [
    record("live", 0, 10, 0, 1, 10.0),
    record("live", 1, 20, 30_000, 2, 12.0),
    record("live", 2, 30, 200_000, 3, 9.0),
    record("live", 3, 40, 50_000, 4, 15.0),  # late: its candle was closed by the record before
    record("live", 4, 50, 30_000, 2, 12.0),  # sent twice
    record("live", 5, 60, 70_000, None, 7.0),
    record("live", 6, 70, 70_000, None, 7.0),  # no id, so both count
    record("lag", 0, 5, 130_000, 4, 20.0),  # logged before the live record of trade 4, in another minute
    record("live", 7, 80, 7_400_000, 5, 1.0, symbol=None),  # only moves the watermark
]


def candles(spark, folder):
    rows = candle_history.complete_candles(spark, folder).collect()
    return {int(r.window_start.timestamp() * 1000 - START) // 60_000: tuple(r)[3:] for r in rows}


def test_any_batches_give_the_complete_candles(spark, scratch_dir):
    wanted = {0: (10.0, 12.0, 10.0, 12.0, 2.0, 2), 1: (7.0, 7.0, 7.0, 7.0, 2.0, 2), 2: (20.0, 20.0, 20.0, 20.0, 1.0, 1)}
    wanted[3] = (9.0, 9.0, 9.0, 9.0, 1.0, 1)
    draw = random.Random(2)
    for case, cuts in enumerate([[], [4, 7]]):
        records = list(RECORDS)
        if case:
            draw.shuffle(records)
        source, out = f"{scratch_dir}/in{case}", f"{scratch_dir}/out{case}"
        for begin, end in zip([0, *cuts], [*cuts, len(records)], strict=True):
            spark.createDataFrame(records[begin:end], TRADE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            # every part is read by a stream that stops and resumes
            stream = spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(source)
            await_all([candle_history.start_complete_candles(spark, stream, out)])
        assert candles(spark, out) == wanted


def test_late_trades_revise_emitted_candles(spark, scratch_dir):
    source, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    found = []
    for part in (RECORDS[:3], RECORDS[3:5]):
        spark.createDataFrame(part, TRADE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        await_all([candle_history.start_complete_candles(spark, spark.readStream.schema(TRADE_LOG_SCHEMA).parquet(source), out)])
        found.append(candles(spark, out))
    assert found == [{0: (10.0, 12.0, 10.0, 12.0, 2.0, 2)}, {0: (10.0, 15.0, 10.0, 15.0, 3.0, 3)}]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_reference_sql(spark, scale, scratch_dir):
    folder = os.path.join(data_root(), scale)
    found = candle_history.complete_candles_stream(spark, folder, scratch_dir)
    assert_same(found, duck(folder, candle_history.COMPLETE_CANDLES_STREAM_SQL), ["symbol", "window_start"])
    assert found.agg(F.sum("trades")).first()[0] > 0
