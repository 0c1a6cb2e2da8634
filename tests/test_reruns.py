"""Jobs over tables that grow, stay empty or hold odd values. All messages are made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tickflow.functions.json import parse_object
from tickflow.plans import archive, feed
from tickflow.schemas import TABLE_SCHEMAS
from tickflow.sources.tables import table_path
from tickflow.streaming import jobs

START = 1_772_409_600_000  # 2026-03-02 00:00 UTC


def log_rows(trades, first_offset=0):
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i, (symbol, event_time, price, quantity) in enumerate(trades, first_offset):
        value = {"event_time": event_time, "symbol": symbol, "trade_id": i, "price": price, "quantity": quantity}
        value |= {"trade_time": event_time, "is_buyer_maker": False}
        row = {"topic": "t", "partition": 0, "offset": i, "log_time": now, "key": symbol.encode(), "value": json.dumps(value).encode()}
        rows.append(tuple(row[f.name] for f in TABLE_SCHEMAS["trade_log"]))
    return rows


def write_log(spark, folder, trades, first_offset=0):
    rows = spark.createDataFrame(log_rows(trades, first_offset), TABLE_SCHEMAS["trade_log"])
    rows.coalesce(1).write.mode("append").parquet(table_path(folder, "trade_log"))


def test_only_whole_objects_parse(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} x', '{"a":1}{"b":2}', '{"a":1}]', '{"a":1},{"b":2}', "[1]", "", None]
    parsed = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    kept = parsed.where(parse_object(F.col("t")).isNotNull()).select("i").collect()
    assert sorted(r.i for r in kept) == [0, 1]


def test_streams_read_every_file_of_a_table_folder_once(spark, scratch_dir):
    data, out = f"{scratch_dir}/in", f"{scratch_dir}/out"
    write_log(spark, data, [("AAA", START, 10.0, 1.0)])
    write_log(spark, data, [("AAA", START + 1000, 10.0, 2.0)], 1)
    assert [r.volume for r in jobs.cumulative_stream(spark, data, out).collect()] == [3.0]
    write_log(spark, data, [("AAA", START + 2000, 10.0, 4.0)], 2)
    assert [r.volume for r in jobs.cumulative_stream(spark, data, out).collect()] == [7.0]


def test_feed_without_rejects(spark, scratch_dir):
    message = json.dumps({"e": "trade", "E": START, "s": "AAA", "t": 1, "p": "2.5", "q": "1", "T": START, "m": True}).encode()
    values = {"frame_id": 1, "conn_id": 1, "recv_time": dt.datetime(2026, 3, 2), "payload": message}
    frames = spark.createDataFrame([tuple(values[f.name] for f in TABLE_SCHEMAS["feed_frames"])], TABLE_SCHEMAS["feed_frames"])
    frames.write.parquet(table_path(scratch_dir, "feed_frames"))
    assert feed.rejected_messages(spark, scratch_dir, f"{scratch_dir}/rejects").count() == 0
    assert feed.ingest_feed(spark, scratch_dir, f"{scratch_dir}/log", f"{scratch_dir}/quarantine").count() == 1
    assert jobs.ingest_feed_stream(spark, scratch_dir, f"{scratch_dir}/stream").count() == 1


def test_curated_archive_is_replaced_as_a_whole(spark, scratch_dir):
    # made-up archives: the second one lacks the first day of the other
    kept = ("AAA", START + 86_400_000)
    for case, trades in enumerate([[("AAA", START), kept], [kept], []]):
        rows = [(event_time, symbol, 1, 2.0, 3.0, event_time, True) for symbol, event_time in trades]
        spark.createDataFrame(rows, TABLE_SCHEMAS["trade_ticks"]).write.parquet(table_path(f"{scratch_dir}/{case}", "trade_ticks"))
        stored = archive.curate_archive(spark, f"{scratch_dir}/{case}", f"{scratch_dir}/out")
        assert sorted(r.event_time for r in stored.collect()) == [event_time for _, event_time in trades]
