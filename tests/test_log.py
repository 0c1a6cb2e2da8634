"""Trade-log jobs against a brute-force reading of the log."""

import collections
import datetime
import json
import os

import pytest

from tests import brute
from tests.conftest import data_root
from tickflow.operators.watermark import record_watermarks
from tickflow.plans import feed as feed_jobs
from tickflow.plans import log as log_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_dir(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def decoded(log_dir):
    return [(r, brute.decode_value(r["value"])) for r in brute.rows(log_dir, "trade_log")]


def test_duplicates_and_gaps(spark, log_dir, decoded):
    groups = collections.defaultdict(list)
    ids = collections.defaultdict(set)
    for r, o in decoded:
        if o and o["symbol"] is not None and o["trade_id"] is not None:
            groups[(o["symbol"], o["trade_id"])].append(r["value"])
            ids[o["symbol"]].add(o["trade_id"])
    expected = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(x.symbol, x.trade_id): (x.copies, x.variants) for x in log_jobs.duplicate_trades(spark, log_dir).collect()}
    assert got == expected
    gaps = {}
    for s, v in ids.items():
        v = sorted(v)
        gaps.update({(s, a): (b, b - a - 1) for a, b in zip(v, v[1:]) if b > a + 1})
    got = {(x.symbol, x.after_id): (x.before_id, x.missing) for x in log_jobs.trade_id_gaps(spark, log_dir).collect()}
    assert got == gaps


def test_dedup_keeps_earliest_and_reruns_identically(spark, log_dir, decoded, scratch_dir):
    best, expected = {}, {}
    for r, o in decoded:
        if not o or o["symbol"] is None:
            continue
        row = (r["topic"], r["partition"], r["offset"], o["symbol"], o["event_time"], o["trade_id"],
               o["price"] if o["price"] is not None else 0.0, o["quantity"] if o["quantity"] is not None else 0.0,
               o["trade_time"], o["is_buyer_maker"])
        if o["trade_id"] is None:
            expected[row[:3]] = row
            continue
        order = (r["log_time"], r["topic"], r["partition"], r["offset"])
        k = (o["symbol"], o["trade_id"])
        if k not in best or order < best[k][0]:
            best[k] = (order, row)
    expected.update({row[:3]: row for _, row in best.values()})
    cols = ["topic", "partition", "offset", "symbol", "event_time", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"]
    for _ in range(2):
        got = [tuple(x) for x in log_jobs.dedup_trades(spark, log_dir, scratch_dir).select(*cols).collect()]
        assert len(got) == len(expected) and {g[:3]: g for g in got} == expected


def test_late_records(spark, log_dir, decoded):
    timed = sorted(((r, o) for r, o in decoded if o and o["event_time"] is not None), key=lambda x: x[0]["log_time"])
    expected, high, i = {}, None, 0
    while i < len(timed):
        j = i
        while j < len(timed) and timed[j][0]["log_time"] == timed[i][0]["log_time"]:
            j += 1
        if high is not None:
            for r, o in timed[i:j]:
                if o["event_time"] < high - 3000:
                    expected[(r["topic"], r["partition"], r["offset"])] = (o["symbol"], o["event_time"], high - 3000, high - 3000 - o["event_time"])
        top = max(o["event_time"] for _, o in timed[i:j])
        high = top if high is None else max(high, top)
        i = j
    got = {(x.topic, x.partition, x.offset): (x.symbol, x.event_time, x.watermark_ms, x.behind_ms)
           for x in log_jobs.late_trades(spark, log_dir).collect()}
    assert got == expected


def test_watermark_prefix_crosses_seconds_and_hours(spark):
    base = datetime.datetime(2026, 3, 2, 0, 59, 59, tzinfo=datetime.timezone.utc)
    rows = [
        (base, 10_000),
        (base, 50_000),
        (base + datetime.timedelta(microseconds=500), 20_000),
        (base + datetime.timedelta(seconds=1), 5_000),
        (base + datetime.timedelta(hours=2), 1_000),
    ]
    df = spark.createDataFrame(rows, "log_time timestamp, event_time long")
    got = sorted((r.log_time, r.event_time, r.watermark_ms) for r in record_watermarks(df, 3000).collect())
    marks = [w for _, _, w in got]
    assert marks == [None, None, 47_000, 47_000, 47_000]


def test_offsets_summary(spark, log_dir):
    recs = brute.rows(log_dir, "trade_log")
    groups = collections.defaultdict(list)
    for r in recs:
        groups[(r["topic"], r["partition"])].append(r)
    expected = {}
    for k, v in groups.items():
        lo, hi = min(x["offset"] for x in v), max(x["offset"] for x in v)
        expected[k] = (len(v), lo, hi, hi - lo + 1 - len(v), brute.naive(min(x["log_time"] for x in v)),
                       brute.naive(max(x["log_time"] for x in v)), len({x["key"] for x in v}))
    got = {(x.topic, x.partition): (x.records, x.min_offset, x.max_offset, x.missing, x.first_log_time, x.last_log_time, x.symbols)
           for x in log_jobs.log_offsets_summary(spark, log_dir).collect()}
    assert got == expected


def test_land_writes_each_position_once(spark, log_dir, decoded, scratch_dir):
    expected = {(r["topic"], r["partition"], r["offset"]): tuple(o[k] for k in ("event_time", "symbol", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"))
                for r, o in decoded if o is not None}
    table, quarantine = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "q")
    for _ in range(2):
        got = {(x.topic, x.partition, x.offset): (x.event_time, x.symbol, x.trade_id, x.price, x.quantity, x.trade_time, x.is_buyer_maker)
               for x in log_jobs.land_trades(spark, log_dir, table, quarantine).collect()}
        assert got == expected
        assert spark.read.parquet(table).count() == len(expected)
    assert spark.read.parquet(quarantine).count() == sum(1 for _, o in decoded if o is None)


def test_estimates_within_bounds(spark, log_dir, decoded):
    counts = collections.defaultdict(lambda: [0, set()])
    lags = collections.defaultdict(list)
    for r, o in decoded:
        if o and o["event_time"] is not None and o["symbol"] is not None:
            day = datetime.date(1970, 1, 1) + datetime.timedelta(days=o["event_time"] // 86_400_000)
            c = counts[(o["symbol"], day)]
            c[0] += 1
            if o["trade_id"] is not None:
                c[1].add(o["trade_id"])
            lt = r["log_time"]
            ms = (int(lt.timestamp()) * 1_000_000 + lt.microsecond) // 1000
            lags[(o["symbol"], brute.hour_of(lt))].append(ms - o["event_time"])
    got = {(x.symbol, x.day): (x.records, x.distinct_ids) for x in log_jobs.distinct_trades_approx(spark, log_dir).collect()}
    assert set(got) == set(counts)
    for k, (n, ids) in counts.items():
        assert got[k][0] == n and abs(got[k][1] - len(ids)) <= 0.05 * len(ids)
    got = {(x.symbol, x.hour): x for x in log_jobs.ingest_latency(spark, log_dir).collect()}
    assert set(got) == set(lags)
    for k, v in lags.items():
        v.sort()
        n, x = len(v), got[k]
        assert x.records == n and x.max_lag_ms == v[-1]
        for q, est in ((0.5, x.p50_ms), (0.99, x.p99_ms)):
            below, upto = sum(t < est for t in v), sum(t <= est for t in v)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_republish_round_trips(spark, sf001):
    ticks = brute.rows(sf001, "trade_ticks")
    got = log_jobs.republish_records(spark.read.parquet(os.path.join(sf001, "trade_ticks.parquet"))).collect()
    assert len(got) == len(ticks)
    decoded = collections.Counter()
    for r in got:
        obj = json.loads(r.value)
        assert set(obj) == {"event_time", "symbol", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"}
        assert r.key == obj["symbol"]
        decoded[tuple(obj[k] for k in ("event_time", "symbol", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"))] += 1
    expected = collections.Counter(tuple(t[k] for k in ("event_time", "symbol", "trade_id", "price", "quantity", "trade_time", "is_buyer_maker")) for t in ticks)
    assert decoded == expected


def test_delivery_reconciliation(spark, sf01):
    logged = set()
    for r in brute.rows(sf01, "trade_log"):
        o = brute.decode_value(r["value"])
        if o and o["symbol"] is not None and o["trade_id"] is not None:
            logged.add((o["symbol"], o["trade_id"]))
    feed_ids = collections.defaultdict(set)
    for f in brute.rows(sf01, "feed_frames"):
        status, _, _, t = brute.classify(f["payload"])
        if status == "trade" and t["event_time"] is not None and t["trade_id"] is not None:
            hour = brute.ms_to_dt(t["event_time"] - t["event_time"] % 3_600_000)
            feed_ids[(t["symbol"], hour)].add(t["trade_id"])
    expected = {}
    for (s, h), ids in feed_ids.items():
        delivered = sum((s, i) in logged for i in ids)
        expected[(s, h)] = (len(ids), delivered, len(ids) - delivered)
    got = {(x.symbol, x.hour): (x.feed_trades, x.delivered, x.missing) for x in feed_jobs.delivery_reconciliation(spark, sf01).collect()}
    assert got == expected


def test_late_candle_corrections(spark, sf01):
    decoded = [(r, brute.decode_value(r["value"])) for r in brute.rows(sf01, "trade_log")]
    timed = sorted(((r, o) for r, o in decoded if o and o["event_time"] is not None), key=lambda x: x[0]["log_time"])
    late, high, i = set(), None, 0
    while i < len(timed):
        j = i
        while j < len(timed) and timed[j][0]["log_time"] == timed[i][0]["log_time"]:
            j += 1
        if high is not None:
            late.update(id(r) for r, o in timed[i:j] if o["event_time"] < high - 3000)
        top = max(o["event_time"] for _, o in timed[i:j])
        high = top if high is None else max(high, top)
        i = j
    windows = collections.defaultdict(list)
    for r, o in timed:
        if o["symbol"] is not None:
            windows[(o["symbol"], brute.ms_to_dt(o["event_time"] - o["event_time"] % 60_000))].append((r, o))
    expected = {}
    for k, rs in windows.items():
        n_late = sum(id(r) in late for r, _ in rs)
        if not n_late:
            continue
        price = [o["price"] if o["price"] is not None else 0.0 for _, o in rs]
        qty = [o["quantity"] if o["quantity"] is not None else 0.0 for _, o in rs]
        order = sorted(range(len(rs)), key=lambda i: (rs[i][1]["event_time"], rs[i][1]["trade_id"] is not None, rs[i][1]["trade_id"] or 0))
        emitted = sum(q for (r, _), q in zip(rs, qty) if id(r) not in late)
        expected[k] = (n_late, price[order[0]], max(price), min(price), price[order[-1]], round(sum(qty), 9), round(emitted, 9))
    got = {(x.symbol, x.window_start): (x.late_records, x.open, x.high, x.low, x.close, round(x.volume, 9), round(x.emitted_volume, 9))
           for x in log_jobs.late_candle_corrections(spark, sf01).collect()}
    assert got == expected


def test_corrections_overwrite_the_candle_history(spark, sf01, scratch_dir):
    history = os.path.join(scratch_dir, "history")
    corrections = {(r.symbol, r.window_start): r for r in log_jobs.late_candle_corrections(spark, sf01, history).collect()}
    stored = {(r.symbol, r.window_start): r for r in spark.read.parquet(history).collect()}
    assert corrections and set(corrections) <= set(stored)
    for k, c in corrections.items():
        assert (stored[k].open, stored[k].close, stored[k].volume) == (c.open, c.close, c.volume)
    # a rerun finds the history and corrects it again to the same state
    log_jobs.late_candle_corrections(spark, sf01, history).count()
    again = {(r.symbol, r.window_start): (r.open, r.close, r.volume, r.trade_count) for r in spark.read.parquet(history).collect()}
    assert again == {k: (r.open, r.close, r.volume, r.trade_count) for k, r in stored.items()}
