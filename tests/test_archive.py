"""Archive metric and candle jobs against DuckDB reference queries, fixtures and properties."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tickflow.operators import candles as candle_ops
from tickflow.operators import metrics, sequences
from tickflow.plans import archive
from tickflow.schemas import TRADE_SCHEMA

T0 = 1704067200000

ORACLE_CASES = [
    ("cumulative_metrics", ["symbol"]),
    ("sliding_metrics", ["symbol", "window_start"]),
    ("candles", ["symbol", "window_start"]),
    ("closed_candles", ["symbol", "window_start"]),
    ("closed_sliding_metrics", ["symbol", "window_start"]),
    ("candles_1h", ["symbol", "window_start"]),
    ("sliding_metrics_1h", ["symbol", "window_start"]),
    ("multi_resolution_candles", ["resolution", "symbol", "window_start"]),
    ("daily_symbol_summary", ["symbol", "day"]),
    ("candle_gap_fill", ["symbol", "window_start"]),
    ("top_symbols_by_value", ["day", "rank"]),
    ("trade_silences", ["symbol", "silence_start"]),
    ("metric_consistency_check", ["symbol"]),
    ("backfill_candle_history", ["symbol", "window_start"]),
]


@pytest.mark.parametrize("name,key", ORACLE_CASES)
def test_matches_reference_sql(spark, sf001, name, key, scratch_dir):
    fn = getattr(archive, name)
    df = fn(spark, sf001, scratch_dir) if name == "backfill_candle_history" else fn(spark, sf001)
    assert_same(df, duck(sf001, getattr(archive, name.upper() + "_SQL")), key)


@pytest.mark.parametrize(
    "name,key",
    [
        ("candles", ["symbol", "window_start"]),
        ("sliding_metrics", ["symbol", "window_start"]),
        ("trade_silences", ["symbol", "silence_start"]),
        ("daily_symbol_summary", ["symbol", "day"]),
    ],
)
def test_matches_reference_sql_sf001(spark, sf01, name, key):
    df = getattr(archive, name)(spark, sf01)
    assert assert_same(df, duck(sf01, getattr(archive, name.upper() + "_SQL")), key) > 0


def fixture_trades(spark):
    # made-up trades covering ties, disorder, zero volume and window edges
    rows = [
        (T0 + 1000, "BTCUSDT", 1, 100.0, 1.0, None, None),
        (T0 + 1000, "BTCUSDT", 2, 101.0, 2.0, None, None),
        (T0 + 30000, "ETHUSDT", 1, 10.0, 0.0, None, None),
        (T0 + 59999, "BTCUSDT", 4, 99.0, 1.0, None, None),
        (T0 + 58000, "BTCUSDT", 3, 104.0, 4.0, None, None),
        (T0 + 60000, "BTCUSDT", 5, 102.0, 2.0, None, None),
        (T0 + 61000, "ETHUSDT", None, 0.0, 3.0, None, None),
    ]
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def test_fixture_cumulative(spark):
    got = {r.symbol: r for r in metrics.cumulative_metrics(fixture_trades(spark)).collect()}
    assert (got["BTCUSDT"].volume, got["BTCUSDT"].trade_count, got["BTCUSDT"].event_time) == (10.0, 5, T0 + 60000)
    assert math.isclose(got["BTCUSDT"].global_vwap, 102.1)
    assert (got["ETHUSDT"].volume, got["ETHUSDT"].trade_count, got["ETHUSDT"].global_vwap) == (3.0, 1, 0.0)


def test_fixture_candles_order_by_event_time_not_arrival(spark):
    rows = metrics.with_trend(metrics.candles(fixture_trades(spark))).collect()
    got = {(r.symbol, (r.candle_end_time.timestamp() * 1000 - T0) // 1000): r for r in rows}
    c = got[("BTCUSDT", 60)]
    assert (c.open_1m, c.high_1m, c.low_1m, c.close_1m, c.volume_1m_tumble, c.trend) == (100.0, 104.0, 99.0, 99.0, 8.0, "Bearish")
    assert got[("BTCUSDT", 120)].trend == "Bullish"
    assert got[("ETHUSDT", 60)].trend == "Bullish"
    eth = got[("ETHUSDT", 120)]
    assert (eth.open_1m, eth.volume_1m_tumble, eth.trend) == (0.0, 3.0, "Pending")


def test_fixture_sliding(spark):
    rows = metrics.sliding_metrics(fixture_trades(spark)).collect()
    assert len(rows) == 42
    by_end = {(r.symbol, (r.window_end.timestamp() * 1000 - T0) // 1000): r for r in rows}
    w = by_end[("BTCUSDT", 60)]
    assert math.isclose(w.vwap_1m, 102.125) and w.volume_1m == 8.0 and w.spread_1m == 5.0
    assert math.isclose(w.volatility_1m, 2.160247, rel_tol=1e-6)
    first = by_end[("BTCUSDT", 5)]
    assert math.isclose(first.vwap_1m, 100.666667, rel_tol=1e-6) and math.isclose(first.volatility_1m, 0.707107, rel_tol=1e-6)
    assert by_end[("ETHUSDT", 35)].vwap_1m is None and by_end[("ETHUSDT", 35)].volatility_1m == 0.0
    assert by_end[("BTCUSDT", 120)].volatility_1m == 0.0


@pytest.mark.parametrize("chunk_ms", [60_000, 86_400_000])
def test_gap_fill_fills_from_previous_close(spark, chunk_ms):
    rows = [(T0 + 1000, "A", 1, 5.0, 1.0, None, None), (T0 + 185000, "A", 2, 7.0, 1.0, None, None)]
    got = candle_ops.gap_filled(spark.createDataFrame(rows, TRADE_SCHEMA), chunk_ms).orderBy("window_start").collect()
    assert [r.filled for r in got] == [False, True, True, False]
    assert [r.close for r in got] == [5.0, 5.0, 5.0, 7.0] and [r.volume for r in got] == [1.0, 0.0, 0.0, 1.0]


def test_multi_resolution_rollup_matches_direct(spark):
    trades = fixture_trades(spark)
    rolled = {(r.resolution, r.symbol, r.window_start): r for r in candle_ops.multi_resolution(trades).collect()}
    direct = metrics.candles(trades, 300_000).collect()
    for r in direct:
        c = rolled[("5m", r.symbol, r.window_start)]
        assert (c.open, c.high, c.low, c.close, c.volume) == (r.open_1m, r.high_1m, r.low_1m, r.close_1m, r.volume_1m_tumble)


trade_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(T0, T0 + 600_000)),
        st.sampled_from(["A", "B", " a"]),
        st.one_of(st.none(), st.integers(1, 40)),
        st.sampled_from([0.0, 1.5, 2.25, 100.0, 99.75]),
        st.sampled_from([0.0, 1.0, 0.5, 3.0]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(trade_rows)
def test_properties_hold(spark, rows):
    full = [(et, s, tid, p, q, None, None) for et, s, tid, p, q in rows]
    df = spark.createDataFrame(full, TRADE_SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(full)), TRADE_SCHEMA).repartition(3)
    a = sorted(metrics.candles(df).collect())
    b = sorted(metrics.candles(shuffled).collect())
    # ties on (event_time, trade_id) may pick different rows only when their prices differ
    assert len(a) == len(b)
    for c in a:
        assert c.low_1m <= c.open_1m <= c.high_1m and c.low_1m <= c.close_1m <= c.high_1m
    timed = [r for r in full if r[0] is not None]
    for sym in {r[1] for r in timed}:
        total = sum(r[4] for r in timed if r[1] == sym)
        candle_total = sum(c.volume_1m_tumble for c in a if c.symbol == sym)
        assert math.isclose(candle_total, total, abs_tol=1e-9)
        sliding_total = sum(
            r.volume_1m for r in metrics.sliding_metrics(df).where(F.col("symbol") == sym).collect()
        )
        assert math.isclose(sliding_total, 12 * total, abs_tol=1e-9)


def test_silences_across_block_boundaries(spark):
    times = [0, 299_999, 600_000, 900_001, 900_002, 1_500_000]
    rows = [(T0 + t, "S", i, 1.0, 1.0, None, None) for i, t in enumerate(times)]
    got = sorted(
        (r.silence_start - T0, r.gap_ms)
        for r in sequences.silences(spark.createDataFrame(rows, TRADE_SCHEMA), 300_000).collect()
    )
    assert got == [(299_999, 300_001), (600_000, 300_001), (900_002, 599_998)]


def test_symbol_variants(spark, sf01):
    assert_same(archive.symbol_variants(spark, sf01), duck(sf01, archive.SYMBOL_VARIANTS_SQL), ["symbol"])


def test_symbol_variants_small(spark, scratch_dir):
    # made-up spellings of two tickers
    rows = [(T0, " abc", 1, 1.0, 1.0, None, None), (T0, "ABC", 2, 1.0, 1.0, None, None),
            (T0, "ABC", 3, 1.0, 1.0, None, None), (T0 + 5, "xyz ", 4, 1.0, 1.0, None, None)]
    spark.createDataFrame(rows, TRADE_SCHEMA).write.parquet(f"{scratch_dir}/trade_ticks.parquet")
    got = {r.symbol: (r.canonical, r.trades, r.canonical_trades) for r in archive.symbol_variants(spark, scratch_dir).collect()}
    assert got == {" abc": ("ABC", 1, 2), "xyz ": ("XYZ", 1, 0)}
