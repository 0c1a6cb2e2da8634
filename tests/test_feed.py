"""Feed frame normalization against the fixture and a brute-force statement of the rules."""

import collections
import datetime
import json
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute
from tests.conftest import data_root
from tickflow.operators.sessions import max_gap_ms, repeated_runs
from tickflow.plans import feed as feed_jobs
from tickflow.schemas import FEED_FRAMES_SCHEMA
from tickflow.sources import feed
from tickflow.sources.tables import read_table

RECV = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

# Messages made up for the test, one per case of the normalization rules.
FEED_CASES = [
    (b'{"e":"trade","E":1704067201000,"s":"BTCUSDT","t":1,"p":"100.00","q":"1.0","T":1704067200999,"m":true,"M":false}',
     ("trade", None), (1704067201000, "BTCUSDT", 1, 100.0, 1.0, 1704067200999, True)),
    (b'{"e":"trade","E":1704067202000,"s":"BTCUSDT","t":2,"q":null}', ("trade", None), (1704067202000, "BTCUSDT", 2, 0.0, 0.0, None, None)),
    (b'{"e":"trade","s":"ETHUSDT","p":5.5,"q":"2"}', ("trade", None), (None, "ETHUSDT", None, 5.5, 2.0, None, None)),
    (b'{"e":"aggTrade","s":"BTCUSDT","p":"abc"}', ("skip", None), None),
    (b'{"result":null,"id":1}', ("skip", None), None),
    (b'{"e":"trade","E":1704067203000,"p":"1","q":"1"}', ("reject", "no_symbol"), None),
    (b'{"e":"trade","s":"BTCUSDT","p":"abc","q":"1"}', ("reject", "bad_number"), None),
    (b"{bad", ("reject", "not_json_object"), None),
    (b"[1,2]", ("reject", "not_json_object"), None),
    (b'{"e":"trade","S":"BTCUSDT","p":"1"}', ("reject", "no_symbol"), None),
    (b'{"e":"Trade","s":"BTCUSDT"}', ("skip", None), None),
    (b'{"e":"trade","s":"X","p":" -1.5e3 ","q":"+.5"}', ("trade", None), (None, "X", None, -1500.0, 0.5, None, None)),
    (b'{"e":"trade","s":"X","p":"1,5"}', ("reject", "bad_number"), None),
    (b'{"e":"trade","s":12,"p":"1"}', ("reject", "no_symbol"), None),
    (b'{"e":"trade","s":"X","p":true}', ("reject", "bad_number"), None),
    (b'{"e":"trade","s":"X","E":"1","t":1.5,"m":"yes"}', ("trade", None), (None, "X", None, 0.0, 0.0, None, None)),
    (b'\xff\xfe{"e":"trade"}', ("reject", "not_utf8"), None),
    (b"", ("reject", "not_json_object"), None),
    (b"null", ("reject", "not_json_object"), None),
]


def frames_of(spark, payloads):
    rows = [(i, 7, RECV + datetime.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED_FRAMES_SCHEMA)


def test_fixture_classification(spark):
    got = {r.frame_id: r for r in feed.classify_frames(frames_of(spark, [p for p, _, _ in FEED_CASES])).collect()}
    for i, (payload, (status, reason), trade) in enumerate(FEED_CASES):
        r = got[i]
        assert (r.status, r.reason) == (status, reason), payload
        if trade is not None:
            fields = (r.event_time, r.symbol, r.trade_id, r.price, r.quantity, r.trade_time, r.is_buyer_maker)
            assert fields == trade, payload


def test_fixture_matches_brute_force(spark):
    got = {r.frame_id: (r.status, r.reason, r.msg_type) for r in feed.classify_frames(frames_of(spark, [p for p, _, _ in FEED_CASES])).collect()}
    for i, (payload, _, _) in enumerate(FEED_CASES):
        assert got[i] == brute.classify(payload)[:3], payload


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def frames_dir(request):
    return os.path.join(data_root(), request.param)


def test_rejects_and_summaries(spark, frames_dir, scratch_dir):
    frames = brute.rows(frames_dir, "feed_frames")
    cls = {f["frame_id"]: brute.classify(f["payload"]) for f in frames}
    got = {r.frame_id: r.reason for r in feed_jobs.rejected_messages(spark, frames_dir, scratch_dir).collect()}
    assert got == {k: v[1] for k, v in cls.items() if v[0] == "reject"}
    # a rerun appends nothing twice
    assert feed_jobs.rejected_messages(spark, frames_dir, scratch_dir).count() == len(got)
    summary = collections.defaultdict(lambda: [0, set()])
    types = collections.Counter()
    for f in frames:
        c = cls[f["frame_id"]]
        types[(brute.hour_of(f["recv_time"]), c[2])] += 1
        if c[0] == "reject":
            s = summary[(brute.hour_of(f["recv_time"]), c[1])]
            s[0] += 1
            s[1].add(f["conn_id"])
    got = {(r.hour, r.reason): (r.frames, r.connections) for r in feed_jobs.reject_summary(spark, frames_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in summary.items()}
    got = {(r.hour, r.msg_type): r.frames for r in feed_jobs.message_type_counts(spark, frames_dir).collect()}
    assert got == dict(types) and sum(got.values()) == len(frames)


def test_connections_and_replays(spark, frames_dir):
    frames = brute.rows(frames_dir, "feed_frames")
    by_conn = collections.defaultdict(list)
    for f in frames:
        by_conn[f["conn_id"]].append(f)
    summary, replays = {}, {}
    for conn, fs in by_conn.items():
        fs.sort(key=lambda f: f["frame_id"])
        gaps = [(b["recv_time"] - a["recv_time"]) // datetime.timedelta(milliseconds=1) for a, b in zip(fs, fs[1:])]
        cls = [brute.classify(f["payload"])[0] for f in fs]
        summary[conn] = (len(fs), brute.naive(min(f["recv_time"] for f in fs)), brute.naive(max(f["recv_time"] for f in fs)),
                         cls.count("trade"), cls.count("reject"), max(gaps) if gaps else 0)
        first, pos = None, 0
        for i, f in enumerate(fs):
            if i and fs[i - 1]["payload"] == f["payload"]:
                pos += 1
                replays[f["frame_id"]] = (conn, first, pos)
            else:
                first, pos = f["frame_id"], 0
    got = {r.conn_id: (r.frames, r.first_recv, r.last_recv, r.trades, r.rejects, r.max_gap_ms)
           for r in feed_jobs.connection_summary(spark, frames_dir).collect()}
    assert got == summary
    got = {r.frame_id: (r.conn_id, r.original_frame_id, r.copy_number) for r in feed_jobs.replayed_frames(spark, frames_dir).collect()}
    assert got == replays


def test_ingest_appends_each_frame_once(spark, frames_dir, scratch_dir):
    log_dir, q_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "quarantine")
    expected = {}
    for f in brute.rows(frames_dir, "feed_frames"):
        c = brute.classify(f["payload"])
        if c[0] == "trade":
            expected[f["frame_id"]] = c[3]
    first = feed_jobs.ingest_feed(spark, frames_dir, log_dir, q_dir).collect()
    got = {r.frame_id: {k: r[k] for k in expected[r.frame_id]} for r in first}
    assert got == expected and len(first) == len(expected)
    again = feed_jobs.ingest_feed(spark, frames_dir, log_dir, q_dir).count()
    assert again == len(expected)
    assert spark.read.parquet(q_dir).count() == sum(1 for f in brute.rows(frames_dir, "feed_frames") if brute.classify(f["payload"])[0] == "reject")


def test_sequences_do_not_depend_on_chunking(spark, sf01):
    frames = read_table(spark, sf01, "feed_frames")
    coarse = {r.frame_id: tuple(r) for r in repeated_runs(frames).collect()}
    fine = {r.frame_id: tuple(r) for r in repeated_runs(frames, chunk=3).collect()}
    assert coarse == fine and coarse
    assert sorted(max_gap_ms(frames).collect()) == sorted(max_gap_ms(frames, chunk=5).collect())


def test_long_replay_runs_cross_chunks(spark):
    # made-up frames: one connection repeating the same payload across many chunks
    payloads = [b"a"] * 9 + [b"b", b"a", b"a"]
    got = {r.frame_id: (r.original_frame_id, r.copy_number) for r in repeated_runs(frames_of(spark, payloads), chunk=2).collect()}
    assert got == {**{i: (0, i) for i in range(1, 9)}, 11: (10, 1)}


# Randomly generated, made-up socket messages.
json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=False, allow_infinity=False),
    st.sampled_from(["trade", "Trade", "aggTrade", "1.5", " -2e3 ", "abc", "1,5", "", "12.3.4", ".5", "7.", "BTCUSDT", " ethusdt"]),
    st.text(max_size=5),
    st.lists(st.integers(), max_size=2),
)
messages = st.dictionaries(
    st.sampled_from(["e", "E", "s", "S", "t", "T", "p", "q", "m", "M", "x"]), json_values, max_size=9
).map(lambda d: {**d, "e": "trade"} if "e" in d and d["e"] is None else d)
payloads = st.one_of(
    messages.map(lambda d: json.dumps(d).encode()),
    st.sampled_from([b"[1,2]", b"null", b"42", b'"trade"', b"", b"{bad", b"\xff\xfe", b'  {"e":"trade","s":"A"}  ']),
)


@settings(max_examples=int(os.environ.get("TICKFLOW_EXAMPLES", "8")), deadline=None)
@given(st.lists(payloads, min_size=1, max_size=60))
def test_random_frames_match_brute_force(spark, batch):
    got = {r.frame_id: r for r in feed.classify_frames(frames_of(spark, batch)).collect()}
    for i, payload in enumerate(batch):
        status, reason, msg_type, trade = brute.classify(payload)
        r = got[i]
        assert (r.status, r.reason, r.msg_type) == (status, reason, msg_type), payload
        if trade is not None:
            fields = {k: r[k] for k in trade}
            assert fields == trade, payload


def test_raw_text_feed(spark, scratch_dir):
    # made-up socket messages landed as text lines
    lines = ['{"e":"trade","E":5,"s":"A","t":1,"p":"2.5","q":"4"}', '{"e":"aggTrade"}', "{bad"]
    with open(os.path.join(scratch_dir, "msgs.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    frames = feed.messages_as_frames(feed.read_raw_feed(spark, scratch_dir))
    got = sorted((r.status, r.reason, r.symbol, r.price) for r in feed.classify_frames(frames).collect())
    assert got == [("reject", "not_json_object", None, 0.0), ("skip", None, None, 0.0), ("trade", None, "A", 2.5)]
