"""Plain-Python statements of the rules, used as brute-force references in tests.

They read Parquet rows with pyarrow and apply each rule row by row, so they
share no code with the Spark operators under test.
"""

from __future__ import annotations

import datetime
import json
import re

import pyarrow.parquet as pq

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
DOUBLE_TEXT = re.compile(r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|nan|inf|infinity)\s*$", re.I)
INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
EPOCH = datetime.datetime(1970, 1, 1)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def ms_to_dt(ms: int) -> datetime.datetime:
    return EPOCH + datetime.timedelta(milliseconds=ms)


def naive(ts: datetime.datetime) -> datetime.datetime:
    return ts.replace(tzinfo=None) if ts.tzinfo is None else ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def hour_of(ts: datetime.datetime) -> datetime.datetime:
    return naive(ts).replace(minute=0, second=0, microsecond=0)


def classify(payload: bytes):
    """(status, reason, msg_type, trade dict or None) of one feed frame."""
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        return "reject", "not_utf8", "(invalid)", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "reject", "not_json_object", "(invalid)", None
    if not isinstance(obj, dict):
        return "reject", "not_json_object", "(invalid)", None
    kind = obj.get("e")
    msg_type = kind if isinstance(kind, str) else "(none)"
    if kind != "trade":
        return "skip", None, msg_type, None
    if not isinstance(obj.get("s"), str):
        return "reject", "no_symbol", msg_type, None

    def number(key):
        v = obj.get(key)
        if v is None:
            return True, 0.0
        if is_num(v):
            return True, float(v)
        if isinstance(v, str) and NUMERIC.match(v):
            return True, float(v)
        return False, None

    ok_p, price = number("p")
    ok_q, quantity = number("q")
    if not (ok_p and ok_q):
        return "reject", "bad_number", msg_type, None
    trade = {
        "symbol": obj["s"],
        "event_time": obj.get("E") if is_int(obj.get("E")) else None,
        "trade_id": obj.get("t") if is_int(obj.get("t")) else None,
        "price": price,
        "quantity": quantity,
        "trade_time": obj.get("T") if is_int(obj.get("T")) else None,
        "is_buyer_maker": obj.get("m") if isinstance(obj.get("m"), bool) else None,
    }
    return "trade", None, msg_type, trade


def decode_value(value: bytes):
    """The seven trade fields of a log value by name and JSON type, or None if not a JSON object."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    return {
        "event_time": obj.get("event_time") if is_int(obj.get("event_time")) else None,
        "symbol": obj.get("symbol") if isinstance(obj.get("symbol"), str) else None,
        "trade_id": obj.get("trade_id") if is_int(obj.get("trade_id")) else None,
        "price": float(obj["price"]) if is_num(obj.get("price")) else None,
        "quantity": float(obj["quantity"]) if is_num(obj.get("quantity")) else None,
        "trade_time": obj.get("trade_time") if is_int(obj.get("trade_time")) else None,
        "is_buyer_maker": obj.get("is_buyer_maker") if isinstance(obj.get("is_buyer_maker"), bool) else None,
    }


def offsets(probes: list[dict]) -> dict[str, int]:
    out = {}
    for p in probes:
        ok = p["end_ms"] is not None and p["server_ms"] is not None
        out[p["observer"]] = (p["start_ms"] + p["end_ms"]) // 2 - p["server_ms"] if ok else 0
    return out


def band(latency: int) -> str:
    return "green" if latency < 300 else ("yellow" if latency < 1000 else "red")


def rate(polls: list[dict], probes: list[dict]) -> dict[tuple, tuple]:
    """(observer, symbol, poll_ms) -> (event_time, offset, state, latency, idle_ms) by replaying each session."""
    off = offsets(probes)
    sessions: dict[tuple, dict] = {}
    for p in polls:
        sessions.setdefault((p["observer"], p["symbol"]), {})[p["poll_ms"]] = p["event_time"]
    rated = {}
    for (obs, sym), seen in sessions.items():
        last = None
        last_latency = 0
        last_poll = None
        o = off.get(obs, 0)
        for poll in sorted(seen):
            et = seen[poll]
            if et == 0:
                rated[(obs, sym, poll)] = (et, o, "Active", 0, None)
            elif et != last:
                latency = max(0, poll - o - et)
                last, last_latency, last_poll = et, latency, poll
                rated[(obs, sym, poll)] = (et, o, "Active", latency, None)
            else:
                rated[(obs, sym, poll)] = (et, o, "Idle", last_latency, poll - last_poll)
    return rated


def parse_field(field: str, text: str):
    """(ok, value) of stored metric text."""
    if field == "candle_end_time":
        return True, text
    if field in ("trade_count", "event_time"):
        return (True, int(text)) if INTEGER_TEXT.match(text) else (False, None)
    return (True, float(text)) if DOUBLE_TEXT.match(text) else (False, None)


def current_store(entries: list[dict]) -> dict[tuple, dict]:
    cur: dict[tuple, dict] = {}
    for r in entries:
        k = (r["key"], r["field"])
        if k not in cur or r["version"] > cur[k]["version"]:
            cur[k] = r
    return cur
