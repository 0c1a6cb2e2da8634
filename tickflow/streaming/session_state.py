"""Per-session state of the streaming feed-health rating (pandas only).

This module is pickled by value into the Python workers, so it imports
nothing from the rest of the package.
"""

from __future__ import annotations

import pandas as pd


def rate_session_batch(polls: pd.DataFrame, state: tuple | None) -> tuple[pd.DataFrame, tuple]:
    """Rate one session's polls of one micro-batch given the state left by earlier batches.

    ``state`` is (last positive event time, its latency, poll that set it,
    newest poll seen). Polls at or before the newest poll seen are repeats.
    """
    last_et, last_lat, set_poll, last_poll = state if state is not None else (None, None, None, None)
    polls = polls.sort_values("poll_ms").drop_duplicates("poll_ms")
    if last_poll is not None:
        polls = polls[polls["poll_ms"] > last_poll]
    if polls.empty:
        return polls.iloc[0:0], (last_et, last_lat, set_poll, last_poll)
    et = polls["event_time"].astype("int64")
    poll = polls["poll_ms"].astype("int64")
    offset = polls["offset_ms"].astype("int64")
    positive = et > 0
    prev_positive = et.where(positive).astype("float64").ffill().shift(1)
    if last_et is not None:
        prev_positive = prev_positive.fillna(float(last_et))
    changed = positive & (prev_positive.isna() | (et.astype("float64") != prev_positive))
    fresh = (poll - offset - et).clip(lower=0).where(changed)
    set_at = poll.where(changed).astype("float64").ffill()
    lat_at = fresh.astype("float64").ffill()
    if set_poll is not None:
        set_at = set_at.fillna(float(set_poll))
        lat_at = lat_at.fillna(float(last_lat))
    idle = positive & ~changed
    latency = pd.Series(0, index=polls.index, dtype="int64")
    latency[changed] = fresh[changed].astype("int64")
    latency[idle] = lat_at[idle].astype("int64")
    idle_ms = (poll - set_at).where(idle)
    out = pd.DataFrame(
        {
            "observer": polls["observer"],
            "symbol": polls["symbol"],
            "poll_ms": poll,
            "event_time": et,
            "offset_ms": offset,
            "state": ["Idle" if i else "Active" for i in idle],
            "latency_ms": latency,
            "idle_ms": idle_ms.astype("Int64"),
        }
    )
    pos_rows = polls[positive]
    new_last_et = int(pos_rows["event_time"].iloc[-1]) if len(pos_rows) else last_et
    new_set = set_at.iloc[-1]
    new_lat = lat_at.iloc[-1]
    new_state = (
        new_last_et,
        None if pd.isna(new_lat) else int(new_lat),
        None if pd.isna(new_set) else int(new_set),
        int(poll.iloc[-1]),
    )
    return out, new_state


def rate_with_state(key, batches, state):
    previous = state.get if state.exists else None
    frames = list(batches)
    polls = pd.concat(frames) if frames else pd.DataFrame()
    if polls.empty:
        return
    out, new_state = rate_session_batch(polls, previous)
    state.update(new_state)
    if not out.empty:
        yield out
