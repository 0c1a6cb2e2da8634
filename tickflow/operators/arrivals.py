"""How many records a reader should have seen: newer than one time, stored up to another.

Pairing every question with every record of its symbol would grow with both.
Instead event and storage times are cut into chunks. The records that answer a
question then lie in four places: in its own chunk of both times, in its own
chunk of one time and beyond it in the other (two places), or beyond it in both.
Of a time beyond, only the number of its chunk matters, so a place holds sums
over whole chunks, and only the last one spans more than a chunk of time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

CHUNK_MS = 600_000  # span of times compared in one task


def sum_before(ranks: np.ndarray, amounts: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each question, the sum of the first ``ends`` amounts whose rank is below its limit.

    ``ranks`` holds 0 to n - 1 in any order. They are parted bit by bit, the highest first.
    """
    starts, sums = np.zeros_like(ends), np.zeros(len(ends), np.int64)
    for bit in reversed(range(len(ranks).bit_length())):
        high = ranks >> bit & 1 == 1
        lows, low_sums = np.append(0, np.cumsum(~high)), np.append(0, np.cumsum(np.where(high, 0, amounts)))
        above = limits >> bit & 1 == 1
        sums += np.where(above, low_sums[ends] - low_sums[starts], 0)
        starts, ends = (np.where(above, lows[-1] + at - lows[at], lows[at]) for at in (starts, ends))
        ranks, amounts = (np.concatenate([a[~high], a[high]]) for a in (ranks, amounts))
    return sums


def _answer(place: pa.Table) -> pa.Table:
    """Each question of a place with the number of its records that are newer and stored by then."""
    is_record = place["_asked"].is_null().to_numpy()
    asks, records = np.flatnonzero(~is_record), np.flatnonzero(is_record)
    newer = np.zeros(len(asks), np.int64)
    if len(asks) and len(records):
        event, stored, n = (place[c].to_numpy() for c in ("_event", "_stored", "_n"))
        records = records[np.argsort(event[records])[::-1]]  # newest first
        ends = len(records) - np.searchsorted(event[records][::-1], event[asks], side="right")
        by_stored = np.argsort(stored[records])
        ranks = np.empty_like(by_stored)
        ranks[by_stored] = np.arange(len(records))
        newer = sum_before(ranks, n[records], ends, np.searchsorted(stored[records][by_stored], stored[asks], side="right"))
    return pa.table({"_asked": place["_asked"].take(pa.array(asks)), "_newer": newer})


def _places(event: Column, stored: Column, chunk_ms: int, before: int = 0) -> Column:
    """A row for each of the four places, with the times that are compared there.

    Questions look for storage chunks up to the one ``before`` their own.
    """
    event, stored = event.cast("long"), stored.cast("long")
    event_chunk, stored_chunk = (F.floor(time / F.lit(chunk_ms)) for time in (event, stored))
    beyond = F.lit(None).cast("long")
    return F.inline(
        F.array(
            *[
                F.struct(a.alias("_event_chunk"), b.alias("_stored_chunk"), x.alias("_event"), y.alias("_stored"))
                for a, x in ((event_chunk, event), (beyond, event_chunk))
                for b, y in ((stored_chunk, stored), (beyond, stored_chunk - before))
            ]
        )
    )


def count_newer(asked: DataFrame, records: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add ``newer_records`` to every distinct row of ``asked``.

    It counts the ``records`` (``symbol``, ``event_time``, ``stored_ms``) of the
    row's ``symbol`` with a greater ``event_time`` and a ``stored_ms`` up to its
    ``until_ms``. Records without an event time never count.

    Records of equal times are summed before they are brought together. A task
    holds those of one chunk, and for each symbol one holds the sums of all
    pairs of chunks, which grow with the time that the records span.
    """
    place = ["symbol", "_event_chunk", "_stored_chunk"]
    counts = (
        records.where(F.col("event_time").isNotNull())
        .select("symbol", _places(F.col("event_time"), F.col("stored_ms"), chunk_ms))
        .groupBy(*place, "_event", "_stored")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    questions = asked.select("symbol", F.struct(*asked.columns).alias("_asked"), _places(F.col("event_time"), F.col("until_ms"), chunk_ms, 1))
    both = questions.withColumn("_n", F.lit(0).cast("long")).unionByName(counts, allowMissingColumns=True)
    answers = both.groupBy(*place).applyInArrow(_answer, StructType().add("_asked", asked.schema).add("_newer", LongType()))
    return answers.groupBy(*[F.col(f"_asked.{c}").alias(c) for c in asked.columns]).agg(F.sum("_newer").alias("newer_records"))
