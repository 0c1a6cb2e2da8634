"""The event-time watermark each record saw when it reached the log.

A record's watermark is the greatest event time among records stored
strictly earlier (by log time), minus the allowed delay. Ordering the whole
log in one window would put every row in one task, so the running maximum is
computed as a three-level prefix:

1. per distinct log time: the maximum event time stored at that instant;
2. within each second: exclusive running maximum over the instants;
3. within each hour: exclusive running maximum over the seconds;
4. across hours: exclusive running maximum over the hours.

Levels 2 and 3 are windows over groups of at most a million instants or 3600
seconds, and level 4 orders one row per hour of the log, so no task grows
with the number of records; each level is an aggregate that Spark combines
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000
_US_PER_HOUR = 3_600_000_000


def record_watermarks(records: DataFrame, delay_ms: int, time_col: str = "log_time", event_col: str = "event_time") -> DataFrame:
    """Add ``watermark_ms`` (null for records at the earliest log time) to each record."""
    lt = F.unix_micros(F.col(time_col))
    keyed = records.withColumn("_lt", lt)
    instants = (
        keyed.where(F.col(event_col).isNotNull())
        .groupBy("_lt")
        .agg(F.max(event_col).alias("_m"))
        .withColumn("_sec", F.floor(F.col("_lt") / F.lit(_US_PER_SECOND)))
        .withColumn("_hour", F.floor(F.col("_lt") / F.lit(_US_PER_HOUR)))
    )
    before = Window.unboundedPreceding
    in_second = F.max("_m").over(Window.partitionBy("_sec").orderBy("_lt").rowsBetween(before, -1))
    instants = instants.withColumn("_p_sec", in_second)
    seconds = instants.groupBy("_hour", "_sec").agg(F.max("_m").alias("_ms"))
    in_hour = F.max("_ms").over(Window.partitionBy("_hour").orderBy("_sec").rowsBetween(before, -1))
    seconds = seconds.withColumn("_p_hour", in_hour)
    hours = seconds.groupBy("_hour").agg(F.max("_ms").alias("_mh"))
    earlier_hours = F.max("_mh").over(Window.orderBy("_hour").rowsBetween(before, -1))
    hours = hours.withColumn("_p_before", earlier_hours).select("_hour", "_p_before")
    seconds = seconds.join(hours, "_hour").select("_sec", "_p_hour", "_p_before")
    marks = instants.join(seconds, "_sec").select(
        "_lt", (F.greatest("_p_sec", "_p_hour", "_p_before") - F.lit(delay_ms)).alias("watermark_ms")
    )
    # every log time with an event time is an instant; others see the instants before them
    return keyed.join(marks, "_lt", "left").drop("_lt")
