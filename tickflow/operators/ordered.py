"""Running values along an ordered key without ordering a whole key in one task.

A session or connection may be very long, so rows are cut into chunks of a
bounded span of the ordering column. Each chunk is ordered on its own; the
value carried in from earlier chunks comes from a per-chunk summary (one row
per chunk) ordered per key. The summary level grows with the span of a key,
not with its number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_value_before(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: Column,
    out: str,
    chunk: int,
    inclusive: bool,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at rows up to (``inclusive``) or
    strictly before each row, in ``order`` within ``keys``.

    ``order`` must be a numeric column, unique within a key; ``chunk`` is the
    span of ``order`` values ordered together.
    """
    d = df.withColumn("_lv_v", value).withColumn("_lv_c", F.floor(F.col(order) / F.lit(chunk)))
    within = Window.partitionBy(*keys, "_lv_c").orderBy(order)
    frame = within.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    d = d.withColumn("_lv_in", F.last("_lv_v", ignorenulls=True).over(frame))
    chunks = d.groupBy(*keys, "_lv_c").agg(
        F.max_by("_lv_v", F.when(F.col("_lv_v").isNotNull(), F.col(order))).alias("_lv_last")
    )
    earlier = Window.partitionBy(*keys).orderBy("_lv_c").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_lv_carry", F.last("_lv_last", ignorenulls=True).over(earlier)).drop("_lv_last")
    return (
        d.join(chunks, [*keys, "_lv_c"], "left")
        .withColumn(out, F.coalesce(F.col("_lv_in"), F.col("_lv_carry")))
        .drop("_lv_v", "_lv_c", "_lv_in", "_lv_carry")
    )


def next_value_after(df: DataFrame, keys: list[str], order: str, value: Column, out: str, chunk: int) -> DataFrame:
    """Add ``out``: the first non-null ``value`` strictly after each row in ``order`` within ``keys``."""
    reversed_order = "_nv_neg"
    flipped = df.withColumn(reversed_order, -F.col(order))
    return last_value_before(flipped, keys, reversed_order, value, out, chunk, False).drop(reversed_order)
