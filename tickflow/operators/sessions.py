"""Ordered per-connection sequences: gaps between consecutive frames and runs of repeats.

Frames of a connection are ordered by their unique, rising frame id in
chunks of ``FRAME_CHUNK`` ids with state carried between chunks (see
:mod:`tickflow.operators.ordered`), so a long connection is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.ordered import last_value_before

# Number of consecutive frame ids ordered in one task.
FRAME_CHUNK = 1 << 16


def max_gap_ms(frames: DataFrame, key: str = "conn_id", order: str = "frame_id", time_col: str = "recv_time", chunk: int = FRAME_CHUNK) -> DataFrame:
    """Largest step in whole milliseconds between consecutive rows of a key, 0 for one row."""
    d = frames.select(key, order, F.unix_micros(time_col).alias("_us"))
    d = last_value_before(d, [key], order, F.col("_us"), "_prev_us", chunk, False)
    step = F.floor((F.col("_us") - F.col("_prev_us")) / F.lit(1000)).cast("long")
    return d.groupBy(key).agg(F.coalesce(F.max(step), F.lit(0).cast("long")).alias("max_gap_ms"))


def repeated_runs(frames: DataFrame, key: str = "conn_id", order: str = "frame_id", value: str = "payload", chunk: int = FRAME_CHUNK) -> DataFrame:
    """Rows that repeat the row just before them within a key (byte-identical ``value``).

    Returns ``order`` and ``key`` of each repeat, the ``order`` of its run's
    first row as ``original_<order>``, and its position in the run (first repeat 1).

    Only a chunk's first row depends on earlier chunks; one summary row per
    chunk, with its first and last value, settles it.
    """
    part = [key, "_chunk"]
    d = frames.select(key, order, value, F.floor(F.col(order) / F.lit(chunk)).alias("_chunk")).repartition(*part)
    in_order = Window.partitionBy(*part).orderBy(order)
    d = d.withColumns({"_row": F.row_number().over(in_order), "_before": F.lag(value).over(in_order)})
    here = F.struct(F.col(order).alias("id"), F.col("_row").cast("long").alias("row"))
    starts = F.when((F.col("_row") > 1) & ~F.col(value).eqNullSafe(F.col("_before")), here)
    d = d.withColumn("_start", F.max(starts).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    chunks = d.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(order).alias("_head"),
        F.min_by(value, order).alias("_first"),
        F.max_by(value, order).alias("_last"),
        F.max("_start").alias("_last_start"),
    )
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumns(
        {
            "_offset": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
            "_head_repeats": (F.row_number().over(by_chunk) > 1) & F.col("_first").eqNullSafe(F.lag("_last").over(by_chunk)),
        }
    )
    at = lambda ident, row: F.struct(ident.alias("id"), (F.col("_offset") + row).alias("row"))
    chunks = chunks.select(
        *part,
        "_offset",
        F.when(~F.col("_head_repeats"), at(F.col("_head"), F.lit(1).cast("long"))).alias("_head_start"),
        F.when(F.col("_last_start").isNotNull(), at(F.col("_last_start.id"), F.col("_last_start.row"))).alias("_last_start"),
    )
    chunks = chunks.select(*part, "_offset", "_head_start", F.max(F.greatest("_head_start", "_last_start")).over(earlier).alias("_earlier"))

    own = F.when(F.col("_start").isNotNull(), at(F.col("_start.id"), F.col("_start.row")))
    d = d.drop(value, "_before").join(chunks, part).withColumn("_origin", F.coalesce(own, "_head_start", "_earlier"))
    return d.where(F.col("_origin.id") < F.col(order)).select(
        order,
        key,
        F.col("_origin.id").alias("original_" + order),
        (F.col("_offset") + F.col("_row") - F.col("_origin.row")).alias("copy_number"),
    )
