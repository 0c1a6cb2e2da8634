"""Mix sources to target weights by hash thresholds, with histograms instead of a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.llm.shared import checkpointed, read_documents

# Three histograms of 4096 buckets each read 36 bits of a document's hash, so that
# even a source of 10^10 documents leaves about one document in its last bucket.
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and ASCII line, tab and page breaks; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Each source's share of all words: (source, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total by weight. A target stops at ``max_repeats`` times its source's
    size, and the excess is shared again by weight among the others. Ordered
    by the level at which they fill up, the sources that stop come first, so
    running sums find the final level without iterating. The windows order one
    row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = sources.withColumn(
        "level", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    stops = F.col("full_at") <= F.col("level")
    return levels.withColumn("final_level", F.max(F.when(~stops, F.col("level"))).over(everything)).select(
        "source",
        "source_size",
        F.when(stops, F.col("cap")).otherwise(F.col("weight") * F.col("final_level")).alias("target"),
    )


def mix_sources(
    sized: DataFrame, id_col: str = "doc_id", weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """How often each document enters a mix in which sources weigh ``weights``.

    ``sized`` has the id, ``source`` and ``size`` (words) of every document.
    Returns the id, size, source_size, target and ``copies``. All documents of
    a source enter as often as its target holds the source whole; those whose
    hash lies below the source's threshold enter once more. The threshold
    comes from a histogram of words per source and hash bucket; only the
    bucket in which the budget ends is split further, so no source is sorted
    and a hot source adds up within each task first. Equal ids share their
    fate, reruns agree, and empty documents and sources enter without effect.
    """
    bits = BUCKET_BITS * LEVELS
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - bits)
    placed = checkpointed(sized.select(F.col(id_col).alias("id"), "source", "size").withColumn("place", place))
    targets = source_targets(placed, weights, max_repeats).withColumnRenamed("source", "of")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # budget: words still to take below the threshold; threshold: first hash of the bucket being split
    plan = targets.withColumn("whole", whole).withColumns(
        {"budget": F.col("target") - F.col("whole") * F.col("source_size"), "threshold": F.lit(0).cast("long")}
    )
    for level in range(1, LEVELS + 1):
        plan = _split_bucket(placed, checkpointed(plan), bits - BUCKET_BITS * level, level)
    once_more = (F.col("place") < F.col("threshold")).cast("long")
    return placed.join(checkpointed(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + once_more).alias("copies")
    )


def _split_bucket(placed: DataFrame, plan: DataFrame, shift: int, level: int) -> DataFrame:
    """Move each source's threshold to the last bucket of this level that its budget still covers."""
    inside = F.col("source").eqNullSafe(F.col("of"))
    if level > 1:
        above = shift + BUCKET_BITS
        inside &= F.shiftright("place", above) == F.shiftright("threshold", above)
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    buckets = (
        placed.join(plan, inside)
        .groupBy("source", F.shiftright("place", shift).alias("bucket"))
        .agg(F.sum("size").alias("words"), F.first("budget").alias("limit"))
        .withColumn("running", running)
    )
    covered = F.col("running") <= F.col("limit")
    if shift == 0:  # the last bucket enters whole when that comes nearer to the budget
        covered = F.col("running") - F.col("words") / 2 <= F.col("limit")
    ends = buckets.groupBy("source").agg(
        F.max(F.when(covered, F.col("running"))).alias("taken"),
        F.min(F.when(~covered, F.col("bucket"))).alias("next"),
        F.max("bucket").alias("last"),
    )
    # without a bucket that exceeds the budget, the threshold lies behind the last one
    threshold = F.coalesce(F.col("next"), F.col("last") + 1) * F.lit(1 << shift)
    return plan.join(ends, F.col("of").eqNullSafe(F.col("source")), "left").select(
        "of",
        "source_size",
        "target",
        "whole",
        (F.col("budget") - F.coalesce("taken", F.lit(0))).alias("budget"),
        F.coalesce(threshold, "threshold").alias("threshold"),
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from each document, repeats counted."""
    mix = mix_sources(sized_documents(read_documents(spark, data_dir)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
