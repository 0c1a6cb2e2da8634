"""Helpers shared by the text operators: table readers and reliable checkpoints."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.sources.sinks import ensure_checkpoint_dir

SAMPLE_SLICES = 256
ID_BITS = 24  # size of the bit table that spares most texts not asked for the way to a join


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Executors may be lost afterwards without recomputing ``df``. A cluster's
    session has to name the folder (``spark.checkpoint.dir``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``checkpointed``, as a compressed Parquet table of its own: less than half the disk for large tables."""
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame, broadcast_rows: int = 1 << 20) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among ``ids``, which are counted first.

    Texts stay where they are while there are at most ``broadcast_rows`` ids;
    beyond that both sides are joined by shards.
    """
    ids = stored(ids.select("doc_id").where("doc_id is not null").distinct())
    ids = F.broadcast(ids) if ids.count() <= broadcast_rows else ids
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def bit_table(keys: DataFrame, width: int) -> np.ndarray:
    """A table of 2 ** ``width`` bits in which the place of every ``key`` is set."""
    place = F.col("key").bitwiseXOR(F.shiftrightunsigned("key", 35)).bitwiseAND(F.lit((1 << width) - 1))
    rows = (
        keys.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("at"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
        .toArrow().to_pandas()
    )
    bits = np.zeros(1 << width - 6, np.int64)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return bits


def maybe_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the place of each key is set in a ``bit_table``: true for its own keys and, seldom, for others."""
    place = (keys ^ (keys.view(np.uint64) >> np.uint64(35)).view(np.int64)) & (64 * len(bits) - 1)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def likely_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` (``doc_id`` bigint, ``text``) whose ``doc_id`` is among ``ids``, and a few others.

    Texts stay where they are: tasks look their ids up in a bit table. A join
    that follows then moves few texts in vain.
    """
    held = texts.sparkSession.sparkContext.broadcast(bit_table(ids.select(F.col("doc_id").cast("long").alias("key")), ID_BITS))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe_in(held.value, batch.column(0).to_numpy(zero_copy_only=False))))

    return texts.where("doc_id is not null").select("doc_id", "text").mapInArrow(sift, "doc_id bigint, text string")


def fold(id_column: Column, folds: int) -> Column:
    """The fold of a row, from 0 to ``folds`` - 1: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` rows (doc_id, text, label) of every non-null value of ``label``.

    Rows are taken by the hash of their id, so reruns choose the same ones. A
    class is first cut into slices that keep their best rows, so that no task
    orders a whole class, and only chosen ids fetch their texts.
    """
    best = lambda rows, *keys: (
        rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("rank") <= per_class)
        .drop("rank")
    )
    known = docs.where(F.col(label).isNotNull()).select("doc_id", label)
    sliced = best(known.withColumn("slice", F.pmod(F.hash("doc_id"), F.lit(SAMPLE_SLICES))), label, "slice")
    chosen = best(sliced, label).select("doc_id").distinct()
    return docs.join(chosen, "doc_id", "left_semi").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), label)


def small_batches(batches: Iterator[pa.RecordBatch], text_column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or a single longer row."""
    for batch in batches:
        start = size = 0
        for row, text in enumerate(batch.column(text_column)):
            length = len(text.as_buffer() or b"")
            if row > start and size + length > limit:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += length
        if batch.num_rows > start:
            yield batch.slice(start)
