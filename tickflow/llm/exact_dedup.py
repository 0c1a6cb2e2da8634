"""Exact deduplication: rows grouped by a 128-bit content hash and compared byte by byte."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import read_documents


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """For every row, which row of its group of equal texts stays.

    Texts are equal when their bytes are; a null text counts as empty. The row
    with the ``smallest`` (or ``largest``) id of a group stays. Returns one row
    per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat an id with the same text are one document
    and share its verdict; a null id never stays beside a non-null one.

    Grouping by hash and text lets each task merge its copies before the
    shuffle, so a text that a third of all rows share arrives as one row per
    task, while two texts with one hash stay apart because their bytes differ.
    Rows find their group again by both digests, without carrying their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", content_hash(F.col("text")))
    choose = {"smallest": F.min, "largest": F.max}[keep]
    groups = (
        rows.groupBy("hash", "text")
        .agg(choose("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with exactly one row of each text, one with the preferred id.

    Rows that repeat an id are no exception: of those with the same text any
    one stays. A null id stays only where no row has another. Each task merges its copies
    before the shuffle, as in ``exact_copies``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    known = F.col(id_col).isNotNull()
    best = {"smallest": F.min_by("row", F.struct(~F.col("known"), "id")), "largest": F.max_by("row", F.struct("known", "id"))}[keep]
    rows = docs.select(
        F.md5(text).alias("hash"),
        text.alias("text"),
        F.col(id_col).alias("id"),
        known.alias("known"),
        F.struct(others.alias("others"), F.col(text_col).isNotNull().alias("has_text")).alias("row"),
    )
    chosen = rows.groupBy("hash", "text").agg(best.alias("row"))
    own_text = F.when(F.col("row.has_text"), F.col("text"))
    return chosen.select(*[(own_text if c == text_col else F.col("row.others")[c]).alias(c) for c in docs.columns])


EXACT_DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""


def exact_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, the newest (largest) id of each group staying."""
    return exact_copies(read_documents(spark, data_dir), keep="largest")
