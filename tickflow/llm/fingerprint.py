"""Document fingerprints: context-triggered piecewise hashing.

A rolling hash over seven bytes ends a piece wherever it hits a trigger value,
so piece boundaries depend on the text around them and move with it. Every
piece gives one letter; the letters of two texts are compared by edit distance
at the finest block size (expected piece length) that both signatures have.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickflow.llm.shared import checkpointed, read_documents

WINDOW = 7
SMALLEST_BLOCK = 3
LONGEST_SIGNATURE = 64
SHARED_RUN = 4  # letters in a row that two signatures must share to be alike at all
_SLICE = 1 << 20  # bytes hashed at a time, so that very long texts need little memory
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", dtype=np.uint8)
_BYTE_VALUES = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
_FACTOR = np.uint32(0x01000193)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the seven bytes that end at each position; before the start stand zero bytes."""
    values = np.concatenate([np.zeros(WINDOW - 1, np.uint32), _BYTE_VALUES[data]])
    out = values[: len(data)].copy()
    for k in range(1, WINDOW):
        out *= _FACTOR
        out += values[k : k + len(data)]
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x2C1B3C6D)
    out ^= out >> np.uint32(13)
    return out


def fingerprint(text: str | None) -> str:
    """``block size:signature:signature at twice:signature at four times that size`` of a whole text.

    The block size is the smallest of 3, 6, 12, ... that ends at most 64 pieces,
    so signatures are complete whatever the length. Null counts as empty, and
    equal texts have equal fingerprints.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return f"{SMALLEST_BLOCK}:::"
    hashes = [
        _rolling(data[max(0, at - WINDOW + 1) : at + _SLICE])[min(at, WINDOW - 1) :] for at in range(0, len(data), _SLICE)
    ]
    hashed = np.concatenate(hashes) if len(hashes) > 1 else hashes[0]
    block = SMALLEST_BLOCK
    ends = np.flatnonzero(hashed % np.uint32(block) == block - 1)
    while len(ends) > LONGEST_SIGNATURE:
        block *= 2
        ends = ends[hashed[ends] % np.uint32(block) == block - 1]
    signatures = []
    for size in (block, 2 * block, 4 * block):
        ends = ends[hashed[ends] % np.uint32(size) == size - 1]
        signatures.append(_signature(hashed, ends))
    return f"{block}:{':'.join(signatures)}"


def _signature(hashed: np.ndarray, ends: np.ndarray) -> str:
    """One letter for each piece, from the rolling hashes inside it."""
    starts = np.concatenate([[0], ends + 1])
    sums = np.add.reduceat(hashed, starts[starts < len(hashed)], dtype=np.uint32)
    return _LETTERS[(sums * np.uint32(0x9E3779B1)) >> np.uint32(26)].tobytes().decode()


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints from 0 to 1: 1 - edit distance / longer signature.

    Equal fingerprints give 1. Incompatible block sizes give 0, and so do
    signatures that share no run of four letters (or the whole shorter one),
    since unrelated texts match in single letters by chance.
    """
    a, b = F.split(a, ":"), F.split(b, ":")
    block_a, block_b = a[0].cast("long"), b[0].cast("long")
    return (
        F.when((block_a == block_b) & (a[1] == b[1]), 1.0)
        .when(block_a == block_b, _alike(a[1], b[1]))
        .when(block_a == 2 * block_b, _alike(a[1], b[2]))
        .when(block_a == 4 * block_b, _alike(a[1], b[3]))
        .when(2 * block_a == block_b, _alike(a[2], b[1]))
        .when(4 * block_a == block_b, _alike(a[3], b[1]))
        .otherwise(0.0)
    )


def _alike(s: Column, t: Column) -> Column:
    run = F.least(F.lit(SHARED_RUN), F.length(s), F.length(t))
    shared = F.exists(F.sequence(F.lit(1), F.length(s) - run + 1), lambda at: F.contains(t, F.substr(s, at, run)))
    longer = F.greatest(F.length(s), F.length(t))
    return F.when((run > 0) & shared, 1 - F.levenshtein(s, t) / longer).otherwise(0.0)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``fingerprint`` of every row's whole text."""

    @F.pandas_udf("string")
    def of_text(texts):
        return texts.map(fingerprint)

    return docs.select(id_col, of_text(F.coalesce(F.col(text_col), F.lit(""))).alias("fingerprint"))


_EDITED = (
    "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "next_fingerprint string, edge int, text string"
)


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _row(doc_id: int, text: str, print_: str, following: tuple[str, str] | None, edge: int) -> dict:
    row = {"id": doc_id, "n_chars": len(text), "fingerprint": print_, "edge": edge, "text": text if edge else None}
    if following:
        edited = _edited(text, following[0])
        row["edited_sha256"] = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        row["edited_fingerprint"], row["next_fingerprint"] = fingerprint(edited), following[1]
    return row


_EDITED_ARROW = pa.schema(
    [("id", pa.int64()), ("n_chars", pa.int64())]
    + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint")]
    + [("edge", pa.int32()), ("text", pa.string())]
)
FIRST, LAST = 1, 2  # edge: bits for the first and last row of a partition


def _edit_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit each text with the one after it; a partition's outer rows keep their text for the neighbours."""
    held, edge = None, FIRST
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            print_ = fingerprint(text)
            if held:
                rows.append(_row(*held, (text, print_), edge))
                edge = 0
            held = (doc_id, text, print_)
        yield pa.RecordBatch.from_pylist(rows, _EDITED_ARROW)
    if held:
        yield pa.RecordBatch.from_pylist([_row(*held, None, edge | LAST)], _EDITED_ARROW)


def _edit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _row(r["id"], r["text"], r["fingerprint"], (r["next_text"], r["next_fingerprint"]), 0) for r in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _EDITED_ARROW)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each document with a version whose second half comes from the next document.

    Documents follow each other by descending ``doc_id`` (ties by text), the
    first after the last. A range partitioning puts neighbours together, so
    every text moves once; only the last row of each partition takes the text
    of another one, which needs one ordered row or two per partition. A single
    document follows itself. Null texts count as empty.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    order = [F.col("doc_id").desc(), F.col("text")]
    placed = rows.repartitionByRange(*order[:1]).sortWithinPartitions(*order)
    edited = checkpointed(placed.mapInArrow(_edit_in_order, _EDITED))
    edges = edited.where(F.col("edge") > 0)
    along = Window.orderBy(F.col("id").desc_nulls_last(), "edge")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = lambda c: F.coalesce(F.lead(c).over(along), F.first(c).over(whole))
    last = (
        edges.withColumns({"next_text": following("text"), "next_fingerprint": following("fingerprint")})
        .where(F.col("edge").bitwiseAND(LAST) > 0)
        .select("id", "text", "fingerprint", "next_text", "next_fingerprint")
        .mapInArrow(_edit_pairs, _EDITED)
    )
    return (
        edited.where(F.col("edge").bitwiseAND(LAST) == 0)
        .unionByName(last)
        .select(
            F.col("id").alias("doc_id"),
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to a half-replaced text."""
    return edited_fingerprints(read_documents(spark, data_dir))
