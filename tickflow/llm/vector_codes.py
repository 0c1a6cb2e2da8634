"""Vectors compressed to short codes: each part of a vector becomes the number of the nearest codebook entry.

Codebooks are fitted by rounds of assigning parts and moving entries to the mean
of their parts. Between rounds every part keeps its entry and its exact distance
to it. Where that entry has not moved, no other entry that stayed can have come
closer, so the part is compared with the moved entries only; parts whose own
entry moved are compared with all. Everything is whole numbers, so results do
not depend on how rows are dealt over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import checkpointed, read_embeddings

# Whole components stay below this, so that squared distances of up to 64 components fit in 64 bits.
LARGEST = 1 << 27


def _binary(values: np.ndarray) -> pa.BinaryArray:
    """One binary value of all bytes of each row of ``values``."""
    rows, width = len(values), values[:1].nbytes
    offsets = np.arange(rows + 1, dtype=np.int32) * np.int32(width)
    return pa.BinaryArray.from_buffers(pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _numbers(column: pa.BinaryArray, dtype: type, *shape: int) -> np.ndarray:
    """The rows of ``column`` as numbers; the inverse of ``_binary``."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data.view(dtype).reshape(len(column), *shape)


def _whole_numbers(scale: int):
    def whole_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            lengths = vectors.value_lengths().fill_null(0).to_numpy()
            flat = vectors.flatten()
            values = np.floor(flat.fill_null(np.nan).to_numpy(zero_copy_only=False).astype(np.float64) * scale)
            rows = np.repeat(np.arange(len(lengths)), lengths)
            usable = vectors.is_valid().to_numpy(zero_copy_only=False)
            usable[rows[~np.isfinite(values)]] = False
            values = values[usable[rows]]
            if len(values) and np.abs(values).max() >= LARGEST:
                raise ValueError(f"components must stay below {LARGEST // scale}: squared distances would not fit in 64 bits")
            ends = np.append(0, np.cumsum(lengths[usable]) * 4).astype(np.int32)
            buffers = [None, pa.py_buffer(ends), pa.py_buffer(values.astype(np.int32))]
            kept = pa.array(usable)
            whole = pa.BinaryArray.from_buffers(pa.binary(), int(usable.sum()), buffers)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(kept), batch.column(1).filter(kept), whole], ["id", "label", "vector"])

    return whole_numbers


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry."""
    gaps = parts[:, None] - entries[None]
    return np.einsum("nkd,nkd->nk", gaps, gaps)


def reassign(parts: np.ndarray, codes: np.ndarray, errors: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries and squared distances of parts after some entries have moved, the lower index on ties.

    ``codes`` and ``errors`` hold the same from before the move.
    """
    codes, errors = codes.copy(), errors.copy()
    rescan = moved[codes]
    fixed, active = np.flatnonzero(~rescan), np.flatnonzero(moved)
    if len(fixed) and len(active):
        distances = squared_distances(parts[fixed], entries[active])
        best = distances.argmin(1)
        distance, entry = distances[np.arange(len(fixed)), best], active[best]
        closer = (distance < errors[fixed]) | ((distance == errors[fixed]) & (entry < codes[fixed]))
        codes[fixed[closer]], errors[fixed[closer]] = entry[closer], distance[closer]
    if rescan.any():
        distances = squared_distances(parts[rescan], entries)
        codes[rescan] = distances.argmin(1)
        errors[rescan] = distances.min(1)
    return codes, errors


def _reassign_all(codebooks: np.ndarray, moved: np.ndarray):
    positions, _, width = codebooks.shape

    def reassign_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = _numbers(batch.column(2), np.int32, positions, width).astype(np.int64)
            if batch.num_columns == 3:
                codes, errors = np.zeros((len(parts), positions), np.uint8), np.zeros((len(parts), positions), np.int64)
            else:
                codes, errors = _numbers(batch.column(3), np.uint8, positions).copy(), _numbers(batch.column(4), np.int64, positions).copy()
            for p in range(positions):
                codes[:, p], errors[:, p] = reassign(parts[:, p], codes[:, p], errors[:, p], codebooks[p], moved[p])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _binary(codes), _binary(errors)], ["id", "label", "vector", "codes", "errors"])

    return reassign_all


def _final_codes(codebooks: np.ndarray, moved: np.ndarray):
    def final_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _reassign_all(codebooks, moved)(batches):
            error = _numbers(batch.column(4), np.int64, len(codebooks)).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(error)], ["id", "label", "codes", "error"])

    return final_codes


def _part_sums(positions: int, entries: int, width: int):
    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((positions, entries), np.int64), np.zeros((positions, entries, width), np.int64)
        for batch in batches:
            parts, codes = _numbers(batch.column(0), np.int32, positions, width), _numbers(batch.column(1), np.uint8, positions)
            for entry in range(entries):
                own = codes == entry
                counts[:, entry] += own.sum(0)
                sums[:, entry] += np.einsum("np,npd->pd", own.astype(np.int64), parts)
        used = np.argwhere(counts)
        columns = [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "parts", "sums"])

    return part_sums


def moved_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry at the componentwise floor of its parts' mean; unused entries stay.

    Tasks add up their own rows, and the driver gets one row per entry.
    """
    positions, entries, width = codebooks.shape
    sums = state.select("vector", "codes").mapInArrow(_part_sums(*codebooks.shape), "part bigint, entry bigint, parts bigint, sums array<bigint>")
    totals = sums.groupBy("part", "entry").agg(F.sum("parts"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    moved = codebooks.copy()
    for part, entry, count, *total in totals.collect():
        moved[part, entry] = [t // count for t in total]
    return moved


def encode_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Codes of all vectors under codebooks fitted to them.

    Returns the id, ``code`` (two hexadecimal digits for each part), the squared
    ``error`` in whole numbers of 1 / ``scale``, ``label_error`` (errors summed
    over rows of one label, those without a label together) and
    ``codebooks_sha256``. Codebooks start as the vectors with the smallest ids.

    Null vectors and those with null or non-finite components are left out, as
    are those that differ in length from most others. The common length must be a
    multiple of ``parts``. Repeated rows count as often as they occur, other
    columns are ignored, and an empty table gives an empty result. With fewer
    vectors than ``entries``, codebooks have as many entries as there are vectors.

    Each round's assignment is kept by the executors until the next one is
    complete. A lost part is computed again from the table, which repeats its
    own rows' rounds only.
    """
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kind = ", ".join(f"{name} {type_}" for name, type_ in chosen.dtypes[:2])
    whole = chosen.mapInArrow(_whole_numbers(scale), f"{kind}, vector binary").persist()
    length = F.octet_length("vector")
    common = whole.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = common.length // 4 if common else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    state = whole.where(length == size * 4)
    first = [np.frombuffer(row.vector, np.int32) for row in state.orderBy("id", "vector").limit(entries).collect()]
    codebooks = np.array(first, np.int64).reshape(len(first), parts, size // parts).swapaxes(0, 1)
    moved = np.ones(codebooks.shape[:2], bool)
    held = [whole]
    for _ in range(rounds if len(first) else 0):
        state = state.mapInArrow(_reassign_all(codebooks, moved), f"{kind}, vector binary, codes binary, errors binary").persist()
        after = moved_codebooks(state, codebooks)
        held.pop().unpersist()
        held.append(state)
        moved, codebooks = (after != codebooks).any(2), after
    if not len(first):
        codebooks, moved = np.zeros((parts, 1, size // parts), np.int64), np.ones((parts, 1), bool)
    final = state.mapInArrow(_final_codes(codebooks, moved), f"{kind}, codes binary, error bigint")
    coded = checkpointed(final.select("id", "label", F.lower(F.hex("codes")).alias("code"), "error"))
    held.pop().unpersist()
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist() if len(first) else [])).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of eight parts with sixteen entries each."""
    return encode_vectors(read_embeddings(spark, data_dir))
