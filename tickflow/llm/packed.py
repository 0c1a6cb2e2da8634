"""Sums by key that need little room: sorted keys and their values are packed by ranges of keys.

A packed table has a row for each ``range`` and part: ``data`` holds the steps
between its sorted 64-bit keys, then a column for each value, all whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

RANGE_BITS = 7  # keys are cut into 2 ** 7 ranges by their highest bits; a task holds one range at a time
PACKED = "range int, data array<binary>"
_PENDING = 1 << 21  # so many keys wait at least before equal ones are added up
_DATA = pa.list_(pa.binary())


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with the lowest bytes of all first, since the higher ones are mostly alike."""
    values = np.ascontiguousarray(values, np.int64)
    return len(values).to_bytes(4, "little") + pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:4], "little")
    planes = pa.decompress(data[4:], 8 * size, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view(np.int64).ravel()


def range_cuts(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each range that has some of the sorted keys, and where these stand."""
    ranges = keys >> np.int64(64 - RANGE_BITS)
    starts = np.flatnonzero(np.diff(ranges, prepend=-(1 << RANGE_BITS)))
    for start, end in zip(starts, np.append(starts, len(keys))[1:], strict=True):
        yield int(ranges[start]), slice(start, end)


def packed_rows(keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Rows of a packed table from sorted keys and their values."""
    rows = [(at, [pack(np.diff(keys[cut], prepend=0)), *(pack(v[cut]) for v in values)]) for at, cut in range_cuts(keys)]
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], _DATA)], ["range", "data"])


def unpacked_row(data: list[bytes]) -> list[np.ndarray]:
    """The sorted keys of a row of a packed table, then their values."""
    return [np.cumsum(unpack(data[0])), *map(unpack, data[1:])]


def add_up(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Each key once and sorted, with the sums of its values."""
    keys, *values = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)]


def summed(parts: DataFrame) -> DataFrame:
    """A packed table in which each key stands once, with the sums of its values."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now, pending, limit = [], None, 0, _PENDING
        for batch in batches:
            for at, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if at != now and held:
                    yield packed_rows(*add_up(held))
                    held, pending, limit = [], 0, _PENDING
                now = at
                held.append(unpacked_row(data.as_py()))
                pending += len(held[-1][0])
                if pending > limit:
                    held = [add_up(held)]
                    pending = len(held[0][0])
                    limit = max(_PENDING, 2 * pending)
        if held:
            yield packed_rows(*add_up(held))

    return parts.repartition("range").sortWithinPartitions("range").mapInArrow(merge, PACKED)


def entries(table: DataFrame, *names: str) -> DataFrame:
    """A row for each key of a packed table: ``key`` and its values under the given names."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in unpacked_row(data.as_py())], ["key", *names])

    return table.select("data").mapInArrow(spread, ", ".join(f"{name} bigint" for name in ("key", *names)))


def _place(keys: np.ndarray, width: int) -> np.ndarray:
    """Which of 2 ** ``width`` bits stands for each key; those of one range are neighbours."""
    inner = width - RANGE_BITS
    mixed = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - inner)).view(np.int64)
    return ((keys >> np.int64(64 - RANGE_BITS)) + (1 << RANGE_BITS - 1) << np.int64(inner)) | mixed


def key_bits(table: DataFrame, width: int) -> np.ndarray:
    """A table of 2 ** ``width`` bits in which the place of every key of a ``summed`` table is set."""
    size = 1 << width - RANGE_BITS

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                bits = np.zeros(size, bool)
                bits[_place(np.cumsum(unpack(data[0].as_py())), width) & (size - 1)] = True
                yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([np.packbits(bits).tobytes()])], ["range", "bits"])

    bits = np.zeros((1 << RANGE_BITS, size // 8), np.uint8)
    for row in table.mapInArrow(mark, "range int, bits binary").toArrow().to_pylist():
        bits[row["range"] + (1 << RANGE_BITS - 1)] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def maybe_known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the place of each key is set in a table of ``key_bits``: true for its own keys and, seldom, for others."""
    place = _place(keys, (8 * len(bits)).bit_length() - 1)
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1
