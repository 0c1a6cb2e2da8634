"""Near copies found by fast similarity sketches of word n-grams.

A sketch has a fixed number of coordinates, and two sets agree in each with
the chance of their likeness. Round by round every element is placed in one
random coordinate, which keeps the smallest value of the earliest round. Large
sets fill all coordinates in a round or two; whatever small sets leave empty is
filled by later rounds that each place all elements in one fixed coordinate.
Neighbouring coordinates form bands; sets with a common band are candidates,
which are confirmed on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.families import family_components
from tickflow.llm.jaccard import shingle_sets
from tickflow.llm.shared import checkpointed, likely_among, read_documents, small_batches

BAND = 3  # coordinates that have to agree
MISSED = 1e-9  # chance that sets just alike enough agree in no band

_EMPTY = np.uint64(2**64 - 1)
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def bands_for(percent: int) -> int:
    """Bands needed for a pair that is alike to ``percent`` / 100 to be missed only with chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND))


def _scramble(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _SPREAD
    values = (values ^ (values >> np.uint64(27))) * _STEP
    return values ^ (values >> np.uint64(31))


def similarity_sketches(sets: list[np.ndarray], length: int) -> np.ndarray:
    """Sketches of ``length`` coordinates (up to 127), one row for each non-empty set of 64-bit hashes."""
    sizes = np.array([len(s) for s in sets], np.int64)
    sketches = np.full((len(sets), length), _EMPTY)
    if not sizes.sum():
        return sketches
    elements, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    seeds = np.arange(1, 2 * length + 1, dtype=np.uint64) * _STEP
    for turn, seed in enumerate(seeds):
        value = _scramble(elements + seed)
        if turn < length:
            place = ((value >> np.uint64(32)) * np.uint64(length) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - length
        # the number of the round goes first, so that earlier rounds win
        value = np.uint64(turn) << np.uint64(56) | _scramble(value) >> np.uint64(8)
        np.minimum.at(sketches.reshape(-1), owners * length + place, value)
        unfilled = (sketches == _EMPTY).any(1)[owners]
        if not unfilled.all():
            elements, owners = elements[unfilled], owners[unfilled]
        if not len(owners):
            break
    return sketches


def band_hashes(sketches: np.ndarray) -> np.ndarray:
    """One hash for each band of ``BAND`` neighbouring coordinates."""
    bands = sketches.reshape(len(sketches), sketches.shape[1] // BAND, BAND)
    value = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND):
        value = _scramble(value * _STEP + bands[:, :, k])
    return value


def _describe(words: int, percent: int):
    bands = bands_for(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sets = shingle_sets(batch.column(1), words)
            sums = np.array([[s.sum(dtype=np.uint64), _scramble(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            # a set so small that one more element parts it from any other is alike only to equal ones
            lone = np.array([len(s) * 100 < percent * (len(s) + 1) for s in sets])
            hashes = band_hashes(similarity_sketches([s for s, alone in zip(sets, lone, strict=True) if not alone], bands * BAND))
            ends = np.append(0, np.cumsum(np.where(lone, 0, bands))).astype(np.int32)
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(sums[:, 0]),
                pa.array(sums[:, 1]),
                pa.ListArray.from_arrays(ends, hashes.reshape(-1).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum1", "sum2", "bands"])

    return describe


def _list_sets(words: int):
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "hashes"])

    return list_sets


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near copies: documents linked by word n-gram sets alike to at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links) and ``kept``, true for that
    document. Null, empty and blank texts have no shingles, link with nothing
    and stay. Rows that repeat a doc_id are one document, linked through any of
    their texts. Other columns are ignored; an empty table gives an empty result.

    Equal sets are merged first, so exact copies cost nothing more. A bucket's
    members are compared around one leading set however many there are. Every
    link is confirmed on full sets; one between sets just alike enough is missed
    with a chance of ``MISSED``, a closer one with less.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, bands array<bigint>"
    described = checkpointed(texts.mapInArrow(_describe(words, percent), kind))
    content = ["n_shingles", "sum1", "sum2"]
    sets = described.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("id"))
    chosen = described.where("doc_id is not null").join(sets.select(F.col("id").alias("doc_id"), *content), ["doc_id", *content], "left_semi")
    entries = chosen.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("members"))
    entries = checkpointed(entries.join(buckets.where("low < high").select("band", "members"), "band"))
    # the set with the fullest buckets leads: near copies are closest to what most of them have in common
    weight = entries.groupBy("id").agg(F.sum("members").alias("weight"))
    leaders = entries.join(weight, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", "id")).alias("leader"))
    families = checkpointed(entries.join(leaders, "band").select("leader", "id", "size").distinct())
    # joining the sets with their families drops the few others
    involved = likely_among(texts.withColumn("doc_id", F.col("doc_id").cast("long")), families.select(F.col("id").alias("doc_id")))
    hashes = involved.mapInArrow(_list_sets(words), "id bigint, hashes array<bigint>")
    components = family_components(families, hashes, percent)
    component = F.coalesce("component", "id", "doc_id")
    return (
        described.join(sets.join(components, F.col("id") == F.col("node"), "left").drop("node"), content, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: at least 80 % common four-word shingles."""
    return near_copies(read_documents(spark, data_dir), words=4, percent=80)
