"""Similarity join of documents by the Jaccard likeness of their word n-grams.

Every document is the set of its distinct shingles (word n-grams) as 64-bit
hashes. Two ideas of skipping by set relations keep the join small:

* Index lists are kept by position: a set lists its lowest hashes in order,
  and the index holds blocks of neighbouring positions. Alike sets always have
  a whole block in common, while sets that share a passage rarely do, so lists
  and pairs without a common block are skipped.
* Answers are derived: within a family of sets around a leading one, the
  overlaps of a set with all others follow from those of the leader by
  correcting for the few shingles in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.shared import checkpointed, read_documents, small_batches

BLOCK = 3  # neighbouring positions in one index entry
# Chance that two sets at the threshold share no block among their listed hashes.
# It is below that of two different shingles having one hash.
MISSED = 1e-13
FAMILY_PART = 2048  # sets that one task compares with as many others
SIZE_BLOCK = 512  # sets of similar size that share one local index

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256))
_BYTE = np.where(_IS_SPACE, np.uint64(0), (_LOWER.astype(np.uint64) + np.uint64(1)) * _B)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * _B
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.StringArray, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text.

    Words are runs of characters other than blanks and ASCII line, tab and
    page breaks, with A-Z in lower case. A text with fewer words than ``words``
    has one shingle of all of them; null, empty and blank texts have none.
    """
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    if not len(data):
        return [np.empty(0, np.uint64)] * len(texts)
    space = _IS_SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    # blanks count nothing, so each sum from word to word is that of one word
    gaps = np.diff(np.append(starts, len(data)))
    powers = np.cumprod(np.full(gaps.max(), _A))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    hashed = _mix(np.add.reduceat(_BYTE[data[starts[0] :]] * powers[place], starts - starts[0]))
    chain = np.zeros(max(0, len(hashed) - words + 1), np.uint64)
    for k in range(words):
        chain = chain * _A + hashed[k : k + len(chain)]
    chain = _mix(chain)
    bounds = np.searchsorted(starts, offsets)
    sets = []
    for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - begin >= words:
            sets.append(np.unique(chain[begin : end - words + 1]))
        else:
            value = np.zeros(min(1, end - begin), np.uint64)
            for word in hashed[begin:end]:
                value = value * _A + word
            sets.append(_mix(value + np.uint64(end - begin)))
    return sets


def listed_hashes(percent: int) -> int:
    """How many of its lowest hashes a set must list for blocks to miss an alike set only with chance ``MISSED``.

    Of the union of two sets, ordered by hash, each element is shared with at
    least the likeness as chance. The loop follows the chance of having seen no
    ``BLOCK`` shared elements in a row, by the length of the latest row.
    """
    share, rows, n = percent / 100, np.eye(BLOCK)[0], 0
    while rows.sum() > MISSED:
        rows = np.concatenate([[(1 - share) * rows.sum()], share * rows[:-1]])
        n += 1
    return n


def short_unions(percent: int) -> int:
    """The largest union whose shared elements may all lie in rows shorter than ``BLOCK``."""
    short = 0
    for union in range(1, 1000):
        apart = union * (100 - percent) // 100
        if apart and -(-(union - apart) // (apart + 1)) < BLOCK:
            short = union
    return short


def index_blocks(hashes: np.ndarray, percent: int, listed: int, short: int) -> np.ndarray:
    """Index entries of a set: hashes of the blocks of neighbouring positions in its list.

    Sets so small that a single difference already parts them have none:
    they are alike only when equal.
    """
    if len(hashes) * 100 < percent * (len(hashes) + 1):
        return np.empty(0, np.uint64)
    low = hashes[:listed]
    blocks = [_mix((low[:-2] * _A + low[1:-1]) * _A + low[2:])]
    if len(hashes) <= short:
        blocks += [_mix(low[:-1] * _B + low[1:]), _mix(low * _B)]
    return np.unique(np.concatenate(blocks))


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _describe(words: int, percent: int):
    listed, short = listed_hashes(percent), short_unions(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sets = shingle_sets(batch.column(1), words)
            sums = np.array([[s.sum(dtype=np.uint64), _mix(s * _A).sum(dtype=np.uint64)] for s in sets], np.uint64)
            blocks = [_signed(index_blocks(s, percent, listed, short)) for s in sets]
            columns = [
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(_signed(sums[:, 0].copy())),
                pa.array(_signed(sums[:, 1].copy())),
                pa.array(blocks, pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "sum1", "sum2", "blocks"])

    return describe


def _list_sets(words: int):
    def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            sets = [_signed(s) for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "hashes"])

    return list_sets


def alike_pairs(sets: list[np.ndarray], percent: int, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all alike sets of a family (a spanning forest, not every pair).

    With ``parts``, only sets of different parts are compared. Sets are taken
    by size and indexed in blocks of similar size; blocks too small or too
    large for a set are skipped. Overlaps with the sets of a block come from
    those of the leading set, corrected for the shingles in which both differ.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    _, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    members = [flat[e - n : e] for e, n in zip(ends, sizes, strict=True)]
    owners = np.repeat(np.arange(len(sizes)), sizes)
    leader = members[int(np.flatnonzero(order == 0)[0])]
    in_leader = np.zeros(flat.max() + 1, bool)
    in_leader[leader] = True
    root = np.arange(len(sizes))
    links = []
    for at in range(0, len(sizes), SIZE_BLOCK):
        stop = min(len(sizes), at + SIZE_BLOCK)
        tokens = flat[ends[at] - sizes[at] : ends[stop - 1]]
        by_token = np.argsort(tokens, kind="stable")
        lists = owners[ends[at] - sizes[at] : ends[stop - 1]][by_token] - at
        starts = np.searchsorted(tokens[by_token], np.arange(len(in_leader) + 1))

        def overlaps(wanted: np.ndarray) -> np.ndarray:
            counts = starts[wanted + 1] - starts[wanted]
            last = np.cumsum(counts)
            total = int(last[-1]) if len(last) else 0
            found = lists[np.arange(total) + np.repeat(starts[wanted] - last + counts, counts)]
            return np.bincount(found, minlength=stop - at)

        of_leader = overlaps(leader)
        smallest = int(np.searchsorted(100 * sizes, percent * sizes[at]))
        for i in range(smallest, stop):
            own = members[i]
            common = in_leader[own]
            if 2 * common.sum() > len(leader):
                missing = np.setdiff1d(leader, own[common], assume_unique=True)
                shared = of_leader - overlaps(missing) + overlaps(own[~common])
            else:
                shared = overlaps(own)
            alike = 100 * shared >= percent * (sizes[i] + sizes[at:stop] - shared)
            alike[: max(0, i - at + 1)] = False
            if parts is not None:
                alike &= parts[order[at:stop]] != parts[order[i]]
            for j in np.flatnonzero(alike & (root[at:stop] != root[i])) + at:
                if root[i] != root[j]:
                    root[root == root[j]] = root[i]
                    links.append((int(order[i]), int(order[j])))
    return links


def _compare(percent: int):
    def compare(family: pa.Table) -> pa.Table:
        ids = family["id"].to_numpy()
        parts = family["part"].to_numpy()
        leading = np.argsort(ids != family["leader"][0].as_py(), kind="stable")
        ids, parts = ids[leading], parts[leading]
        family = family.take(pa.array(leading))
        sets = [s.values.to_numpy().view(np.uint64) for s in family["hashes"]]
        links = alike_pairs(sets, percent, parts if family["i"][0] != family["j"][0] else None)
        a, b = (np.array([ids[link[side]] for link in links], np.int64) for side in (0, 1))
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return compare


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by shingle sets that are alike to at least ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links. Rows that
    repeat a doc_id are one document. Null, empty and blank texts have no
    shingles and link with nothing.

    Equal sets are merged first, so copies cost nothing more. Families (all
    sets that share an index block with a leading one) may hold any number of
    sets: they are cut in parts, and each task compares two parts.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = "doc_id bigint, n_shingles bigint, sum1 bigint, sum2 bigint, blocks array<bigint>"
    described = checkpointed(texts.mapInArrow(_describe(words, percent), kind))
    content = ["n_shingles", "sum1", "sum2"]
    sets = described.where("n_shingles > 0").groupBy(*content).agg(F.min("doc_id").alias("id"))
    chosen = described.join(sets.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    entries = chosen.select(F.col("doc_id").alias("id"), F.explode("blocks").alias("block"))
    shared = entries.groupBy("block").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    entries = checkpointed(entries.join(shared.select("block"), "block").distinct())
    # the set with the fullest lists leads: near copies are closest to what most of them have in common
    weight = entries.join(entries.groupBy("block").count(), "block").groupBy("id").agg(F.sum("count").alias("weight"))
    leaders = entries.join(weight, "id").groupBy("block").agg(F.max_by("id", F.struct("weight", "id")).alias("leader"))
    families = checkpointed(entries.join(leaders, "block").select("leader", "id").distinct())
    parts = families.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / FAMILY_PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    dealt = (
        families.join(parts, "leader")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("leader", "id", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    involved = texts.join(families.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    hashes = involved.mapInArrow(_list_sets(words), "id bigint, hashes array<bigint>")
    links = dealt.join(hashes, "id").groupBy("leader", "i", "j").applyInArrow(_compare(percent), "a bigint, b bigint")
    components = connected_components(links)
    return (
        described.join(sets.join(components, F.col("id") == F.col("node"), "left").drop("node"), content, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
    )


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by at least 85 % common four-word shingles."""
    return similar_documents(read_documents(spark, data_dir), words=4, percent=85)
