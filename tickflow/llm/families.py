"""Links between alike sets within families, each compared around its leading set.

A family is a set of candidates that may be alike, such as the members of one
bucket, and may hold any number of sets. No task ever holds more than a part of
one, and a family of near copies is sent only once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.shared import checkpointed

PART_SETS, PART_ELEMENTS = 2048, 2_000_000  # what one task takes of a family, to compare with as much again


def family_links(elements: np.ndarray, sizes: np.ndarray, percent: int, asked: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all alike sets: a spanning forest, not every pair.

    ``elements`` holds the sets one after the other and ``sizes`` their lengths.
    The first set is compared with all others, then every set that is not yet
    joined to it. Two sets that are need no comparison with each other. With
    ``asked``, just those sets are compared with all others.
    """
    _, tokens = np.unique(elements, return_inverse=True)
    ends = np.cumsum(sizes)
    starts, root, links = ends - sizes, np.arange(len(sizes)), []
    own = np.zeros(tokens.max(initial=0) + 1, bool)
    for i in range(len(sizes)) if asked is None else asked:
        if asked is None and i and root[i] == root[0]:
            continue
        mine = tokens[starts[i] : ends[i]]
        own[mine] = True
        common = np.add.reduceat(own[tokens], starts, dtype=np.int64)
        own[mine] = False
        alike = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(alike & (root != root[i])):
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                links.append((int(i), int(j)))
    return links


def _compare(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        leading = (group["id"].to_numpy() != group["leader"][0].as_py()).argsort(kind="stable")
        group = group.take(pa.array(leading)).combine_chunks()
        ids, hashes = group["id"].to_numpy(), group["hashes"].chunk(0)
        asked = group["asked"].to_numpy()
        queries = np.flatnonzero(asked) if asked.any() else None
        found = family_links(hashes.flatten().to_numpy(), hashes.value_lengths().to_numpy().astype(np.int64), percent, queries)
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return compare


def _links(dealt: DataFrame, hashes: DataFrame, percent: int) -> DataFrame:
    groups = dealt.join(hashes, "id").groupBy("leader", "part", "other")
    return groups.applyInArrow(_compare(percent), "a bigint, b bigint")


def _parts(members: DataFrame) -> DataFrame:
    """Number of parts that each leader's ``members`` fill."""
    return members.groupBy("leader").agg(F.ceil(F.greatest(F.sum("size") / PART_ELEMENTS, F.count(F.lit(1)) / PART_SETS)).cast("int").alias("parts"))


def family_components(families: DataFrame, hashes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` (smallest id reachable) of all sets linked within their families.

    ``families`` holds ``leader``, ``id`` and ``size`` (the set's elements), the
    leader being a member itself; ``hashes`` holds each set's sorted distinct
    ``hashes``. Two members are linked when their common elements are at least
    ``percent`` / 100 of all their elements.

    First every part of a family is compared within itself and with the leader.
    Members that this joins to the leader need no comparison among each other.
    Only those left over meet the other parts, so the work beyond one pass grows
    with them. Where most members of a large family are unlike its leader, that
    is a comparison of all pairs, spread over tasks.
    """
    dealing = lambda parts: F.pmod(F.xxhash64("id"), parts).cast("int")
    parts = _parts(families)
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    placed = F.when(F.col("id") == F.col("leader"), everywhere).otherwise(F.array(dealing(F.col("parts"))))
    first = families.join(parts, "leader").select("leader", "id", F.explode(placed).alias("part"), F.lit(0).alias("other"), F.lit(False).alias("asked"))
    found = checkpointed(connected_components(_links(first, hashes, percent)))
    large = checkpointed(families.join(parts.where("parts > 1"), "leader"))
    if large.isEmpty():
        return found
    of = lambda name: found.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    related = large.join(of("id"), "id", "left").join(of("leader"), "leader", "left")
    left_over = checkpointed(related.where("of_id is null or not (of_id <=> of_leader)").where("id <> leader").select("leader", "id", "size"))
    others = _parts(left_over).withColumnRenamed("parts", "others")
    members = large.join(others, "leader").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    rest = left_over.join(parts, "leader").join(others, "leader").withColumn("part", F.explode(everywhere))
    second = members.select("leader", "id", dealing(F.col("parts")).alias("part"), "other", F.lit(False).alias("asked")).union(
        rest.select("leader", "id", "part", dealing(F.col("others")).alias("other"), F.lit(True).alias("asked"))
    )
    more = _links(second, hashes, percent)
    return connected_components(more.union(found.toDF("a", "b")))
