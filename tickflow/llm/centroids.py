"""Clustering of vectors around centroids, with built-in column expressions only.

Components become integers first, so that distances, sums and centroids are
exact and do not depend on how rows are dealt over tasks. Every round reads the
vectors once and brings one row of sums per cluster to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.shared import checkpointed, read_embeddings


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (components as floor(``scale`` * x)) and ``square``, the vector's squared length.

    Only vectors of ``dimensions`` components, none of them null, NaN or infinite, are kept.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where((F.size(vector_col) == dimensions) & finite).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )
    return rows.withColumn("square", F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, x: total + x * x))


def nearest_centroid(centroids: Sequence[Sequence[int]]) -> Column:
    """Struct of the squared ``distance`` to the nearest of ``centroids`` and its ``cluster`` number, the smaller on ties."""
    # |v - c|^2 = |v|^2 + |c|^2 + v * (-2c). With all of c's numbers inside the higher-order functions,
    # the code generated for one round serves the others too. As text, a round's expression is built in one call.
    candidates = []
    for number, centroid in enumerate(centroids):
        factors = f"cast(split('{','.join(str(-2 * x) for x in centroid)}', ',') AS array<bigint>)"
        products = f"zip_with(vector, {factors}, (x, y) -> x * y)"
        rest = f"aggregate({products}, {sum(x * x for x in centroid)}L, (total, x) -> total + x)"
        candidates.append(f"struct(square + {rest} AS distance, {number} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def first_centroids(rows: DataFrame, clusters: int, seed: str) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 after ``seed:``, in the order of these hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return [row.vector for row in rows.orderBy(order, "vector").limit(clusters).select("vector").collect()]


def moved_centroids(rows: DataFrame, centroids: Sequence[Sequence[int]]) -> list[list[int]]:
    """Each centroid at the componentwise floor of its vectors' mean; those without vectors stay."""
    sums = [F.sum(F.col("vector")[i]) for i in range(len(centroids[0]))]
    found = rows.select("vector", nearest_centroid(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(F.count(F.lit(1)), *sums)
    moved = list(map(list, centroids))
    for cluster, count, *totals in found.collect():
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    dimensions: int = 64,
    scale: int = 1024,
    seed: str = "3",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The cluster of every vector after ``rounds`` rounds of moving centroids to the mean of their vectors.

    Returns the id, ``cluster``, the squared ``distance`` to its centroid,
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all vectors) and ``centroid_sha256`` (of the centroid's components as
    text, joined by commas). Vectors of another length, null ones and those
    with null or non-finite components are left out; other columns are ignored.
    Repeated rows count as often as they occur. With fewer vectors than
    ``clusters`` there are as many clusters as vectors, and an empty table gives
    an empty result. Squared distances must fit in 64 bits (components below
    about 100,000 at the default scale); Spark's ANSI arithmetic ends the job otherwise.
    """
    rows = checkpointed(integer_vectors(vectors, dimensions, scale, id_col, vector_col))
    centroids = first_centroids(rows, clusters, seed)
    for _ in range(rounds if centroids else 0):
        moved = moved_centroids(rows, centroids)
        if moved == centroids:
            break  # later rounds would repeat this one
        centroids = moved
    nearest = nearest_centroid(centroids or [[0] * dimensions])
    assigned = checkpointed(rows.select("id", nearest.alias("nearest")).select("id", "nearest.*"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    per_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return assigned.select(
        F.col("id").alias(id_col),
        "cluster",
        "distance",
        per_cluster([inertia.get(i, 0) for i in range(len(centroids))] or [0]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"),
        per_cluster(digests or [""]).alias("centroid_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters."""
    return cluster_vectors(read_embeddings(spark, data_dir))
