"""Table sinks with rerun-safe semantics.

Output lives under the cluster's shared folder (``spark.checkpoint.dir``).
Writes are either dynamic partition overwrites (a rerun replaces exactly the
partitions it covers) or keyed appends that skip keys already present (a
rerun appends nothing twice). Nothing here deletes a folder.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.sources.tables import list_folder

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a private scratch
    folder instead; a cluster session without it is an error, because
    executors cannot share a machine-local folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if "root" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["root"] = tempfile.mkdtemp(prefix="tickflow-")
    return _LOCAL_FALLBACK["root"]


def job_output(spark: SparkSession, job: str, source: str) -> str:
    """Default output folder of ``job`` for the input at ``source``; reruns and later releases find it again."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tickflow/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/tickflow/rdd-checkpoints")
    return sc.getCheckpointDir()


def read_if_exists(spark: SparkSession, path: str, schema=None, nested: bool = False) -> DataFrame | None:
    """The table at ``path``, or None when there is no such folder or no file in it yet.

    ``nested`` reads the files of all folders below ``path``, whatever their names.

    Any other trouble with the table is an error: taking a damaged table for a
    missing one would write all its rows again.
    """
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        reader = reader.option("recursiveFileLookup", nested)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a job may have left empty, or not begun, read with its declared schema."""
    stored = read_if_exists(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` so that each partition it holds replaces the stored one; others stay.

    Rows are first gathered by partition, in pieces of even size, so that a
    task writes few files and a large partition is written by many tasks.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _releases(spark: SparkSession, path: str) -> list[str]:
    """Names of all releases begun at ``path``, oldest first."""
    return sorted(name for name in list_folder(spark, path) if name.startswith("release="))


def write_release(spark: SparkSession, df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write ``df`` as a new release of the table at ``path``, which replaces the one before as a whole.

    Readers see the old release until the new one is complete. Old ones stay for storage rules to remove.
    """
    begun = _releases(spark, path)
    number = int(begun[-1].removeprefix("release=")) + 1 if begun else 1
    df.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(f"{path}/release={number:09d}")


def read_release(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete release of the table at ``path``; no rows if there is none."""
    complete = [name for name in _releases(spark, path) if "_SUCCESS" in list_folder(spark, f"{path}/{name}")]
    return read_output(spark, f"{path}/{complete[-1]}" if complete else path, schema)


def append_new(
    spark: SparkSession, df: DataFrame, path: str, key_cols: list[str], partition_cols: list[str] | None = None
) -> None:
    """Append the rows of ``df`` whose key is not stored yet, so a rerun appends nothing twice.

    Keys compare null-safely. With ``partition_cols`` (which must be part of
    the key) only the stored partitions that the new rows touch are read: their
    values are listed from ``df`` (a handful per batch, bounded by its time
    span) and pruned at planning, so a rerun costs in proportion to the new
    data, not to the stored history.
    """
    existing = read_if_exists(spark, path)
    if existing is None:
        fresh = df
    else:
        if partition_cols:
            # the new rows are read three times (partition list, anti-join, write): compute them once
            ensure_checkpoint_dir(spark)
            df = df.checkpoint(eager=True)
            existing = existing.where(_partitions_of(df, partition_cols))
        stored = existing.select(*[F.col(c).alias("_stored_" + c) for c in key_cols])
        same = [df[c].eqNullSafe(stored["_stored_" + c]) for c in key_cols]
        cond = same[0]
        for c in same[1:]:
            cond = cond & c
        fresh = df.join(stored, cond, "left_anti")
    writer = fresh.write.mode("append")
    if partition_cols:
        writer = fresh.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols)
    writer.parquet(path)


def _partitions_of(df: DataFrame, partition_cols: list[str]):
    """A predicate matching exactly the partition values present in ``df``."""
    values = [tuple(r) for r in df.select(*partition_cols).distinct().collect()]
    if not values:
        return F.lit(False)
    match = F.lit(False)
    for value in values:
        row = F.lit(True)
        for c, v in zip(partition_cols, value):
            row = row & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        match = match | row
    return match
