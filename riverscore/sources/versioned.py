"""Versioned Parquet tables with atomic whole-table or partition-level replacement.

Plain Parquet has no transactions, so a table here is a set of immutable
data directories plus a small manifest per commit that names which
directory holds each partition.  A commit writes new data into a fresh
directory, then writes its manifest as a single file; readers follow the
newest manifest.  Hence:

* a reader sees either the previous or the new version, never a mix;
* a job stopped midway leaves only unreferenced files, and running it
  again commits an identical version;
* a partition-level commit writes only the partitions it touches.

A table has one writer at a time.

Layout under ``root`` (any Hadoop-compatible path)::

    data/seq=<n>/attempt=<id>/[<partition>=<v>/]part-*.parquet
    manifest/seq=<n>/attempt=<id>/part-0.parquet   rows (part, path, tag)

Nothing is ever deleted: superseded versions stay until an operator's
retention job removes them.  The manifest holds one row per partition of
the table (a few hundred at most), so it is read on the driver.  Its tag
says what the version was made from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WHOLE = "*"


def _attempt() -> str:
    return "a" + uuid.uuid4().hex


def _manifests(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/manifest")
    except AnalysisException:
        return None


def latest_seq(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Sequence number of the newest commit (optionally older than ``before``)."""
    manifests = _manifests(spark, root)
    if manifests is None:
        return None
    if before is not None:
        manifests = manifests.where(F.col("seq") < before)
    row = manifests.agg(F.max("seq").alias("seq")).first()
    return None if row is None or row["seq"] is None else int(row["seq"])


def manifest_entries(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Partition to data directory of the newest commit (older than ``before``).

    One query: the newest sequence number is a scalar subquery, so only the
    manifest rows of that commit reach the driver.
    """
    manifests = _manifests(spark, root)
    if manifests is None:
        return {}
    if before is not None:
        manifests = manifests.where(F.col("seq") < before)
    newest = manifests.select(F.max("seq")).scalar()
    rows = manifests.where(F.col("seq") == newest).select("attempt", "part", "path").collect()
    if not rows:
        return {}
    attempt = min(r["attempt"] for r in rows)
    return {r["part"]: r["path"] for r in rows if r["attempt"] == attempt}


def read_paths(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    """Rows of the given data directories.

    Partition directories (``.../<col>=<value>``) of one commit are read as
    one dataset with a partition filter, so a commit is listed once however
    many of its partitions are wanted.
    """
    if not paths:
        return spark.createDataFrame([], schema)
    whole = [p for p in paths if "=" not in p.rsplit("/", 1)[-1]]
    grouped: dict[tuple[str, str], list[str]] = {}
    for p in paths:
        parent, leaf = p.rsplit("/", 1)
        if "=" in leaf:
            col, value = leaf.split("=", 1)
            grouped.setdefault((parent, col), []).append(value)
    frames = [spark.read.schema(schema).parquet(*whole)] if whole else []
    for (parent, col), values in sorted(grouped.items()):
        with_part = StructType(schema.fields + [StructField(col, StringType(), True)])
        frames.append(
            spark.read.schema(with_part).parquet(parent).where(F.col(col).isin(values)).drop(col)
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_current(
    spark: SparkSession, root: str, schema: StructType, before: int | None = None
) -> DataFrame:
    """The table as of its newest commit (empty with ``schema`` if none)."""
    return read_paths(spark, schema, sorted(manifest_entries(spark, root, before).values()))


def commit(
    spark: SparkSession,
    root: str,
    seq: int,
    df: DataFrame,
    partition_col: str | None = None,
    carried: dict[str, str] | None = None,
    touched: Iterable[str] | None = None,
    tag: str = "",
) -> dict[str, str]:
    """Write ``df`` as commit ``seq`` and publish its manifest, which is returned.

    Without ``partition_col`` the commit replaces the whole table.  With it,
    ``df`` holds the new content of the partitions ``touched`` (by default those
    that it has rows of); the entries in ``carried`` keep their directories.
    """
    base = root.rstrip("/")
    attempt = _attempt()
    data_dir = f"{base}/data/seq={seq}/attempt={attempt}"
    if partition_col is None:
        df.write.parquet(data_dir)
        entries = {WHOLE: data_dir}
    else:
        df.write.partitionBy(partition_col).parquet(data_dir)
        if touched is None:
            written = spark.read.schema(df.schema).parquet(data_dir)
            touched = [str(row[0]) for row in written.select(partition_col).distinct().collect()]
        entries = dict(carried or {}) | {value: f"{data_dir}/{partition_col}={value}" for value in touched}
    rows = [(part, path, tag) for part, path in sorted(entries.items())]
    manifest = spark.createDataFrame(rows, "part string, path string, tag string").coalesce(1)
    manifest.write.parquet(f"{base}/manifest/seq={seq}/attempt={attempt}")
    return entries


def next_seq(spark: SparkSession, root: str) -> int:
    seq = latest_seq(spark, root)
    return 0 if seq is None else seq + 1


def latest_tag(spark: SparkSession, root: str) -> str | None:
    """The tag of the newest commit."""
    manifests = _manifests(spark, root)
    return None if manifests is None else manifests.agg(F.max_by("tag", "seq")).first()[0]


def replace_table(spark: SparkSession, root: str, df: DataFrame, tag: str = "") -> dict[str, str]:
    """Publish ``df`` as the new whole content of the table; returns the new manifest."""
    return commit(spark, root, next_seq(spark, root), df, tag=tag)


def replace_and_read(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as the table's new content and return exactly the committed files."""
    return read_paths(spark, df.schema, sorted(replace_table(spark, root, df).values()))
