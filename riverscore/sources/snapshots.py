"""Snapshots of published tables and dated report tables.

Snapshots live under a caller-supplied root and are replaced as a whole
(see :mod:`riverscore.sources.versioned`).  Report tables are written
under a name stamped with the run date as ``yyyyMMdd``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverscore.sources import versioned

WIDE_SNAPSHOT = "samples_wide"
INDEX_SNAPSHOT = "index_long"


def snapshot_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_snapshot(spark: SparkSession, root: str, name: str, df: DataFrame, tag: str = "") -> dict[str, str]:
    """Replace snapshot ``name`` with ``df``; readers never see a mix.  The tag says what it was made from."""
    return versioned.replace_table(spark, snapshot_path(root, name), df, tag)


def write_yearly_snapshot(spark: SparkSession, root: str, name: str, df: DataFrame, tag: str = "") -> dict[str, str]:
    """As :func:`write_snapshot`, with the rows stored by calendar year of ``time``."""
    path = snapshot_path(root, name)
    yearly = df.withColumn("year", F.year("time")).hint("rebalance", "year")
    return versioned.commit(spark, path, versioned.next_seq(spark, path), yearly, "year", tag=tag)


def read_years(
    spark: SparkSession, root: str, name: str, schema: StructType, years: Iterable[int]
) -> DataFrame:
    """The given calendar years of a snapshot stored by year; other years aren't scanned."""
    entries = versioned.manifest_entries(spark, snapshot_path(root, name))
    return versioned.read_paths(spark, schema, [entries[str(y)] for y in years if str(y) in entries])


def read_snapshot(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The newest committed version of snapshot ``name``."""
    return versioned.read_current(spark, snapshot_path(root, name), schema)


def stamped_name(name: str, run_date: dt.date) -> str:
    """Report name stamped with the run date, e.g. ``index_trend20160401``."""
    return f"{name}{run_date.strftime('%Y%m%d')}"


def write_dated_report(
    spark: SparkSession, root: str, name: str, run_date: dt.date, df: DataFrame
) -> str:
    """Write a report table under its date-stamped name; returns that path."""
    path = snapshot_path(root, stamped_name(name, run_date))
    versioned.replace_table(spark, path, df)
    return path


def publish_dated_report(
    spark: SparkSession, root: str, name: str, run_date: dt.date, df: DataFrame
) -> DataFrame:
    """Write a report table under its date-stamped name and return the committed version."""
    return versioned.replace_and_read(spark, snapshot_path(root, stamped_name(name, run_date)), df)


def read_dated_report(
    spark: SparkSession, root: str, name: str, run_date: dt.date, schema: StructType
) -> DataFrame:
    return versioned.read_current(spark, snapshot_path(root, stamped_name(name, run_date)), schema)
