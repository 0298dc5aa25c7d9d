"""Scans of the input tables with declared schemas.

Paths are arguments: ``data_dir`` is any Hadoop-compatible directory that
holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverscore import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema.

    Filters and projections applied later reach the Parquet scan
    (``PushedFilters`` / ``ReadSchema``), so callers select only what they use.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_lookup_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a lookup table kept as CSV: header row, quoted fields with commas
    and doubled quotes, an empty field as missing, numbers such as 1.00E-04.
    Spaces and backslashes are kept as they stand."""
    return (
        spark.read.schema(schemas.TABLES[name])
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("charToEscapeQuoteEscaping", "\0")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
