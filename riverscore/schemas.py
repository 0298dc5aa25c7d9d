"""Declared schemas of the input tables.

Jobs read raw tables with these schemas instead of inferring them, so a
changed or corrupt file fails at the scan instead of producing a silently
different plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


OBSERVATIONS = _struct(
    ("site", StringType()),
    ("time", TimestampNTZType()),
    ("measurement", StringType()),
    ("raw_value", StringType()),
    ("raw_quality", StringType()),
    ("qa_comment", StringType()),
    ("project", StringType()),
    ("sample_id", StringType()),
    ("received_at", TimestampNTZType()),
)

MONITORING_SITES = _struct(
    ("site", StringType()),
    ("site_name", StringType()),
    ("region", StringType()),
    ("web_text", StringType()),
    ("plot_notes", StringType()),
)

SITE_CATALOG = _struct(
    ("site", StringType()),
    ("easting", StringType()),
    ("northing", StringType()),
)

DETERMINANDS = _struct(
    ("parameter", StringType()),
    ("request_name", StringType()),
    ("measurement", StringType()),
    ("public_name", StringType()),
    ("lower", DoubleType()),
    ("upper", DoubleType()),
    ("units", StringType()),
    ("colour", StringType()),
)

SEASONAL_LIMITS = _struct(
    ("parameter", StringType()),
    ("month_from", IntegerType()),
    ("month_to", IntegerType()),
    ("upper", DoubleType()),
)

INDEX_BANDS = _struct(
    ("band", StringType()),
    ("low", DoubleType()),
    ("high", DoubleType()),
)

SAMPLE_EXCLUSIONS = _struct(
    ("sample_id", StringType()),
    ("reason", StringType()),
    ("flagged_at", TimestampNTZType()),
)

COLLECTIONS = _struct(
    ("collection", StringType()),
    ("site", StringType()),
    ("measurement", StringType()),
)

SERIES = _struct(
    ("site", StringType()),
    ("measurement", StringType()),
    ("times", ArrayType(TimestampNTZType())),
    ("values", ArrayType(StringType())),
)

TABLES = {
    "observations": OBSERVATIONS,
    "monitoring_sites": MONITORING_SITES,
    "site_catalog": SITE_CATALOG,
    "determinands": DETERMINANDS,
    "seasonal_limits": SEASONAL_LIMITS,
    "index_bands": INDEX_BANDS,
    "sample_exclusions": SAMPLE_EXCLUSIONS,
    "collections": COLLECTIONS,
    "series": SERIES,
}

# Key of one reading in the delivery log; NULL equals NULL within it.
READING_KEY = ("site", "time", "measurement", "project", "sample_id")

# Key of one site in scored tables.
SITE_KEY = ("site_name", "region", "site")

# Key of one sample: readings of a site visit under one programme and sample number.
SAMPLE_KEY = SITE_KEY + ("time", "project", "sample_id")

# Published tables, declared so that snapshots can be reloaded without
# rebuilding the plan that wrote them.
SAMPLES_WIDE = StructType(
    [StructField(c, StringType(), True) for c in ("site_name", "region", "site")]
    + [
        StructField("time", TimestampNTZType(), True),
        StructField("project", StringType(), True),
        StructField("sample_id", StringType(), True),
    ]
    + [
        StructField(c, DoubleType(), True)
        for c in (
            "turbidity",
            "sinitrogen",
            "phosphorus",
            "ecoli",
            "ph",
            "oxygen",
            "temperature",
            "ammonia",
            "nitrate",
        )
    ]
)

INDEX_LONG = StructType(
    [StructField(c, StringType(), True) for c in ("site_name", "region", "site")]
    + [
        StructField("year_start", IntegerType(), True),
        StructField("year_end", IntegerType(), True),
        StructField("n_group", LongType(), True),
        StructField("n_all_samples", LongType(), True),
        StructField("f1", DoubleType(), True),
        StructField("f2", DoubleType(), True),
        StructField("f3", DoubleType(), True),
        StructField("deficit", DoubleType(), True),
        StructField("parameter", StringType(), True),
        StructField("value", DoubleType(), True),
        StructField("row_kind", StringType(), True),
        StructField("label", StringType(), True),
    ]
)


def columns(**kinds: str) -> StructType:
    """A schema from column names and Spark's type names ('integer', 'long', 'timestamp_ntz', ...)."""
    schema = StructType()
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema
