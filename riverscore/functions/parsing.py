"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.  Text such as 'NaN', 'Inf', '1f',
# '0x1A' or '1,200' does not match, although Spark's cast would accept some.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Censoring marks on laboratory results ('<0.005', '>2419.6').
CENSOR_MARKS = "<>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str) -> Column:
    """Trimmed text as a double when it is a decimal number that fits one, else NULL."""
    t = F.trim(_col(text))
    number = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(number) < F.lit(float("inf"))), number)


def remove_first_censor(text: Column | str) -> Column:
    """Text with its first '<' or '>' removed, wherever it stands."""
    return F.regexp_replace(_col(text), r"^([^<>]*)[<>]", "$1")


def parse_censored(text: Column | str) -> Column:
    """A reading text as a number, taking a censored value at face value.

    Only the first censoring mark is removed, so '<0.005' gives 0.005 and
    '< 0.5' gives 0.5, while '<<5' stays unparsed and gives NULL.
    """
    return parse_decimal(remove_first_censor(text))


def is_censored(text: Column | str) -> Column:
    """Whether the reading text carries a censoring mark (NULL text: false)."""
    return F.coalesce(_col(text).rlike("[<>]"), F.lit(False))


def is_below_limit(text: Column | str) -> Column:
    """Whether the mark that :func:`parse_censored` removes says that the value is smaller."""
    return F.coalesce(_col(text).rlike("^[^<>]*<"), F.lit(False))


def strip_all_censors(text: Column | str) -> Column:
    """A value text as a number after removing every '<' and '>'."""
    return parse_decimal(F.translate(_col(text), CENSOR_MARKS, ""))


def parse_quality_code(text: Column | str) -> Column:
    """A quality code text as an integer, truncated toward zero; junk gives NULL."""
    return parse_decimal(text).try_cast("int")


def passes_quality(quality: Column | str, min_quality: int) -> Column:
    """Codes at or above the minimum pass, and so does a missing code."""
    return F.coalesce(_col(quality) >= F.lit(min_quality), F.lit(True))


def in_programme(project: Column | str, programme: str) -> Column:
    """Readings of the programme pass, and so do readings with no programme.

    Text compares byte for byte: 'SW SoE ' is another programme.  Written
    as ``= OR IS NULL`` so that Parquet takes it as a pushed filter.
    """
    p = _col(project)
    return (p == F.lit(programme)) | p.isNull()


def parameter_label(public_name: Column | str, units: Column | str) -> Column:
    """Display label 'Name [units]', or 'Name' when there are no units."""
    name, unit = _col(public_name), _col(units)
    return F.when(unit.isNull(), name).otherwise(F.concat(name, F.lit(" ["), unit, F.lit("]")))
