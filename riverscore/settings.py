"""Default settings of the monitoring programme.

Every operator takes these as arguments; the values here are the defaults
the published index is built with.
"""

from __future__ import annotations

import datetime as _dt

# Programme code whose readings (and readings with no programme) are scored.
PROGRAMME = "SW SoE"

# Quality codes below this are rejected; a missing code passes.
MIN_QUALITY = 0

# Length of a scoring window in calendar years; windows step by one year.
WINDOW_YEARS = 3

# Readings before this wall-clock time are not fetched for scoring.
HISTORY_START = _dt.datetime(2007, 1, 1)

# The nine scored parameters in display order (the index comes first in charts).
PARAMETER_ORDER = (
    "Turbidity",
    "SINitrogen",
    "Phosphorus",
    "Ecoli",
    "pH",
    "Oxygen",
    "Temperature",
    "Ammonia",
    "Nitrate",
)

# Soluble inorganic nitrogen is derived as Ammonia + Nitrite (nitrite plus
# nitrate nitrogen); Nitrite itself is not scored.
DERIVED_PARAMETER = "SINitrogen"
DERIVED_FROM = ("Ammonia", "Nitrite")

# Name and row kinds of the index rows in the published table.
INDEX_NAME = "WQI"
ROW_KIND_INDEX = "WQI"
ROW_KIND_PARAMETER = "Parameter Contribution"

# Display colour of the index series in charts.
INDEX_COLOUR = "blue"

# Divisor of the combined index; the published method uses this literal, not sqrt(3).
INDEX_DIVISOR = 1.732

# A window with at least this many samples is a complete data set.
MIN_COMPLETE_SAMPLES = 30

# Reports default to this year.
REPORT_YEAR = 2016

# Display guidelines hide lower limits below this value.
DISPLAY_LOWER_MIN = 0.01

# The parameter whose upper limit is hidden in distribution charts.
DISPLAY_HIDE_UPPER = ("Oxygen",)


def wide_column(parameter: str) -> str:
    """Column name of a parameter in wide sample tables (lower case)."""
    return parameter.lower()
