"""The published index table: ten rows per site window.

One row carries the index itself (parameter 'WQI', row kind 'WQI') and
nine carry the parameter contributions (row kind 'Parameter
Contribution'), with the window's factors repeated on every row and the
lost points as ``deficit = 100 - wqi``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverscore import settings
from riverscore.operators.samples import label_lookup
from riverscore.operators.scoring import WINDOW_KEY

INDEX_LONG_COLUMNS = WINDOW_KEY + (
    "n_group",
    "n_all_samples",
    "f1",
    "f2",
    "f3",
    "deficit",
    "parameter",
    "value",
    "row_kind",
    "label",
)


def index_long(
    scores: DataFrame,
    determinands: DataFrame,
    parameters: Sequence[str] = settings.PARAMETER_ORDER,
) -> DataFrame:
    """Reshape per-parameter scores into the published long table.

    Every window has a row for each scored parameter, so the index row is
    emitted beside the first parameter's row by a narrow ``explode``: no
    second aggregation or join over the scores is needed.  NULL values are
    kept.
    """
    contribution_row = F.struct(
        F.col("parameter").alias("parameter"),
        F.col("contribution").alias("value"),
        F.lit(settings.ROW_KIND_PARAMETER).alias("row_kind"),
    )
    index_row = F.struct(
        F.lit(settings.INDEX_NAME).alias("parameter"),
        F.col("wqi").alias("value"),
        F.lit(settings.ROW_KIND_INDEX).alias("row_kind"),
    )
    rows = F.when(
        F.col("parameter") == F.lit(parameters[0]), F.array(index_row, contribution_row)
    ).otherwise(F.array(contribution_row))
    long = scores.select(
        *WINDOW_KEY,
        "n_group",
        "n_all_samples",
        "f1",
        "f2",
        "f3",
        (F.lit(100.0) - F.col("wqi")).alias("deficit"),
        F.explode(rows).alias("_row"),
    ).select("*", "_row.*").drop("_row")
    return long.join(label_lookup(determinands), "parameter", "left").select(*INDEX_LONG_COLUMNS)


def contributions_wide(
    scores: DataFrame, parameters: Sequence[str] = settings.PARAMETER_ORDER
) -> DataFrame:
    """One row per site window with the index and one contribution column per parameter.

    Written as one conditional aggregate per parameter over the window key
    (nine rows per group), which plans as a single hash aggregate.
    """
    cells = [
        F.max(F.when(F.col("parameter") == F.lit(p), F.col("contribution"))).alias(settings.wide_column(p))
        for p in parameters
    ]
    return scores.groupBy(*WINDOW_KEY, "n_group", "n_all_samples", "f1", "f2", "f3", "wqi").agg(*cells)
