"""Arrow batches of text: the shape in which the text operators see their rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from riverscore.llm.worker_memory import forget

SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``most`` bytes of text, or one row.

    Working memory then depends on the longest single text, not on how many
    rows a batch happens to hold.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held + size > most and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def map_texts(
    rows: DataFrame,
    function: Callable[[list, list[str | None]], dict[str, list]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to slices of the two-column frame ``rows`` (key, text).

    ``function`` takes the keys and the texts of a slice and returns the
    columns of ``schema`` that follow the key.
    """
    key, text = rows.columns
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            keys = part.column(key)
            made = function(keys.to_pylist(), part.column(text).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [keys, *(x if isinstance(x, pa.Array) else pa.array(x) for x in made.values())], names=[key, *made]
            )

    return rows.mapInArrow(run, f"`{key}` {kind}, {schema}")


def filter_texts(
    rows: DataFrame, keep: Callable[[list[str | None]], np.ndarray], text: str = "text"
) -> DataFrame:
    """The rows for whose text ``keep`` says true, with all columns, without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for part in text_slices(batches, text):
            yield part.filter(pa.array(keep(part.column(text).to_pylist()), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)


def keyed_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Just the key and the text of each row, whatever other columns there are."""
    return docs.select(F.col(f"`{key}`"), F.col(f"`{text}`").cast("string"))


def extended(rows: DataFrame, **kinds: str) -> StructType:
    """The schema of ``rows`` with more columns, given as name and type."""
    schema = StructType(list(rows.schema.fields))
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema
