"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

Vectors are taken as whole numbers, so that distances, ties and averages are
exact on any number of machines. The numbers are split into limbs so small that
a matrix product in double precision stays below 2**53 and loses nothing; the
products of the limbs are put together as 64-bit integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverscore.sources.workspace import shared_dir

#: Vectors that are compared with the codebooks at a time.
ROWS = 4096


@dataclass(frozen=True)
class Coding:
    #: Consecutive parts of equal length that a vector is cut into.
    parts: int = 16
    #: Codebook entries for each part, 256 at most.
    entries: int = 64
    #: Times that entries are moved to the average of the parts nearest to them.
    rounds: int = 2
    #: Components are multiplied by this and rounded down.
    scale: int = 256


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix products of two stacks of 64-bit integer matrices, exact if they fit 64 bits."""
    bits = (52 - math.ceil(math.log2(max(left.shape[-1], 2)))) // 2

    def limbs(numbers: np.ndarray) -> list[np.ndarray]:
        found = []
        while True:
            # The last limb keeps the sign; the others are what a right shift leaves out.
            high = numbers >> bits
            if not (high ^ (numbers >> 63)).any():
                return [*found, numbers.astype(np.float64)]
            found.append((numbers - (high << bits)).astype(np.float64))
            numbers = high

    total = np.zeros(np.broadcast_shapes(left.shape[:-2], right.shape[:-2]) + (left.shape[-2], right.shape[-1]), np.int64)
    others = limbs(right)
    for i, one in enumerate(limbs(left)):
        for j, two in enumerate(others):
            total += (one @ two).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry to each part, and its squared distance.

    Takes vectors (row, component) and codebooks (part, entry, component);
    returns two arrays (row, part).
    """
    parts, _, width = codebooks.shape
    cut = vectors.reshape(len(vectors), parts, width).transpose(1, 0, 2)
    distances = (codebooks**2).sum(axis=2)[:, None, :] - 2 * exact_products(cut, codebooks.transpose(0, 2, 1))
    chosen = distances.argmin(axis=2)
    least = np.take_along_axis(distances, chosen[:, :, None], axis=2)[:, :, 0] + (cut**2).sum(axis=2)
    return chosen.T, least.T


def _matrices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors as a matrix."""
    most = math.isqrt((1 << 61) // max(size, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            column = part.column("vector")
            if (pc.list_value_length(column).to_numpy() != size).any():
                raise ValueError(f"a vector doesn't have {size} components as the others do")
            matrix = column.flatten().to_numpy().reshape(-1, size)
            if (matrix > most).any() or (matrix < -most).any():
                raise ValueError("a component is too large for distances of 64 bits")
            yield part, matrix


def whole_vectors(rows: DataFrame, coding: Coding, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers, without vectors that lack a value somewhere."""
    known = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return (
        rows.select(F.col(f"`{key}`").alias("id"), F.col(f"`{label}`").alias("label"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
        .where((F.size("vector") > 0) & known)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * coding.scale)))
    )


def _moved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the average of the parts nearest to it, rounded down."""
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One column more than a part has: it counts the parts.
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for _, matrix in _matrices(batches, parts * width):
            chosen = nearest(matrix, codebooks)[0] + np.arange(parts) * entries
            counted = np.dstack([matrix.reshape(-1, parts, width), np.ones(chosen.shape, np.int64)])
            np.add.at(sums, chosen.ravel(), counted.reshape(-1, width + 1))
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "total"])

    # As many rows as the codebooks have components, however many vectors there are.
    found = vectors.select("vector").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in found:
        sums[place] = total
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), codebooks)


def learn_codebooks(vectors: DataFrame, coding: Coding = Coding()) -> np.ndarray:
    """Codebooks (part, entry, component) for the result of :func:`whole_vectors`.

    They start as the vectors with the smallest ids, so there are fewer entries if
    there are fewer vectors.
    """
    first = vectors.orderBy("id", "vector").limit(coding.entries).collect()
    if not first:
        return np.zeros((coding.parts, 0, 0), np.int64)
    size = len(first[0]["vector"])
    if size % coding.parts or any(len(row["vector"]) != size for row in first):
        raise ValueError(f"vectors must have one length, a multiple of {coding.parts}")
    codebooks = np.array([row["vector"] for row in first], np.int64).reshape(len(first), coding.parts, -1).transpose(1, 0, 2)
    for _ in range(coding.rounds):
        codebooks = _moved(vectors, codebooks)
    return codebooks


def code_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``id``, ``label``, ``code`` (one byte a part) and ``error`` (squared distance) of whole vectors."""
    parts, entries, width = codebooks.shape
    kinds = dict(vectors.dtypes)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, matrix in _matrices(batches, parts * width):
            chosen, least = nearest(matrix, codebooks)
            codes = pa.array([code.tobytes() for code in chosen.astype(np.uint8)], pa.binary())
            made = [rows.column("id"), rows.column("label"), codes, pa.array(least.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(made, names=["id", "label", "code", "error"])

    return vectors.mapInArrow(coded, f"id {kinds['id']}, label {kinds['label']}, code binary, error long")


def restored(codes: Iterable[bytes], codebooks: np.ndarray, coding: Coding = Coding()) -> np.ndarray:
    """The vectors that codes stand for."""
    chosen = np.array([list(code) for code in codes], np.int64).reshape(-1, len(codebooks))
    return codebooks[np.arange(len(codebooks)), chosen].reshape(len(chosen), -1) / coding.scale


def compressed(
    rows: DataFrame, coding: Coding = Coding(), key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Code the vectors of ``rows``; returns the coded rows and the codebooks.

    A coded row has ``key``, ``code``, ``error`` and ``label_error``, the errors of
    its label added up (rows without a label count together). Vectors that are null
    or empty, or hold null, infinite or undefined components, have none. Repeated rows are
    coded each for itself. The job stops if lengths differ or aren't a
    multiple of ``coding.parts``, or if squared distances may not fit 64 bits.
    """
    shared_dir(rows.sparkSession)
    vectors = whole_vectors(rows, coding, key, vector, label)
    codebooks = learn_codebooks(vectors, coding)
    codes = code_vectors(vectors, codebooks).checkpoint()
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select(F.col("id").alias(key), "code", "error", "label_error"), codebooks


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the embeddings to 16 bytes each, with a digest of the codebooks that they need."""
    codes, codebooks = compressed(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
