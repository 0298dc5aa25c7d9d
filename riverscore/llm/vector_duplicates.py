"""Near-duplicate vectors by random hyperplanes.

Each of several hash tables cuts the space with random hyperplanes; vectors on
the same side of all of them share a bucket and are compared exactly. Equal
vectors are compared once. Buckets of any size are worked off in pairs of
blocks, and links become groups by distributed connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverscore.llm.blocks import pair_blocks, runs
from riverscore.llm.components import components
from riverscore.sources.workspace import shared_dir


@dataclass(frozen=True)
class Hashing:
    """With the defaults, a pair at cosine 0.93 is missed once in 90 times, at 0.95 once in 600."""

    tables: int = 32
    #: Hyperplanes of a table. More make smaller buckets, and need more tables for the same recall.
    planes: int = 16
    seed: int = 17
    #: Vectors of a block in the comparison of a bucket.
    block: int = 1024

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector (rows) in each table (columns)."""
        normals = np.random.default_rng(self.seed).standard_normal((vectors.shape[1], self.tables * self.planes))
        sides = (vectors @ normals > 0).reshape(len(vectors), self.tables, self.planes)
        return sides @ (1 << np.arange(self.planes))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(x, dtype="<f8") for x in column.to_pylist()])


def _linked(table: pa.Table, least: float) -> pa.RecordBatch:
    """Compare one piece of work: links of each vector, and the smallest it is grouped with."""
    ids, weights, vectors, codes, blocks = (table.column(c) for c in ("id", "weight", "vector", "codes", "block"))
    ids, weights, blocks = ids.to_numpy(), weights.to_numpy(), blocks.to_numpy()
    vectors, codes = _matrix(vectors), np.stack(codes.to_numpy())
    close = vectors @ vectors.T >= least
    np.fill_diagonal(close, False)
    if not table.column("alone")[0].as_py():
        close &= blocks[:, None] != blocks[None, :]
    # A pair counts in the first table where it meets, so that no table counts it again.
    one, two = np.nonzero(close)
    number = table.column("table")[0].as_py()
    first = (codes[one] == codes[two]).argmax(axis=1) == number
    links = np.bincount(one[first], weights=weights[two[first]], minlength=len(ids)).astype(np.int64)
    low = ids.copy()
    while True:
        lower = low.copy()
        np.minimum.at(lower, one, low[two])
        if (lower == low).all():
            break
        low = lower
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(low)], names=["id", "links", "low"])


def link_vectors(
    rows: DataFrame,
    least: float = 0.93,
    hashing: Hashing = Hashing(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Group vectors of equal label whose cosine is ``least`` or more.

    One row per row: ``key``, ``n_links`` (rows linked with it directly),
    ``component_id`` (the smallest key reachable by links) and ``kept`` (whether
    that is its own). Keys are whole numbers and distinct. Rows without a label,
    and vectors that are null, zero, or hold null, infinite or undefined
    components, link with nothing. Vectors of different lengths don't link.
    """
    shared_dir(rows.sparkSession)

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for label_, values in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                one = None
                if label_ is not None and values and None not in values:
                    raw = np.array(values, dtype=np.float64)
                    top = np.abs(raw).max()
                    if np.isfinite(top) and top > 0:
                        raw = raw / top
                        one = (raw / np.linalg.norm(raw) + 0.0).astype("<f8").tobytes()
                made.append(one)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(made, pa.binary())], names=["id", "label", "vector"])

    kind = dict(rows.dtypes)[label]
    units = rows.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    units = units.mapInArrow(unit, f"id long, label {kind}, vector binary").withColumn(
        "same", F.when(F.col("vector").isNotNull(), F.sha2(F.concat(F.col("vector"), F.lit("|").cast("binary"), F.col("label").cast("string").cast("binary")), 256))
    )
    members = units.select("id", "same").checkpoint()
    classes = units.where("same IS NOT NULL").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes: list = [None] * batch.num_rows
            raw = batch.column("vector").to_pylist()
            for size in {len(x) for x in raw}:
                at = [i for i, x in enumerate(raw) if len(x) == size]
                for i, found in zip(at, hashing.codes(np.stack([np.frombuffer(raw[i], dtype="<f8") for i in at]))):
                    codes[i] = found
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int32()))], names=[*batch.schema.names, "codes"])

    classes = classes.mapInArrow(
        hashed, f"same string, id long, weight long, label {kind}, vector binary, codes array<int>"
    ).checkpoint()
    buckets = classes.select("id", "label", F.length("vector").alias("size"), F.posexplode("codes").alias("table", "code"))
    buckets = buckets.select("id", "table", F.xxhash64("label", "size", "table", "code").alias("bucket"))
    work = pair_blocks(buckets, "bucket", "id", hashing.block)
    work = work.join(classes.select("id", "weight", "vector", "codes"), "id").repartition("work").sortWithinPartitions("work", "block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches):
            yield _linked(table, least)

    found = work.mapInArrow(compare, "id long, links long, low long").groupBy("id", "low").agg(F.sum("links").alias("links")).checkpoint()
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    labelled = (
        classes.select("same", "id", "weight")
        .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return members.join(labelled, "same", "left").select(
        F.col("id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings of each label."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
