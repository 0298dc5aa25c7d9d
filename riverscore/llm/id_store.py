"""Token ids of a corpus in binary shards, with constant-time access by document key.

A store is a folder with two Parquet tables. ``payload`` has the raw ids in
ascending key order, a few million bytes a row, each row with the keys and
places of its documents. ``index`` has one row per bucket of keys: a minimal
perfect hash that gives a key its slot, and for each slot the key's
fingerprint and the shard, place and length of its documents. To look up a few
keys, only their buckets and shards are read. Parquet only carries the bytes; it
lets any cluster storage hold them and makes each write all or nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from riverscore.llm.batches import keyed_text, text_slices
from riverscore.llm.perfect_hash import PerfectHash
from riverscore.llm.remembered import worker_encoder
from riverscore.sources.workspace import shared_dir

#: Keys that one bucket of the index holds, on average.
BUCKET_KEYS = 16_384

#: Buckets or shards that a lookup may name one by one; if it needs more, it reads all.
MOST_NAMED = 1000

_ENTRY = np.dtype([("print", "<u4"), ("first", "<u4"), ("count", "<u4")])
_PLACE = np.dtype([("shard", "<i4"), ("start", "<i8"), ("length", "<i8")])


def write_store(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode ``docs`` and write a store to ``folder``, which must not exist.

    ``end_id`` closes each document; a null or empty text has no other id. Ids
    take two bytes each, or four where one of them needs it. A repeated key stands
    for all its rows. Rows without a key are in the payload but not in the index.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = worker_encoder(tokenizer), end_id.to_bytes(4, "little")
        shard, before = TaskContext.get().partitionId(), 0
        for part in text_slices(batches, text):
            packed = [ids + end for ids in encode([x or "" for x in part.column(text).to_pylist()])]
            lengths = np.array([len(ids) // 4 for ids in packed], dtype=np.int64)
            ids = np.frombuffer(b"".join(packed), dtype="<u4")
            width = 2 if int(ids.max()) < 1 << 16 else 4
            starts = before + np.cumsum(lengths) - lengths
            one = pa.array([0, part.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()),
                    pa.ListArray.from_arrays(one, part.column(key)),
                    pa.ListArray.from_arrays(one, pa.array(starts)),
                    pa.ListArray.from_arrays(one, pa.array(lengths)),
                    pa.array([width], pa.int32()),
                    pa.array([ids.astype(f"<u{width}").tobytes()], pa.binary()),
                ],
                names=["shard", "keys", "starts", "lengths", "width", "ids"],
            )
            before += int(lengths.sum())

    rows = keyed_text(docs, key, text).repartitionByRange(F.col(key)).sortWithinPartitions(key)
    payload = rows.mapInArrow(
        run, f"shard int, keys array<{kind}>, starts array<long>, lengths array<long>, width int, ids binary"
    )
    payload.write.parquet(f"{folder}/payload")
    _write_index(docs.sparkSession, folder)


def _hashed(rows: DataFrame, buckets: int) -> DataFrame:
    """Add two independent hashes of ``key`` and the bucket of the index that holds it."""
    return rows.withColumns(
        {"hash": F.xxhash64("key"), "print": F.xxhash64("key", F.lit(1))}
    ).withColumn("bucket", F.pmod("print", F.lit(buckets)))


def _write_index(spark: SparkSession, folder: str) -> None:
    entries = (
        spark.read.parquet(f"{folder}/payload")
        .select("shard", F.explode(F.arrays_zip("keys", "starts", "lengths")).alias("x"))
        .select(F.col("x.keys").alias("key"), "shard", F.col("x.starts").alias("start"), F.col("x.lengths").alias("length"))
        .where("key IS NOT NULL")
    )
    buckets = 1 + entries.count() // BUCKET_KEYS

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["hash"].to_numpy(np.int64).view(np.uint64)
        table = PerfectHash(np.unique(keys))
        rows = rows.assign(slot=table.slots(keys)).sort_values(["slot", "shard", "start"])
        _, first, count = np.unique(rows["slot"], return_index=True, return_counts=True)
        stored, places = np.zeros(len(first), dtype=_ENTRY), np.zeros(len(rows), dtype=_PLACE)
        stored["print"], stored["first"], stored["count"] = _fingerprint(rows)[first], first, count
        for name in _PLACE.names:
            places[name] = rows[name]
        return pd.DataFrame(
            {
                "bucket": rows["bucket"].iloc[:1].to_numpy(),
                "levels": [[level.astype("<i4").tobytes() for level in table.levels]],
                "entries": [stored.tobytes()],
                "places": [places.tobytes()],
            }
        )

    index = _hashed(entries, buckets).drop("key").groupBy("bucket")
    index.applyInPandas(build, "bucket long, levels array<binary>, entries binary, places binary").withColumn(
        "buckets", F.lit(buckets)
    ).write.parquet(f"{folder}/index")


def _fingerprint(rows: pd.DataFrame) -> np.ndarray:
    return (rows["print"].to_numpy(np.int64).view(np.uint64) >> np.uint64(32)).astype(np.uint32)


def _named(rows: DataFrame, column: str) -> list | None:
    """The different values of a column, unless there are very many."""
    found = rows.select(column).distinct().limit(MOST_NAMED + 1).collect()
    return [row[0] for row in found] if len(found) <= MOST_NAMED else None


def _probed(spark: SparkSession, folder: str, keys: DataFrame) -> tuple[DataFrame, bool]:
    """The result of :func:`locate`, and whether only part of the index is read for it."""
    index = spark.read.parquet(f"{folder}/index")
    first = index.select("buckets").first()
    wanted = keys.toDF("key").where("key IS NOT NULL").distinct()
    kind = wanted.schema["key"].dataType.simpleString()

    def find(rows: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or tables.empty:
            return pd.DataFrame({"key": rows["key"], "shard": 0, "start": 0, "length": 0}).iloc[:0]
        table = PerfectHash.stored([np.frombuffer(level, dtype="<i4") for level in tables["levels"].iloc[0]])
        entries, places = (np.frombuffer(tables[c].iloc[0], dtype=d) for c, d in (("entries", _ENTRY), ("places", _PLACE)))
        slots = table.slots(rows["hash"].to_numpy(np.int64).view(np.uint64))
        hit = entries[slots]
        known = (slots >= 0) & (hit["print"] == _fingerprint(rows))
        hit, counts = hit[known], hit["count"][known].astype(np.int64)
        # The places of a key's documents follow each other.
        at = np.repeat(hit["first"] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return pd.DataFrame({"key": rows["key"][known].repeat(counts).array} | {c: places[c][at] for c in _PLACE.names})

    buckets = first["buckets"] if first else 1
    probes = _hashed(wanted, buckets)
    named = _named(probes, "bucket") if buckets > 1 else None
    part = named is not None and len(named) < buckets
    if part:
        index = index.where(F.col("bucket").isin(named))
    located = (
        probes.groupBy("bucket")
        .cogroup(index.drop("buckets").groupBy("bucket"))
        .applyInPandas(find, f"key {kind}, shard int, start long, length long")
    )
    return located, part or buckets == 1


def locate(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Find ``keys`` (one column) in the index: ``key``, ``shard``, ``start``, ``length``.

    One row per document of each distinct key; keys that aren't in the store are
    left out, but for one in four billion, whose fingerprint matches by chance.
    """
    return _probed(spark, folder, keys)[0]


def fetch(spark: SparkSession, folder: str, keys: DataFrame, value: Column | None = None) -> DataFrame:
    """Read the ids of ``keys``: the columns of ``locate``, ``base`` and ``value``.

    ``base`` counts the ids in earlier shards. ``value`` is computed from
    ``ids`` (packed in four bytes each) where the payload is read, so that a
    digest needn't move the ids; by default it is the ids.
    """
    payload = spark.read.parquet(f"{folder}/payload")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, starts, lengths, width, raw in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(raw, dtype=f"<u{width}").astype("<u4").tobytes()
                made = [ids[4 * (a - starts[0]) : 4 * (a - starts[0] + n)] for a, n in zip(starts, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard] * len(made), pa.int32()), pa.array(starts, pa.int64()), pa.array(made, pa.binary())],
                    names=["shard", "start", "ids"],
                )

    located, part = _probed(spark, folder, keys)
    shards = _named(located, "shard") if part else None
    needed = payload if shards is None else payload.where(F.col("shard").isin(shards))
    records = (
        needed.select("shard", "starts", "lengths", "width", "ids")
        .mapInArrow(cut, "shard int, start long, ids binary")
        .select("shard", "start", (F.col("ids") if value is None else value).alias("value"))
    )
    sizes = payload.groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    # One row a shard, so a single task adds them up.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return located.join(records, ["shard", "start"]).join(bases, "shard")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new id store and look each one up in it.

    One row per document says where its ids begin in the corpus and how many
    there are, with a checksum of them as read back. The tokenizer file is read
    from ``TOKENIZER_DIR``; the store goes to the session's shared folder.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/riverscore/id-store-{uuid.uuid4().hex}"
    write_store(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    found = fetch(spark, folder, docs.select("doc_id"), F.crc32("ids"))
    return found.select(
        F.col("key").alias("doc_id"),
        (F.col("base") + F.col("start")).alias("start"),
        F.col("length").alias("n_tokens"),
        F.col("value").alias("ids_crc32"),
    )
