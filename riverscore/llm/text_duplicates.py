"""Near-duplicate texts: groups linked by the Jaccard similarity of word shingles.

Texts with the same shingles are joined first and then stand for each other.
Min-hash keys bring together texts that may be similar. The texts under a key are
compared exactly with a signature tree, in blocks of bounded size: each text
first under its fullest key, then under other keys with those that it isn't
connected with yet. The links become groups by distributed connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riverscore.llm.batches import keyed_text, map_texts, text_slices
from riverscore.llm.blocks import runs
from riverscore.llm.components import components
from riverscore.llm.perfect_hash import mix
from riverscore.llm.signature_tree import SimilarSets
from riverscore.llm.worker_memory import kept
from riverscore.sources.workspace import shared_dir

SHINGLE_WORDS = 5
#: About so many texts of a large key are in all of its blocks.
_SHARED = 64


@dataclass(frozen=True)
class Similarity:
    """With the defaults, texts at a similarity of 80 % fail to meet once in 80 million pairs."""

    percent: int = 80
    keys: int = 60
    #: Min-hashes in a key. More keep dissimilar texts apart, and need more keys for the same certainty.
    hashes: int = 6
    #: Texts of a block in the comparison of a large key.
    block: int = 2048


class _Hashes(dict):
    """Hashes of words, remembered; emptied when full."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_FACTORS = mix(np.arange(SHINGLE_WORDS, dtype=np.uint64), 11) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    Words are what stands between ASCII white space, A to Z in lower case. Fewer
    words than a shingle has are one shingle; no words have none.
    """
    words = (text or "").encode().lower().split()
    known = kept("word hashes", _Hashes)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    if not len(words):
        return hashes
    size = min(len(words), SHINGLE_WORDS)
    with np.errstate(over="ignore"):
        sums = sum(hashes[i : len(hashes) - size + 1 + i] * _FACTORS[i] for i in range(size))
    return np.unique(mix(sums, size))


def min_hashes(tokens: np.ndarray, similarity: Similarity) -> np.ndarray:
    """The keys under which a set meets similar ones."""
    count = similarity.keys * similarity.hashes
    factors = (mix(np.arange(count, dtype=np.uint64), 23) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(least, np.multiply.outer(factors, short[start : start + 256]).min(axis=1), out=least)
    groups = least.astype(np.uint64).reshape(similarity.keys, similarity.hashes)
    with np.errstate(over="ignore"):
        sums = (groups * (mix(np.arange(similarity.hashes, dtype=np.uint64), 5) | np.uint64(1))).sum(axis=1, dtype=np.uint64)
        return mix(sums + np.arange(similarity.keys, dtype=np.uint64), 3).view(np.int64)


def _sketches(similarity: Similarity):
    def run(_: list, texts: list[str | None]) -> dict[str, list]:
        sets = [shingles(text) for text in texts]
        return {
            "n_shingles": np.array([len(x) for x in sets], dtype=np.int64),
            "same": [xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets],
            "keys": pa.array([min_hashes(x, similarity) if len(x) else None for x in sets], pa.list_(pa.int64())),
        }

    return run


def _shared_keys(classes: DataFrame) -> DataFrame:
    """Keys that bring texts together: ``id``, ``key``, and ``home``, the text's key with the most texts.

    Similar texts share many keys. Of the keys with exactly the same texts one is kept.
    """
    keyed = classes.select("id", F.explode("keys").alias("key"))
    # Two checksums of the texts under a key stand for the list of them.
    texts = [F.min("id").alias("low"), *(F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"sum{seed}") for seed in (1, 2))]
    sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), *texts).where("size > 1")
    kept = sizes.groupBy("size", "low", "sum1", "sum2").agg(F.min("key").alias("key")).select("key", "size")
    keyed = keyed.join(kept, "key").checkpoint()
    homes = keyed.groupBy("id").agg(F.max(F.struct("size", "key")).alias("most")).select("id", F.col("most.key").alias("home"))
    return keyed.select("id", "key").join(homes, "id").checkpoint()


def _blocks(size: Column, block: int) -> Column:
    """How many blocks ``size`` texts need."""
    return F.ceil(size / block).cast("int")


def _at_fullest_key(keyed: DataFrame, block: int) -> DataFrame:
    """Each text once, beside others of its fullest key.

    A large key is dealt to blocks. Some of its texts go to all of them, so that
    what is linked within blocks is mostly linked across them too.
    """
    homes = keyed.where("key = home").select("id", "key")
    sizes = homes.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = _blocks(F.col("size"), block)
    everywhere = F.pmod(F.xxhash64("id", F.lit(11)), "size") < _SHARED
    own = F.array(F.pmod(F.xxhash64("id", F.lit(7)), blocks).cast("int"))
    parts = F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(own)
    return homes.join(sizes, "key").withColumn("part", F.explode(parts)).select(
        "id",
        F.xxhash64("key", "part").alias("work"),
        F.lit(0).alias("block"),
        F.lit(True).alias("alone"),
        F.col("id").alias("group"),
    )


def _across_groups(keyed: DataFrame, groups: DataFrame, block: int) -> DataFrame:
    """The texts of keys whose texts aren't all in one group yet, so that all that are apart meet.

    Under each key, texts outside its largest group meet each other and that
    group, in pairs of blocks; the group's own texts needn't meet again.
    """
    placed = keyed.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    counts = placed.groupBy("key", "group").agg(F.count("*").alias("n"), F.count_if(F.col("home") == F.col("key")).alias("at_home"))
    sizes = counts.groupBy("key").agg(
        F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("size"), F.sum("at_home").alias("at_home")
    )
    # In a key that is home to all its texts and fits a block, all have met.
    open_ = sizes.where((F.col("size") > F.col("largest.n")) & ((F.col("at_home") < F.col("size")) | (F.col("size") > block)))
    small = F.col("size") <= block
    open_ = open_.select(
        "key",
        F.col("largest.group").alias("largest"),
        F.when(small, 1).otherwise(_blocks(F.col("size") - F.col("largest.n"), block)).alias("outside"),
        F.when(small, 0).otherwise(_blocks(F.col("largest.n"), block)).alias("inside"),
    )
    place = F.xxhash64("id", F.lit(7))
    outside = (F.col("inside") == 0) | (F.col("group") != F.col("largest"))
    last = F.when(F.col("block") < F.col("outside"), F.col("outside") + F.col("inside")).otherwise(F.col("outside")) - 1
    return (
        placed.join(open_, "key")
        .withColumn(
            "block",
            F.when(outside, F.pmod(place, "outside")).otherwise(F.col("outside") + F.pmod(place, F.greatest("inside", F.lit(1)))).cast("int"),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select(
            "id",
            F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("work"),
            "block",
            (F.col("block") == F.col("other")).alias("alone"),
            "group",
        )
    )


def _compared(work: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Links ``a``, ``b`` among the texts of each ``work``, found by a signature tree."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(part for part in text_slices(batches)):
            ids, alone = table.column("id").to_numpy(), table.column("alone")[0].as_py()
            sets = [shingles(x) for x in table.column("text").to_pylist()]
            sides = None if alone else table.column("block").to_numpy()
            found = SimilarSets(sets, similarity.percent, sides, table.column("group").to_numpy())
            linked = found.group != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[found.group[linked]])], names=["a", "b"])

    dealt = work.join(texts, "id").select("id", "text", "work", "block", "alone", "group")
    return dealt.repartition("work").sortWithinPartitions("work", "block", "id").mapInArrow(compare, "a long, b long")


def link_texts(
    docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group texts that share enough shingles: ``key``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest key reachable by links, the row's own
    included. Keys are whole numbers and distinct. Null texts and those without
    words have no shingles and link with nothing.
    """
    shared_dir(docs.sparkSession)
    rows = keyed_text(docs, key, text).toDF("id", "text").withColumn("id", F.col("id").cast("long"))
    sketches = map_texts(rows, _sketches(similarity), "n_shingles long, same binary, keys array<long>").checkpoint()
    classes = sketches.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.first("keys").alias("keys")).checkpoint()

    keyed = _shared_keys(classes)
    # Kept apart, so that only this step moves the texts that meet no other.
    texts = rows.join(keyed.select("id").distinct(), "id").checkpoint()
    first = _compared(_at_fullest_key(keyed, similarity.block), texts, similarity)
    groups = components(first).toDF("id", "group").checkpoint()
    rest = _compared(_across_groups(keyed, groups, similarity.block), texts, similarity)
    groups = components(groups.toDF("a", "b").union(rest))
    labelled = classes.select("same", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    labelled = labelled.select("same", F.coalesce("component", "id").alias("component_id"))
    return sketches.select("id", "n_shingles", "same").join(labelled, "same", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, similarity: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest key of their group, with all columns."""
    copies = link_texts(docs, similarity, key, text).where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return link_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
