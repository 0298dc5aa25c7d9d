"""Pack documents into training sequences of a fixed length, wasting few places.

Only documents longer than a sequence are cut. Pieces are dealt at random to
groups of bounded size, and each group is packed on its own, longest piece
first: a piece goes into the open sequence for which the sum of the squared
counts of open sequences per remaining gap becomes smallest. That keeps gaps
of every size at hand for the pieces still to come.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverscore.llm.batches import extended, keyed_text, text_slices
from riverscore.llm.remembered import worker_encoder

#: Documents in a group, on average. Larger groups waste less and pack for longer.
GROUP_DOCUMENTS = 8192


def fill_sequences(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of 0 to ``room`` tokens: the sequence number and offset of each."""
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    counts = np.zeros(room + 1, dtype=np.int64)
    open_: list[list[int]] = [[] for _ in range(room + 1)]
    made = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        # Moving a sequence from gap g to g - length changes the sum of squares by
        # 2 * (counts[g - length] - counts[g] + 1); one that becomes full leaves the sum.
        change = counts[: room + 1 - length] - counts[length:]
        change[0] = -counts[length] - 1 if length else 0
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if counts[length + left]:
            chosen = open_[length + left].pop()
            counts[length + left] -= 1
        else:
            chosen, left = made, room - length
            made += 1
        sequence[at], offset[at] = chosen, room - left - length
        if left:
            open_[left].append(chosen)
            counts[left] += 1
    return sequence, offset


def cut_documents(
    docs: DataFrame, tokenizer: str, end_id: int, room: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``room``.

    Columns: ``key``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (packed). ``end_id`` closes each document, so a
    null or empty text is one piece of one id. The first piece takes what
    exceeds a multiple of ``room``.
    """
    rows = keyed_text(docs, key, text)
    kind = rows.schema[key].dataType.simpleString()
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(tokenizer)
        for part in text_slices(batches, text):
            source, piece, start, ids = [], [], [], []
            for row, packed in enumerate(encode([x or "" for x in part.column(text).to_pylist()])):
                packed += end
                total = len(packed) // 4
                cuts = [0, *range(total % room or room, total + 1, room)]
                for number, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    source.append(row)
                    piece.append(number)
                    start.append(a)
                    ids.append(packed[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(key).take(pa.array(source, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                names=[key, "piece", "start", "length", "ids"],
            )

    return rows.mapInArrow(run, f"`{key}` {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, groups: int, room: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 0 to ``room``.

    All columns travel through one shuffle, so carry only what is needed.
    Places in a sequence are taken without gaps. Repeated rows are packed one
    by one; older columns named like the two new ones are replaced.
    """
    rest = pieces.drop("sequence_id", "offset")

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = fill_sequences(rows[length].to_numpy(np.int64), room)
        return rows.drop(columns="_group").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    grouped = rest.withColumn("_group", F.pmod(F.xxhash64(*rest.columns), F.lit(groups)))
    return grouped.groupBy("_group").applyInPandas(run, extended(rest, sequence_id="long", offset="long"))


def packed_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 2, room: int = 1024
) -> DataFrame:
    """Cut and pack ``docs``, keeping a checksum of each piece's ids instead of the ids."""
    groups = 1 + docs.count() // GROUP_DOCUMENTS
    pieces = cut_documents(docs, tokenizer, end_id, room)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), groups, room)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan training sequences of 1024 tokens for all documents.

    One row per piece of a document says where it goes, with a checksum of its
    ids. The tokenizer file is read from ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
