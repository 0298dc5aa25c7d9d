"""Byte-level BPE: texts to token ids and back.

A text is split into pre-tokens. A minimal perfect hash over the vocabulary
finds those that are one token as they stand; the others are merged from
single bytes, the pair of lowest rank first, with a heap over a linked list.
Ids travel as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverscore.llm.batches import extended, keyed_text, map_texts
from riverscore.llm.perfect_hash import PerfectHash
from riverscore.llm.remembered import RememberingEncoder, pack

#: How a text is cut into pre-tokens; tokens never cross these cuts.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _hashes(tokens: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), dtype=np.uint64)


@dataclass
class Vocabulary:
    """Tokens with their ids, which are also their merge ranks."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        tokens = list(self.ranks)
        self.index = PerfectHash(_hashes(tokens))
        order = np.argsort(self.index.slots(_hashes(tokens)))
        self.slot_token = [tokens[i] for i in order]
        self.token_of = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(self.pattern).findall
        self.encode = RememberingEncoder(self.encode_pieces)

    def __reduce__(self):
        return Vocabulary, (self.ranks, self.pattern)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank a line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, word: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        ranks, size = self.ranks, len(word)
        end = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = [
            (rank, at, at + 2)
            for at in range(size - 1)
            if (rank := ranks.get(word[at : at + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, at, stop = heapq.heappop(heap)
            middle = end[at]
            # The pair is stale if either part has since been merged.
            if middle == 0 or middle >= stop or end[middle] != stop:
                continue
            end[at], end[middle] = stop, 0
            if stop < size:
                before[stop] = at
                if (rank := ranks.get(word[at : end[stop]])) is not None:
                    heapq.heappush(heap, (rank, at, end[stop]))
            if (first := before[at]) >= 0 and (rank := ranks.get(word[first:stop])) is not None:
                heapq.heappush(heap, (rank, first, stop))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[word[at : end[at]]])
            at = end[at]
        return ids

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of each piece: whole tokens from the perfect hash, the rest merged."""
        words = [[word.encode() for word in self.split(piece)] for piece in pieces]
        distinct = list({word for split in words for word in split})
        ids = {}
        for word, slot in zip(distinct, self.index.slots(_hashes(distinct)).tolist()):
            whole = slot >= 0 and self.slot_token[slot] == word
            ids[word] = pack([self.ranks[word]] if whole else self.merge(word))
        return [b"".join([ids[word] for word in split]) for split in words]

    def decode(self, ids: bytes) -> bytes:
        """Bytes of a text from its packed ids."""
        return b"".join(map(self.token_of.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text: columns ``key`` and ``ids`` (packed).

    A null or empty text gives no ids. Repeated rows stay repeated; other
    columns are left out. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(_: list, texts: list[str | None]) -> dict[str, list]:
        return {"ids": shared.value.encode([text or "" for text in texts])}

    return map_texts(keyed_text(docs, key, text), run, "ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids stand for.

    Null ids decode to null. An id outside the vocabulary fails the job.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    rest = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [None if x is None else shared.value.decode(x) for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return rest.mapInArrow(run, extended(rest, decoded="binary"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again, with a digest of both.

    The digests show whether two runs, or two tokenizers, agree on a corpus
    without storing its ids. The rank file is read from ``TOKENIZER_DIR``.
    """
    vocabulary = Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
