from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from riverscore.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from riverscore.llm import id_store, remembered
from riverscore.llm.id_store import fetch, locate, write_store
from riverscore.llm.packing import cut_documents, fill_sequences, pack
from riverscore.llm.perfect_hash import PerfectHash
from riverscore.llm.remembered import library_encoder

# Made up for the test: spaces, marks and scripts that tokenizers treat apart.
TEXTS = [
    None,
    "",
    " ",
    "two  spaces, then a tab\t and\n\n lines ",
    "don't | stop| x|y 'tis",
    "é été  日本語 \x1c\x85　x 123",
    "<|endoftext|> a<b",
    "again again again",
    "again again again",
    "Zürichberg " * 3000 + "x" * 5000,
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def docs(spark):
    """Texts with a column that clashes with a name used inside."""
    rows = [(i, text, "kept out", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length int")


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, dtype="<u4").tolist()


def test_perfect_hash_fills_each_slot_once():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert PerfectHash(keys[:0]).slots(keys[:3]).tolist() == [-1, -1, -1]
    with pytest.raises(ValueError):
        PerfectHash(np.array([7, 7], dtype=np.uint64))


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_byte_bpe_equals_library_and_round_trips(docs, name):
    vocabulary = Vocabulary.read(tokenizer_file(name))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = {row["doc_id"]: row for row in decode(encode(docs, vocabulary), vocabulary).collect()}
    assert len(found) == len(TEXTS)
    for key, text in enumerate(TEXTS):
        assert unpack(found[key]["ids"]) == library.encode_ordinary(text or "")
        assert bytes(found[key]["decoded"]) == (text or "").encode()
    assert encode(docs.limit(0), vocabulary).count() == 0


class CountingTokenizer:
    """A tokenizer that notes the texts it encodes."""

    def __init__(self, path: str) -> None:
        self.inner, self.texts = Tokenizer.from_file(path), []

    def __getattr__(self, name: str):
        return getattr(self.inner, name)

    def encode_batch_fast(self, texts: list[str], **options):
        self.texts += texts
        return self.inner.encode_batch_fast(texts, **options)


def test_words_go_straight_to_the_model(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    counting = CountingTokenizer(path)
    monkeypatch.setattr(remembered, "Tokenizer", type("Files", (), {"from_file": staticmethod(lambda _: counting)}))
    text = "unheardofword another Überstraße éclair naïvement ÿ again"
    found = unpack(library_encoder(path)([text])[0])
    assert found == counting.inner.encode(text, add_special_tokens=False).ids
    assert counting.texts == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_pieces_equal_whole_texts(name):
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    texts = [text or "" for text in TEXTS]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    encoder = library_encoder(tokenizer_file(name))
    assert [unpack(ids) for ids in encoder(texts)] == expected
    assert [unpack(ids) for ids in encoder(texts)] == expected


def test_pieces_are_packed_without_gaps(docs):
    room = 16
    pieces = cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, room)
    rows = pack(pieces.withColumn("offset", pieces["start"]), groups=2, room=room).collect()
    ids: dict[int, list[int]] = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"], row["piece"])):
        assert row["start"] == len(ids.setdefault(row["doc_id"], []))
        assert row["length"] == room or row["piece"] == 0
        ids[row["doc_id"]] += unpack(row["ids"])
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    assert ids == {i: library.encode(x or "", add_special_tokens=False).ids + [2] for i, x in enumerate(TEXTS)}
    filled: dict[int, list[tuple[int, int]]] = {}
    for row in rows:
        filled.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room


def fewest_sequences(lengths: list[int], room: int) -> int:
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(at: int, gaps: tuple[int, ...]) -> None:
        nonlocal best
        if len(gaps) >= best:
            return
        if at == len(lengths):
            best = len(gaps)
            return
        for gap in {gap for gap in gaps if gap >= lengths[at]}:
            rest = list(gaps)
            rest.remove(gap)
            place(at + 1, tuple(sorted([*rest, gap - lengths[at]])))
        place(at + 1, tuple(sorted([*gaps, room - lengths[at]])))

    place(0, ())
    return best


def test_packing_comes_close_to_the_fewest_sequences():
    draw = np.random.default_rng(5)
    used = fewest = 0
    for _ in range(150):
        lengths = draw.integers(1, 17, draw.integers(1, 9))
        made, least = int(fill_sequences(lengths, 16)[0].max()) + 1, fewest_sequences(lengths.tolist(), 16)
        assert least <= made <= least + 1
        used, fewest = used + made, fewest + least
    assert used <= 1.02 * fewest


def test_packing_wastes_little():
    lengths = np.random.default_rng(3).integers(1, 1025, 4000)
    sequence, _ = fill_sequences(lengths, 1024)
    assert sequence.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 1024)
    assert fill_sequences(lengths[:0], 1024)[0].size == 0


def test_id_store_finds_every_document(spark, docs, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    extra = spark.createDataFrame([(None, "no key"), (7, "a repeated key")], "doc_id long, text string")
    write_store(docs.select("doc_id", "text").union(extra), f"{scratch}/store", path, end_id=1)
    keys = spark.createDataFrame([(i,) for i in [*range(len(TEXTS)), 3, 999, None]], "k long")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = fetch(spark, f"{scratch}/store", keys).collect()
    # A repeated key has all its rows, one after the other.
    assert sorted(row["key"] for row in rows) == sorted([*range(len(TEXTS)), 7])
    found = {row["key"]: unpack(row["value"]) for row in rows}
    for key, text in enumerate(TEXTS):
        if key != 7:
            assert found[key] == library.encode(text or "", add_special_tokens=False).ids + [1]
    write_store(docs.limit(0), f"{scratch}/none", path, end_id=1)
    assert locate(spark, f"{scratch}/none", keys).count() == 0


def test_one_key_reads_its_bucket_and_its_shard(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(id_store, "BUCKET_KEYS", 50)
    texts = spark.range(2000).selectExpr("id AS doc_id", "concat('document ', id) AS text")
    write_store(texts, f"{scratch}/store", tokenizer_file("word_bpe_49k.json"), end_id=1)
    one = fetch(spark, f"{scratch}/store", spark.createDataFrame([(1234,)], "k long"))
    one.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(bucket," in line for line in filters) and any("EqualTo(shard," in line for line in filters)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    (row,) = one.collect()
    assert unpack(row["value"]) == library.encode("document 1234", add_special_tokens=False).ids + [1]


def test_repeated_rows_and_ids_of_four_bytes(spark, scratch):
    docs = spark.createDataFrame([(i % 20, f"text {i % 20}") for i in range(40)], "doc_id long, text string")
    write_store(docs, f"{scratch}/store", tokenizer_file("word_bpe_49k.json"), end_id=70_000)
    rows = fetch(spark, f"{scratch}/store", docs.select("doc_id")).collect()
    assert len(rows) == 40 and len({row["base"] + row["start"] for row in rows}) == 40
    assert all(unpack(row["value"])[-1] == 70_000 and len(unpack(row["value"])) == row["length"] for row in rows)
