"""License notices against a plain search, and notices that a text holds in part."""

from __future__ import annotations

import random
import re

import pytest

from riverscore.llm.licenses import NOTICES, PHRASES, document_licenses, license_spans

UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def plain_places(text):
    """Words of a text, and where the plain phrases stand."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER_TO_LOWER))
    phrases = [(phrase.split(), label) for phrase, label in PHRASES]
    return len(words), sorted((at, at + len(p), label) for p, label in phrases for at in range(len(words)) if words[at : at + len(p)] == p)


def test_plain_phrases_stand_where_a_search_finds_them(spark):
    # Invented texts of words from the phrases, in any order, with odd spaces and signs.
    draw = random.Random(4)
    words = ["cc", "by", "CC-BY", "General", "public", "license", "all", "rights", "reserved.", "é", "K", "x1"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", "\n", ", ", "\t"]) for _ in range(draw.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "   ", "cc", "cc by", "CC BY" * 3, "all rights reserved " * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found = {row["doc_id"]: row for row in license_spans(docs).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        spans = [(s["start"], s["end"], s["label"]) for s in found[number]["spans"] if s["notice"] < len(PHRASES)]
        assert (found[number]["n_words"], sorted(spans)) == plain_places(text)


def test_a_notice_counts_with_words_added_left_out_or_changed(spark):
    notice = dict((label, text) for text, label in NOTICES)["bsd"].split()
    changed = notice[:6] + ["again"] + notice[6:12] + notice[13:]
    half = notice[: len(notice) // 2]
    texts = [" ".join(["Before"] * 5 + notice), " ".join(["x"] + changed), " ".join(half), "of the and of the in source and " * 50]
    found = {r["doc_id"]: r["spans"] for r in license_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(s["start"], s["end"], s["label"], s["share"]) for s in found[0]] == [(5, 5 + len(notice), "bsd", 1.0)]
    assert [(s["start"], s["end"], s["label"]) for s in found[1]] == [(1, 1 + len(changed), "bsd")]
    assert 0.7 <= found[1][0]["share"] < 1
    assert found[2] == found[3] == []


def test_repeated_rows_null_keys_other_columns_and_empty_tables(spark):
    schema = "doc_id long, text string, row int, gram string, `notice` int"
    rows = [(1, "cc by", 1, "a", 1), (1, "cc by", 1, "a", 1), (1, "none", 2, "b", 1), (None, "all rights reserved", None, None, None)]
    found = license_spans(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], len(r["spans"])) for r in found) == [(0, 3, 1), (1, 1, 0), (1, 2, 1), (1, 2, 1)]
    assert license_spans(spark.createDataFrame([], schema)).collect() == []


def test_documents_of_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {row["doc_id"]: row for row in document_licenses(spark, folder).collect()}
    texts = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert len(found) == len(texts)
    for doc in texts:
        n_words, places = plain_places(doc["text"])
        row = found[doc["doc_id"]]
        starts = [start for start, _, _ in places]
        labels = {label for _, _, label in places}
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (n_words, len(places), ",".join(sorted(labels)))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert labels <= set(row["labels"].split(",")) and row["score"] == pytest.approx(min(row["score"], 1))


def test_only_spark_functions_and_one_shuffle(spark, data_root, capsys):
    document_licenses(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "ExistingRDD" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
