from __future__ import annotations

import random
import re

import numpy as np

from riverscore.llm.repetition import QualityRules, keep_good_texts, longest_repeats, quality_report
from riverscore.llm.toxicity import Training, _limit, keep_civil_texts, score_texts, train_chain

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def longest_by_comparison(words: list[str]) -> list[int]:
    found = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            size = 0
            while i != j and max(i, j) + size < len(words) and words[i + size] == words[j + size]:
                size += 1
            found[i] = max(found[i], size)
    return found


def test_longest_repeats_equal_comparison_of_all_pairs():
    chosen = random.Random(5)
    for _ in range(100):
        texts = [chosen.choices("abcd", k=chosen.randint(0, 12)) for _ in range(4)] + [["x"] * 7]
        codes = np.array([ord(word) for text in texts for word in text])
        sizes = np.array([len(text) for text in texts])
        assert longest_repeats(codes, sizes).tolist() == [n for text in texts for n in longest_by_comparison(text)]


def expected_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(inside),
        failed,
    )


def test_quality_measures_and_verdicts(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [
        None,
        "",
        " \n\t ",
        plain,
        plain,
        "é # <b> x\x1cy\n\ndup line\ndup line\r\ndup line\n" + plain,
        "a b c " * 30,
        # Covered to less than half by repeats of three words, but one passage returns in full.
        passage + " " + " ".join(f"q{i}" for i in range(70)) + " " + passage,
        "long " + " ".join(str(i) for i in range(60_000)),
    ]
    rows = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, kept int")
    found = {row["doc_id"]: row for row in quality_report(rows).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for key, text in enumerate(texts[:-1]):
        assert tuple(found[key][name] for name in names) == expected_measures(text), key
    assert [found[key]["kept"] for key in range(len(texts))] == [False] * 3 + [True] * 3 + [False] * 2 + [True]
    kept = keep_good_texts(rows)
    assert sorted(row["doc_id"] for row in kept.collect()) == [3, 4, 5, 8] and kept.columns == rows.columns
    assert quality_report(rows.limit(0)).count() == 0
    lenient = keep_good_texts(rows, QualityRules(least_words=0))
    assert {0, 1, 2} <= {row["doc_id"] for row in lenient.collect()}


def test_limit_weighs_false_alarms_against_misses():
    scores, toxic = np.array([0.9, 0.4, 0.3, 0.3, 0.2, 0.1]), np.array([1, 1, 1, 0, 1, 0])
    assert _limit(scores, toxic, 5.0) == 0.4
    assert _limit(scores, toxic, 0.5) == 0.2
    assert _limit(scores, np.zeros(6), 5.0) == _limit(scores[:0], toxic[:0], 5.0) == 0.5


def test_toxicity_on_held_out_rows(spark):
    # Invented texts: rude ones hold forms of a made-up stem, and most of them are also shouted.
    chosen = random.Random(9)
    common = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(300)]
    rows, labels = [], []
    for key in range(1200):
        words, toxic = chosen.choices(common, k=60), key % 4 == 0
        if toxic:
            words[key % 50] = "grobnik" + chosen.choice(["a", "er", "ous", "ly"])
        shouted = toxic and key % 8 == 0
        rows.append((key, " ".join(words) + (" !!" if shouted else ""), 1))
        if key < 800:
            labels.append((key, int(shouted), None if key % 50 == 1 else int(toxic)))
    rows += [(2000, None, 1), (2001, "", 1), (2001, "", 1)]
    labels += [(None, 1, 1), (799, 0, 0), (3000, 1, 1), (801, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    judged = spark.createDataFrame(labels, "doc_id long, shouted int, toxic int")
    chain = train_chain(docs, judged, ["shouted", "toxic"])
    found = [(row["doc_id"], row["toxic"] >= chain.limits[1]) for row in score_texts(docs, chain).collect()]
    assert len(found) == len(rows)
    right = [toxic == (key % 4 == 0) for key, toxic in found if 800 <= key < 1200]
    assert np.mean(right) > 0.98
    assert not any(toxic for key, toxic in found if key >= 2000)
    assert {row["doc_id"] for row in keep_civil_texts(docs, chain).collect()} == {k for k, toxic in found if not toxic}
    untaught = train_chain(docs, judged.limit(0), ["shouted", "toxic"], Training(steps=2))
    assert score_texts(docs.limit(5), untaught).select("toxic").distinct().count() == 1
