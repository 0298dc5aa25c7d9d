"""Vector codes against a plain computation with Python's whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riverscore.llm.vector_codes import Coding, compressed, exact_products, restored

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id int"
CODING = Coding(parts=4, entries=8, rounds=2)


def plainly(rows, coding):
    """Codes and errors by row, and codebooks, computed one number at a time."""
    whole = [
        (key, [math.floor(float(np.float32(x)) * coding.scale) for x in vector], label)
        for key, vector, label in rows
        if vector and all(x is not None and math.isfinite(x) for x in vector)
    ]
    width = len(whole[0][1]) // coding.parts
    cut = sorted((key, [v[p * width : (p + 1) * width] for p in range(coding.parts)], label) for key, v, label in whole)
    books = [[parts[p] for _, parts, _ in cut[: coding.entries]] for p in range(coding.parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), at) for at, entry in enumerate(book))

    for _ in range(coding.rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for _, parts, _ in cut:
                members[nearest(parts[p], book)[1]].append(parts[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, book)]
    coded = [(key, label, [nearest(part, books[p]) for p, part in enumerate(parts)]) for key, parts, label in cut]
    return [(key, label, bytes(at for _, at in found), sum(e for e, _ in found)) for key, label, found in coded], books


def test_codes_equal_the_plain_computation(spark):
    draw = np.random.default_rng(3)
    rows = [(int(i), [float(x) for x in draw.integers(-6, 6, 12) / 7], int(i) % 3 or None) for i in draw.permutation(400)]
    odd = [(900, None, 1), (901, [None] + [0.5] * 11, 1), (902, [float("nan")] * 12, 2), (903, [float("inf")] * 12, 2), (904, [], 1)]
    repeated = [(3, rows[0][1], 1), (3, rows[0][1], 1)]
    given = rows + odd + repeated
    codes, books = compressed(spark.createDataFrame([(*r, "x", 1) for r in given], SCHEMA).repartition(5), CODING)
    expected, expected_books = plainly(given, CODING)
    assert books.tolist() == expected_books
    by_label = {}
    for _, label, _, error in expected:
        by_label[label] = by_label.get(label, 0) + error
    found = sorted((r["vec_id"], bytes(r["code"]), r["error"], r["label_error"]) for r in codes.collect())
    assert found == sorted((key, code, error, by_label[label]) for key, label, code, error in expected)


def test_products_are_exact_for_large_numbers():
    draw = np.random.default_rng(8)
    for bits in (3, 20, 26, 29):
        one, two = draw.integers(-(2**bits), 2**bits, (2, 30, 6)), draw.integers(-(2**bits), 2**bits, (2, 6, 9))
        assert (exact_products(one, two) == one.astype(object) @ two.astype(object)).all()


def test_restored_vectors_are_near_and_exact_if_all_have_an_entry(spark):
    rows = [(i, [i / 4, -i / 8, 0.5, 1.0], None, None, None) for i in range(6)]
    codes, books = compressed(spark.createDataFrame(rows, SCHEMA), CODING)
    found = codes.orderBy("vec_id").collect()
    assert restored([r["code"] for r in found], books, CODING).tolist() == [r[1] for r in rows]
    assert {r["error"] for r in found} == {0}


def test_empty_tables_and_vectors_that_do_not_fit(spark):
    codes, _ = compressed(spark.createDataFrame([], SCHEMA), CODING)
    assert codes.collect() == []
    with pytest.raises(Exception, match="one length"):
        compressed(spark.createDataFrame([(1, [1.0] * 5, 1, "", 1)], SCHEMA), CODING)
    with pytest.raises(Exception, match="too large"):
        compressed(spark.createDataFrame([(1, [1e30] * 4, 1, "", 1)], SCHEMA), CODING)
