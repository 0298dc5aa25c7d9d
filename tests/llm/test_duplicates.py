from __future__ import annotations

import random
import re

import numpy as np

from riverscore.llm import text_duplicates
from riverscore.llm.components import components
from riverscore.llm.signature_tree import SimilarSets
from riverscore.llm.text_duplicates import Similarity, keep_one_of_each, link_texts, min_hashes, shingles
from riverscore.llm.vector_duplicates import Hashing, link_vectors


def grouped(nodes, links) -> dict:
    """Smallest node reachable from each."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components(spark):
    chosen = random.Random(2)
    edges = [(chosen.randint(0, 80), chosen.randint(0, 80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)]
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [(a, b) for a, b in edges if a != b]
    assert found == grouped({node for edge in edges for node in edge}, edges)
    assert components(spark.createDataFrame([(1, 1)], "a long, b long").limit(0)).count() == 0


def test_signature_tree_equals_comparison_of_all_pairs():
    chosen = np.random.default_rng(4)
    sets = []
    for _ in range(60):
        base = chosen.integers(0, 2**63, 100).astype(np.uint64)
        for _ in range(chosen.integers(1, 6)):
            changed = base.copy()
            changed[: chosen.integers(0, 20)] ^= np.uint64(chosen.integers(1, 2**40))
            sets.append(np.unique(changed))
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - n)
    ]
    assert dict(enumerate(SimilarSets(sets, 80).group.tolist())) == grouped(range(len(sets)), links)
    sides = np.arange(len(sets)) % 2
    across = [(i, j) for i, j in links if sides[i] != sides[j]]
    assert dict(enumerate(SimilarSets(sets, 80, sides).group.tolist())) == grouped(range(len(sets)), across)


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_linked_texts_equal_comparison_of_all_pairs(spark):
    chosen = random.Random(8)
    shared = [f"s{i}" for i in range(50)]
    texts = [None, "", "  ", "one two", "One  TWO", "a b c d e", "É x", "é x", " ".join(map(str, range(40_000)))]
    for group in range(25):
        words = [f"w{group}_{i}" for i in range(chosen.choice([6, 30, 120]))] + shared * (group % 3 == 0)
        for _ in range(chosen.randint(1, 6)):
            copy = words[:]
            for _ in range(chosen.randint(0, 3)):
                copy[chosen.randrange(len(copy))] = f"edit{chosen.random()}"
            texts.append(" ".join(copy))
    texts += ["the same text in many rows, six words"] * 40
    rows = spark.createDataFrame([(i, x, "no") for i, x in enumerate(texts)], "doc_id long, text string, component_id string")
    sets = [shingle_set(text) for text in texts]
    links = [
        (i, j)
        for i, one in enumerate(sets)
        for j, two in enumerate(sets[:i])
        if one and two and 100 * len(one & two) >= 80 * len(one | two)
    ]
    expected = grouped(range(len(texts)), links)
    for block in (2048, 4):
        found = link_texts(rows, Similarity(block=block)).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), expected[i]) for i in expected}
    kept = keep_one_of_each(rows)
    assert {row["doc_id"] for row in kept.collect()} == set(expected.values()) and kept.columns == rows.columns
    assert link_texts(rows.limit(0)).count() == 0


def test_chain_of_loosely_similar_texts_is_not_compared_in_all_pairs(spark):
    # Each text shares 65 % of its shingles with the next one, so candidate keys connect all of them.
    texts = [" ".join(f"w{20 * i + j}" for j in range(100)) for i in range(400)]
    rows = [(i, min_hashes(shingles(text), Similarity()).tolist()) for i, text in enumerate(texts)]
    keyed = text_duplicates._shared_keys(spark.createDataFrame(rows, "id long, keys array<long>"))
    assert keyed.select("id").distinct().count() > 390
    none = spark.createDataFrame([], "id long, group long")
    work = text_duplicates._at_fullest_key(keyed, 2048).union(text_duplicates._across_groups(keyed, none, 2048))
    sizes = [row["count"] for row in work.groupBy("work").count().collect()]
    assert max(sizes) < 10 and sum(n * (n - 1) / 2 for n in sizes) < 0.1 * 400 * 399 / 2
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert link_texts(table).where("doc_id != component_id").count() == 0


def test_known_groups_are_not_compared_again():
    sets = [np.arange(100 * i, 100 * i + 50, dtype=np.uint64) for i in range(4)]
    sets.append(sets[3])
    assert SimilarSets(sets, 80, known=np.array([7, 5, 7, 1, 2])).group.tolist() == [0, 1, 0, 3, 3]


def test_linked_vectors_equal_comparison_of_all_pairs(spark):
    chosen = np.random.default_rng(6)
    rows = []
    for _ in range(30):
        centre = chosen.standard_normal(16)
        rows += [(centre + 0.04 * chosen.standard_normal(16)).tolist() for _ in range(chosen.integers(1, 6))]
    rows += [rows[0]] * 30 + [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    labels = [None if i % 29 == 28 else i % 2 for i in range(len(rows))]
    table = spark.createDataFrame(
        [(i, x, label, "x") for i, (x, label) in enumerate(zip(rows, labels))], "vec_id long, embedding array<double>, label int, vector string"
    )

    def cosine(a, b) -> float:
        if not a or not b or len(a) != len(b) or None in a or None in b or not np.isfinite([a, b]).all():
            return -1.0
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return float(np.dot(a, b) / size) if size else -1.0

    links = [
        (i, j)
        for i in range(len(rows))
        for j in range(i)
        if labels[i] is not None and labels[i] == labels[j] and cosine(rows[i], rows[j]) >= 0.93
    ]
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows))
    expected = grouped(range(len(rows)), links)
    for block in (1024, 3):
        found = link_vectors(table, hashing=Hashing(tables=40, planes=6, block=block)).collect()
        assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
            i: (counts[i], low, low == i) for i, low in expected.items()
        }
    assert link_vectors(table.limit(0)).count() == 0
