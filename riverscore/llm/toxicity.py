"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other; each model also sees the
probabilities of the categories before it. In training these come from models
that haven't seen the row, as they will in use. Features say whether a word, or
the beginning of one, occurs in the text: insults keep their stem in all forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riverscore.llm.batches import filter_texts, keyed_text, map_texts, text_slices
from riverscore.sources.workspace import shared_dir

_TERMS = re.compile(r"[^\W\d_]+|[^\w\s]{2,}").findall
_STEMS = (4, 5, 6, 7)

#: Judged categories of the labels table, in the order of the chain.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


@dataclass(frozen=True)
class Training:
    """Bounds of the training, which takes place in one process."""

    #: Labelled rows to learn from, drawn by a hash of their key.
    rows: int = 20_000
    #: Features per category, those that tell most.
    features: int = 2_000
    #: Standard deviations by which a feature must be more frequent in the category.
    least_evidence: float = 4.0
    folds: int = 4
    steps: int = 200
    #: Missed texts that weigh as much as one text taken wrongly.
    false_alarm: float = 5.0


def features_of(text: str) -> set[str]:
    """Words of a text in lower case, and their beginnings (marked by ``^``)."""
    found = set()
    for word in set(_TERMS(text.lower())):
        found.add(word)
        found.update("^" + word[:size] for size in _STEMS if len(word) >= size)
    return found


def _fit(
    rows: np.ndarray, columns: np.ndarray, known: np.ndarray, target: np.ndarray, width: int, steps: int
) -> np.ndarray:
    """Weights of a logistic regression: features, earlier probabilities, constant."""
    size = len(target)
    weights, seen = np.zeros(width + known.shape[1] + 1), np.full(width + known.shape[1] + 1, 1e-8)
    for _ in range(steps):
        error = _probability(rows, columns, known, weights, size) - target
        slope = np.r_[np.bincount(columns, weights=error[rows], minlength=width), error @ known, error.sum()]
        slope[:-1] += weights[:-1]
        seen += slope * slope
        weights -= 0.3 * slope / np.sqrt(seen)
    return weights


def _probability(
    rows: np.ndarray, columns: np.ndarray, known: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    width = len(weights) - known.shape[1] - 1
    score = np.bincount(rows, weights=weights[columns], minlength=size) + known @ weights[width:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _limit(probability: np.ndarray, target: np.ndarray, false_alarm: float) -> float:
    """The probability from which on a text counts as in the category.

    Few labels make for cautious models, whose probabilities stay low, so the
    limit is where texts that a model hasn't seen are told apart best. It is
    at most one half.
    """
    order = np.argsort(-probability, kind="stable")
    ranked = probability[order]
    gain = np.cumsum(np.where(target[order] > 0, 1.0, -false_alarm))
    ends = np.flatnonzero(np.r_[ranked[1:] < ranked[:-1], True][: len(ranked)])
    if not len(ends) or gain[ends].max() <= 0:
        return 0.5
    return min(0.5, float(ranked[ends[np.argmax(gain[ends])]]))


@dataclass
class Chain:
    """Trained models of the ``categories``, in order, and the limits from which on they apply."""

    categories: list[str]
    place: dict[str, int]
    models: list[np.ndarray]
    limits: list[float]

    def sparse(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every feature that the chain knows."""
        place, rows, columns = self.place, [], []
        for row, text in enumerate(texts):
            found = set()
            for word in set(_TERMS((text or "").lower())):
                if word in place:
                    found.add(place[word])
                for size in _STEMS:
                    if len(word) < size:
                        break
                    if (at := place.get("^" + word[:size])) is not None:
                        found.add(at)
            rows += [row] * len(found)
            columns += found
        return np.array(rows, dtype=np.int64), np.array(columns, dtype=np.int64)

    def predict(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probability of each category (columns) for each text."""
        rows, columns = self.sparse(texts)
        known = np.zeros((len(texts), 0))
        for model in self.models:
            known = np.c_[known, _probability(rows, columns, known, model, len(texts))]
        return known

    def train(self, rows: np.ndarray, columns: np.ndarray, targets: np.ndarray, training: Training) -> None:
        """Fit the models, with rows dealt to folds for the probabilities that later models see."""
        fold = np.arange(len(targets)) % training.folds
        known, width = np.zeros((len(targets), 0)), len(self.place)

        def part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            inside = chosen[rows]
            return (np.cumsum(chosen) - 1)[rows[inside]], columns[inside], known[chosen]

        for target in targets.T:
            judged = ~np.isnan(target)
            apart = np.zeros(len(target))
            for one in range(training.folds):
                model = _fit(*part(judged & (fold != one)), target[judged & (fold != one)], width, training.steps)
                held = fold == one
                apart[held] = _probability(*part(held), model, int(held.sum()))
            self.models.append(_fit(*part(judged), target[judged], width, training.steps))
            self.limits.append(_limit(apart[judged], target[judged], training.false_alarm))
            known = np.c_[known, apart]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    training: Training = Training(),
    key: str = "doc_id",
    text: str = "text",
) -> Chain:
    """Learn from the rows of ``docs`` whose key has labels.

    ``labels`` has ``key`` and a column of 0, 1 or null for each category; rows
    without any label are left out. With no labelled rows the chain gives every
    text the same probability.
    """
    shared_dir(docs.sparkSession)
    judged = labels.select(key, *(F.col(name).cast("double").alias(name) for name in categories))
    judged = judged.where(F.coalesce(*categories).isNotNull() & F.col(key).isNotNull()).dropDuplicates([key])
    sample = judged.orderBy(F.xxhash64(key), key).limit(training.rows)
    rows = keyed_text(docs, key, text).join(F.broadcast(sample), key).select(F.col(text).alias("text"), *categories).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = [part.column(name).to_pylist() for name in categories]
            counts: list[Counter] = [Counter() for _ in range(2 * len(categories))]
            for row, found in enumerate(map(features_of, (x or "" for x in part.column("text").to_pylist()))):
                for place, value in enumerate(values):
                    if value[row] is not None:
                        counts[2 * place + int(value[row] > 0)].update(found)
            names = list(set().union(*counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([c[n] for n in names], pa.int64()) for c in counts)],
                names=["feature", *(f"n{i}" for i in range(len(counts)))],
            )

    places = range(2 * len(categories))
    counted = rows.mapInArrow(count, "feature string, " + ", ".join(f"n{i} long" for i in places))
    counted = counted.groupBy("feature").agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in places)).persist()
    totals = rows.agg(*(F.sum((F.col(name) == value).cast("long")) for name in categories for value in (0, 1))).first()
    chosen: dict[str, None] = {}
    for place in range(len(categories)):
        without, within = (totals[2 * place + i] or 1 for i in (0, 1))
        share = (F.col(f"n{2 * place}") + F.col(f"n{2 * place + 1}")) / (without + within)
        evidence = F.try_divide(
            F.col(f"n{2 * place + 1}") / within - F.col(f"n{2 * place}") / without,
            F.sqrt(share * (1 - share) * (1 / without + 1 / within)),
        )
        best = counted.select("feature", evidence.alias("evidence")).where(F.col("evidence") >= training.least_evidence)
        top = best.orderBy(F.desc("evidence"), "feature").limit(training.features).collect()
        chosen.update(dict.fromkeys(row["feature"] for row in top))
    counted.unpersist()
    chain = Chain(list(categories), {feature: at for at, feature in enumerate(chosen)}, [], [])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = [[] for _ in range(part.num_rows)]
            for row, column in zip(*(x.tolist() for x in chain.sparse(part.column("text").to_pylist()))):
                found[row].append(column)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), *(part.column(name) for name in categories)],
                names=["found", *categories],
            )

    seen = rows.mapInArrow(look, "found array<int>, " + ", ".join(f"`{name}` double" for name in categories)).toPandas()
    sizes = seen["found"].map(len).to_numpy(np.int64)
    chain.train(
        np.repeat(np.arange(len(seen)), sizes),
        np.concatenate([np.empty(0, dtype=np.int64), *seen["found"]]).astype(np.int64),
        seen[list(categories)].to_numpy(np.float64),
        training,
    )
    return chain


def score_texts(docs: DataFrame, chain: Chain, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The probability of each category for every row. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def run(_: list, texts: list[str | None]) -> dict[str, np.ndarray]:
        return dict(zip(shared.value.categories, shared.value.predict(texts).T))

    return map_texts(keyed_text(docs, key, text), run, ", ".join(f"`{name}` double" for name in chain.categories))


def keep_civil_texts(docs: DataFrame, chain: Chain, category: str = "toxic", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose probability of ``category`` is below its limit."""
    shared, place = docs.sparkSession.sparkContext.broadcast(chain), chain.categories.index(category)
    limit = chain.limits[place]
    return filter_texts(docs, lambda texts: shared.value.predict(texts)[:, place] < limit, text)


def judged_chain(spark: SparkSession, data_dir: str) -> Chain:
    """A chain trained on the judged documents of ``data_dir``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "doc_id", *(f"CAST({rule} AS INT) AS {name}" for name, rule in CATEGORIES.items())
    )
    return train_chain(spark.read.parquet(f"{data_dir}/documents.parquet"), labels, list(CATEGORIES))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, after training on those that people have judged."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chain = judged_chain(spark, data_dir)
    limit = chain.limits[chain.categories.index("toxic")]
    return score_texts(docs, chain).withColumn("is_toxic", F.col("toxic") >= limit)
