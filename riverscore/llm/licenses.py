"""License notices in texts, found by voting on diagonals.

Every pair of neighbouring words of a text is joined by its hash to the places
where license notices have that pair. Where a text repeats a notice, all its
pairs have the same distance between their places in the text and in the notice:
they lie on one diagonal. A word too many or too few moves the rest of a notice to
a neighbouring diagonal, so neighbours are merged before a span is judged by the
share of the notice that it holds. Only Spark's own functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

# Phrases that count wherever their words stand one after another, with their labels.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# More phrases and the usual notices of licenses, with their labels.
NOTICES = (
    ("affero general public license", "agpl"),
    ("apache license", "apache"),
    ("bsd license", "bsd"),
    ("cc by nc", "cc-by-nc"),
    ("cc by nd", "cc-by-nd"),
    ("cc by sa", "cc-by-sa"),
    ("creative commons attribution", "cc-by"),
    ("isc license", "isc"),
    ("lesser general public license", "lgpl"),
    ("mit license", "mit"),
    ("mozilla public license", "mpl"),
    (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files to deal in the software without restriction",
        "mit",
    ),
    (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
        "isc",
    ),
    ("public domain dedication", "public-domain"),
    (
        "redistribution and use in source and binary forms with or without modification are permitted provided that"
        " the following conditions are met",
        "bsd",
    ),
    ("this is free and unencumbered software released into the public domain", "public-domain"),
)

#: A word: no ASCII character but letters and digits. Upper-case ASCII letters are lowered first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Matching:
    """How much of a notice a text must hold."""

    #: Notices of at most this many words must be there word by word.
    short: int = 5
    #: Word pairs that a diagonal needs to count for a longer notice, so that 'of the' alone doesn't.
    votes: int = 3
    #: Diagonals at most this many words apart belong to one span.
    slack: int = 3
    #: Share of a longer notice's word pairs that a span must hold.
    share: float = 0.7


def _with_words(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by its words in order (``one``), and each word's next one (``two``)."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = rows.withColumn("one", F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).drop("text")
    return split.withColumn("two", F.slice("one", 2, F.greatest(F.size("one"), F.lit(1))))


def _pairs(rows: DataFrame) -> DataFrame:
    """One row per word of :func:`_with_words`, with the next one; the last has null there.

    A text without words keeps one row.
    """
    others = [c for c in rows.columns if c not in ("one", "two")]
    placed = rows.select(*others, F.posexplode_outer(F.arrays_zip("one", "two")).alias("place", "pair"))
    return placed.select(*others, "place", "pair.one", "pair.two", F.xxhash64("pair.one", "pair.two").alias("gram"))


def notice_pairs(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """Where each word pair stands in the notices (text and label), which have 2 to 64 words."""
    listed = F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(t).alias("text"), F.lit(l).alias("label")) for n, (t, l) in enumerate(notices)])
    split = _with_words(spark.range(1).select(F.inline(listed))).withColumn("pairs", F.size("one") - 1)
    return _pairs(split).where("two IS NOT NULL")


def license_spans(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = PHRASES + NOTICES,
    matching: Matching = Matching(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find license notices in whole texts.

    One row per row of ``docs``, repeated rows and keys included: ``key``,
    ``n_words``, and ``spans``, a sorted list of ``start``, ``end``, ``notice``,
    ``label`` and ``share``. Words are counted from 0 and ``end`` is exclusive;
    ``notice`` is the place in ``notices``, and ``share`` how much of it the span
    holds. A null text is an empty one: no words and no spans. Spans may overlap:
    'cc by nc' holds 'cc by' too.
    """
    read = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{key}`").alias("key"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"),
    )
    pairs = _pairs(_with_words(read).withColumn("n_words", F.size("one").cast("long")))
    known = notice_pairs(docs.sparkSession, notices).withColumnRenamed("place", "at")
    of_text = ("row", "key", "n_words")
    of_notice = ("notice", "label", "pairs")
    # The first word stays whether it votes or not, so that each text has a row.
    votes = (
        pairs.join(known, ["gram", "one", "two"], "left")
        .where("notice IS NOT NULL OR coalesce(place, 0) = 0")
        .withColumn("diagonal", F.col("place") - F.col("at"))
        .repartition("row")
    )
    diagonals = votes.groupBy(*of_text, *of_notice, "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("seen"), F.min("place").alias("start"), F.max("place").alias("last")
    )
    short = F.col("pairs") < matching.short
    enough = F.bit_count("seen") >= F.when(short, F.col("pairs")).otherwise(matching.votes)
    near = F.col("diagonal") - F.lag("diagonal").over(Window.partitionBy("row", "notice").orderBy("diagonal")) <= matching.slack
    spans = (
        diagonals.withColumn("notice", F.when(enough, F.col("notice")))
        .withColumn("new", F.when(~short & near, 0).otherwise(1))
        .withColumn("span", F.sum("new").over(Window.partitionBy("row", "notice").orderBy("diagonal")))
        .groupBy(*of_text, *of_notice, "span")
        .agg(F.bit_or("seen").alias("seen"), F.min("start").alias("start"), (F.max("last") + 2).alias("end"))
        .withColumn("share", F.bit_count("seen") / F.col("pairs"))
    )
    held = F.col("notice").isNotNull() & (F.col("share") >= matching.share)
    found = F.collect_list(F.when(held, F.struct("start", "end", "notice", "label", "share")))
    return spans.groupBy(*of_text).agg(F.array_sort(found).alias("spans")).select(F.col("key").alias(key), "n_words", "spans")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names, and where its plain license phrases stand."""
    found = license_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain = F.filter("spans", lambda s: s["notice"] < len(PHRASES))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform("plain", lambda s: s["start"].cast("long"))
    return found.withColumn("plain", plain).select(
        "doc_id",
        "n_words",
        F.size("plain").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(F.col("plain")).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
