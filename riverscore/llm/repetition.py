"""Quality rules: reject texts that mostly repeat themselves.

Repeats are found with a suffix array over the words of each text. The longest
prefix that a suffix shares with a neighbour in the array is the longest
passage starting there that occurs again in the text; these passages are the
text's maximal repeated substrings. Their union gives the repeated share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riverscore.llm.batches import filter_texts, keyed_text, map_texts

_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits within which a text is kept."""

    #: Words that a text has at least.
    least_words: int = 50
    #: Percent of words in three-word windows that occur more than once.
    most_repeat_percent: int = 50
    #: Words of a passage from which on its repeats count.
    passage_words: int = 8
    #: Percent of words inside repeated passages.
    most_covered_percent: int = 40
    #: Percent of words that the longest repeated passage has.
    most_longest_percent: int = 25


def longest_repeats(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and
    occurs elsewhere in the same text.

    ``codes`` numbers the words of several texts in a row, ``sizes`` has the
    words of each text. The suffixes of all texts are sorted at once by prefix
    doubling; only those still tied are sorted again.
    """
    total = len(codes)
    longest = np.zeros(total, dtype=np.int64)
    if total < 2:
        return longest
    text = np.repeat(np.arange(len(sizes)), sizes)
    end = np.repeat(np.cumsum(sizes), sizes)
    keys = text * (int(codes.max()) + 1) + codes
    old = np.zeros(total, dtype=np.int64)
    tied, span, levels = np.arange(total), 1, []
    while True:
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        at = np.arange(len(tied))
        first = np.r_[True, keys[1:] != keys[:-1]]
        group = np.r_[True, old[tied[1:]] != old[tied[:-1]]]
        # A rank is the place in the suffix array where the group of equal prefixes begins.
        rank = old.copy()
        rank[tied] += np.maximum.accumulate(np.where(first, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank)
        alone = first & np.r_[first[1:], True]
        tied, old = tied[~alone], rank
        if not len(tied):
            break
        beyond = tied + span
        following = np.where(beyond < end[tied], rank[np.minimum(beyond, total - 1)] + 1, 0)
        keys = rank[tied] * (total + 1) + following
        span *= 2
    suffixes = np.empty(total, dtype=np.int64)
    suffixes[old] = np.arange(total)
    one, two = suffixes[:-1], suffixes[1:]
    pairs = np.flatnonzero(levels[0][one] == levels[0][two])
    one, two = one[pairs], two[pairs]
    common = np.zeros(len(pairs), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = one + common, two + common
        inside = (a < end[one]) & (b < end[two])
        same = levels[level][np.minimum(a, total - 1)] == levels[level][np.minimum(b, total - 1)]
        common += np.where(inside & same, 1 << level, 0)
    longest[one] = common
    longest[two] = np.maximum(longest[two], common)
    return longest


def _covered(longest: np.ndarray, least: int, width: int | None = None) -> np.ndarray:
    """Whether each word lies in a passage of ``least`` words or more that is repeated."""
    at = np.arange(len(longest))
    reach = np.where(longest >= least, at + (longest if width is None else width), 0)
    return np.maximum.accumulate(reach) > at if len(at) else at > 0


def measure(texts: list[str | None], rules: QualityRules) -> dict[str, np.ndarray]:
    """Measures and verdicts for a list of texts; a null text has no words."""
    raw = [(text or "").encode() for text in texts]
    words = [text.split() for text in raw]
    flat = [word for split in words for word in split]
    number = dict(zip(flat, range(len(flat))))
    codes = np.fromiter(map(number.__getitem__, flat), dtype=np.int64, count=len(flat))
    n_words = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    longest = longest_repeats(codes, n_words)
    ends = np.cumsum(n_words)

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(values)]
        return sums[ends] - sums[ends - n_words]

    lines = [[line for line in text.split(b"\n") if line.strip()] for text in raw]
    filled = np.flatnonzero(n_words)
    longest_repeat = np.zeros(len(texts), dtype=np.int64)
    if len(filled):
        longest_repeat[filled] = np.maximum.reduceat(longest, (ends - n_words)[filled])
    made = {
        "n_words": n_words,
        "word_chars": np.array(
            [len(text or "") - len(a) + len(b"".join(b)) for text, a, b in zip(texts, raw, words)], dtype=np.int64
        ),
        "n_symbols": np.array([len(a) - len(a.translate(None, _SYMBOLS)) for a in raw], dtype=np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": per_text(_covered(longest, 3, 3)),
        "covered_words": per_text(_covered(longest, rules.passage_words)),
        "longest_repeat": longest_repeat,
    }
    made["base_failed"] = (n_words < rules.least_words) | (
        100 * made["n_repeat_words"] > rules.most_repeat_percent * n_words
    )
    made["kept"] = ~(
        made["base_failed"]
        | (100 * made["covered_words"] > rules.most_covered_percent * n_words)
        | (100 * longest_repeat > rules.most_longest_percent * n_words)
    )
    return made


def quality_report(
    docs: DataFrame, rules: QualityRules = QualityRules(), key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Measures and the verdict ``kept`` for every row, repeated ones included.

    Words are what stands between ASCII white space. Null, empty and blank
    texts have no words and aren't kept.
    """
    return map_texts(
        keyed_text(docs, key, text),
        lambda _, texts: measure(texts, rules),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "covered_words long, longest_repeat long, base_failed boolean, kept boolean",
    )


def keep_good_texts(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with all their columns."""
    return filter_texts(docs, lambda texts: measure(texts, rules)["kept"], text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the corpus by the default rules."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
