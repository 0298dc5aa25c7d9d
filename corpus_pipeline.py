"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage works on all rows that the one
before it kept, and its result is written to the session's shared folder and
read again, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from riverscore.llm.packing import packed_documents
from riverscore.llm.repetition import keep_good_texts
from riverscore.llm.secret_scan import redact_texts
from riverscore.llm.text_duplicates import keep_one_of_each
from riverscore.llm.toxicity import judged_chain, keep_civil_texts
from riverscore.sources.workspace import shared_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out texts that are too short or mostly repeat themselves."""
    return keep_good_texts(docs)


def civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic texts, by a model trained on the judged documents of ``sf_dir``."""
    return keep_civil_texts(docs, judged_chain(spark, sf_dir))


def unique(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder."""
    return redact_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Plan training sequences: where each piece of each document goes."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", civil),
    ("n-gram Jaccard join", unique),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = f"{shared_dir(spark)}/riverscore/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
