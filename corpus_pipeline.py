"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables; all but the last return documents with all their
columns.  ``run`` writes what each stage returns, so that a later stage reads a
finished table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from topicforge.llm.exact_dedup import without_duplicates
from topicforge.llm.ngram_join import without_near_duplicates
from topicforge.llm.packing import pack_documents
from topicforge.llm.queries import END_ID, WORD_BPE, fold
from topicforge.llm.repetition import without_repetitive
from topicforge.llm.toxicity import without_toxic
from topicforge.runtime import store


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents; a third of the labels stays unseen, to measure the result with."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").where(fold(3) != 1)
    return without_toxic(docs, labels)


def repetition(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out very short documents and those that mostly repeat themselves."""
    return without_repetitive(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return without_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs, words=5, percent=80)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096, and return them with their places."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), END_ID, with_ids=True)


STAGES = [
    ("toxicity", toxicity),
    ("repetition", repetition),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
