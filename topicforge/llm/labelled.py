"""Bounded samples of labelled documents, for the classifiers to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.text import documents


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most ``most_rows`` labelled documents.

    They are the ones with the smallest hashes of doc_id.  Rows of ``labels``
    without a label or an id are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    picked = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    return documents(docs).join(F.broadcast(picked), "doc_id")
