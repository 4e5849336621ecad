"""Term statistics and vocabularies.

All statistics are hash aggregations keyed by term with map-side partial
aggregation, so frequent terms are pre-combined inside each task before the
shuffle and a hot term never gathers its raw occurrences in one place.
Vocabularies are numbered by a parallel two-phase numbering, not a global
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.runtime import number_rows

# Largest vocabulary a topic model may use.
MAX_VOCABULARY = 1_500_000


def term_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, term_count): occurrences of each term, repeats within a document included."""
    return (
        tokens.select(F.explode(tokens_col).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("term_count"))
    )


def document_frequency(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(term, term_count, doc_freq) in one pass.

    Every occurrence contributes (1, 0) and every distinct term of a document
    contributes (0, 1); both are summed by term, so documents are never
    regrouped and only per-task partial sums are shuffled.
    """
    marks = F.concat(
        F.transform(tokens_col, lambda t: F.struct(t.alias("term"), F.lit(1).alias("tf"), F.lit(0).alias("df"))),
        F.transform(
            F.array_distinct(tokens_col),
            lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(1).alias("df")),
        ),
    )
    return (
        tokens.select(F.inline(marks))
        .groupBy("term")
        .agg(F.sum("tf").cast("bigint").alias("term_count"), F.sum("df").cast("bigint").alias("doc_freq"))
    )


def ranked_vocabulary(counts: DataFrame, drop_rarest: int = 1) -> DataFrame:
    """(term_id, term, term_count) by descending count, ties by term; the rarest omitted."""
    numbered = number_rows(
        counts.select("term", "term_count"), [F.col("term_count").desc(), F.col("term").asc()], "term_id"
    )
    total = numbered.count()
    keep = max(total - drop_rarest, 0)
    return numbered.where(F.col("term_id") < keep).select(
        F.col("term_id").cast("int").alias("term_id"), "term", "term_count"
    )


def pruned_vocabulary(
    doc_freq: DataFrame, min_df: int = 2, max_size: int = MAX_VOCABULARY
) -> DataFrame:
    """(term_id, term, term_count, doc_freq): terms in >= min_df documents, most frequent first, capped."""
    kept = doc_freq.where(F.col("doc_freq") >= min_df)
    numbered = number_rows(kept, [F.col("term_count").desc(), F.col("term").asc()], "term_id")
    return numbered.where(F.col("term_id") < max_size).select(
        F.col("term_id").cast("int").alias("term_id"), "term", "term_count", "doc_freq"
    )
