"""Terms that set one group of documents apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.runtime import store


def likelihood_ratio(both: Column, group: Column, term: Column, total: Column) -> Column:
    """Twice the sum of O * ln(O / E) over the four cells of documents in the group or not, with the term or not."""

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(0.0)

    return 2 * (
        cell(both, group, term)
        + cell(group - both, group, total - term)
        + cell(term - both, total - group, term)
        + cell(total - group - term + both, total - group, total - term)
    )


def group_keywords(docs: DataFrame, group: str, tokens: str, n: int = 10) -> DataFrame:
    """The ``n`` terms of each group with the largest likelihood ratio, among those more common in it than elsewhere.

    Returns group, rank from 1, term, n_docs (the group's documents with the
    term) and score.  Counts are added up within tasks first, and each task
    keeps only its best terms of a group, so a large group is no burden.
    """
    counts = docs.select(group, F.explode(F.array_distinct(tokens)).alias("term")).groupBy(group, "term").agg(F.count("*").alias("both"))
    counts = store(counts, "group-terms")
    sizes = docs.groupBy(group).agg(F.count("*").alias("size"))
    terms = counts.groupBy("term").agg(F.sum("both").alias("with_term"))
    total = F.lit(float(docs.count()))
    both, size, with_term = (F.col(c).cast("double") for c in ("both", "size", "with_term"))
    more_common = (size < total) & (both * (total - size) > (with_term - both) * size)
    scored = counts.join(terms, "term").join(sizes, group).where(more_common)
    scored = scored.select(group, "term", F.col("both").alias("n_docs"), likelihood_ratio(both, size, with_term, total).alias("score"))
    best = Window.partitionBy(group).orderBy(F.desc("score"), "term")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select(group, "rank", "term", "n_docs", "score")
