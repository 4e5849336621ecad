"""Corpus statistics over the book reviews: delivery audit and bounded-memory summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators import sketches
from topicforge.plans import tables
from topicforge.plans.reviews import cleaned_token_table, current_review_rows, lenient_tokens

QUANTILES = [0.5, 0.9, 0.99]


def delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids delivered more than once: rows, versions, first and last load, text change.

    A null text differs from every other.
    """
    book = tables.book_reviews(spark, folder).select("review_id", "loaded_at", "review_text")
    text = F.col("review_text")
    grouped = book.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count(text).alias("_nonnull"),
        F.min(text).alias("_least"),
        F.max(text).alias("_most"),
    )
    several_texts = F.col("_least") != F.col("_most")
    null_and_text = (F.col("_nonnull") > 0) & (F.col("_nonnull") < F.col("n_rows"))
    return grouped.where(F.col("n_rows") > 1).select(
        "review_id", "n_rows", "n_versions", "first_loaded", "last_loaded",
        (F.coalesce(several_texts, F.lit(False)) | null_and_text).alias("text_changed"),
    )


def _current_products(spark: SparkSession, folder: str) -> DataFrame:
    """(asin, c): the products and how many current reviews they have, with or without text."""
    current = current_review_rows(tables.book_reviews(spark, folder), ["review_id", "asin", "loaded_at"])
    return current.groupBy("asin").agg(F.count(F.lit(1)).alias("c"))


def approx_term_frequencies(spark: SparkSession, folder: str, phi: float = 0.001, eps: float = 0.0005) -> DataFrame:
    """Frequent cleaned terms with counts accurate to eps x N, from bounded per-task summaries."""
    return sketches.frequent_terms(lenient_tokens(spark, folder), "tokens", phi, eps)


def approx_product_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: exact current reviews with text and approximate distinct cleaned terms.

    Products whose current reviews have no text get 0 for both.
    """
    counted = sketches.distinct_terms_per_group(lenient_tokens(spark, folder, ["asin"]), "asin")
    products = _current_products(spark, folder).select("asin")
    return products.join(counted, "asin", "left").fillna(0, ["n_reviews", "est_terms"])


def approx_review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of cleaned review length, overall and for the busiest product."""
    tokens = cleaned_token_table(spark, folder, ["asin"])
    lengths = tokens.select("asin", F.size("tokens").alias("n"))
    busiest = _current_products(spark, folder).orderBy(F.col("c").desc(), F.col("asin")).first()
    rows = []
    scopes = [("all", lengths)]
    if busiest is not None:
        scopes.append((busiest["asin"], lengths.where(F.col("asin") == busiest["asin"])))
    for scope, df in scopes:
        n, values = sketches.length_quantiles(df, "n", QUANTILES)
        rows.extend((scope, q, n, v) for q, v in zip(QUANTILES, values))
    return spark.createDataFrame(rows, "scope string, q double, n_reviews bigint, value bigint")


# Reference SQL (DuckDB) for the delivery audit.
DELIVERY_AUDIT_SQL = r"""
SELECT review_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       (count(DISTINCT review_text) + CASE WHEN count(review_text) < count(*) THEN 1 ELSE 0 END) > 1 AS text_changed
FROM book_reviews GROUP BY review_id HAVING count(*) > 1
"""
