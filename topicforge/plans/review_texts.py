"""Jobs that mend, condense or type the reviews themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.cleaning import StopLists, StopTables, clean_lenient, stop_data
from topicforge.operators.digests import covering_sentences, sentences
from topicforge.operators.records import calendar_date, distinct_records, star_rating, trimmed
from topicforge.operators.spelling import corrections, replace_terms
from topicforge.operators.vocabulary import term_counts
from topicforge.plans import tables
from topicforge.plans.reviews import cleaned_token_table, current_texts
from topicforge.runtime import new_work_dir, store


def typed_reviews(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Write the product reviews as typed, distinct records, and return them.

    ``out_dir`` gets the table ``reviews`` and, as ``unreadable``, the values
    that are not blank and could not be read: line_no, column and value.
    """
    records = distinct_records(reviews.select("line_no", "product_id", "rating", "title", "review", "posted"), "line_no")
    typed = records.withColumns({"stars": star_rating(F.col("rating")), "posted_on": calendar_date(F.col("posted"))})
    unread = [
        F.when(F.col(read).isNull() & (trimmed(F.col(raw)) != ""), F.struct(F.lit(raw).alias("column"), F.col(raw).alias("value")))
        for raw, read in (("rating", "stars"), ("posted", "posted_on"))
    ]
    columns = ["line_no", "product_id", "stars", "posted_on", "title", "review", "n_copies"]
    typed.select(*columns, F.array_compact(F.array(*unread)).alias("unread")).write.parquet(f"{out_dir}/reviews")
    table = reviews.sparkSession.read.parquet(f"{out_dir}/reviews")
    table.select("line_no", F.inline("unread")).write.parquet(f"{out_dir}/unreadable")
    return table.select(*columns)


def typed_product_reviews(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Product reviews with ratings as numbers and dates as dates, each record once."""
    return typed_reviews(tables.product_reviews(spark, folder), out_dir or new_work_dir(spark, "typed-reviews"))


def correct_misspellings(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """The cleaned reviews with rare misspellings replaced by the frequent word they stand for.

    The corrections and both counts are kept in ``table_path``, a new folder unless given.
    """
    reviews = cleaned_token_table(spark, folder)
    counts = store(term_counts(reviews).select("term", F.col("term_count").alias("n")), "term-counts")
    path = table_path or new_work_dir(spark, "corrections")
    corrections(counts).write.mode("errorifexists").parquet(path)
    return replace_terms(reviews, "review_id", "tokens", spark.read.parquet(path))


def review_digest(reviews: DataFrame, stops: StopLists | StopTables, n: int = 5) -> DataFrame:
    """Up to ``n`` sentences for each asin that cover what most of its reviews (review_id, asin, review_text) mention."""
    split = reviews.select("asin", "review_id", F.posexplode(sentences(F.col("review_text"))).alias("at", "sentence"))
    keyed = split.select("asin", F.struct("review_id", "at").alias("place"), "sentence")
    cleaned = clean_lenient(keyed, stops, "place", "sentence", raw_texts=reviews.select(F.col("review_text").alias("sentence")))
    worded = store(cleaned.select("asin", "place.*", F.array_distinct("tokens").alias("words")), "sentence-words")
    chosen = covering_sentences(worded, "asin", "review_id", n)
    texts = reviews.select("review_id", "review_text").join(chosen, "review_id")
    return texts.select("asin", "rank", "review_id", sentences(F.col("review_text"))[F.col("at")].alias("sentence"), "value")


def product_review_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's reviews in up to five of their own sentences."""
    reviews = store(current_texts(tables.book_reviews(spark, folder), ["asin"]), "current-texts")
    return review_digest(reviews, stop_data(tables.stop_terms(spark, folder)))


# Reference SQL (DuckDB) of the typed product reviews.
TYPED_PRODUCT_REVIEWS_SQL = r"""
WITH records AS (
  SELECT min(line_no) AS line_no, product_id, title, review, count(*) AS n_copies,
    regexp_replace(rating, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS r,
    regexp_replace(posted, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS p
  FROM product_reviews GROUP BY product_id, title, review, rating, posted
)
SELECT line_no, product_id,
  CASE WHEN regexp_full_match(r, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(r AS DOUBLE) BETWEEN 1 AND 5 THEN TRY_CAST(r AS DOUBLE) END AS stars,
  CASE
    WHEN regexp_full_match(p, '\d{4}-\d{2}-\d{2}(T00:00:00Z)?') THEN TRY_CAST(p[1:10] AS DATE)
    WHEN regexp_full_match(p, '\d{2}/\d{2}/\d{4}') THEN TRY_CAST(p[7:10] || '-' || p[1:2] || '-' || p[4:5] AS DATE)
    WHEN regexp_full_match(p, '\d{8}') THEN TRY_CAST(p[1:4] || '-' || p[5:6] || '-' || p[7:8] AS DATE)
  END AS posted_on,
  title, review, n_copies
FROM records
"""
