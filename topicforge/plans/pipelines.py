"""End-to-end jobs that start from exported files and write their results.

* ``clean_lenient_reviews``: JSON Lines book reviews -> stored token table.
* ``prepare_strict_vectors``: CSV product reviews -> numbered documents, token
  lines, hashed counts, vocabulary and split count vectors.
* ``upsert_review_tokens``: merge a batch of deliveries into a token table.
* ``refresh_topic_model``: the scheduled refresh, restartable stage by stage.

Each takes input and output locations from the caller.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from topicforge.operators import topics
from topicforge.operators.cleaning import clean_lenient, stop_data
from topicforge.operators.corpus import REVIEW_SEED, drop_null_text, hash_split, latest_versions
from topicforge.operators.topics import TopicModel
from topicforge.operators.vectorize import count_vectors, with_vector
from topicforge.plans.online_topics import MIN_TERM_FREQ, online_run
from topicforge.plans import products, reviews
from topicforge.plans.products import prepare_strict_vectors_from
from topicforge.sources.reviews import read_csv_reviews, read_json_reviews
from topicforge.sources.stores import read_token_table, write_token_table
from topicforge.runtime import store
from topicforge.streaming import token_log


def clean_lenient_reviews(spark: SparkSession, json_path: str, stop_terms: DataFrame, table_path: str) -> DataFrame:
    """Read JSON review records (declared schema), keep each review's latest delivery with text,
    clean it leniently and write the token table (failing if it exists); returns the stored table.
    """
    stops = stop_data(stop_terms)
    records = read_json_reviews(spark, json_path, quarantine_path=f"{table_path}_quarantine")
    current = drop_null_text(latest_versions(records.select("review_id", "loaded_at", "review_text")), "review_text")
    tokens = clean_lenient(current, stops).select("review_id", "tokens")
    write_token_table(tokens, table_path)
    return read_token_table(spark, table_path)


def prepare_strict_vectors(spark: SparkSession, csv_path: str, stop_terms: DataFrame, out_dir: str) -> DataFrame:
    """Read the CSV export (header, quoted multi-line fields) and run the strict preparation."""
    products = store(read_csv_reviews(spark, csv_path), "product-reviews")  # one task reads a file with line breaks in its fields
    return prepare_strict_vectors_from(products, stop_data(stop_terms), out_dir)


def upsert_review_tokens(
    spark: SparkSession, base_rows: DataFrame, batch_rows: DataFrame, stop_terms: DataFrame, table_dir: str
) -> DataFrame:
    """Build a token table from ``base_rows``, merge ``batch_rows`` into it, return the current table.

    The merge is keyed by review_id with the latest loaded_at winning and
    null text deleting; applying the batch again changes nothing.
    """
    stops = stop_data(stop_terms)
    token_log.apply_batch(spark, table_dir, base_rows, stops, 0)
    token_log.apply_batch(spark, table_dir, batch_rows, stops, 1)
    return token_log.current_tokens(spark, table_dir)


def _stage(spark: SparkSession, run_dir: str, name: str, work: Callable[[], None]) -> None:
    """Do ``work`` unless an earlier call finished it; a marker written last says so.

    ``work`` overwrites what a stopped call may have left.
    """
    marker = f"{run_dir}/done/{name}"
    try:
        if spark.read.schema("stage string").json(marker).count():
            return
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    work()
    spark.createDataFrame([(name,)], "stage string").write.mode("overwrite").json(marker)


def refresh_topic_model(
    spark: SparkSession, table_dir: str, new_rows: DataFrame, stop_terms: DataFrame, run_dir: str, batch_id: int
) -> DataFrame:
    """Scheduled refresh in stages, each writing its output under ``run_dir``.

    1. merge the new deliveries into the token change log;
    2. snapshot the current token table;
    3. rebuild vocabulary and vectors and refit the online model (saved);
    4. rescore every current review;
    5. publish the topic summary as JSON, in ``run_dir/published/batch_id=<n>``.

    A finished stage is skipped, and an interrupted one is done again from its
    start, so a failed run is restarted by calling it again with the same
    arguments.  The topics of a batch are published once however often it runs.
    """
    snapshot, model_dir, scores, summary = (f"{run_dir}/{x}" for x in ("tokens", "model", "scores", "summary"))

    def merge() -> None:
        token_log.apply_batch(spark, table_dir, new_rows, stop_data(stop_terms), batch_id)

    def take_snapshot() -> None:
        token_log.current_tokens(spark, table_dir).select("review_id", "tokens").write.mode("overwrite").parquet(snapshot)

    def fit() -> None:
        run = online_run(read_token_table(spark, snapshot))
        settings = {"seed": REVIEW_SEED, "min_term_freq": MIN_TERM_FREQ}
        TopicModel(run.model, run.vocab.select("term_id", "term"), settings).save(model_dir)

    def rescore() -> None:
        bundle = TopicModel.load(spark, model_dir)
        tokens = read_token_table(spark, snapshot)
        vectors = count_vectors(tokens, "review_id", "tokens", bundle.vocabulary, min_tf=MIN_TERM_FREQ, vector_col="features")
        data = with_vector(vectors, int(bundle.settings["vocab_size"]), "features")
        mixed = topics.infer_mixtures(bundle.model, data.withColumn("split", hash_split(F.col("review_id"), REVIEW_SEED)))
        mixed.select("review_id", "split", "topic_mix").write.mode("overwrite").parquet(scores)

    def summarise() -> None:
        bundle = TopicModel.load(spark, model_dir)
        described = topics.decode_terms(topics.heaviest_terms(bundle.model, 5), bundle.vocabulary)
        topics.topic_summary(described).write.mode("overwrite").parquet(summary)

    def publish() -> None:
        spark.read.parquet(summary).write.mode("overwrite").json(f"{run_dir}/published/batch_id={batch_id}")

    for work in (merge, take_snapshot, fit, rescore, summarise, publish):
        _stage(spark, run_dir, work.__name__, work)
    return spark.read.parquet(summary)


# Reference SQL (DuckDB) of the file-based jobs: the same results as the table-based ones.
CLEAN_LENIENT_REVIEWS_SQL = reviews.FILTER_STEMMED_STOPWORDS_SQL
PREPARE_STRICT_VECTORS_SQL = products.PREPARE_STRICT_VECTORS_SQL
UPSERT_REVIEW_TOKENS_SQL = reviews.CURRENT_TOKENS_SQL
