"""Structured Streaming jobs over arriving book-review deliveries.

Deliveries are read with ``readStream`` and a declared schema; each
micro-batch is handled in ``foreachBatch`` and recorded in a change log keyed
by the micro-batch id (see :mod:`topicforge.streaming.token_log`).  The
streaming checkpoint records which input files each batch consumed, and a
replayed batch overwrites its own folder, so a stopped and restarted query
neither loses nor repeats deliveries.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicforge.functions.vectors import vector_indices, vector_values
from topicforge.operators import topics
from topicforge.operators.cleaning import StopLists
from topicforge.operators.topics import TopicModel
from topicforge.operators.corpus import latest_versions
from topicforge.operators.vectorize import vectorizer, vocabulary_terms
from topicforge.plans.reviews import CURRENT_TOKENS_SQL, DOCUMENT_FREQUENCY_SQL
from topicforge.runtime import spread
from topicforge.sources.reviews import BOOK_REVIEW_SCHEMA
from topicforge.streaming import token_log

SCORE_SCHEMA = "review_id bigint, loaded_at timestamp, topic_mix array<double>, deleted boolean"
VECTOR_SCHEMA = "review_id bigint, loaded_at timestamp, deleted boolean, term_ids array<int>, counts array<bigint>"
DELTA_SCHEMA = "term string, term_count bigint, doc_freq bigint"


# A counting stream sums up its log after so many batches.
COMPACT_EVERY = 20


def review_stream(spark: SparkSession, source_dir: str, fmt: str = "parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """Deliveries arriving as files in ``source_dir``, read with the declared review schema."""
    return (
        spark.readStream.schema(BOOK_REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .format(fmt)
        .load(source_dir)
    )


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> StreamingQuery:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- cleaned tokens


def run_clean_stream(
    spark: SparkSession, source_dir: str, stops: StopLists, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Clean every delivery in ``source_dir`` into the token change log, until caught up."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        token_log.apply_batch(spark, table_dir, batch, stops, batch_id)

    return _run(review_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), handle, checkpoint_dir)


# ---------------------------------------------------------------- term counts with retraction


def term_deltas(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Signed (term, term_count, doc_freq) changes caused by one batch of changes.

    A change counts only if it is newer than the review's stored version; it
    then adds its own tokens and retracts those of the version it replaces.
    """
    old = before.select(
        "review_id", F.col("tokens").alias("old_tokens"), F.col("loaded_at").alias("old_at"), F.col("deleted").alias("old_deleted")
    )
    joined = changes.join(old, "review_id", "left").where(F.col("old_at").isNull() | (F.col("loaded_at") > F.col("old_at")))

    def marks(tokens, sign: int):
        occurrences = F.transform(tokens, lambda t: F.struct(t.alias("term"), F.lit(sign).alias("tf"), F.lit(0).alias("df")))
        presence = F.transform(F.array_distinct(tokens), lambda t: F.struct(t.alias("term"), F.lit(0).alias("tf"), F.lit(sign).alias("df")))
        return F.concat(occurrences, presence)

    empty = F.array().cast("array<struct<term:string,tf:int,df:int>>")
    added = F.when(~F.col("deleted"), marks(F.col("tokens"), 1)).otherwise(empty)
    removed = F.when(F.col("old_at").isNotNull() & ~F.col("old_deleted"), marks(F.col("old_tokens"), -1)).otherwise(empty)
    rows = joined.select(F.inline(F.concat(added, removed)))
    return rows.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("term_count"), F.sum("df").cast("bigint").alias("doc_freq")
    )


def apply_counted_batch(
    spark: SparkSession, table_dir: str, rows: DataFrame, stops: StopLists, batch_id: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Record a batch of changes and the term-count deltas it causes.

    Every ``compact_every`` batches, those before are summed up in one state.
    """
    if batch_id and batch_id % compact_every == 0:
        token_log.compact(spark, table_dir, batch_id)
    changes = token_log.clean_deliveries(rows, stops)
    changes = changes.checkpoint(eager=True)
    keys = changes.select("review_id")
    before = token_log.latest_state(token_log.read_changes(spark, table_dir, before_batch=batch_id).join(keys, "review_id", "left_semi"))
    term_deltas(before, changes).write.mode("overwrite").parquet(f"{table_dir}/deltas/batch_id={batch_id}")
    token_log.write_changes(changes, table_dir, batch_id)


def run_term_count_stream(
    spark: SparkSession, source_dir: str, stops: StopLists, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_counted_batch(spark, table_dir, batch, stops, batch_id)

    return _run(review_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), handle, checkpoint_dir)


def current_term_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """(term, term_count, doc_freq) over the current reviews: the sum of all deltas."""
    deltas = spark.read.schema(DELTA_SCHEMA + ", batch_id bigint").parquet(f"{table_dir}/deltas")
    totals = deltas.groupBy("term").agg(
        F.sum("term_count").cast("bigint").alias("term_count"), F.sum("doc_freq").cast("bigint").alias("doc_freq")
    )
    return totals.where(F.col("term_count") > 0)


# ---------------------------------------------------------------- scoring


def run_score_stream(
    spark: SparkSession,
    source_dir: str,
    stops: StopLists,
    model_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Score arriving reviews with a saved model; the model and vocabulary are loaded once."""
    bundle = TopicModel.load(spark, model_dir)
    size = int(bundle.settings["vocab_size"])
    topics.check_width(bundle.model, size)
    min_tf = int(bundle.settings.get("min_term_freq", 2))
    terms = vocabulary_terms(bundle.vocabulary)
    if terms is None or len(terms) != size:
        raise ValueError("the saved vocabulary does not match the model's width")
    vectoriser = vectorizer(terms, "tokens", float(min_tf), "_vec")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = token_log.clean_deliveries(batch, stops).checkpoint(eager=True)
        live = changes.where(~F.col("deleted"))
        vectors = vectoriser.transform(live).withColumnRenamed("_vec", "features")
        scored = topics.infer_mixtures(bundle.model, vectors)
        out = scored.select("review_id", "loaded_at", "topic_mix", F.lit(False).alias("deleted")).unionByName(
            changes.where(F.col("deleted")).select(
                "review_id", "loaded_at", F.lit(None).cast("array<double>").alias("topic_mix"), F.lit(True).alias("deleted")
            )
        )
        out.write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}")

    return _run(review_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), handle, checkpoint_dir)


def current_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """(review_id, loaded_at, topic_mix): the latest mixture of every current review."""
    changes = spark.read.schema(SCORE_SCHEMA + ", batch_id bigint").parquet(f"{table_dir}/changes").drop("batch_id")
    return latest_versions(changes).where(~F.col("deleted")).select("review_id", "loaded_at", "topic_mix")


# ---------------------------------------------------------------- vectors


def run_vector_stream(
    spark: SparkSession, source_dir: str, features_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Turn arriving reviews into vectors with a saved cleaning and vectorising unit, until caught up.

    The unit gets each batch as a table, whose distinct terms it stems once.
    The vectors go to a folder of the batch, replaced if the batch comes again.
    """
    unit = PipelineModel.load(features_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = latest_versions(spread(batch.select("review_id", "loaded_at", "review_text")))
        vectors = unit.transform(rows.withColumn("deleted", F.col("review_text").isNull()))
        out = vectors.select(
            "review_id", "loaded_at", "deleted",
            vector_indices(F.col("features")).alias("term_ids"), vector_values(F.col("features")).cast("array<bigint>").alias("counts"),
        )
        out.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    return _run(review_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), handle, checkpoint_dir)


def current_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """(review_id, loaded_at, term_ids, counts): the vector of each review's latest delivery, if that has a text."""
    changes = spark.read.schema(VECTOR_SCHEMA + ", batch_id bigint").parquet(table_dir).drop("batch_id")
    return latest_versions(changes).where(~F.col("deleted")).drop("deleted")


# Reference SQL (DuckDB): once every delivery has been read, the streams equal the batch jobs.
STREAM_CLEAN_REVIEWS_SQL = CURRENT_TOKENS_SQL
STREAM_TERM_COUNTS_SQL = DOCUMENT_FREQUENCY_SQL
