"""The review token table as an append-only change log with a latest-version view.

Each applied batch of deliveries is cleaned and written into its own folder
``batch_id=<n>`` below the table's ``changes`` folder, overwriting that
folder if the batch is applied again, so replaying a batch after a failure
never duplicates it.  A delivery with null text is kept as a tombstone
(``deleted`` true).  The current table is, per review_id, the change with the
latest ``loaded_at`` over all batches, tombstones removed.  Because "latest
wins" is associative and commutative, the result does not depend on the
order in which batches or rows arrive, and re-applying a batch changes
nothing.

``compact`` sums up all batches before a number in one state, the latest change
per review_id.  Readers then take the newest state and the batches since, so
what they read grows with the reviews and not with the number of batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators.cleaning import StopLists, clean_lenient
from topicforge.operators.corpus import latest_versions

CHANGE_SCHEMA = "review_id bigint, tokens array<string>, loaded_at timestamp, deleted boolean"


def clean_deliveries(rows: DataFrame, stops: StopLists) -> DataFrame:
    """(review_id, tokens, loaded_at, deleted) for a set of deliveries, latest per review_id.

    Null text becomes a tombstone; other texts are cleaned leniently.
    """
    latest = latest_versions(rows.select("review_id", "loaded_at", "review_text"))
    texts = latest.where(F.col("review_text").isNotNull())
    cleaned = clean_lenient(texts, stops, raw_texts=texts.select("review_text")).select(
        "review_id", "tokens", "loaded_at", F.lit(False).alias("deleted")
    )
    tombstones = latest.where(F.col("review_text").isNull()).select(
        "review_id", F.lit(None).cast("array<string>").alias("tokens"), "loaded_at", F.lit(True).alias("deleted")
    )
    return cleaned.unionByName(tombstones)


def write_changes(changes: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch of changes; re-running the same batch replaces its folder.

    Batches that a state has summed up can't be replaced any more.
    """
    if batch_id < last_state(changes.sparkSession, table_dir):
        raise ValueError(f"batch {batch_id} is already part of a compacted state")
    changes.write.mode("overwrite").parquet(f"{table_dir}/changes/batch_id={batch_id}")


def last_state(spark: SparkSession, table_dir: str, most: int | None = None) -> int:
    """The number before which the newest finished state (up to ``most``) sums up all batches, 0 without one."""
    try:
        finished = spark.read.schema("before bigint").json(f"{table_dir}/finished_states/*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    if most is not None:
        finished = finished.where(F.col("before") <= most)
    return finished.agg(F.max("before")).first()[0] or 0


def compact(spark: SparkSession, table_dir: str, before_batch: int) -> None:
    """Sum up all batches before ``before_batch`` in one state.

    The state counts only once its mark is written, so a stopped call does no harm.
    """
    if last_state(spark, table_dir, before_batch) == before_batch:
        return
    state = latest_state(read_changes(spark, table_dir, before_batch))
    state.write.mode("overwrite").parquet(f"{table_dir}/states/{before_batch}")
    mark = spark.createDataFrame([(before_batch,)], "before bigint")
    mark.write.mode("overwrite").json(f"{table_dir}/finished_states/{before_batch}")


def read_changes(spark: SparkSession, table_dir: str, before_batch: int | None = None) -> DataFrame:
    """All changes, or those of batches before ``before_batch`` (pruned by folder).

    Of batches in a compacted state, only the latest change of each review.
    """
    try:
        changes = spark.read.schema(CHANGE_SCHEMA + ", batch_id bigint").parquet(f"{table_dir}/changes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CHANGE_SCHEMA + ", batch_id bigint")
    if before_batch is not None:
        changes = changes.where(F.col("batch_id") < before_batch)
    summed_up = last_state(spark, table_dir, before_batch)
    if not summed_up:
        return changes
    state = spark.read.schema(CHANGE_SCHEMA).parquet(f"{table_dir}/states/{summed_up}")
    return changes.where(F.col("batch_id") >= summed_up).unionByName(state.withColumn("batch_id", F.lit(summed_up - 1).cast("bigint")))


def latest_state(changes: DataFrame) -> DataFrame:
    """Latest change per review_id, tombstones included."""
    return latest_versions(changes.drop("batch_id") if "batch_id" in changes.columns else changes)


def current_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current token table: (review_id, tokens, loaded_at) without deleted reviews."""
    state = latest_state(read_changes(spark, table_dir))
    return state.where(~F.col("deleted")).select("review_id", "tokens", "loaded_at")


def apply_batch(spark: SparkSession, table_dir: str, rows: DataFrame, stops: StopLists, batch_id: int) -> None:
    """Clean a batch of deliveries and record it in the change log."""
    write_changes(clean_deliveries(rows, stops), table_dir, batch_id)
