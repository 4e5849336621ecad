"""Text reports of fitted models as numbered lines, ready to write as one file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.formatting import double_text, java_double


def topic_report_lines(spark: SparkSession, top: DataFrame, vocab_size: int, avg_log_likelihood: float) -> DataFrame:
    """(line_no, line): 'Vocabsize: V', 'Log likelihood: x', then per topic
    'TOPIC t:', one 'term_id:<TAB>weight' line per rank and an empty line.

    ``top`` holds (topic, rank, term_id, weight) with topics and ranks from 1.
    """
    per_topic = top.agg(F.max("rank")).first()[0] or 0
    block = per_topic + 2
    header = spark.createDataFrame(
        [(1, f"Vocabsize: {vocab_size}"), (2, f"Log likelihood: {double_text(avg_log_likelihood)}")],
        "line_no bigint, line string",
    )
    topic_ids = top.select("topic").distinct()
    base = (F.col("topic") - 1) * block + 2
    titles = topic_ids.select((base + 1).cast("bigint").alias("line_no"), F.concat(F.lit("TOPIC "), F.col("topic").cast("string"), F.lit(":")).alias("line"))
    blanks = topic_ids.select((base + block).cast("bigint").alias("line_no"), F.lit("").alias("line"))
    terms = top.select(
        (base + 1 + F.col("rank")).cast("bigint").alias("line_no"),
        F.concat(F.col("term_id").cast("string"), F.lit(":\t"), java_double(F.col("weight"))).alias("line"),
    )
    return header.unionByName(titles).unionByName(terms).unionByName(blanks)


def matrix_report_lines(spark: SparkSession, table: DataFrame, vocab_size: int, log_perplexity: float) -> DataFrame:
    """(line_no, line): the vocabulary line, 'Topic t:' and a line of all its weights per topic, then log-perplexity.

    ``table`` holds (topic, term_id, weight) with topics from 0.
    """
    n_topics = table.select("topic").distinct().count()
    first = spark.createDataFrame(
        [(1, f"Learned topics (as distributions over vocab of {vocab_size} words):"),
         (2 * n_topics + 2, f"Log perplexity: {double_text(log_perplexity)}")],
        "line_no bigint, line string",
    )
    formatted = table.select("topic", "term_id", java_double(F.col("weight")).alias("w"))
    rows = formatted.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("term_id", "w"))).alias("_t"))
    titles = rows.select((F.col("topic") * 2 + 2).cast("bigint").alias("line_no"), F.concat(F.lit("Topic "), F.col("topic").cast("string"), F.lit(":")).alias("line"))
    weights = rows.select(
        (F.col("topic") * 2 + 3).cast("bigint").alias("line_no"),
        F.array_join(F.transform("_t", lambda s: F.concat(F.lit(" "), s["w"])), "").alias("line"),
    )
    return first.unionByName(titles).unionByName(weights)
