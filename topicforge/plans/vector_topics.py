"""Topic models over ready-made vectors: LibSVM documents (online) and count-matrix documents (EM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators import topics
from topicforge.operators.reports import matrix_report_lines as matrix_lines_op
from topicforge.plans.vector_files import parsed_count_matrix, parsed_libsvm
from topicforge.runtime import materialize, new_work_dir
from topicforge.sources.stores import write_ordered_lines
from topicforge.sources.vector_text import COUNT_MATRIX_WIDTH, libsvm_line

LIBSVM_TOPICS = 10
LIBSVM_ITERATIONS = 10
MATRIX_TOPICS = 3
MATRIX_ITERATIONS = 20
# These jobs name no seed of their own; a fixed one keeps them reproducible.
DEFAULT_SEED = 1


def libsvm_topics(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, label, topic_mix) of every valid LibSVM line under a 10-topic online fit.

    Also quarantines invalid lines, exports the parsed vectors as text and
    writes likelihood metrics and 3-word topic descriptions next to them.
    """
    out = new_work_dir(spark, "libsvm-topics")
    parsed = materialize(parsed_libsvm(spark, folder))
    parsed.select(libsvm_line(F.col("label"), F.col("size"), F.col("indices"), F.col("values")).alias("line")).write.text(
        f"{out}/vector_lines"
    )
    first = parsed.select("size").first()
    size = int(first["size"]) if first else 0
    vectors = parsed.select("line_no", "label", F.col("indices").alias("term_ids"), F.col("values").alias("counts"))
    data = topics.fit_input(vectors, "line_no", size)
    model = topics.fit_online(data, size, LIBSVM_TOPICS, LIBSVM_ITERATIONS, DEFAULT_SEED)
    topics.likelihood_metrics(model, data, "all").write.json(f"{out}/metrics")
    topics.heaviest_terms(model, 3).write.json(f"{out}/topics")
    return topics.infer_mixtures(model, data).select("line_no", "label", "topic_mix")


def label_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean topic mixture per label over LibSVM documents with a non-zero mixture."""
    mixed = libsvm_topics(spark, folder)
    nonzero = mixed.where(F.exists("topic_mix", lambda w: w > 0))
    exploded = nonzero.select("label", F.posexplode("topic_mix").alias("topic", "w"))
    return exploded.groupBy("label", F.col("topic").cast("int").alias("topic")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("w").alias("mean_weight")
    )


def _matrix_fit(spark: SparkSession, folder: str, out: str):
    docs = materialize(parsed_count_matrix(spark, folder))
    docs.select(
        F.concat(
            F.lit("("), F.col("doc_idx").cast("string"), F.lit(",("), F.lit(str(COUNT_MATRIX_WIDTH)), F.lit(",["),
            F.array_join(F.col("term_ids").cast("array<string>"), ","), F.lit("],["),
            F.array_join(F.col("counts").cast("array<string>"), ","), F.lit("]))"),
        ).alias("line")
    ).write.text(f"{out}/vector_lines")
    data = topics.fit_input(docs, "doc_idx", COUNT_MATRIX_WIDTH)
    model = topics.fit_em(data, COUNT_MATRIX_WIDTH, MATRIX_TOPICS, MATRIX_ITERATIONS, DEFAULT_SEED)
    return data, model


def count_matrix_topics(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, term_id, weight, prob): the whole topic-term matrix of a 3-topic EM fit.

    Also quarantines invalid lines, exports the documents as (id, vector)
    lines and writes the text report.
    """
    out = new_work_dir(spark, "matrix-topics")
    data, model = _matrix_fit(spark, folder, out)
    table = materialize(topics.topic_term_table(model, spark))
    perplexity = float(topics.scoring_model(model, spark).logPerplexity(data))
    write_ordered_lines(matrix_lines_op(spark, table, COUNT_MATRIX_WIDTH, perplexity), f"{out}/report")
    return table


def topic_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Every term's raw weight and probability in every topic, with the vocabulary size."""
    out = new_work_dir(spark, "matrix-topics")
    _, model = _matrix_fit(spark, folder, out)
    table = topics.topic_term_table(model, spark)
    return table.withColumn("vocab_size", F.lit(int(model.vocabSize())))


def matrix_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The count-matrix model report as numbered lines, also written as one text file."""
    out = new_work_dir(spark, "matrix-topics")
    data, model = _matrix_fit(spark, folder, out)
    table = materialize(topics.topic_term_table(model, spark))
    perplexity = float(topics.scoring_model(model, spark).logPerplexity(data))
    lines = materialize(matrix_lines_op(spark, table, COUNT_MATRIX_WIDTH, perplexity))
    write_ordered_lines(lines, f"{out}/report")
    return lines
