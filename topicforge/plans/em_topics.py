"""EM LDA over the strictly cleaned product reviews: fit, report, score, persist.

The count vectors are stored by split; fits and evaluations read their split
from there.  The train split is laid out once (checkpointed), so the
ids Spark gives documents while fitting can be recomputed and joined back to
``doc_idx``; the fit checkpoints its graph every few iterations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import DistributedLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.operators import topics
from topicforge.operators.reports import topic_report_lines as report_lines_op
from topicforge.operators.topics import TopicModel
from topicforge.operators.vectorize import with_vector
from topicforge.plans.products import strict_documents, strict_vectors, vocabulary_and_vectors
from topicforge.runtime import materialize, new_work_dir
from topicforge.sources.stores import read_split, write_ordered_lines, write_splits

# Parameters of the product topic model.
EM_TOPICS = 100
EM_ITERATIONS = 50
EM_SEED = 1
TERMS_PER_TOPIC = 20
CHECKPOINT_INTERVAL = 10


@dataclass
class EmRun:
    splits: str
    vocab: DataFrame
    train: DataFrame
    size: int
    model: DistributedLDAModel


def em_run(
    spark: SparkSession,
    folder: str,
    k: int = EM_TOPICS,
    max_iter: int = EM_ITERATIONS,
    doc_concentration: float | None = None,
    topic_concentration: float | None = None,
) -> EmRun:
    topics.check_em_priors(doc_concentration, topic_concentration)
    vocab, vectors, size = vocabulary_and_vectors(strict_documents(spark, folder))
    splits = new_work_dir(spark, "splits")
    write_splits(vectors, splits)
    train = topics.fit_input(read_split(spark, splits, "train"), "doc_idx", size)
    model = topics.fit_em(
        train, size, k, max_iter, EM_SEED, CHECKPOINT_INTERVAL, doc_concentration, topic_concentration
    )
    return EmRun(splits, vocab, train, size, model)


def document_ids(train: DataFrame) -> DataFrame:
    """(doc_idx, line_no, lda_id): the ids the EM fit gave the rows of its checkpointed input."""
    return train.select("doc_idx", "line_no", F.monotonically_increasing_id().alias("lda_id"))


def ranked_top_terms(model, spark: SparkSession, n: int = TERMS_PER_TOPIC) -> DataFrame:
    """Top terms with topics and ranks numbered from 1, as in the text report."""
    top = topics.heaviest_terms(model, n)
    return top.select(
        (F.col("topic") + 1).cast("int").alias("topic"), (F.col("rank") + 1).cast("int").alias("rank"), "term_id", "weight"
    )


def average_likelihood(run: EmRun) -> tuple[int, float]:
    n_docs = run.train.count()
    return n_docs, float(run.model.trainingLogLikelihood()) / n_docs


def save_em(run: EmRun, path: str) -> None:
    """Save the model with its vocabulary and the id mapping of its training documents."""
    TopicModel(run.model, run.vocab.select("term_id", "term"), {"seed": EM_SEED, "cleaning": "strict"}).save(path)
    document_ids(run.train).write.mode("overwrite").parquet(f"{path}/document_ids")


def training_mixtures(spark: SparkSession, path: str) -> DataFrame:
    """(doc_idx, topic_mix): the mixtures a saved EM fit learned for its training documents.

    Read from the saved model's document vertices (ids >= 0, normalised to sum
    to 1) and joined back to doc_idx; documents the fit dropped (empty
    vectors) get all zeros.
    """
    k = int(TopicModel.load(spark, path).settings["k"])
    counts = spark.read.parquet(f"{path}/model/oldModel/data/topicCounts").where(F.col("id") >= 0)
    weights = counts.select(F.col("id").alias("lda_id"), vector_to_array("topicWeights").alias("w"))
    total = F.aggregate("w", F.lit(0.0), lambda a, x: a + x)
    normalised = weights.select(
        "lda_id", F.zip_with("w", F.array_repeat(total, F.size("w")), lambda x, t: x / t).alias("mix")
    )
    ids = spark.read.parquet(f"{path}/document_ids")
    zeros = F.array_repeat(F.lit(0.0), k)
    return ids.join(normalised, "lda_id", "left").select("doc_idx", F.coalesce("mix", zeros).alias("topic_mix"))


# ---------------------------------------------------------------- jobs


def fit_em_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, term_id, weight, prob) of the 100-topic EM fit on the train vectors."""
    run = em_run(spark, folder)
    out = new_work_dir(spark, "em-model")
    save_em(run, out)
    return topics.topic_term_table(run.model, spark, f"{out}/model")


def train_em_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and report: each topic's 20 heaviest term ids (topics and ranks from 1)."""
    run = em_run(spark, folder)
    out = new_work_dir(spark, "em-model")
    save_em(run, out)
    top = materialize(ranked_top_terms(run.model, spark))
    _, avg = average_likelihood(run)
    write_ordered_lines(report_lines_op(spark, top, run.size, avg), f"{out}/report")
    return top


def em_scoring_model(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the EM fit to a scoring model and describe it: 5 heaviest terms per topic."""
    run = em_run(spark, folder)
    local = topics.scoring_model(run.model, spark)
    top = topics.heaviest_terms(local, 5)
    return top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "term_id", "weight"))), lambda s: s["term_id"]).alias("term_ids"),
        F.lit(int(local.vocabSize())).alias("vocab_size"),
        F.lit(local.isDistributed()).alias("is_distributed"),
    )


def em_training_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_idx, topic_mix) learned by the EM fit for its own training documents."""
    run = em_run(spark, folder)
    out = new_work_dir(spark, "em-model")
    save_em(run, out)
    return training_mixtures(spark, out)


def avg_training_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """EM training log-likelihood divided by the number of training documents."""
    run = em_run(spark, folder)
    n_docs, avg = average_likelihood(run)
    return spark.createDataFrame([(run.size, n_docs, avg)], "vocab_size int, n_docs bigint, avg_log_likelihood double")


def topic_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The EM topic report as numbered lines, also written as one text file."""
    run = em_run(spark, folder)
    top = materialize(ranked_top_terms(run.model, spark))
    _, avg = average_likelihood(run)
    lines = materialize(report_lines_op(spark, top, run.size, avg))
    write_ordered_lines(lines, new_work_dir(spark, "em-report"))
    return lines


def evaluate_em(spark: SparkSession, run: EmRun, model_dir: str) -> DataFrame:
    """Score the test vectors with the saved EM model turned into a scoring model."""
    loaded = TopicModel.load(spark, model_dir)
    local = topics.scoring_model(loaded.model, spark)
    topics.check_width(local, run.size)
    test = materialize(with_vector(read_split(spark, run.splits, "test"), run.size, "features"))
    topics.likelihood_metrics(local, test, "test", may_be_empty=True).write.mode("overwrite").json(f"{model_dir}/test_metrics")
    scored = topics.infer_mixtures(local, test)
    return scored.select(
        "doc_idx", F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c).alias("n_tokens"), "topic_mix"
    )


def evaluate_em_topics(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_idx, n_tokens, topic_mix) of every test document under the saved EM model."""
    run = em_run(spark, folder)
    out = new_work_dir(spark, "em-model")
    save_em(run, out)
    return evaluate_em(spark, run, out)


def save_em_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save the EM fit with its document ids, reload it as an EM model and return its training mixtures."""
    run = em_run(spark, folder)
    out = new_work_dir(spark, "em-model")
    save_em(run, out)
    loaded = TopicModel.load(spark, out)
    if not isinstance(loaded.model, DistributedLDAModel):
        raise TypeError("the saved EM model did not load back as an EM model")
    return training_mixtures(spark, out)


def fit_em_with_priors(
    spark: SparkSession, folder: str, doc_concentration: float = 1.5, topic_concentration: float = 1.1
) -> DataFrame:
    """EM fit with explicit Dirichlet priors (both must exceed 1)."""
    run = em_run(spark, folder, doc_concentration=doc_concentration, topic_concentration=topic_concentration)
    return topics.topic_term_table(run.model, spark)


def fit_online_minibatch(spark: SparkSession, folder: str, k: int = EM_TOPICS, max_iter: int = EM_ITERATIONS) -> DataFrame:
    """Online LDA on the product train vectors with a mini-batch fraction of 2 / iterations."""
    _, vectors, size = strict_vectors(spark, folder)
    train = topics.fit_input(vectors.where(F.col("split") == "train"), "doc_idx", size)
    model = topics.fit_online(train, size, k, max_iter, EM_SEED, subsampling_rate=2.0 / max_iter)
    return topics.topic_term_table(model, spark).select("topic", "term_id", "prob")
