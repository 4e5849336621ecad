"""Latent Dirichlet allocation with ``pyspark.ml``: fitting, describing, scoring.

Both optimisers are Spark's own: online variational Bayes (``LocalLDAModel``)
and expectation-maximisation (``DistributedLDAModel``).  This module adds what
a data team needs around them:

* a fixed, checkpointed input partitioning, so a seed reproduces a fit;
* a size check of the V x k topic matrix wherever Spark keeps it on the driver
  (an EM model does so only once it is turned into a scoring model);
* tables instead of driver objects: the topic-term matrix, top terms,
  per-document mixtures and likelihood metrics are DataFrames;
* a saved bundle that keeps the model together with its vocabulary and the
  settings used to build its vectors.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml.clustering import LDA, DistributedLDAModel, LocalLDAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicforge.operators.em_fit import fit_in_place
from topicforge.operators.likelihood import likelihood_bound
from topicforge.operators.vectorize import with_vector
from topicforge.runtime import TooLargeError, checkpoint_root, materialize, new_work_dir, store

# Share of the driver's memory the dense V x k topic matrix may take (Spark
# holds it there, and a few copies exist while fitting and describing).
DRIVER_MATRIX_SHARE = 0.25
_DEFAULT_DRIVER_BYTES = 1 << 30


def _memory_bytes(text: str) -> int:
    units = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text)


def check_topic_matrix_fits(spark: SparkSession, vocab_size: int, k: int) -> None:
    """Fail if the dense topic matrix would not fit the driver."""
    conf = spark.sparkContext.getConf().get("spark.driver.memory", None)
    budget = (_memory_bytes(conf) if conf else _DEFAULT_DRIVER_BYTES) * DRIVER_MATRIX_SHARE
    needed = 8 * 4 * vocab_size * k
    if needed > budget:
        raise TooLargeError(
            f"a {vocab_size} x {k} topic matrix needs about {needed >> 20} MiB of driver memory, "
            f"over the {int(budget) >> 20} MiB allowed; reduce the vocabulary or k"
        )


def check_vocabulary(vocab_size: int) -> None:
    if vocab_size <= 0:
        raise ValueError("the vocabulary is empty; there is nothing to fit a topic model on")


def fit_input(vectors: DataFrame, key: str, size: int, num_partitions: int | None = None) -> DataFrame:
    """Vectors laid out for a reproducible fit: hash-partitioned and sorted by key, then checkpointed.

    The checkpoint freezes partition contents and order, so the same seed
    gives the same model, and the ids Spark assigns to documents while
    fitting can be recomputed afterwards.
    """
    spark = vectors.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = with_vector(vectors, size, "features").repartition(n, key).sortWithinPartitions(key)
    return materialize(laid_out)


def fit_online(
    data: DataFrame,
    vocab_size: int,
    k: int,
    max_iter: int,
    seed: int,
    subsampling_rate: float = 1.0,
    doc_concentration: list[float] | None = None,
    topic_concentration: float | None = None,
) -> LocalLDAModel:
    """Online variational Bayes LDA on ``data.features``."""
    check_vocabulary(vocab_size)
    check_topic_matrix_fits(data.sparkSession, vocab_size, k)
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="online",
        subsamplingRate=subsampling_rate,
        featuresCol="features",
    )
    if doc_concentration is not None:
        lda.setDocConcentration(doc_concentration)
    if topic_concentration is not None:
        lda.setTopicConcentration(topic_concentration)
    return lda.fit(data)


def check_em_priors(doc_concentration: float | None, topic_concentration: float | None) -> None:
    """EM needs both Dirichlet priors above 1; reject others before any work starts."""
    for name, value in (("doc_concentration", doc_concentration), ("topic_concentration", topic_concentration)):
        if value is not None and not value > 1.0:
            raise ValueError(f"EM topic models need {name} > 1, got {value}")


def fit_em(
    data: DataFrame,
    vocab_size: int,
    k: int,
    max_iter: int,
    seed: int,
    checkpoint_interval: int = 10,
    doc_concentration: float | None = None,
    topic_concentration: float | None = None,
) -> DistributedLDAModel:
    """Expectation-maximisation LDA on ``data.features``, checkpointing every few iterations.

    Documents stay in place while the terms' weights go through the driver.
    Where these would not fit it, Spark's own optimiser keeps them on the executors.
    """
    check_em_priors(doc_concentration, topic_concentration)
    check_vocabulary(vocab_size)
    checkpoint_root(data.sparkSession)
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="em",
        checkpointInterval=checkpoint_interval,
        featuresCol="features",
    )
    if doc_concentration is not None:
        lda.setDocConcentration([float(doc_concentration)])
    if topic_concentration is not None:
        lda.setTopicConcentration(float(topic_concentration))
    try:
        check_topic_matrix_fits(data.sparkSession, vocab_size, k)
    except TooLargeError:
        return lda.fit(data)
    return fit_in_place(lda, data, vocab_size, doc_concentration or 50.0 / k + 1, topic_concentration or 1.1)


def scoring_model(model: DistributedLDAModel, spark: SparkSession) -> LocalLDAModel:
    """Turn an EM model into one that scores unseen documents; its topic matrix must fit the driver."""
    check_topic_matrix_fits(spark, int(model.vocabSize()), int(model.getK()))
    return model.toLocal().copy(model.extractParamMap())  # toLocal() alone forgets the settings of the fit


def _em_topic_terms(model: DistributedLDAModel, spark: SparkSession, path: str | None) -> DataFrame:
    """topic_term_table of an EM model, from the term weights that it saves (terms have ids below 0)."""
    if path is None:
        path = new_work_dir(spark, "em-weights")
        model.save(path)
    saved = spark.read.parquet(f"{path}/oldModel/data/topicCounts").where("id < 0")
    weights = saved.select((-1 - F.col("id")).alias("term_id"), vector_to_array("topicWeights").alias("_w"))
    none = F.array_repeat(F.lit(0.0), int(model.getK()))  # for terms that no training document has
    every = spark.range(int(model.vocabSize())).withColumnRenamed("id", "term_id").join(weights, "term_id", "left")
    table = store(every.select(F.posexplode(F.coalesce("_w", none)).alias("topic", "weight"), F.col("term_id").cast("int")), "em-topic-terms")
    totals = table.groupBy("topic").agg(F.sum("weight").alias("_total"))
    return table.join(F.broadcast(totals), "topic").select("topic", "term_id", "weight", (F.col("weight") / F.col("_total")).alias("prob"))


def topic_term_table(model, spark: SparkSession, path: str | None = None) -> DataFrame:
    """(topic, term_id, weight, prob): the raw topic-term weights and their per-topic shares.

    For EM the weights are expected term counts, read from the saved model in
    ``path``, or from a new copy without it.  For the online optimiser they are the variational parameters,
    whose matrix is already on the driver and goes to Spark as Arrow columns.
    """
    if isinstance(model, DistributedLDAModel):
        return _em_topic_terms(model, spark, path)
    matrix = model.topicsMatrix().toArray()
    terms, k = matrix.shape
    columns = {
        "topic": np.repeat(np.arange(k, dtype=np.int32), terms),
        "term_id": np.tile(np.arange(terms, dtype=np.int32), k),
        "weight": matrix.ravel(order="F"),
        "prob": (matrix / matrix.sum(axis=0)).ravel(order="F"),
    }
    return spark.createDataFrame(pa.table(columns))


def heaviest_terms(model, n: int) -> DataFrame:
    """(topic, rank, term_id, weight): the model's n heaviest terms per topic, without its whole matrix."""
    described = model.describeTopics(n).select("topic", F.arrays_zip("termIndices", "termWeights").alias("_t"))
    by_weight = F.array_sort(F.transform("_t", lambda t: F.struct((-t["termWeights"]).alias("w"), t["termIndices"].alias("i"))))
    return described.select("topic", F.posexplode(by_weight).alias("rank", "_s")).select(
        "topic", "rank", F.col("_s.i").alias("term_id"), (-F.col("_s.w")).alias("weight")
    )


def top_terms(table: DataFrame, n: int, weight_col: str = "prob") -> DataFrame:
    """(topic, rank, term_id, weight): the n heaviest terms per topic, ties by term_id, rank from 0."""
    w = Window.partitionBy("topic").orderBy(F.col(weight_col).desc(), F.col("term_id").asc())
    ranked = table.withColumn("rank", F.row_number().over(w) - 1).where(F.col("rank") < n)
    return ranked.select("topic", F.col("rank").cast("int").alias("rank"), "term_id", F.col(weight_col).alias("weight"))


def decode_terms(top: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add the vocabulary word of each term_id; a missing id fails the job."""
    joined = top.join(vocab.select("term_id", "term"), "term_id", "left")
    checked = F.when(
        F.col("term").isNull(), F.raise_error(F.concat(F.lit("term_id not in vocabulary: "), F.col("term_id").cast("string")))
    ).otherwise(F.col("term"))
    return joined.select("topic", "rank", "term_id", checked.alias("term"), "weight")


def topic_summary(decoded: DataFrame) -> DataFrame:
    """One row per topic: terms, term_ids and weights in rank order."""
    grouped = decoded.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term", "term_id", "weight"))).alias("_r"))
    return grouped.select(
        "topic",
        F.transform("_r", lambda s: s["term"]).alias("terms"),
        F.transform("_r", lambda s: s["term_id"]).alias("term_ids"),
        F.transform("_r", lambda s: s["weight"]).alias("weights"),
    )


def check_width(model, size: int) -> None:
    """Vectors must have exactly the model's vocabulary width."""
    if int(model.vocabSize()) != int(size):
        raise ValueError(f"vector width {size} does not match the model's vocabulary of {model.vocabSize()} terms")


def infer_mixtures(model, data: DataFrame) -> DataFrame:
    """Add 'topic_mix' (array of k doubles): each document's inferred topic shares.

    An empty vector gets all zeros.
    """
    scored = model.transform(data)
    return scored.withColumn("topic_mix", vector_to_array("topicDistribution")).drop("topicDistribution")


def likelihood_metrics(model, data: DataFrame, label: str, may_be_empty: bool = False) -> DataFrame:
    """One row: split, n_docs, n_tokens, log_likelihood (a total) and log_perplexity.

    Documents without any token have no perplexity: an error, or null metrics
    if they ``may_be_empty``.
    """
    stats = data.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.aggregate("counts", F.lit(0.0), lambda a, c: a + c)), F.lit(0.0)).alias("n_tokens"),
    ).first()
    n_docs, n_tokens = int(stats["n_docs"]), float(stats["n_tokens"])
    schema = "split string, n_docs bigint, n_tokens bigint, log_likelihood double, log_perplexity double"
    if n_tokens <= 0 and may_be_empty:
        return data.sparkSession.createDataFrame([(label, n_docs, 0, None, None)], schema)
    if n_tokens <= 0:
        raise ValueError(f"the '{label}' documents hold no tokens; log-perplexity is undefined")
    ll = likelihood_bound(model, data)
    spark = data.sparkSession
    return spark.createDataFrame(
        [(label, n_docs, int(n_tokens), ll, -ll / n_tokens)], schema
    )


@dataclass
class TopicModel:
    """A fitted model kept with its vocabulary and the settings that built its vectors."""

    model: object
    vocabulary: DataFrame | None
    settings: dict = field(default_factory=dict)

    @property
    def kind(self) -> str:
        return "em" if isinstance(self.model, DistributedLDAModel) else "online"

    def save(self, path: str) -> None:
        """Save (overwriting) the model, its vocabulary and settings below ``path``."""
        spark = SparkSession.getActiveSession()
        self.model.write().overwrite().save(f"{path}/model")
        if self.vocabulary is not None:
            self.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")
        meta = dict(self.settings, kind=self.kind, vocab_size=int(self.model.vocabSize()), k=int(self.model.getK()))
        spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(f"{path}/settings")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TopicModel":
        meta = json.loads(spark.read.text(f"{path}/settings").first()["value"])
        loader = DistributedLDAModel if meta["kind"] == "em" else LocalLDAModel
        model = loader.load(f"{path}/model")
        try:
            vocab = spark.read.parquet(f"{path}/vocabulary")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            vocab = None
        if int(model.vocabSize()) != int(meta["vocab_size"]):
            raise ValueError("saved model and its settings disagree on the vocabulary size")
        return TopicModel(model, vocab, meta)


def umass_coherence(top: DataFrame, tokens: DataFrame, tokens_col: str, vocab: DataFrame) -> DataFrame:
    """(topic, n_terms, coherence): UMass coherence of each topic's top terms over ``tokens``.

    coherence = sum over rank pairs l < m of ln((D(w_m, w_l) + 1) / D(w_l)), with D the
    number of documents containing the words.  The top terms (k x n rows) are collected;
    every document becomes one presence vector over the distinct top words and one
    vector of pair hits, and both are summed with ``Summarizer`` in a single
    aggregation, so no per-document pairs are emitted or shuffled.
    """
    spark = top.sparkSession
    rows = top.join(vocab.select("term_id", "term"), "term_id").select("topic", "rank", "term").collect()
    words = sorted({r["term"] for r in rows})
    index = {w: i for i, w in enumerate(words)}
    ranked: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["topic"], r["rank"])):
        ranked.setdefault(r["topic"], []).append(index[r["term"]])
    pairs = [(t, m, l) for t, ids in ranked.items() for m in range(1, len(ids)) for l in range(m)]
    present = F.array_distinct(F.filter(tokens_col, lambda t: t.isin(words)))
    ids = F.transform(present, lambda t: F.element_at(F.create_map(*[x for w in words for x in (F.lit(w), F.lit(index[w]))]), t))
    single = F.transform(F.sequence(F.lit(0), F.lit(max(len(words) - 1, 0))), lambda i: F.array_contains("_ids", i).cast("double"))
    pair_ids = F.array(*[F.array(F.lit(ranked[t][m]), F.lit(ranked[t][l])) for t, m, l in pairs])
    both = F.transform(pair_ids, lambda p: (F.array_contains("_ids", p[0]) & F.array_contains("_ids", p[1])).cast("double"))
    docs = tokens.select(ids.alias("_ids")).select(F.concat(single, both).alias("_hits"))
    sums = docs.agg(Summarizer.sum(array_to_vector("_hits")).alias("s")).first()["s"]
    doc_freq = sums[: len(words)]
    co = sums[len(words):]
    scores: dict[int, float] = {t: 0.0 for t in ranked}
    for (t, m, l), d_ml in zip(pairs, co):
        scores[t] += float(np.log((d_ml + 1.0) / doc_freq[ranked[t][l]]))
    return spark.createDataFrame(
        [(int(t), len(ranked[t]), scores[t]) for t in sorted(ranked)], "topic int, n_terms int, coherence double"
    )
