"""Online LDA over the cleaned book reviews: fit, describe, score, analyse.

The flow: cleaned token table -> vocabulary of terms in >= 2 reviews (most
frequent first, capped) -> per-review vectors keeping counts >= 2 -> seeded
hash split -> 20-topic online LDA on the train reviews -> topic tables,
per-review mixtures and likelihood metrics.  The token table, vocabulary and
vectors are each written once to the checkpoint folder because several
stages read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.stemming import drop_by_stem
from topicforge.functions.text import filter_stop_tokens
from topicforge.functions.vectors import vector_indices, vector_values
from topicforge.operators import topics
from topicforge.operators.cleaning import StopLists, clean_lenient, lenient_pre_tokens
from topicforge.operators.corpus import REVIEW_SEED, hash_split
from topicforge.operators.topics import TopicModel
from topicforge.operators.vectorize import count_vectors, vectorizer, vocabulary_terms, with_vector
from topicforge.plans import tables
from topicforge.plans.reviews import (
    cleaned_token_table,
    current_texts,
    lenient_tokens,
    pruned_vocabulary_from,
    thresholded_vectors_from,
)
from topicforge.runtime import materialize, new_work_dir
from topicforge.sources.stores import append_json, read_token_table, write_token_table

# Parameters of the review topic model.
TOPICS = 20
ITERATIONS = 3
MIN_DOC_FREQ = 2
MIN_TERM_FREQ = 2
ANALYSIS_COLUMNS = ["asin", "overall", "unix_review_time"]


@dataclass
class OnlineRun:
    tokens: DataFrame
    vocab: DataFrame
    vectors: DataFrame
    size: int
    model: object


def review_vectors(tokens: DataFrame, vocab: DataFrame, seed: int = REVIEW_SEED) -> DataFrame:
    """Thresholded vectors of every review with its split, written once."""
    vectors = thresholded_vectors_from(tokens, vocab, MIN_TERM_FREQ, "features")
    vectors = vectors.withColumn("split", hash_split(F.col("review_id"), seed)).drop("tokens")
    return materialize(vectors)


def online_run(
    tokens: DataFrame, k: int = TOPICS, max_iter: int = ITERATIONS, seed: int = REVIEW_SEED
) -> OnlineRun:
    """Vocabulary, vectors and a fitted online model from a cleaned token table."""
    vocab = materialize(pruned_vocabulary_from(tokens))
    size = vocab.count()
    vectors = review_vectors(tokens, vocab, seed)
    train = topics.fit_input(vectors.where(F.col("split") == "train"), "review_id", size)
    model = topics.fit_online(train, size, k, max_iter, seed)
    return OnlineRun(tokens, vocab, vectors, size, model)


def run_for(spark: SparkSession, folder: str, k: int = TOPICS) -> OnlineRun:
    return online_run(cleaned_token_table(spark, folder, ANALYSIS_COLUMNS), k=k)


def mixtures_of(run: OnlineRun) -> DataFrame:
    """Every review's vector and inferred mixture, written once."""
    scored = topics.infer_mixtures(run.model, with_vector(run.vectors, run.size, "features")).drop("features")
    return materialize(scored)


# ---------------------------------------------------------------- topic tables


def fit_online_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, term_id, prob): every topic's normalised term distribution."""
    run = run_for(spark, folder)
    return topics.topic_term_table(run.model, spark).select("topic", "term_id", "prob")


def top_topic_terms(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n heaviest terms of each topic, ranked from 0."""
    run = run_for(spark, folder)
    return topics.heaviest_terms(run.model, n)


def decode_topic_terms(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top terms with their vocabulary words."""
    run = run_for(spark, folder)
    return topics.decode_terms(topics.heaviest_terms(run.model, n), run.vocab)


def topic_summary(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """One row per topic with its top words, ids and weights."""
    return topics.topic_summary(decode_topic_terms(spark, folder, n))


# ---------------------------------------------------------------- train / evaluate pipelines


def train_online(spark: SparkSession, token_table: str, model_dir: str, k: int = TOPICS) -> tuple[TopicModel, DataFrame]:
    """Fit on a stored token table; save model, vocabulary and settings; write train metrics.

    Returns the saved bundle and the 5-word topic summary.
    """
    tokens = read_token_table(spark, token_table)
    run = online_run(tokens, k=k)
    bundle = TopicModel(
        run.model,
        run.vocab.select("term_id", "term"),
        {"min_doc_freq": MIN_DOC_FREQ, "min_term_freq": MIN_TERM_FREQ, "seed": REVIEW_SEED, "cleaning": "lenient"},
    )
    bundle.save(model_dir)
    train = with_vector(run.vectors.where(F.col("split") == "train"), run.size, "features")
    topics.likelihood_metrics(run.model, train, "train").write.mode("overwrite").json(f"{model_dir}/train_metrics")
    summary = topics.topic_summary(topics.decode_terms(topics.heaviest_terms(run.model, 5), run.vocab))
    return bundle, summary


def clean_and_store(spark: SparkSession, folder: str) -> str:
    """Clean the current reviews and write the token table (written once, read by later stages)."""
    path = new_work_dir(spark, "token-table")
    write_token_table(lenient_tokens(spark, folder), path)
    return path


def train_online_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned tokens, fit the 20-topic model, save it and label topics with 5 words."""
    token_table = clean_and_store(spark, folder)
    _, summary = train_online(spark, token_table, new_work_dir(spark, "online-model"))
    return summary


def evaluate_online(spark: SparkSession, token_table: str, model_dir: str) -> DataFrame:
    """Score held-out reviews with a saved model and its saved vocabulary.

    Writes held-out metrics and a 3-word topic description next to the
    model; returns (review_id, n_tokens, topic_mix) for every test review.
    """
    bundle = TopicModel.load(spark, model_dir)
    tokens = read_token_table(spark, token_table)
    test = tokens.where(hash_split(F.col("review_id"), int(bundle.settings["seed"])) == "test")
    vectors = count_vectors(test, "review_id", "tokens", bundle.vocabulary, min_tf=int(bundle.settings["min_term_freq"]), vector_col="features")
    size = int(bundle.settings["vocab_size"])
    topics.check_width(bundle.model, size)
    data = materialize(with_vector(vectors, size, "features").select("review_id", "term_ids", "counts", "features"))
    topics.likelihood_metrics(bundle.model, data, "test", may_be_empty=True).write.mode("overwrite").json(f"{model_dir}/test_metrics")
    described = topics.decode_terms(topics.heaviest_terms(bundle.model, 3), bundle.vocabulary)
    topics.topic_summary(described).write.mode("overwrite").json(f"{model_dir}/test_topics")
    scored = topics.infer_mixtures(bundle.model, data)
    return scored.select(
        "review_id",
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c).alias("n_tokens"),
        "topic_mix",
    )


def evaluate_online_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Train, then score the held-out reviews with the saved model."""
    token_table = clean_and_store(spark, folder)
    model_dir = new_work_dir(spark, "online-model")
    train_online(spark, token_table, model_dir)
    return evaluate_online(spark, token_table, model_dir)


def save_online_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save a fitted model with its vocabulary (overwriting), reload it and describe its topics."""
    run = run_for(spark, folder)
    model_dir = new_work_dir(spark, "online-model")
    TopicModel(run.model, run.vocab.select("term_id", "term"), {"seed": REVIEW_SEED, "min_term_freq": MIN_TERM_FREQ}).save(model_dir)
    loaded = TopicModel.load(spark, model_dir)
    return topics.topic_summary(topics.decode_terms(topics.heaviest_terms(loaded.model, 5), loaded.vocabulary))


def corpus_log_likelihood(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Likelihood bound and log-perplexity of one split under the trained model."""
    run = run_for(spark, folder)
    data = with_vector(run.vectors.where(F.col("split") == split), run.size, "features")
    return topics.likelihood_metrics(run.model, data, split)


# ---------------------------------------------------------------- mixtures and analyses


def infer_topic_mixtures(spark: SparkSession, folder: str) -> DataFrame:
    """(review_id, topic, weight) for every current review and topic."""
    mixed = mixtures_of(run_for(spark, folder))
    return mixed.select("review_id", F.posexplode("topic_mix").alias("topic", "weight")).select(
        "review_id", F.col("topic").cast("int").alias("topic"), "weight"
    )


def with_dominant(mixed: DataFrame) -> DataFrame:
    """Add the strongest topic (smallest on ties; null for an all-zero mixture) and its weight."""
    top = F.array_max("topic_mix")
    return mixed.withColumn("weight", F.coalesce(top, F.lit(0.0))).withColumn(
        "topic", F.when(top > 0, (F.array_position("topic_mix", top) - 1).cast("int"))
    )


def dominant_topic_per_review(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's strongest topic and its weight."""
    return with_dominant(mixtures_of(run_for(spark, folder))).select("review_id", "topic", "weight")


def _topic_means(mixed: DataFrame, keys: list[str], count_name: str, mean_name: str) -> DataFrame:
    """Mean mixture per group over reviews with a non-empty vector, one row per group and topic."""
    nonempty = mixed.where(F.size("term_ids") > 0)
    exploded = nonempty.select(*keys, F.posexplode("topic_mix").alias("topic", "w"))
    return exploded.groupBy(*keys, "topic").agg(
        F.count(F.lit(1)).alias(count_name), F.avg("w").alias(mean_name)
    ).withColumn("topic", F.col("topic").cast("int"))


def product_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean topic mixture of each product's reviews (partial sums absorb the hot product)."""
    means = _topic_means(mixtures_of(run_for(spark, folder)), ["asin"], "n_reviews", "mean_weight")
    return means.select("asin", "topic", "n_reviews", "mean_weight")


def topic_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: mean share over reviews with a vector, and reviews it dominates."""
    mixed = with_dominant(mixtures_of(run_for(spark, folder)))
    shares = _topic_means(mixed, [], "n", "share")
    dominant = mixed.where(F.col("topic").isNotNull()).groupBy("topic").agg(F.count(F.lit(1)).alias("dominant_reviews"))
    return shares.join(dominant, "topic", "left").select(
        "topic", "share", F.coalesce("dominant_reviews", F.lit(0)).alias("dominant_reviews")
    )


def rating_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per dominant topic: reviews, rated reviews and their mean star rating."""
    mixed = with_dominant(mixtures_of(run_for(spark, folder)))
    return mixed.where(F.col("topic").isNotNull()).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("overall").alias("n_rated"), F.avg("overall").alias("mean_overall")
    )


def topic_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month written (UTC) and topic: reviews with a vector and the mean topic share."""
    mixed = mixtures_of(run_for(spark, folder))
    days = F.floor(F.col("unix_review_time") / 86400).cast("int")
    dated = mixed.withColumn("month", F.date_format(F.date_from_unix_date(days), "yyyy-MM"))
    means = _topic_means(dated, ["month"], "n_reviews", "share")
    return means.select("month", "topic", "n_reviews", "share")


def choose_topic_count(spark: SparkSession, folder: str, ks: tuple[int, ...] = (5, 10, 20, 40), max_iter: int = 10) -> DataFrame:
    """Train and held-out log-perplexity of online fits for several topic counts."""
    tokens = cleaned_token_table(spark, folder)
    vocab = materialize(pruned_vocabulary_from(tokens))
    size = vocab.count()
    vectors = review_vectors(tokens, vocab)
    train = topics.fit_input(vectors.where(F.col("split") == "train"), "review_id", size)
    test = materialize(with_vector(vectors.where(F.col("split") == "test"), size, "features"))
    rows = []
    for k in ks:
        model = topics.fit_online(train, size, k, max_iter, REVIEW_SEED)
        tr = topics.likelihood_metrics(model, train, "train").first()
        te = topics.likelihood_metrics(model, test, "test").first()
        rows.append((k, tr["n_tokens"], te["n_tokens"], tr["log_perplexity"], te["log_perplexity"]))
    return spark.createDataFrame(
        rows, "k int, n_train_tokens bigint, n_test_tokens bigint, train_log_perplexity double, test_log_perplexity double"
    )


def append_topics_json(spark: SparkSession, folder: str, results_dir: str | None = None) -> DataFrame:
    """Append this fit's topic summaries as JSON lines to a results folder and read it back."""
    summary = materialize(topic_summary(spark, folder))
    target = results_dir or new_work_dir(spark, "topic-results")
    append_json(summary, target)
    return spark.read.schema("topic int, terms array<string>, term_ids array<int>, weights array<double>").json(target)


def topic_coherence(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """UMass coherence of each topic's n heaviest words over the cleaned reviews."""
    run = run_for(spark, folder)
    top = topics.heaviest_terms(run.model, n)
    return topics.umass_coherence(top, run.tokens, "tokens", run.vocab)


class ReviewCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lenient cleaning as a pipeline stage: text to tokens without stop words by form or stem.

    Holds the stop lists only.  Which words are blocked by their stem is found
    for the documents at hand, so inflected forms that no earlier document had
    are removed as well: for a table by stemming its distinct terms once, for a
    stream by stemming the words of each row.  A null text has no tokens.
    """

    basic = Param(Params._dummy(), "basic", "basic stop words", TypeConverters.toListString)
    lexicon = Param(Params._dummy(), "lexicon", "stop words and their stems", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, basic=None, lexicon=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stops = StopLists(self.getOrDefault("basic"), [], self.getOrDefault("lexicon"))
        text, out = self.getInputCol(), self.getOutputCol()
        if dataset.isStreaming:
            tokens = filter_stop_tokens(lenient_pre_tokens(F.coalesce(text, F.lit("")), stops), stops.lexicon)
            return dataset.withColumn(out, drop_by_stem(tokens, stops.lexicon))
        cleaned = clean_lenient(dataset.withColumn("_text", F.coalesce(text, F.lit(""))), stops, text_col="_text")
        return cleaned.withColumnRenamed("tokens", out)


def feature_model(stops: StopLists) -> Pipeline:
    """Cleaning and vectorising of reviews (review_id, review_text) as one unit to fit, save and reuse."""
    return Pipeline(
        stages=[
            ReviewCleaner(inputCol="review_text", outputCol="clean", basic=stops.basic, lexicon=stops.lexicon),
            CountVectorizer(inputCol="clean", outputCol="features", minDF=float(MIN_DOC_FREQ), vocabSize=1_500_000),
        ]
    )


def fixed_feature_model(stops: StopLists, tokens: DataFrame) -> PipelineModel:
    """Cleaning and vectorising over the pruned vocabulary of some cleaned reviews, ready to save and reuse.

    Counts below MIN_TERM_FREQ within a review are dropped.
    """
    terms = vocabulary_terms(pruned_vocabulary_from(tokens))
    if not terms:
        raise ValueError("there is no vocabulary of a size that tasks can hold")
    cleaner = ReviewCleaner(inputCol="review_text", outputCol="clean", basic=stops.basic, lexicon=stops.lexicon)
    return PipelineModel([cleaner, vectorizer(terms, "clean", float(MIN_TERM_FREQ))])


def feature_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit cleaning and vectorising on the train reviews and apply them to the held-out ones.

    Returns (review_id, term_ids, counts) of the test reviews.
    """
    stops = StopLists.from_table(tables.stop_terms(spark, folder))
    current = current_texts(tables.book_reviews(spark, folder)).withColumn("split", hash_split(F.col("review_id"), REVIEW_SEED))
    fitted = feature_model(stops).fit(current.where(F.col("split") == "train"))
    scored = fitted.transform(current.where(F.col("split") == "test"))
    return scored.select(
        "review_id",
        vector_indices(F.col("features")).alias("term_ids"),
        vector_values(F.col("features")).cast("array<bigint>").alias("counts"),
    )
