"""Document vectors: vocabulary counts, thresholded counts, hashed counts, TF-IDF.

Vectors are produced two ways.  When the vocabulary fits a declared bound it
is shipped to the tasks inside a ``CountVectorizerModel`` (a broadcast hash
map lookup per token, no shuffle of the corpus).  Beyond the bound the
long-form path joins exploded tokens with the vocabulary and regroups per
document, which needs no driver memory at all.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.vectors import sparse_vector, vector_indices, vector_values

# Largest vocabulary shipped to tasks as an in-memory lookup table.
MAX_BROADCAST_VOCABULARY = 2_000_000
# Number of hash buckets of the hashing vectoriser.
HASH_BUCKETS = 200_000



def vocabulary_terms(vocab: DataFrame, max_terms: int = MAX_BROADCAST_VOCABULARY) -> list[str] | None:
    """Vocabulary words in term_id order, or None when there are more than ``max_terms``."""
    if vocab.count() > max_terms:
        return None
    listed = vocab.select("term_id", "term").toPandas()
    return listed.sort_values("term_id")["term"].tolist()


def vectorizer(terms: list[str], tokens_col: str, min_tf: float = 1.0, out_col: str = "features") -> CountVectorizerModel:
    """A count vectoriser over a fixed, ordered vocabulary.

    The words go to the JVM as one string: ``from_vocabulary`` would make a
    call for each of them.  Tokens are split at white space, so none holds a
    line break.
    """
    utils = SparkContext._active_spark_context._jvm.org.apache.commons.lang3.StringUtils
    words = utils.splitPreserveAllTokens("\n".join(terms), "\n")
    model = CountVectorizerModel._create_from_java_class("org.apache.spark.ml.feature.CountVectorizerModel", words)
    return model.setInputCol(tokens_col).setOutputCol(out_col).setMinTF(min_tf)


def count_vectors(
    docs: DataFrame,
    key: str,
    tokens_col: str,
    vocab: DataFrame,
    min_tf: int = 1,
    max_broadcast: int = MAX_BROADCAST_VOCABULARY,
    vector_col: str | None = None,
) -> DataFrame:
    """(key, term_ids, counts): per-document vocabulary counts, ids ascending.

    Unknown terms are ignored; documents without vocabulary terms keep empty
    lists.  Counts below ``min_tf`` within a document are dropped (the
    vocabulary itself is unchanged).  Other columns of ``docs`` are kept.
    ``vector_col`` names a column for the vectoriser's own vectors, if it was used.
    """
    terms = vocabulary_terms(vocab, max_broadcast)
    if terms == []:
        return docs.withColumn("term_ids", F.array().cast("array<int>")).withColumn("counts", F.array().cast("array<bigint>"))
    if terms is not None:
        model = vectorizer(terms, "_toks", float(min_tf), "_vec")
        safe = docs.withColumn("_toks", F.coalesce(F.col(tokens_col), F.array().cast("array<string>")))
        out = model.transform(safe).drop("_toks")
        out = out.withColumn("term_ids", vector_indices(F.col("_vec"))).withColumn(
            "counts", vector_values(F.col("_vec")).cast("array<bigint>")
        )
        return out.withColumnRenamed("_vec", vector_col) if vector_col else out.drop("_vec")
    return count_vectors_by_join(docs, key, tokens_col, vocab, min_tf)


def count_vectors_by_join(
    docs: DataFrame, key: str, tokens_col: str, vocab: DataFrame, min_tf: int = 1
) -> DataFrame:
    """Long-form vectorising for vocabularies too large to ship to every task."""
    pairs = (
        docs.select(key, F.explode(tokens_col).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
        .where(F.col("tf") >= min_tf)
        .join(vocab.select("term", "term_id"), "term")
    )
    grouped = pairs.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("term_id", "tf"))).alias("_p"))
    return (
        docs.join(grouped, key, "left")
        .withColumn("term_ids", F.coalesce(F.transform("_p", lambda s: s["term_id"]), F.array().cast("array<int>")))
        .withColumn("counts", F.coalesce(F.transform("_p", lambda s: s["tf"]), F.array().cast("array<bigint>")))
        .drop("_p")
    )


def with_vector(df: DataFrame, size: int, out_col: str = "features") -> DataFrame:
    """Add an ML sparse vector column built from term_ids and counts, unless there is one already."""
    if out_col in df.columns:
        return df
    return df.withColumn(out_col, sparse_vector(F.lit(size), F.col("term_ids"), F.col("counts")))


def hash_bucket(term, buckets: int = HASH_BUCKETS):
    """Bucket of a term: signed 32-bit Murmur3 (seed 42) of its UTF-8 bytes, taken mod ``buckets``."""
    return F.pmod(F.hash(term), F.lit(buckets)).cast("int")


def hashed_term_counts(docs: DataFrame, key: str, tokens_col: str, buckets: int = HASH_BUCKETS) -> DataFrame:
    """(key, bucket, tf): tokens per hash bucket per document, collisions summed."""
    return (
        docs.select(key, F.explode(tokens_col).alias("term"))
        .select(key, hash_bucket(F.col("term"), buckets).alias("bucket"))
        .groupBy(key, "bucket")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def tfidf(vectors: DataFrame, key: str, size: int) -> DataFrame:
    """(key, term_id, weight) with weight = count x ln((N + 1) / (df + 1)).

    Document frequencies are gathered by Spark's IDF estimator (one
    vocabulary-sized vector per task, merged in a tree) and applied to each
    vector without a shuffle of the documents.
    """
    with_vec = with_vector(vectors, size, "_tf")
    model = IDF(inputCol="_tf", outputCol="_w", minDocFreq=0).fit(with_vec)
    weighted = model.transform(with_vec)
    return weighted.select(
        key,
        F.inline(F.arrays_zip(vector_indices(F.col("_w")).alias("term_id"), vector_values(F.col("_w")).alias("weight"))),
    )
