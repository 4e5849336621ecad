"""Product-review jobs: strict cleaning, numbered documents, ranked vocabulary, vectors.

The strict flow keeps product reviews with at least four raw pieces, keeps
tokens of four or more ASCII letters, removes stop tokens by form or stem,
numbers the documents in line order, ranks the vocabulary by frequency and
builds count vectors with a seeded train/test split for the EM topic jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import tokenize
from topicforge.functions.text import keep_alpha_tokens as keep_alpha_expr
from topicforge.operators import corpus
from topicforge.operators.cleaning import StopLists, StopTables, clean_strict, stop_data
from topicforge.operators.vectorize import count_vectors as count_vectors_op
from topicforge.operators.vectorize import hash_bucket, hashed_term_counts as hashed_op, tfidf
from topicforge.operators.vocabulary import ranked_vocabulary as ranked_op
from topicforge.operators.vocabulary import term_counts as term_counts_op
from topicforge.plans import tables
from topicforge.plans.stem_sql import stem_ctes
from topicforge.runtime import materialize, new_work_dir, spread
from topicforge.sources.stores import read_split, write_lines, write_splits
from topicforge.sources.vector_text import token_line, vector_line


# ---------------------------------------------------------------- building blocks


def strict_documents_from(products: DataFrame, stops: StopLists | StopTables) -> DataFrame:
    """(doc_idx, line_no, tokens): kept product reviews, numbered in line order, strictly cleaned.

    Written once to the checkpoint folder, because the vocabulary and the
    vectors both read it.
    """
    kept = corpus.drop_short_docs(spread(products.select("line_no", "review")), "review")
    raw = spread(products.select("review").where(F.col("review").isNotNull()))
    cleaned = clean_strict(kept, stops, "line_no", "review", raw_texts=raw).select("line_no", "tokens")
    return materialize(corpus.number_documents(cleaned, "line_no").select("doc_idx", "line_no", "tokens"))


def strict_documents(spark: SparkSession, folder: str) -> DataFrame:
    stops = stop_data(tables.stop_terms(spark, folder))
    return strict_documents_from(tables.product_reviews(spark, folder), stops)


def vocabulary_and_vectors(docs: DataFrame, seed: int = corpus.PRODUCT_SEED) -> tuple[DataFrame, DataFrame, int]:
    """Ranked vocabulary, the split count vectors and the vocabulary size."""
    vocab = materialize(ranked_op(term_counts_op(docs)))
    size = vocab.count()
    vectors = count_vectors_op(docs, "doc_idx", "tokens", vocab).select(
        "doc_idx",
        "line_no",
        corpus.hash_split(F.col("doc_idx"), seed).alias("split"),
        F.col("term_ids").cast("array<int>").alias("term_ids"),
        "counts",
    )
    return vocab, vectors, size


def prepare_strict_vectors_from(products: DataFrame, stops: StopLists | StopTables, out_dir: str) -> DataFrame:
    """Run the strict preparation and store its outputs below ``out_dir``.

    Writes the token lines, the hashed term counts as vector lines, the
    vocabulary and the count vectors partitioned by split; returns the count
    vectors read back from storage.
    """
    docs = strict_documents_from(products, stops)
    write_lines(docs.select(token_line(F.col("tokens")).alias("line")), f"{out_dir}/token_lines")
    hashed = hashed_op(docs, "doc_idx", "tokens").groupBy("doc_idx").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "tf"))).alias("_b")
    )
    hashed_lines = docs.select("doc_idx").join(hashed, "doc_idx", "left").select(
        vector_line(
            F.col("doc_idx"),
            F.lit(200_000),
            F.coalesce(F.transform("_b", lambda s: s["bucket"]), F.array().cast("array<int>")),
            F.coalesce(F.transform("_b", lambda s: s["tf"]), F.array().cast("array<bigint>")),
        ).alias("line")
    )
    write_lines(hashed_lines, f"{out_dir}/hashed_lines")
    vocab, vectors, size = vocabulary_and_vectors(docs)
    vocab.write.mode("errorifexists").parquet(f"{out_dir}/vocabulary")
    write_splits(vectors, f"{out_dir}/vectors")
    spark = products.sparkSession
    stored = spark.read.parquet(f"{out_dir}/vectors")
    return stored.select("doc_idx", "line_no", "split", "term_ids", "counts")


# ---------------------------------------------------------------- jobs


def drop_short_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Product reviews with at least four raw white-space separated pieces."""
    kept = corpus.drop_short_docs(tables.product_reviews(spark, folder), "review")
    return kept.select("line_no", F.col("n_pieces").cast("int").alias("n_pieces"))


def keep_alpha_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens of kept product reviews reduced to runs of 4+ ASCII letters."""
    kept = corpus.drop_short_docs(tables.product_reviews(spark, folder), "review")
    return kept.select("line_no", keep_alpha_expr(tokenize(F.col("review"))).alias("tokens"))


def number_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free zero-based document ids of the kept product reviews, in line order."""
    kept = corpus.drop_short_docs(tables.product_reviews(spark, folder), "review").select("line_no")
    return corpus.number_documents(kept, "line_no").select("line_no", "doc_idx")


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each strict-cleaned term over all documents."""
    return term_counts_op(strict_documents(spark, folder))


def ranked_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Terms by descending count (ties by term) numbered from 0, rarest omitted."""
    return ranked_op(term_counts_op(strict_documents(spark, folder)))


def count_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: ascending vocabulary ids and their counts (empty lists kept)."""
    docs = strict_documents(spark, folder)
    vocab = ranked_op(term_counts_op(docs))
    return count_vectors_op(docs, "doc_idx", "tokens", vocab).select(
        "doc_idx", F.col("term_ids").cast("array<int>").alias("term_ids"), "counts"
    )


def hashed_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and hash bucket (200,000 buckets): the number of tokens."""
    return hashed_op(strict_documents(spark, folder), "doc_idx", "tokens")


def hash_bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hash buckets shared by two or more distinct strict terms."""
    terms = strict_documents(spark, folder).select(F.explode("tokens").alias("term")).distinct()
    by_bucket = terms.select(hash_bucket(F.col("term")).alias("bucket"), "term").groupBy("bucket").agg(
        F.count(F.lit(1)).cast("int").alias("n_terms"), F.array_sort(F.collect_list("term")).alias("terms")
    )
    return by_bucket.where(F.col("n_terms") >= 2)


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Count vectors reweighted by ln((N + 1) / (df + 1))."""
    docs = strict_documents(spark, folder)
    vocab = materialize(ranked_op(term_counts_op(docs)))
    size = vocab.count()
    vectors = count_vectors_op(docs, "doc_idx", "tokens", vocab).select("doc_idx", "term_ids", "counts")
    return tfidf(vectors, "doc_idx", max(size, 1)).select(
        "doc_idx", F.col("term_id").cast("int").alias("term_id"), "weight"
    )


def strict_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """(docs, split vectors, vocabulary size) from the Parquet product table."""
    docs = strict_documents(spark, folder)
    _, vectors, size = vocabulary_and_vectors(docs)
    return docs, vectors, size


def store_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Write the split vectors partitioned by split and load the 'test' split back."""
    _, vectors, _ = strict_vectors(spark, folder)
    path = new_work_dir(spark, "splits")
    write_splits(vectors, path)
    return read_split(spark, path, "test").select("doc_idx", "line_no", "split", "term_ids", "counts")


def export_vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'(id,(V,[ids],[counts]))' lines of the count vectors, written as text."""
    _, vectors, size = strict_vectors(spark, folder)
    lines = vectors.select(
        "doc_idx", vector_line(F.col("doc_idx"), F.lit(size), F.col("term_ids"), F.col("counts")).alias("line")
    )
    lines = materialize(lines)
    write_lines(lines, new_work_dir(spark, "vector-lines"))
    return lines


def export_token_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'[a, b, c]' lines of each document's strict tokens, written as text."""
    docs = strict_documents(spark, folder)
    lines = docs.select("doc_idx", token_line(F.col("tokens")).alias("line"))
    write_lines(lines, new_work_dir(spark, "token-lines"))
    return lines


def export_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """'term -> count' lines of the ranked vocabulary in id order, written as text."""
    vocab = ranked_op(term_counts_op(strict_documents(spark, folder)))
    lines = vocab.select(
        "term_id", F.concat(F.col("term"), F.lit(" -> "), F.col("term_count").cast("string")).alias("line")
    )
    lines = materialize(lines)
    write_lines(lines.orderBy("term_id"), new_work_dir(spark, "vocabulary-lines"))
    return lines


# ---------------------------------------------------------------- reference SQL (DuckDB)

_KEPT_SQL = r"""
WITH kept AS (
  SELECT line_no, review, len(regexp_split_to_array(review, '[ \t\n\x0B\f\r]')) AS n_pieces
  FROM product_reviews WHERE review IS NOT NULL
    AND len(regexp_split_to_array(review, '[ \t\n\x0B\f\r]')) >= 4
)"""

DROP_SHORT_REVIEWS_SQL = _KEPT_SQL + r"""
SELECT line_no, CAST(n_pieces AS INTEGER) AS n_pieces FROM kept
"""

KEEP_ALPHA_TOKENS_SQL = _KEPT_SQL + r"""
SELECT line_no,
  list_filter(regexp_split_to_array(lower(review), '[ \t\n\x0B\f\r]'), lambda t: regexp_full_match(t, '[a-z]{4,}')) AS tokens
FROM kept
"""

NUMBER_DOCUMENTS_SQL = _KEPT_SQL + r"""
SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS doc_idx FROM kept
"""

# Strict cleaning with the stem-aware stop filter, numbering, ranked vocabulary and vectors.
_STRICT_SQL = _KEPT_SQL + r""", ext_words AS (
  SELECT DISTINCT t AS term FROM (
    SELECT lower(regexp_replace(term, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS t
    FROM stop_terms WHERE list_name = 'extended') WHERE t <> ''
), """ + stem_ctes("ext_words", "ext_stems") + r""", lexicon AS (SELECT term FROM ext_words UNION SELECT stem FROM ext_stems),
alpha AS (
  SELECT line_no, list_filter(regexp_split_to_array(lower(review), '[ \t\n\x0B\f\r]'), lambda t: regexp_full_match(t, '[a-z]{4,}')) AS tokens
  FROM kept
), cand AS (SELECT DISTINCT unnest(tokens) AS term FROM alpha), """ + stem_ctes("cand", "cand_stems") + r""",
blocked_list AS (
  SELECT coalesce(list(term), []) AS blocked_terms FROM cand_stems
  WHERE term IN (SELECT term FROM lexicon) OR stem IN (SELECT term FROM lexicon)
), docs AS (
  SELECT row_number() OVER (ORDER BY line_no) - 1 AS doc_idx, line_no,
    list_filter(tokens, lambda t: NOT (length(t) <= 2 OR regexp_matches(t, '^[0-9]') OR list_contains(blocked_terms, t))) AS tokens
  FROM alpha, blocked_list
), counts AS (
  SELECT term, CAST(count(*) AS BIGINT) AS term_count FROM (SELECT unnest(tokens) AS term FROM docs) GROUP BY term
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id, term, term_count FROM counts
), vocab AS (SELECT * FROM ranked WHERE term_id < (SELECT count(*) - 1 FROM counts)),
doc_tf AS (
  SELECT doc_idx, term, CAST(count(*) AS BIGINT) AS tf FROM (SELECT doc_idx, unnest(tokens) AS term FROM docs) GROUP BY doc_idx, term
), vectors AS (
  SELECT d.doc_idx, d.line_no,
    CASE WHEN ('0x' || substr(md5('1:' || CAST(d.doc_idx AS VARCHAR)), 1, 8))::UBIGINT < 3435973836.8 THEN 'train' ELSE 'test' END AS split,
    coalesce(v.term_ids, []::INTEGER[]) AS term_ids, coalesce(v.counts, []::BIGINT[]) AS counts
  FROM docs d LEFT JOIN (
    SELECT doc_idx, list(term_id ORDER BY term_id) AS term_ids, list(tf ORDER BY term_id) AS counts
    FROM doc_tf JOIN vocab USING (term) GROUP BY doc_idx) v USING (doc_idx)
)"""

TERM_COUNTS_SQL = _STRICT_SQL + r"""
SELECT term, term_count FROM counts
"""

RANKED_VOCABULARY_SQL = _STRICT_SQL + r"""
SELECT term_id, term, term_count FROM vocab
"""

COUNT_VECTORS_SQL = _STRICT_SQL + r"""
SELECT doc_idx, term_ids, counts FROM vectors
"""

PREPARE_STRICT_VECTORS_SQL = _STRICT_SQL + r"""
SELECT doc_idx, line_no, split, term_ids, counts FROM vectors
"""

STORE_SPLITS_SQL = _STRICT_SQL + r"""
SELECT doc_idx, line_no, split, term_ids, counts FROM vectors WHERE split = 'test'
"""

EXPORT_VECTOR_LINES_SQL = _STRICT_SQL + r"""
SELECT doc_idx, '(' || CAST(doc_idx AS VARCHAR) || ',(' || CAST((SELECT count(*) FROM vocab) AS VARCHAR) || ',['
  || array_to_string(term_ids, ',') || '],['
  || array_to_string(list_transform(counts, lambda c: CAST(c AS VARCHAR) || '.0'), ',') || ']))' AS line
FROM vectors
"""

EXPORT_TOKEN_LINES_SQL = _STRICT_SQL + r"""
SELECT doc_idx, '[' || array_to_string(tokens, ', ') || ']' AS line FROM docs
"""

EXPORT_VOCABULARY_SQL = _STRICT_SQL + r"""
SELECT term_id, term || ' -> ' || CAST(term_count AS VARCHAR) AS line FROM vocab
"""

TFIDF_VECTORS_SQL = _STRICT_SQL + r""", long AS (
  SELECT doc_idx, unnest(term_ids) AS term_id, unnest(counts) AS cnt FROM vectors
), dfs AS (SELECT term_id, count(*) AS df FROM long GROUP BY term_id)
SELECT doc_idx, term_id, cnt * ln(((SELECT count(*) FROM vectors) + 1.0) / (df + 1.0)) AS weight
FROM long JOIN dfs USING (term_id)
"""
