"""Book-review jobs: current versions, lenient cleaning, stop data, vocabulary, vectors.

Every job takes the session and the folder holding the input tables and
returns a DataFrame; nothing is collected except bounded reference data
(stop lists, blocked terms, the capped vocabulary).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.functions.text import (
    is_short_or_numeric,
    split_words,
    tokenize,
)
from topicforge.operators import corpus, lexicon
from topicforge.operators.cleaning import (
    StopLists,
    StopTables,
    clean_lenient,
    remove_stemmed_stop_tokens,
    stop_data,
    with_lenient_tokens,
    without_basic_words,
    without_stop_words,
)
from topicforge.operators.lexicon import MAX_BLOCKED_TERMS, stem_blocked_terms
from topicforge.operators.vectorize import count_vectors
from topicforge.operators.vocabulary import document_frequency as doc_freq_table
from topicforge.operators.vocabulary import pruned_vocabulary as pruned_vocab_table
from topicforge.plans import tables
from topicforge.plans.stem_sql import stem_ctes
from topicforge.runtime import collect_bounded, materialize, new_work_dir, spread, store
from topicforge.sources.stores import read_token_table, write_token_table

REVIEW_COLUMNS = ["review_id", "asin", "reviewer_id", "review_text", "overall", "loaded_at"]


# ---------------------------------------------------------------- building blocks


def current_review_rows(book: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest delivery of each review (all of ``columns``)."""
    cols = columns or REVIEW_COLUMNS
    return corpus.latest_versions(book.select(*cols))


def current_texts(book: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current reviews with non-null text: (review_id, review_text, *extra)."""
    cols = ["review_id", "loaded_at", "review_text"] + [c for c in (extra or []) if c not in ("review_id", "loaded_at", "review_text")]
    return corpus.drop_null_text(current_review_rows(book, cols), "review_text")


def _ids_with_text(book: DataFrame) -> DataFrame:
    """Ids of the current reviews with non-null text; only a flag is shuffled, not the texts."""
    flagged = book.select("review_id", "loaded_at", F.col("review_text").isNotNull().alias("has_text"))
    return corpus.latest_versions(flagged).where("has_text").select("review_id")


def lenient_tokens_from(book: DataFrame, stops: StopLists | StopTables, extra: list[str] | None = None) -> DataFrame:
    """Cleaned token lists of the current reviews: (review_id, tokens, *extra)."""
    current = current_texts(book, extra)
    raw_texts = spread(book.select("review_text").where(F.col("review_text").isNotNull()))
    cleaned = clean_lenient(current, stops, raw_texts=raw_texts)
    keep = ["review_id", "tokens"] + [c for c in (extra or []) if c not in ("review_id", "tokens")]
    return cleaned.select(*keep)


def lenient_tokens(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    stops = stop_data(tables.stop_terms(spark, folder))
    return lenient_tokens_from(tables.book_reviews(spark, folder), stops, extra)


def cleaned_token_table(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    """Cleaned tokens written once to the checkpoint folder, for jobs that read them twice."""
    return materialize(lenient_tokens(spark, folder, extra))


def _normalized(spark: SparkSession, folder: str) -> tuple[DataFrame, StopLists | StopTables]:
    stops = stop_data(tables.stop_terms(spark, folder))
    current = current_texts(tables.book_reviews(spark, folder))
    return with_lenient_tokens(current, "review_id", "review_text", stops).select("review_id", "tokens"), stops


# ---------------------------------------------------------------- row operators


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Latest delivery of each review_id; exact repeats collapse to one row."""
    return current_review_rows(tables.book_reviews(spark, folder))


def drop_null_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery whose text is not null (empty and blank texts stay)."""
    book = tables.book_reviews(spark, folder).select("review_id", "loaded_at", "review_text")
    return corpus.drop_null_text(book, "review_text")


def limit_corpus(spark: SparkSession, folder: str, n: int = 10000) -> DataFrame:
    """The first ``n`` current reviews with text, by review_id."""
    book = tables.book_reviews(spark, folder)
    first = corpus.limit_corpus(_ids_with_text(book), "review_id", n)
    return current_texts(book.join(F.broadcast(first), "review_id", "left_semi")).select("review_id", "review_text").orderBy("review_id")


def split_corpus(spark: SparkSession, folder: str, seed: int = corpus.REVIEW_SEED) -> DataFrame:
    """Seeded hash split of the current reviews with text into train and test."""
    current = _ids_with_text(tables.book_reviews(spark, folder))
    return current.select("review_id", corpus.hash_split(F.col("review_id"), seed).alias("split"))


# ---------------------------------------------------------------- text stages


def tokenize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens: lower-cased text split at every white-space character."""
    current = current_texts(tables.book_reviews(spark, folder))
    return current.select("review_id", tokenize(F.col("review_text")).alias("tokens"))


def remove_basic_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens minus exact matches of the basic stop list."""
    return without_basic_words(tokenize_reviews(spark, folder), "review_id", stop_data(tables.stop_terms(spark, folder)))


def normalize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Basic-filtered tokens split at commas, reduced to ASCII letters, 3+ long."""
    out, _ = _normalized(spark, folder)
    return out


def stem_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Porter stem of every distinct normalised token."""
    out, _ = _normalized(spark, folder)
    return lexicon.stem_dictionary(out.select(F.explode("tokens").alias("term")))


def stop_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Extended stop words and their stems, flagged."""
    return lexicon.stop_lexicon(tables.stop_terms(spark, folder))


def filter_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised tokens minus short, digit-led and listed words (no stemming)."""
    out, stops = _normalized(spark, folder)
    return without_stop_words(out, "review_id", stops)


def filter_stemmed_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised tokens minus stop tokens by form or by stem (surface forms kept)."""
    return lenient_tokens(spark, folder)


def strip_stopwords_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review text with stop words removed word by word (case-sensitive), single-spaced."""
    stops = stop_data(tables.stop_terms(spark, folder))
    current = current_texts(tables.book_reviews(spark, folder))
    words = current.select("review_id", split_words(F.col("review_text")).alias("tokens"))
    return without_stop_words(words, "review_id", stops).select("review_id", F.array_join("tokens", " ").alias("text"))


def strip_stemmed_stopwords_text(spark: SparkSession, folder: str) -> DataFrame:
    """Review text with stop words by form or stem removed word by word, single-spaced."""
    stops = stop_data(tables.stop_terms(spark, folder))
    current = current_texts(tables.book_reviews(spark, folder))
    words = current.select("review_id", split_words(F.col("review_text")).alias("tokens"))
    raw = spread(tables.book_reviews(spark, folder).select("review_text").where(F.col("review_text").isNotNull()))
    candidates = raw.select(F.explode(split_words(F.col("review_text"))).alias("term"))
    kept = remove_stemmed_stop_tokens(words, "review_id", "tokens", stops, candidates)
    return kept.select("review_id", F.array_join("tokens", " ").alias("text"))


def stem_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per stem: its surface forms, their number and their total occurrences.

    Occurrences are counted per term first (vocabulary-sized), so only the
    vocabulary is joined with the stem dictionary, never every token.
    """
    tokens = lenient_tokens(spark, folder)
    counts = tokens.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    stems = lexicon.stem_dictionary(counts.select("term"))
    joined = counts.join(stems, "term")
    return joined.groupBy("stem").agg(
        F.array_sort(F.collect_list("term")).alias("forms"),
        F.count(F.lit(1)).cast("int").alias("n_forms"),
        F.sum("n").cast("bigint").alias("occurrences"),
    )


def stopword_removal_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token occurrences and reviews removed by each stop-lexicon entry."""
    normalized, _ = _normalized(spark, folder)
    stops = StopLists.from_table(tables.stop_terms(spark, folder))
    occurrences = normalized.select("review_id", F.explode("tokens").alias("term")).where(
        ~is_short_or_numeric(F.col("term"))
    )
    entries = stem_blocked_terms(occurrences.select("term"), stops.lexicon)
    small = collect_bounded(entries, MAX_BLOCKED_TERMS)
    if small is not None:
        # The blocked set passed its size check, so it may be broadcast.
        entries = F.broadcast(spark.createDataFrame(small, "term string, entry string"))
    matched = occurrences.join(entries, "term").select("review_id", F.col("entry").alias("term"))
    per_review = matched.groupBy("term", "review_id").agg(F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("term").agg(
        F.sum("n").cast("bigint").alias("removed"), F.count(F.lit(1)).alias("reviews")
    )


# ---------------------------------------------------------------- vocabulary and vectors


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Per cleaned term: total occurrences and number of reviews containing it."""
    return doc_freq_table(lenient_tokens(spark, folder))


def pruned_vocabulary_from(tokens: DataFrame) -> DataFrame:
    return pruned_vocab_table(doc_freq_table(tokens))


def pruned_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Terms in at least two reviews, most frequent first, capped, numbered from 0."""
    return pruned_vocabulary_from(lenient_tokens(spark, folder))


def thresholded_vectors_from(tokens: DataFrame, vocab: DataFrame, min_tf: int = 2, vector_col: str | None = None) -> DataFrame:
    return count_vectors(tokens, "review_id", "tokens", vocab, min_tf=min_tf, vector_col=vector_col)


def thresholded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per review: vocabulary ids occurring at least twice in it, with their counts."""
    tokens = cleaned_token_table(spark, folder)
    vocab = pruned_vocabulary_from(tokens)
    return thresholded_vectors_from(tokens, vocab).select("review_id", "term_ids", "counts")


def empty_vector_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose thresholded vector is empty, with the reason."""
    tokens = cleaned_token_table(spark, folder)
    vocab = pruned_vocabulary_from(tokens)
    vectors = count_vectors(tokens, "review_id", "tokens", vocab, min_tf=1)
    empty = vectors.where(~F.exists("counts", lambda n: n >= 2))
    reason = (
        F.when(F.size("tokens") == 0, "no_tokens")
        .when(F.size("term_ids") == 0, "no_vocabulary_term")
        .otherwise("below_min_tf")
    )
    return empty.select("review_id", reason.alias("reason"), F.size("tokens").alias("n_tokens"))


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, empty documents, tokens and distinct terms at each cleaning stage."""
    book = tables.book_reviews(spark, folder)
    stops = stop_data(tables.stop_terms(spark, folder))
    current = store(current_texts(book), "current-texts")
    raw = current.select(
        "review_id",
        tokenize(F.col("review_text")).alias("tokens"),
        (F.regexp_replace("review_text", r"[ \t\n\u000B\f\r]", "") == "").alias("_empty"),
    )
    normalized = store(with_lenient_tokens(current, "review_id", "review_text", stops).select("review_id", "tokens"), "split-tokens")
    cleaned = store(remove_stemmed_stop_tokens(normalized, "review_id", "tokens", stops), "cleaned-tokens")
    vocab = pruned_vocabulary_from(cleaned)
    vectors = thresholded_vectors_from(cleaned, vocab)

    def profile(stage: str, df: DataFrame, empty_flag, token_count, term_array) -> DataFrame:
        stats = df.agg(
            F.count(F.lit(1)).alias("docs"),
            F.sum(F.when(empty_flag, 1).otherwise(0)).cast("bigint").alias("empty_docs"),
            F.coalesce(F.sum(token_count), F.lit(0)).cast("bigint").alias("tokens"),
        )
        terms = (
            df.select(F.explode(term_array).alias("t"))
            .where(F.col("t") != "")
            .distinct()
            .agg(F.count(F.lit(1)).alias("terms"))
        )
        key = F.lit(stage).alias("stage")
        return stats.select(key, "*").join(terms.select(key, "*"), "stage")

    return (
        profile("raw", raw, F.col("_empty"), F.size("tokens"), F.col("tokens"))
        .unionByName(profile("normalized", normalized, F.size("tokens") == 0, F.size("tokens"), F.col("tokens")))
        .unionByName(profile("cleaned", cleaned, F.size("tokens") == 0, F.size("tokens"), F.col("tokens")))
        .unionByName(
            profile(
                "vectorized",
                vectors,
                F.size("term_ids") == 0,
                F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, c: a + c),
                F.col("term_ids").cast("array<string>"),
            )
        )
    )


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned token table to a new location and read it back."""
    path = new_work_dir(spark, "tokens")
    write_token_table(lenient_tokens(spark, folder), path)
    return read_token_table(spark, path)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Statements over the input tables that state what the jobs above return.

_CURRENT_TEXTS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM book_reviews
), current_texts AS (
  SELECT * FROM ranked WHERE rn = 1 AND review_text IS NOT NULL
)"""

_STOP_LISTS_SQL = r""", basic AS (
  SELECT list(DISTINCT t) AS basic_terms FROM (
    SELECT lower(regexp_replace(term, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS t
    FROM stop_terms WHERE list_name = 'basic') WHERE t <> ''
), extended AS (
  SELECT list(DISTINCT t) AS ext_terms FROM (
    SELECT lower(regexp_replace(term, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS t
    FROM stop_terms WHERE list_name = 'extended') WHERE t <> ''
), normalized AS (
  SELECT review_id,
    list_filter(
      list_transform(
        flatten(list_transform(
          list_filter(regexp_split_to_array(lower(review_text), '[ \t\n\x0B\f\r]'),
                      lambda t: NOT list_contains(coalesce(basic_terms, []), t)),
          lambda t: string_split(t, ','))),
        lambda t: regexp_replace(t, '[^A-Za-z]', '', 'g')),
      lambda t: length(t) >= 3) AS tokens
  FROM current_texts, basic
)"""

CURRENT_REVIEWS_SQL = r"""
SELECT review_id, asin, reviewer_id, review_text, overall, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn FROM book_reviews
) WHERE rn = 1
"""

DROP_NULL_TEXT_SQL = r"""
SELECT review_id, loaded_at, review_text FROM book_reviews WHERE review_text IS NOT NULL
"""

LIMIT_CORPUS_SQL = _CURRENT_TEXTS_SQL + r"""
SELECT review_id, review_text FROM current_texts ORDER BY review_id LIMIT 10000
"""

SPLIT_CORPUS_SQL = _CURRENT_TEXTS_SQL + r"""
SELECT review_id,
  CASE WHEN ('0x' || substr(md5('1435876747:' || CAST(review_id AS VARCHAR)), 1, 8))::UBIGINT < 3435973836.8
       THEN 'train' ELSE 'test' END AS split
FROM current_texts
"""

TOKENIZE_REVIEWS_SQL = _CURRENT_TEXTS_SQL + r"""
SELECT review_id, regexp_split_to_array(lower(review_text), '[ \t\n\x0B\f\r]') AS tokens FROM current_texts
"""

REMOVE_BASIC_STOPWORDS_SQL = _CURRENT_TEXTS_SQL + _STOP_LISTS_SQL + r"""
SELECT review_id,
  list_filter(regexp_split_to_array(lower(review_text), '[ \t\n\x0B\f\r]'),
              lambda t: NOT list_contains(coalesce(basic_terms, []), t)) AS tokens
FROM current_texts, basic
"""

NORMALIZE_TOKENS_SQL = _CURRENT_TEXTS_SQL + _STOP_LISTS_SQL + r"""
SELECT review_id, tokens FROM normalized
"""

FILTER_STOPWORDS_SQL = _CURRENT_TEXTS_SQL + _STOP_LISTS_SQL + r"""
SELECT review_id,
  list_filter(tokens, lambda t: NOT (length(t) <= 2 OR regexp_matches(t, '^[0-9]')
                                    OR list_contains(coalesce(ext_terms, []), t))) AS tokens
FROM normalized, extended
"""

STRIP_STOPWORDS_TEXT_SQL = _CURRENT_TEXTS_SQL + _STOP_LISTS_SQL + r"""
SELECT review_id,
  array_to_string(list_filter(
    CASE WHEN w = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(w, '[ \t\n\x0B\f\r]+') END,
    lambda t: NOT (length(t) <= 2 OR regexp_matches(t, '^[0-9]')
                   OR list_contains(coalesce(ext_terms, []), t))), ' ') AS text
FROM (SELECT review_id, regexp_replace(review_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS w
      FROM current_texts), extended
"""

# Stem-aware cleaning: the extended list and its stems form the lexicon; a
# normalised token is blocked when it or its stem is in the lexicon.
_CLEANED_SQL = (
    _CURRENT_TEXTS_SQL
    + _STOP_LISTS_SQL
    + r""", ext_words AS (SELECT unnest(ext_terms) AS term FROM extended), """
    + stem_ctes("ext_words", "ext_stems")
    + r""", lexicon AS (SELECT term FROM ext_words UNION SELECT stem FROM ext_stems),
cand AS (SELECT DISTINCT unnest(tokens) AS term FROM normalized), """
    + stem_ctes("cand", "cand_stems")
    + r""", blocked AS (
  SELECT term FROM cand_stems WHERE term IN (SELECT term FROM lexicon) OR stem IN (SELECT term FROM lexicon)
), blocked_list AS (SELECT coalesce(list(term), []) AS blocked_terms FROM blocked),
cleaned AS (
  SELECT review_id,
    list_filter(tokens, lambda t: NOT (length(t) <= 2 OR regexp_matches(t, '^[0-9]') OR list_contains(blocked_terms, t))) AS tokens
  FROM normalized, blocked_list
), doc_freq AS (
  SELECT term, CAST(count(*) AS BIGINT) AS term_count, CAST(count(DISTINCT review_id) AS BIGINT) AS doc_freq
  FROM (SELECT review_id, unnest(tokens) AS term FROM cleaned) GROUP BY term
), vocab AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_id, term, term_count, doc_freq
    FROM doc_freq WHERE doc_freq >= 2) WHERE term_id < 1500000
), review_tf AS (
  SELECT review_id, term, CAST(count(*) AS BIGINT) AS tf FROM (SELECT review_id, unnest(tokens) AS term FROM cleaned)
  GROUP BY review_id, term
), thresholded AS (
  SELECT c.review_id,
    coalesce(v.term_ids, []::INTEGER[]) AS term_ids, coalesce(v.counts, []::BIGINT[]) AS counts
  FROM cleaned c LEFT JOIN (
    SELECT review_id, list(term_id ORDER BY term_id) AS term_ids, list(tf ORDER BY term_id) AS counts
    FROM review_tf JOIN vocab USING (term) WHERE tf >= 2 GROUP BY review_id) v USING (review_id)
)"""
)

STEM_DICTIONARY_SQL = _CLEANED_SQL + r"""
SELECT term, stem FROM cand_stems
"""

STOP_LEXICON_SQL = _CLEANED_SQL + r"""
SELECT term, bool_or(is_word) AS is_word, bool_or(is_stem) AS is_stem FROM (
  SELECT term, true AS is_word, false AS is_stem FROM ext_words
  UNION ALL SELECT stem, false, true FROM ext_stems) GROUP BY term
"""

FILTER_STEMMED_STOPWORDS_SQL = _CLEANED_SQL + r"""
SELECT review_id, tokens FROM cleaned
"""

DOCUMENT_FREQUENCY_SQL = _CLEANED_SQL + r"""
SELECT term, term_count, doc_freq FROM doc_freq
"""

PRUNED_VOCABULARY_SQL = _CLEANED_SQL + r"""
SELECT term_id, term, term_count, doc_freq FROM vocab
"""

THRESHOLDED_VECTORS_SQL = _CLEANED_SQL + r"""
SELECT review_id, term_ids, counts FROM thresholded
"""

EMPTY_VECTOR_REVIEWS_SQL = _CLEANED_SQL + r"""
SELECT t.review_id,
  CASE WHEN len(c.tokens) = 0 THEN 'no_tokens'
       WHEN NOT EXISTS (SELECT 1 FROM review_tf r JOIN vocab v USING (term) WHERE r.review_id = t.review_id) THEN 'no_vocabulary_term'
       ELSE 'below_min_tf' END AS reason,
  CAST(len(c.tokens) AS INTEGER) AS n_tokens
FROM thresholded t JOIN cleaned c USING (review_id) WHERE len(t.term_ids) = 0
"""

STEM_GROUPS_SQL = _CLEANED_SQL + r"""
SELECT s.stem, list(d.term ORDER BY d.term) AS forms, CAST(count(*) AS INTEGER) AS n_forms,
  CAST(sum(d.term_count) AS BIGINT) AS occurrences
FROM doc_freq d JOIN cand_stems s USING (term) GROUP BY s.stem
"""

STOPWORD_REMOVAL_COUNTS_SQL = _CLEANED_SQL + r"""
SELECT entry AS term, CAST(count(*) AS BIGINT) AS removed, CAST(count(DISTINCT review_id) AS BIGINT) AS reviews FROM (
  SELECT o.review_id,
    CASE WHEN o.tok IN (SELECT term FROM lexicon) THEN o.tok ELSE s.stem END AS entry
  FROM (SELECT review_id, unnest(tokens) AS tok FROM normalized) o JOIN cand_stems s ON s.term = o.tok
  WHERE NOT (length(o.tok) <= 2 OR regexp_matches(o.tok, '^[0-9]'))
    AND (o.tok IN (SELECT term FROM lexicon) OR s.stem IN (SELECT term FROM lexicon)))
GROUP BY entry
"""

STRIP_STEMMED_STOPWORDS_TEXT_SQL = (
    _CURRENT_TEXTS_SQL
    + _STOP_LISTS_SQL
    + r""", ext_words AS (SELECT unnest(ext_terms) AS term FROM extended), """
    + stem_ctes("ext_words", "ext_stems")
    + r""", lexicon AS (SELECT term FROM ext_words UNION SELECT stem FROM ext_stems),
words AS (
  SELECT review_id, CASE WHEN w = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(w, '[ \t\n\x0B\f\r]+') END AS tokens
  FROM (SELECT review_id, regexp_replace(review_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS w FROM current_texts)
), cand AS (SELECT DISTINCT unnest(tokens) AS term FROM words), """
    + stem_ctes("cand", "cand_stems")
    + r""", blocked_list AS (
  SELECT coalesce(list(term), []) AS blocked_terms FROM cand_stems
  WHERE term IN (SELECT term FROM lexicon) OR stem IN (SELECT term FROM lexicon))
SELECT review_id,
  array_to_string(list_filter(tokens, lambda t: NOT (length(t) <= 2 OR regexp_matches(t, '^[0-9]')
                                                     OR list_contains(blocked_terms, t))), ' ') AS text
FROM words, blocked_list
"""
)

CORPUS_PROFILE_SQL = _CLEANED_SQL + r""", raw AS (
  SELECT review_id, regexp_split_to_array(lower(review_text), '[ \t\n\x0B\f\r]') AS tokens,
    regexp_replace(review_text, '[ \t\n\x0B\f\r]', '', 'g') = '' AS is_empty FROM current_texts
), stages AS (
  SELECT 'raw' AS stage, review_id, tokens, is_empty FROM raw
  UNION ALL SELECT 'normalized', review_id, tokens, len(tokens) = 0 FROM normalized
  UNION ALL SELECT 'cleaned', review_id, tokens, len(tokens) = 0 FROM cleaned
)
SELECT stage, CAST(count(*) AS BIGINT) AS docs, CAST(sum(CASE WHEN is_empty THEN 1 ELSE 0 END) AS BIGINT) AS empty_docs,
  CAST(sum(len(tokens)) AS BIGINT) AS tokens,
  CAST((SELECT count(DISTINCT t) FROM (SELECT unnest(s2.tokens) AS t FROM stages s2 WHERE s2.stage = s.stage) WHERE t <> '') AS BIGINT) AS terms
FROM stages s GROUP BY stage
UNION ALL
SELECT 'vectorized', count(*), sum(CASE WHEN len(term_ids) = 0 THEN 1 ELSE 0 END),
  CAST(coalesce(sum(list_sum(counts)), 0) AS BIGINT),
  (SELECT count(DISTINCT t) FROM (SELECT unnest(term_ids) AS t FROM thresholded))
FROM thresholded
"""

CURRENT_TOKENS_SQL = _CLEANED_SQL + r"""
SELECT c.review_id, c.tokens, t.loaded_at FROM cleaned c JOIN current_texts t USING (review_id)
"""
