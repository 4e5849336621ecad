"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from topicforge.operators import cleaning
from topicforge.plans import corpus_stats, products, review_texts, reviews

TABLES = ["book_reviews", "product_reviews", "stop_terms", "libsvm_rows", "count_lines"]

CASES = [
    ("current_reviews", reviews.current_reviews, reviews.CURRENT_REVIEWS_SQL),
    ("drop_null_text", reviews.drop_null_text, reviews.DROP_NULL_TEXT_SQL),
    ("limit_corpus", reviews.limit_corpus, reviews.LIMIT_CORPUS_SQL),
    ("split_corpus", reviews.split_corpus, reviews.SPLIT_CORPUS_SQL),
    ("tokenize_reviews", reviews.tokenize_reviews, reviews.TOKENIZE_REVIEWS_SQL),
    ("remove_basic_stopwords", reviews.remove_basic_stopwords, reviews.REMOVE_BASIC_STOPWORDS_SQL),
    ("normalize_tokens", reviews.normalize_tokens, reviews.NORMALIZE_TOKENS_SQL),
    ("filter_stopwords", reviews.filter_stopwords, reviews.FILTER_STOPWORDS_SQL),
    ("strip_stopwords_text", reviews.strip_stopwords_text, reviews.STRIP_STOPWORDS_TEXT_SQL),
    ("delivery_audit", corpus_stats.delivery_audit, corpus_stats.DELIVERY_AUDIT_SQL),
    ("drop_short_reviews", products.drop_short_reviews, products.DROP_SHORT_REVIEWS_SQL),
    ("keep_alpha_tokens", products.keep_alpha_tokens, products.KEEP_ALPHA_TOKENS_SQL),
    ("number_documents", products.number_documents, products.NUMBER_DOCUMENTS_SQL),
    ("stem_dictionary", reviews.stem_dictionary, reviews.STEM_DICTIONARY_SQL),
    ("stop_lexicon", reviews.stop_lexicon, reviews.STOP_LEXICON_SQL),
    ("filter_stemmed_stopwords", reviews.filter_stemmed_stopwords, reviews.FILTER_STEMMED_STOPWORDS_SQL),
    ("strip_stemmed_stopwords_text", reviews.strip_stemmed_stopwords_text, reviews.STRIP_STEMMED_STOPWORDS_TEXT_SQL),
    ("stem_groups", reviews.stem_groups, reviews.STEM_GROUPS_SQL),
    ("stopword_removal_counts", reviews.stopword_removal_counts, reviews.STOPWORD_REMOVAL_COUNTS_SQL),
    ("document_frequency", reviews.document_frequency, reviews.DOCUMENT_FREQUENCY_SQL),
    ("pruned_vocabulary", reviews.pruned_vocabulary, reviews.PRUNED_VOCABULARY_SQL),
    ("thresholded_vectors", reviews.thresholded_vectors, reviews.THRESHOLDED_VECTORS_SQL),
    ("empty_vector_reviews", reviews.empty_vector_reviews, reviews.EMPTY_VECTOR_REVIEWS_SQL),
    ("corpus_profile", reviews.corpus_profile, reviews.CORPUS_PROFILE_SQL),
    ("store_tokens", reviews.store_tokens, reviews.FILTER_STEMMED_STOPWORDS_SQL),
    ("term_counts", products.term_counts, products.TERM_COUNTS_SQL),
    ("ranked_vocabulary", products.ranked_vocabulary, products.RANKED_VOCABULARY_SQL),
    ("count_vectors", products.count_vectors, products.COUNT_VECTORS_SQL),
    ("store_splits", products.store_splits, products.STORE_SPLITS_SQL),
    ("export_vector_lines", products.export_vector_lines, products.EXPORT_VECTOR_LINES_SQL),
    ("export_token_lines", products.export_token_lines, products.EXPORT_TOKEN_LINES_SQL),
    ("export_vocabulary", products.export_vocabulary, products.EXPORT_VOCABULARY_SQL),
    ("tfidf_vectors", products.tfidf_vectors, products.TFIDF_VECTORS_SQL),
    ("typed_product_reviews", review_texts.typed_product_reviews, review_texts.TYPED_PRODUCT_REVIEWS_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} missing")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, duck, name, job, sql):
    got = job(spark, folder)
    want = duck.execute(sql)
    want_cols = [d[0] for d in want.description]
    assert got.columns == want_cols
    assert _rows(got.collect()) == _rows(want.fetchall())


LISTED = {"remove_basic_stopwords", "normalize_tokens", "filter_stopwords", "filter_stemmed_stopwords", "strip_stopwords_text", "strip_stemmed_stopwords_text", "term_counts"}


@pytest.mark.parametrize("name,job,sql", [c for c in CASES if c[0] in LISTED], ids=sorted(LISTED, key=[c[0] for c in CASES].index))
def test_stop_lists_too_large_for_the_driver_give_the_same_rows(spark, data_dir, monkeypatch, name, job, sql):
    monkeypatch.setattr(cleaning, "MAX_LEXICON_TERMS", 3)
    folder = str(data_dir / "odd")
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    got = job(spark, folder)
    want = con.execute(sql)
    names = [d[0] for d in want.description]
    assert _rows(got.select(*names).collect()) == _rows(want.fetchall())
