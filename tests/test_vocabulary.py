"""Vocabularies, vectors and numbering on the small worked corpus (apple, pear, plum, kiwi)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicforge.operators.vectorize import count_vectors, count_vectors_by_join, hashed_term_counts, tfidf
from topicforge.operators.vocabulary import document_frequency, pruned_vocabulary, ranked_vocabulary, term_counts
from topicforge.runtime import number_rows

DOCS = [
    (0, ["apple", "apple", "pear", "plum"]),
    (1, ["apple", "pear", "pear", "pear"]),
    (2, ["apple", "kiwi", "kiwi"]),
    (3, ["apple", "plum"]),
    (4, []),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, tokens array<string>")


def test_term_counts_and_document_frequency(docs):
    assert {r["term"]: r["term_count"] for r in term_counts(docs).collect()} == {"apple": 5, "pear": 4, "kiwi": 2, "plum": 2}
    df = {r["term"]: (r["term_count"], r["doc_freq"]) for r in document_frequency(docs).collect()}
    assert df == {"apple": (5, 4), "pear": (4, 2), "kiwi": (2, 1), "plum": (2, 2)}


def test_ranked_vocabulary_breaks_ties_by_term_and_drops_rarest(docs):
    vocab = ranked_vocabulary(term_counts(docs)).orderBy("term_id").collect()
    assert [(r["term_id"], r["term"]) for r in vocab] == [(0, "apple"), (1, "pear"), (2, "kiwi")]
    assert [r["term"] for r in ranked_vocabulary(term_counts(docs), drop_rarest=0).orderBy("term_id").collect()] == [
        "apple", "pear", "kiwi", "plum"]


def test_pruned_vocabulary(docs):
    vocab = pruned_vocabulary(document_frequency(docs)).orderBy("term_id").collect()
    assert [r["term"] for r in vocab] == ["apple", "pear", "plum"]
    capped = pruned_vocabulary(document_frequency(docs), max_size=2).collect()
    assert sorted(r["term"] for r in capped) == ["apple", "pear"]


def _vectors(df):
    return {r["doc_id"]: list(zip(r["term_ids"], r["counts"])) for r in df.collect()}


def test_count_and_thresholded_vectors_both_paths(docs):
    vocab = pruned_vocabulary(document_frequency(docs))
    full = {0: [(0, 2), (1, 1), (2, 1)], 1: [(0, 1), (1, 3)], 2: [(0, 1)], 3: [(0, 1), (2, 1)], 4: []}
    thresholded = {0: [(0, 2)], 1: [(1, 3)], 2: [], 3: [], 4: []}
    assert _vectors(count_vectors(docs, "doc_id", "tokens", vocab)) == full
    assert _vectors(count_vectors(docs, "doc_id", "tokens", vocab, min_tf=2)) == thresholded
    assert _vectors(count_vectors_by_join(docs, "doc_id", "tokens", vocab)) == full
    assert _vectors(count_vectors_by_join(docs, "doc_id", "tokens", vocab, min_tf=2)) == thresholded
    assert _vectors(count_vectors(docs, "doc_id", "tokens", vocab, max_broadcast=1)) == full


def test_hash_buckets_are_murmur3_seed_42_mod_200000(spark):
    words = spark.createDataFrame([(0, ["pear", "apple", "banana", "battery", "apple"])], "doc_id long, tokens array<string>")
    got = {(r["bucket"], r["tf"]) for r in hashed_term_counts(words, "doc_id", "tokens").collect()}
    assert got == {(114659, 1), (115231, 2), (125683, 1), (42404, 1)}


def test_tfidf_formula(docs):
    vocab = ranked_vocabulary(term_counts(docs), drop_rarest=0)
    vectors = count_vectors(docs, "doc_id", "tokens", vocab)
    weights = {(r["doc_id"], r["term_id"]): r["weight"] for r in tfidf(vectors, "doc_id", 4).collect()}
    import math

    # apple is in 4 of 5 documents; kiwi (id 2) in 1.
    assert weights[(0, 0)] == pytest.approx(2 * math.log(6 / 5))
    assert weights[(2, 2)] == pytest.approx(2 * math.log(6 / 2))


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_number_rows_is_gap_free_and_partition_independent(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k")).repartition(parts)
    out = number_rows(df, [F.col("k")], "idx").orderBy("idx").collect()
    assert [r["idx"] for r in out] == list(range(500))
    assert [r["k"] for r in out] == sorted(r["k"] for r in out)


def test_empty_vocabulary_gives_empty_vectors(docs):
    vocab = pruned_vocabulary(document_frequency(docs), min_df=100)
    assert vocab.count() == 0
    assert _vectors(count_vectors(docs, "doc_id", "tokens", vocab)) == {i: [] for i in range(5)}
