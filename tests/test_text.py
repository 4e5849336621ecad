"""Cleaning chains and text helpers on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from topicforge.functions.text import count_pieces, split_words, tokenize
from topicforge.operators.cleaning import (
    StopLists,
    candidate_terms,
    clean_lenient,
    clean_strict,
    lenient_pre_tokens,
    remove_stemmed_stop_tokens,
    strict_pre_tokens,
)
from topicforge.operators.corpus import drop_short_docs
from topicforge.operators.lexicon import remove_stop_tokens_exact, stem_blocked_terms, stop_lexicon


@pytest.fixture(scope="module")
def stop_terms(spark):
    # A small made-up lexicon with the quirks of real stop lists: case, padding, a tab, repeats, an empty entry.
    rows = [("the", "basic"), ("is", "basic"), (" A ", "basic"), ("don't", "basic"),
            ("the", "extended"), ("The", "extended"), ("is", "extended"), ("wonderful", "extended"),
            ("helpful\t", "extended"), ("novel", "extended"), ("down", "extended"), ("don't", "extended"),
            ("", "extended"), ("works", "basic")]
    return spark.createDataFrame(rows, "term string, list_name string")


@pytest.fixture(scope="module")
def stops(stop_terms):
    return StopLists.from_table(stop_terms)


def test_stop_lists_are_trimmed_lowercased_and_merged(stops):
    assert sorted(stops.basic) == ["a", "don't", "is", "the", "works"]
    assert sorted(stops.words) == ["don't", "down", "helpful", "is", "novel", "the", "wonderful"]


def test_stop_lexicon_flags(spark, stop_terms):
    lex = {r["term"]: (r["is_word"], r["is_stem"]) for r in stop_lexicon(stop_terms).collect()}
    assert lex["wonderful"] == (True, False)
    assert lex["wonder"] == (False, True)
    assert lex["the"] == (True, True)
    assert all(w or s for w, s in lex.values())


LENIENT = [
    (1, "The battery,screen is GREAT!", ["battery", "screen", "great"]),
    (2, "don't don't.", ["dont"]),
    (3, "well-known café 25th 3dprinter", ["wellknown", "caf", "dprinter"]),
    (4, "wonderful helpful novels", []),
    (5, "running runs running", ["running", "runs", "running"]),
    (6, "", []),
    (7, "  \t\n ", []),
]


def test_lenient_cleaning_examples(spark, stops):
    docs = spark.createDataFrame([(i, t) for i, t, _ in LENIENT] + [(8, None)], "review_id long, review_text string")
    docs = docs.where(F.col("review_text").isNotNull())
    got = {r["review_id"]: r["tokens"] for r in clean_lenient(docs, stops).collect()}
    assert got == {i: want for i, _, want in LENIENT}


def test_candidate_terms_come_from_distinct_raw_tokens(spark, stops):
    texts = spark.createDataFrame([("The battery,screen works",), ("the  BATTERY,screen don't",), ("don't. screen",), ("",), (None,)], "t string")
    lenient = candidate_terms(texts, "t", lambda text: lenient_pre_tokens(text, stops))
    assert sorted(r["term"] for r in lenient.collect()) == ["battery", "dont", "screen", "screen"]
    assert sorted(r["term"] for r in candidate_terms(texts, "t", strict_pre_tokens).collect()) == ["screen", "works"]


STRICT = [
    (10, "Great battery sturdy screen", ["great", "battery", "sturdy", "screen"]),
    (11, "great sturdy phone", None),
    (12, "great  sturdy phone", ["great", "sturdy", "phone"]),
    (13, "a battery, screen bad x", ["screen"]),
    (14, "the cat sat down", []),
    (15, None, None),
]


def test_strict_cleaning_examples(spark, stops):
    docs = spark.createDataFrame([(i, t) for i, t, _ in STRICT], "line_no long, review string")
    kept = drop_short_docs(docs, "review")
    got = {r["line_no"]: r["tokens"] for r in clean_strict(kept, stops, "line_no", "review").collect()}
    assert got == {i: want for i, _, want in STRICT if want is not None}


def test_exact_filter_equals_collected_filter(spark, stops):
    docs = spark.createDataFrame([(i, t) for i, t, _ in LENIENT], "review_id long, review_text string")
    pre = clean_lenient(docs, stops)
    normalized = docs.select("review_id", F.split(F.lower("review_text"), " ").alias("tokens"))
    by_list = remove_stemmed_stop_tokens(normalized, "review_id", "tokens", stops)
    blocked = stem_blocked_terms(normalized.select(F.explode("tokens").alias("term")), stops.lexicon).select("term")
    by_join = remove_stop_tokens_exact(normalized, "review_id", "tokens", blocked)
    assert sorted(map(tuple, by_list.collect())) == sorted(map(tuple, by_join.collect()))
    assert pre.count() == len(LENIENT)


def test_tokenize_keeps_empty_pieces_and_other_spaces(spark):
    df = spark.createDataFrame([("A  b c\t",), ("",)], "t string")
    rows = df.select(tokenize(F.col("t")).alias("x"), count_pieces(F.col("t")).alias("n")).collect()
    assert rows[0]["x"] == ["a", "", "b c", ""] and rows[0]["n"] == 4
    assert rows[1]["x"] == [""] and rows[1]["n"] == 1


def test_text_helpers_word_by_word(spark, stops):
    from topicforge.functions.text import filter_stop_tokens

    df = spark.createDataFrame([(1, "the battery works"), (2, "2 sturdy cables"), (3, "The wonderful 2nd battery"), (4, "  ")],
                               "id long, text string")
    plain = df.select("id", F.array_join(filter_stop_tokens(split_words(F.col("text")), stops.words), " ").alias("t"))
    assert {r["id"]: r["t"] for r in plain.collect()} == {1: "battery works", 2: "sturdy cables", 3: "The battery", 4: ""}
    words = df.select("id", split_words(F.col("text")).alias("tokens"))
    stemmed = remove_stemmed_stop_tokens(words, "id", "tokens", stops).select("id", F.array_join("tokens", " ").alias("t"))
    assert {r["id"]: r["t"] for r in stemmed.collect()}[3] == "The battery"
