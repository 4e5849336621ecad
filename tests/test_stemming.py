"""The Spark-expression Porter stemmer against worked examples and a plain-Python oracle."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from porter_oracle import stem as oracle_stem
from topicforge.functions.stemming import stem_terms
from topicforge.operators.lexicon import stem_dictionary

EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "matting": "mat",
    "mating": "mate", "milling": "mill", "hoping": "hope", "happy": "happi", "sky": "sky",
    "relational": "relat", "hopefulness": "hope", "possibly": "possibl", "analogy": "analog",
    "adoption": "adopt", "opinion": "opinion", "agreement": "agreement", "agreed": "agre",
    "disabled": "disabl", "controlling": "control", "because": "becaus", "becaus": "becau",
    "is": "is", "a": "a", "ion": "ion", "yyy": "yyi", "sses": "ss",
}


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "term string")
    return {r["term"]: r["stem"] for r in stem_terms(df).collect()}


def test_worked_examples(spark):
    assert _stems(spark, list(EXAMPLES)) == EXAMPLES
    assert {w: oracle_stem(w) for w in EXAMPLES} == EXAMPLES


def test_matches_oracle_on_random_words(spark):
    rng = random.Random(7)
    alphabet = "abcdeilmnorstuvyzgl"
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(4000)})
    got = _stems(spark, words)
    assert {w: got[w] for w in words} == {w: oracle_stem(w) for w in words}


def test_suffix_coverage(spark):
    suffixes = ["ational", "tional", "enci", "anci", "izer", "bli", "alli", "entli", "eli", "ousli", "ization",
                "ation", "ator", "alism", "iveness", "fulness", "ousness", "aliti", "iviti", "biliti", "logi",
                "icate", "ative", "alize", "iciti", "ical", "ful", "ness", "al", "ance", "ence", "er", "ic",
                "able", "ible", "ant", "ement", "ment", "ent", "sion", "tion", "ion", "ou", "ism", "ate", "iti",
                "ous", "ive", "ize", "e", "ll", "ed", "ing", "eed", "ies", "ss", "s", "y", "at", "bl", "iz"]
    stems = ["", "b", "tr", "oper", "rel", "gen", "contr", "hop", "sky", "y", "by", "boy"]
    words = sorted({s + x for s in stems for x in suffixes} | {s + x + "s" for s in stems for x in suffixes})
    got = _stems(spark, words)
    assert {w: got[w] for w in words} == {w: oracle_stem(w) for w in words}


def test_stem_never_longer_and_dictionary_is_distinct(spark):
    df = spark.createDataFrame([("running",), ("running",), ("runs",), (None,)], "term string")
    out = stem_dictionary(df).collect()
    assert sorted((r["term"], r["stem"]) for r in out) == [("running", "run"), ("runs", "run")]
    assert all(len(r["stem"]) <= len(r["term"]) for r in out)


def test_filter_on_stem_plans_without_blowup(spark):
    df = spark.createDataFrame([("wonderful",), ("helpful",), ("battery",)], "term string")
    hits = stem_dictionary(df).where(F.col("stem").isin("wonder", "help"))
    assert sorted(r["term"] for r in hits.collect()) == ["helpful", "wonderful"]
