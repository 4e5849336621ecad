"""Bounded summaries against exact answers, and plan-shape checks of the cleaning jobs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from topicforge.operators import sketches
from topicforge.operators.cleaning import StopLists, clean_lenient
from topicforge.plans import reviews


def _skewed_docs(spark, n_docs=400, seed=3):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    docs = []
    for d in range(n_docs):
        tokens = ["hot"] * rng.randint(0, 30) + [rng.choice(words[: 20 + d]) for _ in range(rng.randint(0, 40))]
        rng.shuffle(tokens)
        docs.append((d, tokens, f"P{d % 7 if d % 3 else 0}"))
    return spark.createDataFrame(docs, "doc_id long, tokens array<string>, asin string")


@pytest.mark.parametrize("parts", [1, 5])
def test_frequent_terms_guarantees(spark, parts):
    df = _skewed_docs(spark).repartition(parts)
    rows = df.collect()
    exact = Counter(t for r in rows for t in r["tokens"])
    n = sum(exact.values())
    phi, eps = 0.01, 0.005
    got = {r["term"]: r["est_count"] for r in sketches.frequent_terms(df, "tokens", phi, eps).collect()}
    for term, count in exact.items():
        if count >= phi * n:
            assert term in got
    for term, est in got.items():
        assert exact[term] >= (phi - eps) * n
        assert exact[term] - eps * n <= est <= exact[term]


def test_distinct_terms_per_group(spark):
    df = _skewed_docs(spark)
    rows = df.collect()
    got = {r["asin"]: (r["n_reviews"], r["est_terms"]) for r in sketches.distinct_terms_per_group(df, "asin").collect()}
    for asin in {r["asin"] for r in rows}:
        docs = [r for r in rows if r["asin"] == asin]
        distinct = len({t for r in docs for t in r["tokens"]})
        assert got[asin][0] == len(docs)
        assert abs(got[asin][1] - distinct) <= 0.05 * distinct


def _plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_is_native(spark):
    stop_terms = spark.createDataFrame([("the", "basic"), ("the", "extended"), ("happy", "extended")], "term string, list_name string")
    docs = spark.createDataFrame([(1, "The happiness of gears"), (2, "")], "review_id long, review_text string")
    cleaned = clean_lenient(docs, StopLists.from_table(stop_terms))
    plan = _plan_text(cleaned)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert sorted(map(tuple, cleaned.collect())) == [(1, ["gears"]), (2, [])]


def test_review_jobs_prune_columns_and_avoid_python(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    df = reviews.document_frequency(spark, folder)
    plan = _plan_text(df)
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "reviewer_name" not in scan and "helpful" not in scan
