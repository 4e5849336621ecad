"""Topic-model invariants on a planted two-topic corpus (both optimisers)."""

from __future__ import annotations

import math
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from topicforge.functions.formatting import double_text
from topicforge.operators import topics
from topicforge.operators.reports import matrix_report_lines, topic_report_lines
from topicforge.operators.topics import TopicModel
from topicforge.runtime import TooLargeError, checkpoint_root

FRUIT = ["apple", "pear", "plum", "kiwi"]
TOOLS = ["bolt", "gear", "lever", "screw"]
VOCAB = FRUIT + TOOLS


def _planted(spark):
    rows = []
    for i in range(40):
        words = FRUIT if i % 2 == 0 else TOOLS
        offset = 0 if i % 2 == 0 else 4
        counts = [0] * 8
        for j in range(10):
            counts[offset + (i // 2 + j) % 4] += 1
        ids = [t for t in range(8) if counts[t]]
        rows.append((i, ids, [counts[t] for t in ids]))
    rows.append((40, [], []))
    return spark.createDataFrame(rows, "doc_id long, term_ids array<int>, counts array<bigint>")


@pytest.fixture(scope="module")
def data(spark):
    return topics.fit_input(_planted(spark), "doc_id", 8, num_partitions=1)


@pytest.fixture(scope="module")
def online(data):
    return topics.fit_online(data, 8, k=2, max_iter=20, seed=1)


@pytest.fixture(scope="module")
def em(data):
    return topics.fit_em(data, 8, k=2, max_iter=20, seed=1)


def _top_sets(model, spark):
    top = topics.top_terms(topics.topic_term_table(model, spark), 4).collect()
    sets = {}
    for r in top:
        sets.setdefault(r["topic"], set()).add(VOCAB[r["term_id"]])
    return sorted(sorted(s) for s in sets.values())


def test_planted_topics_are_recovered(spark, online, em):
    want = sorted([sorted(FRUIT), sorted(TOOLS)])
    assert _top_sets(online, spark) == want
    assert _top_sets(em, spark) == want


def test_topic_table_probabilities(spark, online, em):
    for model in (online, em):
        table = topics.topic_term_table(model, spark)
        sums = table.groupBy("topic").agg(F.sum("prob").alias("s")).collect()
        assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
        assert table.count() == 16
    em_total = topics.topic_term_table(em, spark).agg(F.sum("weight")).first()[0]
    assert em_total == pytest.approx(400.0, rel=1e-6)


def test_mixtures_sum_to_one_or_zero(spark, online, data):
    mixed = topics.infer_mixtures(online, data).collect()
    for r in mixed:
        total = sum(r["topic_mix"])
        if r["doc_id"] == 40:
            assert r["topic_mix"] == [0.0, 0.0]
        else:
            assert abs(total - 1) < 1e-9
    leading = {r["doc_id"]: max(r["topic_mix"]) for r in mixed}
    assert leading[0] > 0.8


def test_perplexity_is_likelihood_over_tokens(spark, online, data):
    m = topics.likelihood_metrics(online, data, "train").first()
    assert m["n_tokens"] == 400 and m["n_docs"] == 41
    assert m["log_likelihood"] < 0
    assert m["log_perplexity"] == pytest.approx(-m["log_likelihood"] / 400, rel=1e-9)
    assert online.logPerplexity(data) == pytest.approx(m["log_perplexity"], rel=1e-6)


def test_no_tokens_is_a_clear_error(spark, online, data):
    with pytest.raises(ValueError):
        topics.likelihood_metrics(online, data.where("doc_id = 40"), "empty")


def test_em_priors_are_checked_before_fitting(data):
    for bad in (0.0, 0.1, 1.0):
        with pytest.raises(ValueError):
            topics.fit_em(data, 8, 2, 5, 1, doc_concentration=bad)
        with pytest.raises(ValueError):
            topics.fit_em(data, 8, 2, 5, 1, topic_concentration=bad)


def test_save_and_load_keep_model_and_vocabulary(spark, online, em, scratch):
    vocab = spark.createDataFrame(list(enumerate(VOCAB)), "term_id int, term string")
    for i, model in enumerate((online, em)):
        path = f"{scratch}/{i}"
        TopicModel(model, vocab, {"seed": 1}).save(path)
        TopicModel(model, vocab, {"seed": 1}).save(path)
        loaded = TopicModel.load(spark, path)
        assert loaded.kind == ("online" if i == 0 else "em")
        assert loaded.settings["vocab_size"] == 8
        assert sorted(map(tuple, loaded.vocabulary.collect())) == list(enumerate(VOCAB))
        a = topics.topic_term_table(model, spark).orderBy("topic", "term_id").collect()
        b = topics.topic_term_table(loaded.model, spark).orderBy("topic", "term_id").collect()
        assert all(math.isclose(x["weight"], y["weight"], rel_tol=1e-12) for x, y in zip(a, b))


def test_decode_and_summary(spark, online):
    vocab = spark.createDataFrame(list(enumerate(VOCAB)), "term_id int, term string")
    top = topics.top_terms(topics.topic_term_table(online, spark), 3)
    summary = topics.topic_summary(topics.decode_terms(top, vocab)).collect()
    assert len(summary) == 2
    for r in summary:
        assert [VOCAB[i] for i in r["term_ids"]] == r["terms"]
        assert r["weights"] == sorted(r["weights"], reverse=True)
    missing = topics.decode_terms(top, vocab.where("term_id > 100"))
    with pytest.raises(Exception):
        missing.collect()


def test_width_check(online):
    with pytest.raises(ValueError):
        topics.check_width(online, 9)


def test_double_text_matches_java_notation():
    cases = {1.0: "1.0", 0.001: "0.001", 1.25e-4: "1.25E-4", 1e7: "1.0E7", 123.456: "123.456",
             -8.5: "-8.5", 0.0: "0.0", 9999999.0: "9999999.0", 0.1 + 0.2: "0.30000000000000004"}
    assert {k: double_text(k) for k in cases} == cases


def test_report_lines(spark):
    top = spark.createDataFrame([(1, 1, 5, 0.5), (1, 2, 3, 0.25), (2, 1, 0, 0.75), (2, 2, 1, 0.125)],
                                "topic int, rank int, term_id int, weight double")
    lines = [r["line"] for r in topic_report_lines(spark, top, 9, -12.5).orderBy("line_no").collect()]
    assert lines == ["Vocabsize: 9", "Log likelihood: -12.5", "TOPIC 1:", "5:\t0.5", "3:\t0.25", "",
                     "TOPIC 2:", "0:\t0.75", "1:\t0.125", ""]
    table = spark.createDataFrame([(0, 0, 1.5), (0, 1, 2.0), (1, 0, 0.0), (1, 1, 1e-4)], "topic int, term_id int, weight double")
    lines = [r["line"] for r in matrix_report_lines(spark, table, 2, 3.25).orderBy("line_no").collect()]
    assert lines == ["Learned topics (as distributions over vocab of 2 words):", "Topic 0:", " 1.5 2.0",
                     "Topic 1:", " 0.0 1.0E-4", "Log perplexity: 3.25"]


def test_umass_coherence_matches_brute_force(spark):
    from topicforge.operators.topics import umass_coherence

    docs = [["apple", "pear", "apple"], ["apple", "plum"], ["bolt", "gear"], ["gear", "bolt", "lever"], [], ["pear", "plum", "apple"]]
    tokens = spark.createDataFrame(list(enumerate(docs)), "review_id long, tokens array<string>")
    vocab = spark.createDataFrame(list(enumerate(VOCAB)), "term_id int, term string")
    ranked = {0: ["apple", "pear", "plum"], 1: ["gear", "bolt", "lever"]}
    top = spark.createDataFrame(
        [(t, r, VOCAB.index(w), 1.0) for t, ws in ranked.items() for r, w in enumerate(ws)],
        "topic int, rank int, term_id int, weight double",
    )
    got = {r["topic"]: (r["n_terms"], r["coherence"]) for r in umass_coherence(top, tokens, "tokens", vocab).collect()}
    sets = [set(d) for d in docs]
    for t, ws in ranked.items():
        want = 0.0
        for m in range(1, len(ws)):
            for l in range(m):
                both = sum(1 for s in sets if ws[m] in s and ws[l] in s)
                want += math.log((both + 1) / sum(1 for s in sets if ws[l] in s))
        assert got[t][0] == 3
        assert got[t][1] == pytest.approx(want, rel=1e-12)


def test_em_topics_need_no_matrix_on_the_driver(spark, em, data, monkeypatch):
    monkeypatch.setattr(topics, "DRIVER_MATRIX_SHARE", 0.0)
    size = int(em.vocabSize())
    assert int(topics.fit_em(data, size, k=2, max_iter=2, seed=1).getK()) == 2
    matrix = em.topicsMatrix().toArray()
    rows = topics.topic_term_table(em, spark).collect()
    assert {(r.topic, r.term_id) for r in rows} == {(t, w) for t in range(matrix.shape[1]) for w in range(size)} and len(rows) == matrix.size
    for r in rows:
        assert r.weight == pytest.approx(matrix[r.term_id, r.topic])
        assert r.prob == pytest.approx(matrix[r.term_id, r.topic] / matrix[:, r.topic].sum())
    with pytest.raises(TooLargeError):
        topics.scoring_model(em, spark)


def test_likelihood_bound_is_that_of_the_model(spark, online, em, data):
    for model in (online, topics.scoring_model(em, spark), topics.fit_online(data, 8, 3, 5, 1, doc_concentration=[0.2, 0.7, 1.5], topic_concentration=0.3)):
        assert topics.likelihood_bound(model, data) == pytest.approx(model.logLikelihood(data), rel=1e-8)


def test_likelihood_costs_a_document_only_its_own_terms(spark):
    size = 400_000
    docs = spark.range(8000).select(F.array(F.col("id").cast("int")).alias("term_ids"), F.array(F.lit(2)).alias("counts"), "id")
    wide = topics.fit_input(docs, "id", size, num_partitions=4)
    model = topics.fit_online(wide, size, k=2, max_iter=1, seed=1)
    start = time.perf_counter()
    metrics = topics.likelihood_metrics(model, wide, "train").first()
    assert metrics["n_tokens"] == 16_000 and metrics["log_likelihood"] < 0
    assert time.perf_counter() - start < 20


def test_em_fits_agree_with_and_without_the_terms_on_the_driver(spark, data, em, monkeypatch):
    monkeypatch.setattr(topics, "DRIVER_MATRIX_SHARE", 0.0)
    spread_out = topics.fit_em(data, 8, k=2, max_iter=20, seed=1)
    assert em.trainingLogLikelihood() == pytest.approx(spread_out.trainingLogLikelihood(), rel=0.02)
    assert em.getMaxIter() == spread_out.getMaxIter() == 20


def test_em_numbers_documents_as_their_checkpointed_input(spark, em, data, scratch):
    em.save(scratch)
    saved = spark.read.parquet(f"{scratch}/oldModel/data/topicCounts").where("id >= 0")
    numbered = data.withColumn("id", F.monotonically_increasing_id()).where(F.size("term_ids") > 0)
    assert {r[0] for r in saved.select("id").collect()} == {r[0] for r in numbered.select("id").collect()}


def test_em_fit_leaves_no_copies_of_its_documents(spark, data):
    copies = Path(checkpoint_root(spark).removeprefix("file:"), "topicforge")
    before = set(copies.glob("em-state-*"))
    model = topics.fit_em(data, 8, k=2, max_iter=3, seed=1, checkpoint_interval=1)
    assert copies.is_dir() and set(copies.glob("em-state-*")) == before
    assert model.trainingLogLikelihood() < 0


def test_topic_table_of_a_saved_em_model_needs_no_other_copy(spark, em, scratch):
    em.save(scratch)
    copies = Path(checkpoint_root(spark).removeprefix("file:"), "topicforge")
    before = set(copies.glob("em-weights-*"))
    table = topics.topic_term_table(em, spark, scratch)
    assert set(copies.glob("em-weights-*")) == before
    assert sorted(table.collect()) == sorted(topics.topic_term_table(em, spark).collect())
