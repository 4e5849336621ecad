"""Restarts of the scheduled refresh, saved EM models, the reusable feature unit, and odd input lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicforge.operators import topics
from topicforge.operators.cleaning import StopLists
from topicforge.operators.topics import TopicModel
from topicforge.operators.vectorize import count_vectors, vocabulary_terms
from topicforge.plans import em_topics, online_topics, pipelines
from topicforge.sources.reviews import read_json_reviews
from topicforge.sources.vector_text import libsvm_checked
from topicforge.streaming import token_log


def test_json_lines_with_text_after_the_object_are_set_aside(spark, scratch):
    lines = ['{"review_id": 1}', '{"review_id": 2} x', '{"review_id": 3} {"review_id": 4}', '{"review_id": 5}, {"review_id": 6}', "no"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{scratch}/in")
    got = read_json_reviews(spark, f"{scratch}/in", quarantine_path=f"{scratch}/bad")
    assert [r.review_id for r in got.collect()] == [1]
    assert {r.value for r in spark.read.text(f"{scratch}/bad").collect()} == set(lines[1:])


def test_libsvm_index_with_too_many_digits_is_a_bad_pair(spark):
    lines = spark.createDataFrame([(1, f"1 {'9' * 45}:2"), (2, "1 3:2")], "line_no long, line string")
    assert {r.line_no: r.reason for r in libsvm_checked(lines).collect()} == {1: "bad_pair", 2: None}


def test_vectors_do_not_depend_on_the_vocabulary_bound(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, []), (3, ["x"])], "id long, tokens array<string>")
    vocab = spark.createDataFrame([("b", 1), ("a", 0)], "term string, term_id int")
    assert vocabulary_terms(vocab, 1) is None
    rows = [sorted(tuple(r) for r in count_vectors(docs, "id", "tokens", vocab, max_broadcast=n).collect()) for n in (1, 10)]
    assert rows[0] == rows[1]
    assert rows[0][0][-2:] == ([0, 1], [1, 2])


def test_feature_unit_removes_unseen_forms_of_stop_words(spark):
    stops = StopLists(basic=["the"], words=["connect"], lexicon=["connect"])
    seen = spark.createDataFrame([(1, "the apple river"), (2, "river apple")], "review_id long, review_text string")
    fitted = online_topics.feature_model(stops).fit(seen)
    new = spark.createDataFrame([(3, "The apple connections, connected")], "review_id long, review_text string")
    assert fitted.transform(new).select("clean").first().clean == ["apple"]


def test_heaviest_terms_equal_the_ranked_matrix(spark, data_dir):
    run = online_topics.run_for(spark, str(data_dir / "sf0.001"), k=3)
    got = topics.heaviest_terms(run.model, 5).orderBy("topic", "rank").collect()
    want = topics.top_terms(topics.topic_term_table(run.model, spark), 5).orderBy("topic", "rank").collect()
    assert [(r.topic, r.rank, r.term_id) for r in got] == [(r.topic, r.rank, r.term_id) for r in want]
    assert [r.weight for r in got] == pytest.approx([r.weight for r in want])


def test_saved_em_model_has_words_and_documents(spark, data_dir, scratch):
    run = em_topics.em_run(spark, str(data_dir / "sf0.001"), k=3, max_iter=3)
    em_topics.save_em(run, scratch)
    loaded = TopicModel.load(spark, scratch)
    assert topics.decode_terms(topics.heaviest_terms(loaded.model, 4), loaded.vocabulary).count() == 12
    mixtures = em_topics.training_mixtures(spark, scratch)
    assert {r.doc_idx for r in mixtures.collect()} == {r.doc_idx for r in run.train.select("doc_idx").collect()}


def test_interrupted_refresh_goes_on_and_publishes_once(spark, scratch, monkeypatch):
    when = dt.datetime(2020, 1, 1)
    texts = ["apple apple river river stone stone", "river river apple apple", "stone stone cloud cloud apple apple"] * 4
    rows = spark.createDataFrame([(i, when, t) for i, t in enumerate(texts)], "review_id long, loaded_at timestamp, review_text string")
    stop_terms = spark.createDataFrame([("the", "basic"), ("and", "extended")], "term string, list_name string")
    args = (spark, f"{scratch}/log", rows, stop_terms, f"{scratch}/run", 1)
    token_log.apply_batch(spark, f"{scratch}/log", rows.limit(2), StopLists.from_table(stop_terms), 0)

    def stopped(*_, **__):
        raise KeyboardInterrupt

    for step in ("infer_mixtures", "topic_summary"):
        with monkeypatch.context() as patch:
            patch.setattr(topics, step, stopped)
            with pytest.raises(KeyboardInterrupt):
                pipelines.refresh_topic_model(*args)
        # What a killed write leaves behind.
        spark.range(1).write.mode("overwrite").parquet(f"{scratch}/run/{'scores' if step == 'infer_mixtures' else 'summary'}")
    first = sorted(pipelines.refresh_topic_model(*args).collect())
    assert sorted(pipelines.refresh_topic_model(*args).collect()) == first
    published = spark.read.json(f"{scratch}/run/published")
    assert published.count() == len(first) == online_topics.TOPICS
    assert spark.read.parquet(f"{scratch}/run/scores").agg(F.count_distinct("review_id")).first()[0] == len(texts)
