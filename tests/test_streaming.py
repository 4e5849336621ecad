"""Change-log upserts and Structured Streaming restarts on small made-up deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from topicforge.operators.cleaning import StopLists
from topicforge.operators.corpus import latest_versions
from topicforge.operators.vocabulary import document_frequency
from topicforge.plans import online_topics
from topicforge.sources.reviews import BOOK_REVIEW_SCHEMA
from topicforge.streaming import review_streams, token_log

T0 = dt.datetime(2018, 1, 1)


def _row(review_id, text, minutes):
    return (review_id, "BK00000001", "R0000000000001", None, text, None, 5.0, None, 1500000000, "01 1, 2018",
            T0 + dt.timedelta(minutes=minutes))


# Made-up deliveries: an edit, an exact repeat, a late older copy, and a deletion.
DELIVERIES = [
    _row(1, "gears grind loudly", 0),
    _row(2, "kiwis taste sweet", 1),
    _row(1, "gears grind loudly and spin", 5),
    _row(2, "kiwis taste sweet", 1),
    _row(3, "bolts rattle", 2),
    _row(3, None, 9),
    _row(4, "levers lift weight", 3),
    _row(4, "levers lift", 1),
]


@pytest.fixture(scope="module")
def stops(spark):
    return StopLists.from_table(spark.createDataFrame([("and", "basic"), ("and", "extended")], "term string, list_name string"))


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(DELIVERIES, BOOK_REVIEW_SCHEMA)


def _expected(rows, stops):
    latest = latest_versions(rows.select("review_id", "loaded_at", "review_text")).where(F.col("review_text").isNotNull())
    return {r["review_id"]: r["tokens"] for r in token_log.clean_deliveries(latest, stops).collect()}


def test_batch_upsert_is_idempotent_and_order_free(spark, rows, stops, scratch):
    first, second = rows.where("loaded_at < '2018-01-01 00:02:00'"), rows.where("loaded_at >= '2018-01-01 00:02:00'")
    token_log.apply_batch(spark, scratch, second, stops, 0)
    token_log.apply_batch(spark, scratch, first, stops, 1)
    once = {r["review_id"]: r["tokens"] for r in token_log.current_tokens(spark, scratch).collect()}
    token_log.apply_batch(spark, scratch, first, stops, 2)
    twice = {r["review_id"]: r["tokens"] for r in token_log.current_tokens(spark, scratch).collect()}
    assert once == twice == _expected(rows, stops)
    assert 3 not in once
    assert once[1] == ["gears", "grind", "loudly", "spin"]
    assert once[4] == ["levers", "lift", "weight"]


def _write_arrivals(spark, rows, folder, parts, first=0):
    for i, part in enumerate(parts, start=first):
        rows.where(F.col("loaded_at").isin([T0 + dt.timedelta(minutes=m) for m in part])).write.parquet(f"{folder}/f{i}")


def test_stream_restart_neither_loses_nor_repeats(spark, rows, stops, scratch):
    source, table_dir, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    spark.createDataFrame([], BOOK_REVIEW_SCHEMA).write.parquet(f"{source}/empty")
    _write_arrivals(spark, rows, source, [[0, 1], [2, 3]])
    review_streams.run_term_count_stream(spark, source + "/*", stops, table_dir, checkpoint)
    _write_arrivals(spark, rows, source, [[5, 9]], first=2)
    review_streams.run_term_count_stream(spark, source + "/*", stops, table_dir, checkpoint)
    current = {r["review_id"]: r["tokens"] for r in token_log.current_tokens(spark, table_dir).collect()}
    assert current == _expected(rows, stops)
    counts = {r["term"]: (r["term_count"], r["doc_freq"]) for r in review_streams.current_term_counts(spark, table_dir).collect()}
    latest = latest_versions(rows.select("review_id", "loaded_at", "review_text")).where(F.col("review_text").isNotNull())
    want = {r["term"]: (r["term_count"], r["doc_freq"]) for r in document_frequency(token_log.clean_deliveries(latest, stops)).collect()}
    assert counts == want


def test_counts_stay_exact_when_the_log_is_compacted(spark, rows, stops, scratch):
    for batch_id, delivery in enumerate(DELIVERIES):
        batch = spark.createDataFrame([delivery], BOOK_REVIEW_SCHEMA)
        for _ in range(1 + (batch_id == 6)):  # a batch that is done again after a stop
            review_streams.apply_counted_batch(spark, scratch, batch, stops, batch_id, compact_every=3)
    assert token_log.last_state(spark, scratch) == 6 and token_log.last_state(spark, scratch, 5) == 3
    assert token_log.read_changes(spark, scratch).count() == 5  # reviews 1 to 3, and two batches since
    expected = _expected(rows, stops)
    assert {r["review_id"]: r["tokens"] for r in token_log.current_tokens(spark, scratch).collect()} == expected
    counts = {r["term"]: r["term_count"] for r in review_streams.current_term_counts(spark, scratch).collect()}
    words = [t for tokens in expected.values() for t in tokens]
    assert counts == {t: words.count(t) for t in words}
    with pytest.raises(ValueError, match="compacted"):
        token_log.apply_batch(spark, scratch, rows, stops, 5)


def test_vectors_of_a_stream_equal_those_of_a_table(spark, scratch):
    stops = StopLists(basic=["the"], words=["connect"], lexicon=["connect"])
    fitted = online_topics.fixed_feature_model(stops, spark.createDataFrame([(i, ["apple", "river", "stone"][i % 2 :]) for i in range(4)], "review_id long, tokens array<string>"))
    fitted.write().overwrite().save(f"{scratch}/features")
    texts = ["Apple apple RIVER river connections", "the stone, stone connected", None, "", "River once", "unknown unknown apple apple apple"]
    start = dt.datetime(2020, 1, 1)
    rows = [(i % 5, start + dt.timedelta(days=i), t) for i, t in enumerate(texts)]
    schema = "review_id long, loaded_at timestamp, review_text string"
    arrivals = spark.createDataFrame(rows, schema)
    for some in (rows[:3], rows[3:]):  # stopped and started again
        spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        review_streams.run_vector_stream(spark, f"{scratch}/in", f"{scratch}/features", f"{scratch}/out", f"{scratch}/progress")
    got = {r.review_id: (r.term_ids, r.counts) for r in review_streams.current_vectors(spark, f"{scratch}/out").collect()}
    latest = arrivals.where("review_text is not null and not (review_id = 0 and loaded_at < '2020-01-03')")
    table = PipelineModel.load(f"{scratch}/features").transform(latest).collect()
    assert got == {r.review_id: ([int(i) for i in r.features.indices], [int(c) for c in r.features.values]) for r in table}
    assert set(got) == {0, 1, 3, 4} and got[0][1] == [3] and got[4] == ([], [])
