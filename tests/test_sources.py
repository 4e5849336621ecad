"""Sources and sinks: vector-text parsers, JSON and CSV round trips, stores and exports."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from topicforge.sources.reviews import (
    BOOK_REVIEW_SCHEMA,
    read_csv_reviews,
    read_json_reviews,
    write_csv_reviews,
    write_json_reviews,
)
from topicforge.sources.stores import append_json, read_split, read_token_table, write_splits, write_token_table
from topicforge.sources.vector_text import (
    count_matrix_checked,
    invalid_line_report,
    libsvm_checked,
    libsvm_line,
    parse_count_matrix,
    parse_libsvm,
    token_line,
    vector_line,
)

LIBSVM = [
    (1, "1 1:2 3:1", None),
    (2, "3.0 2:1.5 7:4", None),
    (3, "", "empty"),
    (4, "# a comment", "comment"),
    (5, "x 1:1", "bad_label"),
    (6, "1 1:1 x:y", "bad_pair"),
    (7, "1 0:3", "zero_index"),
    (8, "1 5:1 2:1", "not_ascending"),
    (9, "  2\t1:1   4:2  ", None),
    (10, "0", None),
]


def test_libsvm_parsing(spark):
    lines = spark.createDataFrame([(n, t) for n, t, _ in LIBSVM], "line_no long, line string")
    reasons = {r["line_no"]: r["reason"] for r in libsvm_checked(lines).collect()}
    assert reasons == {n: want for n, _, want in LIBSVM}
    parsed, invalid = parse_libsvm(lines)
    rows = {r["line_no"]: r for r in parsed.collect()}
    assert rows[1]["indices"] == [0, 2] and rows[1]["values"] == [2.0, 1.0] and rows[1]["size"] == 7
    assert rows[9]["label"] == 2.0 and rows[9]["indices"] == [0, 3]
    assert rows[10]["indices"] == [] and rows[10]["values"] == []
    assert invalid.count() == 6
    line = parsed.where("line_no = 2").select(libsvm_line(F.col("label"), F.col("size"), F.col("indices"), F.col("values"))).first()[0]
    assert line == "[3.0,(7,[1,6],[1.5,4.0])]"


COUNTS = [
    (1, "2 0 1 0 0 0 0 0 0 0 0 0 0 0 4", None),
    (2, "", "blank"),
    (3, "  1  2.0\t3 ", None),
    (4, "1 -2 3", "negative"),
    (5, "1 n/a 3", "non_numeric"),
    (6, " ".join(["1"] * 17), "too_wide"),
    (7, "0 0 0", None),
]


def test_count_matrix_parsing(spark):
    lines = spark.createDataFrame([(n, t) for n, t, _ in COUNTS], "line_no long, line string")
    reasons = {r["line_no"]: r["reason"] for r in count_matrix_checked(lines).collect()}
    assert reasons == {n: w for n, _, w in COUNTS if w != "blank"}
    docs, invalid = parse_count_matrix(lines)
    got = {r["line_no"]: (r["doc_idx"], r["term_ids"], r["counts"]) for r in docs.collect()}
    assert got == {1: (0, [0, 2, 14], [2.0, 1.0, 4.0]), 3: (1, [0, 1, 2], [1.0, 2.0, 3.0]), 7: (2, [], [])}
    report = {(r["source"], r["reason"]): (r["n_lines"], r["min_line_no"]) for r in invalid_line_report(invalid.limit(0), invalid).collect()}
    assert report == {("count_matrix", "negative"): (1, 4), ("count_matrix", "non_numeric"): (1, 5), ("count_matrix", "too_wide"): (1, 6)}


def test_text_lines(spark):
    df = spark.createDataFrame([(3, [1, 4], [2, 1], ["a", "b"]), (4, [], [], [])], "id long, i array<int>, c array<bigint>, t array<string>")
    rows = df.select(vector_line(F.col("id"), F.lit(10), F.col("i"), F.col("c")).alias("v"), token_line(F.col("t")).alias("t")).collect()
    assert [r["v"] for r in rows] == ["(3,(10,[1,4],[2.0,1.0]))", "(4,(10,[],[]))"]
    assert [r["t"] for r in rows] == ["[a, b]", "[]"]


def _review_rows():
    when = dt.datetime(2018, 5, 6, 7, 8, 9, 123456)
    # Made-up review records with awkward text: quotes, newlines, tabs, CRLF, emoji, backslashes.
    return [
        (1, "BK00000001", "R0000000000001", None, 'He said "great",\nthen\tleft\r\n😀 \\ end', "", 4.0, [1, 2], 1500000000, "05 6, 2018", when),
        (1, "BK00000001", "R0000000000001", " BOB", "", None, None, None, 1500000000, "05 6, 2018", when),
        (2, "BK00000002", "R0000000000002", "", None, "s", 1.5, [None, 3], 1400000000, "01 1, 2014", when.replace(microsecond=1)),
    ]


def test_json_round_trip_keeps_everything(spark, scratch):
    df = spark.createDataFrame(_review_rows(), BOOK_REVIEW_SCHEMA)
    write_json_reviews(df, scratch)
    # A made-up malformed line appended next to the valid files.
    spark.createDataFrame([("not json at all",)], "value string").write.text(scratch + "/bad")
    back = read_json_reviews(spark, scratch + "/*", quarantine_path=scratch + "_q")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert spark.read.text(scratch + "_q").count() == 1


def test_csv_round_trip_keeps_exact_strings(spark, scratch):
    rows = [(1, "PX-00001-A", " 4", 'Title, "quoted"', 'line one\nline "two", three\r\nend', "2017-05-03"),
            (5, "PX-00002-B", None, "", None, "20170503"),
            (6, "PX-00002-B", "N/A", "t", "  padded  ", None)]
    df = spark.createDataFrame(rows, "line_no long, product_id string, rating string, title string, review string, posted string")
    write_csv_reviews(df, scratch)
    back = read_csv_reviews(spark, scratch)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_token_store_refuses_overwrite(spark, scratch):
    tokens = spark.createDataFrame([(1, ["a", "a", "b"]), (2, [])], "review_id long, tokens array<string>")
    write_token_table(tokens, scratch)
    with pytest.raises(Exception):
        write_token_table(tokens, scratch)
    assert sorted(map(tuple, read_token_table(spark, scratch).collect())) == [(1, ["a", "a", "b"]), (2, [])]


def test_split_store_loads_each_split(spark, scratch):
    df = spark.createDataFrame([(0, "train", [1]), (1, "test", [2]), (2, "train", [])], "doc_idx long, split string, term_ids array<int>")
    write_splits(df, scratch)
    assert sorted(r["doc_idx"] for r in read_split(spark, scratch, "train").collect()) == [0, 2]
    assert [r["doc_idx"] for r in read_split(spark, scratch, "test").collect()] == [1]


def test_append_json_keeps_earlier_rows(spark, scratch):
    df = spark.createDataFrame([(0, ["a"], [1], [0.5])], "topic int, terms array<string>, term_ids array<int>, weights array<double>")
    append_json(df, scratch)
    append_json(df, scratch)
    assert spark.read.json(scratch).count() == 2


def test_csv_export_is_split_into_short_files(spark, scratch):
    rows = [(i, "p", "5.0", "t", f'line one\nline "two", {i}', "2018") for i in range(10)]
    df = spark.createDataFrame(rows, "line_no bigint, product_id string, rating string, title string, review string, posted string")
    write_csv_reviews(df.coalesce(1), scratch, max_rows_per_file=3)
    back = read_csv_reviews(spark, scratch).withColumn("file", F.input_file_name())
    assert back.groupBy("file").count().agg(F.max("count")).first()[0] == 3
    assert sorted(map(tuple, back.drop("file").collect())) == rows
