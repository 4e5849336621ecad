"""Parsers for ready-made vector text: LibSVM lines and count-matrix lines.

Both take a DataFrame of (line_no, line), as read by ``spark.read.text`` plus
a line number, and return the parsed rows and the invalid rows with the first
reason they fail.  Parsing is done with SQL string and array functions, so it
is split across tasks like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.functions.text import WHITESPACE_RUN
from topicforge.runtime import materialize, number_rows, spread

# A decimal number as written in vector files: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
# Width of the count-matrix files.
COUNT_MATRIX_WIDTH = 15


def _trimmed(line: Column) -> Column:
    return F.regexp_replace(line, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def _fields(trimmed: Column) -> Column:
    return F.split(trimmed, WHITESPACE_RUN, -1)


def _ascending(values: Column) -> Column:
    """Strictly ascending, checked in one pass over the array (no indexed access)."""
    start = F.struct(F.lit(None).cast("decimal(38,0)").alias("prev"), F.lit(True).alias("ok"))

    def step(acc: Column, x: Column) -> Column:
        ok = acc["ok"] & (acc["prev"].isNull() | (x > acc["prev"]))
        return F.struct(x.alias("prev"), ok.alias("ok"))

    return F.aggregate(values, start, step)["ok"]


def libsvm_checked(lines: DataFrame) -> DataFrame:
    """(line_no, reason, label, file_indices, values); reason is null for valid lines.

    Reasons, first failing wins: empty, comment, bad_label, bad_pair,
    zero_index, not_ascending.
    """
    t = _trimmed(F.col("line"))
    fields = _fields(t)
    pairs = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    pair_ok = F.forall(pairs, lambda p: p.rlike(rf"\A\d+:{NUMBER}\z"))
    idx = F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("decimal(38,0)"))
    vals = F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double"))
    checked = lines.select(
        "line_no",
        t.alias("_t"),
        fields.getItem(0).alias("_label"),
        pairs.alias("_pairs"),
        pair_ok.alias("_pair_ok"),
        idx.alias("_idx"),
        vals.alias("_vals"),
    )
    reason = (
        F.when(F.col("_t") == "", "empty")
        .when(F.col("_t").startswith("#"), "comment")
        .when(~F.col("_label").rlike(rf"\A{NUMBER}\z"), "bad_label")
        .when(~F.col("_pair_ok"), "bad_pair")
        .when(F.exists("_idx", lambda i: i.isNull()), "bad_pair")  # more digits than any index has
        .when(F.exists("_idx", lambda i: i == 0), "zero_index")
        .when(~_ascending(F.col("_idx")), "not_ascending")
        .when(F.exists("_idx", lambda i: i > F.lit(2147483647)), "bad_pair")
    )
    return checked.select(
        "line_no",
        reason.alias("reason"),
        F.col("_label").try_cast("double").alias("label"),
        F.col("_idx").try_cast("array<int>").alias("file_indices"),
        F.col("_vals").alias("values"),
    )


def parse_libsvm(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split LibSVM lines into parsed rows and invalid rows.

    Parsed: (line_no, label, size, indices, values), indices 0-based
    ascending; ``size`` is the largest file index over all valid lines (one
    small aggregate).  Invalid: (line_no, reason).  The checked lines are
    written once, since the width, the rows and the quarantine all read them.
    """
    checked = materialize(libsvm_checked(spread(lines)))
    valid = checked.where(F.col("reason").isNull())
    invalid = checked.where(F.col("reason").isNotNull()).select("line_no", "reason")
    width = valid.agg(F.max(F.array_max("file_indices"))).first()[0]
    width = int(width or 0)
    parsed = valid.select(
        "line_no",
        "label",
        F.lit(width).alias("size"),
        F.transform("file_indices", lambda i: i - 1).alias("indices"),
        "values",
    )
    return parsed, invalid


def count_matrix_checked(lines: DataFrame, width: int = COUNT_MATRIX_WIDTH) -> DataFrame:
    """(line_no, reason, values) for non-blank lines; reason null when valid.

    Reasons, first failing wins: too_wide, non_numeric, negative.
    """
    t = _trimmed(F.col("line"))
    fields = _fields(t)
    nonblank = lines.select("line_no", t.alias("_t"), fields.alias("_f")).where(F.col("_t") != "")
    values = F.transform("_f", lambda s: s.try_cast("double"))
    reason = (
        F.when(F.size("_f") > width, "too_wide")
        .when(~F.forall("_f", lambda s: s.rlike(rf"\A{NUMBER}\z")), "non_numeric")
        .when(F.exists(values, lambda v: v < 0), "negative")
    )
    return nonblank.select("line_no", reason.alias("reason"), values.alias("values"))


def parse_count_matrix(lines: DataFrame, width: int = COUNT_MATRIX_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Split count-matrix lines into documents and invalid rows.

    Documents: (doc_idx, line_no, term_ids, counts) with zero counts dropped,
    numbered 0.. without gaps in line order.  Invalid: (line_no, reason).
    Blank lines are neither.
    """
    checked = materialize(count_matrix_checked(spread(lines), width))
    valid = checked.where(F.col("reason").isNull())
    invalid = checked.where(F.col("reason").isNotNull()).select("line_no", "reason")
    entries = F.filter(
        F.transform("values", lambda v, i: F.struct(i.alias("term_id"), v.alias("count"))),
        lambda e: e["count"] != 0,
    )
    docs = valid.select(
        "line_no",
        F.transform(entries, lambda e: e["term_id"]).alias("term_ids"),
        F.transform(entries, lambda e: e["count"]).alias("counts"),
    )
    numbered = number_rows(docs, [F.col("line_no")], "doc_idx")
    return numbered.select("doc_idx", "line_no", "term_ids", "counts"), invalid


def invalid_line_report(libsvm_invalid: DataFrame, count_invalid: DataFrame) -> DataFrame:
    """(source, reason, n_lines, min_line_no) over both inputs."""
    both = libsvm_invalid.select(F.lit("libsvm").alias("source"), "reason", "line_no").unionByName(
        count_invalid.select(F.lit("count_matrix").alias("source"), "reason", "line_no")
    )
    return both.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("min_line_no")
    )


def libsvm_line(label: Column, size: Column, indices: Column, values: Column) -> Column:
    """'[label,(size,[i,...],[v,...])]' with doubles in Java decimal form."""
    return F.concat(
        F.lit("["),
        label.cast("string"),
        F.lit(",("),
        size.cast("string"),
        F.lit(",["),
        F.array_join(indices.cast("array<string>"), ","),
        F.lit("],["),
        F.array_join(values.cast("array<string>"), ","),
        F.lit("])]"),
    )


def vector_line(doc_id: Column, size: Column, indices: Column, counts: Column) -> Column:
    """'(id,(size,[i,...],[c.0,...]))' for an integer count vector."""
    decimals = F.transform(counts, lambda c: F.concat(c.cast("bigint").cast("string"), F.lit(".0")))
    return F.concat(
        F.lit("("),
        doc_id.cast("string"),
        F.lit(",("),
        size.cast("string"),
        F.lit(",["),
        F.array_join(indices.cast("array<string>"), ","),
        F.lit("],["),
        F.array_join(decimals, ","),
        F.lit("]))"),
    )


def token_line(tokens: Column) -> Column:
    """'[a, b, c]' for a token list; '[]' when empty."""
    return F.concat(F.lit("["), F.array_join(tokens, ", "), F.lit("]"))
