"""Jobs over ready-made vector text: LibSVM lines and count-matrix lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicforge.plans import tables
from topicforge.runtime import materialize, new_work_dir
from topicforge.sources.vector_text import (
    invalid_line_report as report_op,
    libsvm_checked,
    count_matrix_checked,
    libsvm_line,
    parse_count_matrix,
    parse_libsvm,
)


def parsed_libsvm(spark: SparkSession, folder: str, quarantine: bool = True) -> DataFrame:
    """Valid LibSVM rows; invalid lines are written with their line_no to a quarantine folder."""
    parsed, invalid = parse_libsvm(tables.libsvm_rows(spark, folder))
    if quarantine:
        invalid.write.mode("errorifexists").parquet(new_work_dir(spark, "libsvm-quarantine"))
    return parsed


def parsed_count_matrix(spark: SparkSession, folder: str, quarantine: bool = True) -> DataFrame:
    """Numbered count-matrix documents; invalid lines go to a quarantine folder."""
    docs, invalid = parse_count_matrix(tables.count_lines(spark, folder))
    if quarantine:
        invalid.write.mode("errorifexists").parquet(new_work_dir(spark, "count-quarantine"))
    return docs


def read_libsvm_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(line_no, label, size, indices, values) of every valid LibSVM line."""
    return parsed_libsvm(spark, folder)


def read_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_idx, line_no, term_ids, counts) of every valid count-matrix line."""
    return parsed_count_matrix(spark, folder)


def invalid_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines of both inputs counted by source and first failing reason."""
    lib = libsvm_checked(tables.libsvm_rows(spark, folder)).where(F.col("reason").isNotNull())
    cnt = count_matrix_checked(tables.count_lines(spark, folder)).where(F.col("reason").isNotNull())
    return report_op(lib.select("line_no", "reason"), cnt.select("line_no", "reason"))


def export_libsvm_lines(spark: SparkSession, folder: str) -> DataFrame:
    """'[label,(size,[indices],[values])]' lines of the parsed LibSVM rows, written as text."""
    parsed = parsed_libsvm(spark, folder, quarantine=False)
    lines = materialize(
        parsed.select(
            "line_no", libsvm_line(F.col("label"), F.col("size"), F.col("indices"), F.col("values")).alias("line")
        )
    )
    lines.select("line").write.mode("errorifexists").text(new_work_dir(spark, "libsvm-lines"))
    return lines
