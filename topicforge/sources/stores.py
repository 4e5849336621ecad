"""Storage of intermediate tables and text exports.

Everything is written with Spark's writers to the location the caller names,
so on a cluster it lands on shared storage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_token_table(tokens: DataFrame, path: str) -> None:
    """Write the token table as Parquet; fails if ``path`` already holds data."""
    tokens.write.mode("errorifexists").parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_splits(vectors: DataFrame, path: str, split_col: str = "split") -> None:
    """Write vectors partitioned by split, one folder per split value."""
    vectors.write.mode("errorifexists").partitionBy(split_col).parquet(path)


def read_split(spark: SparkSession, path: str, split: str, split_col: str = "split") -> DataFrame:
    """Load one split; the filter prunes the other partitions at the scan."""
    return spark.read.parquet(path).where(F.col(split_col) == split)


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row (in any order)."""
    lines.select(F.col(column).cast("string")).write.mode("errorifexists").text(path)


def write_ordered_lines(lines: DataFrame, path: str, order_col: str = "line_no", column: str = "line") -> None:
    """Write a small report as one text file with lines in ``order_col`` order."""
    lines.repartition(1).sortWithinPartitions(order_col).select(column).write.mode("errorifexists").text(path)


def append_json(df: DataFrame, path: str) -> None:
    """Append rows as JSON Lines; earlier files in ``path`` are never touched."""
    df.write.mode("append").json(path)
