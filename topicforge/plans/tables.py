"""Access to the input tables of a data folder, one Parquet table per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def book_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "book_reviews")


def product_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_reviews")


def stop_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stop_terms")


def libsvm_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "libsvm_rows")


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines")
