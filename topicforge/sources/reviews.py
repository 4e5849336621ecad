"""Review sources: JSON Lines book reviews and CSV product-review exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from topicforge.runtime import spread, store

# Declared schema of a book review record (JSON Lines).
BOOK_REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("asin", StringType()),
        StructField("reviewer_id", StringType()),
        StructField("reviewer_name", StringType()),
        StructField("review_text", StringType()),
        StructField("summary", StringType()),
        StructField("overall", DoubleType()),
        StructField("helpful", ArrayType(IntegerType())),
        StructField("unix_review_time", LongType()),
        StructField("review_time", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

# ISO-8601 timestamps with microseconds and a zone offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Columns of a product review export; every field is read as text.
PRODUCT_REVIEW_COLUMNS = ["line_no", "product_id", "rating", "title", "review", "posted"]

# Rows in a file of a CSV export.
CSV_ROWS_PER_FILE = 50_000

_CORRUPT = "_corrupt_record"


def read_json_reviews(
    spark: SparkSession,
    path: str,
    schema: StructType = BOOK_REVIEW_SCHEMA,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read JSON Lines review records with a declared schema (no inference pass).

    Lines are read as text and parsed with ``from_json`` in permissive mode,
    in one scan.  A non-blank line that is not a JSON object matching the
    schema is set aside: with ``quarantine_path`` its raw text is written
    there, and it is left out of the result.  Blank lines are skipped and
    fields absent from a line read as null.
    """
    with_corrupt = StructType(schema.fields + [StructField(_CORRUPT, StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "timestampFormat": JSON_TIMESTAMP_FORMAT}
    lines = spread(spark.read.text(path)).where(F.trim(F.col("value")) != "")
    parsed = lines.select("value", F.from_json("value", with_corrupt, options).alias("_r"))
    # The parser stops after the first object: as the only element of an array, text after it shows.
    whole = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<review_id: string>>")
    bad = F.col("_r").isNull() | F.col(f"_r.{_CORRUPT}").isNotNull() | (F.coalesce(F.size(whole), F.lit(-1)) != 1)
    fields = [F.col(f"_r.{f.name}").alias(f.name) for f in schema.fields]
    if quarantine_path is None:
        return parsed.where(~bad).select(fields)
    # Stored, so that the lines are parsed once for both outputs.
    both = store(parsed.select(*fields, F.when(bad, F.col("value")).alias("_bad_line")), "parsed-reviews")
    both.where("_bad_line IS NOT NULL").select("_bad_line").write.mode("errorifexists").text(quarantine_path)
    return both.where("_bad_line IS NULL").drop("_bad_line")


def write_json_reviews(df: DataFrame, path: str) -> None:
    """Write review records as JSON Lines, keeping nulls and microsecond timestamps."""
    (
        df.write.mode("errorifexists")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .json(path)
    )


def read_csv_reviews(spark: SparkSession, path: str, columns: list[str] = PRODUCT_REVIEW_COLUMNS) -> DataFrame:
    """Read a CSV review export with a header, every field as the exact string.

    Quoted fields may hold commas, doubled quotes and line breaks; nothing is
    trimmed or parsed except ``line_no``, converted to bigint.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    raw = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # No null marker: an unquoted empty field reads as null and a quoted
        # empty field ("") as the empty string, as the writer emits them.
        .option("nullValue", None)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.withColumn("line_no", F.col("line_no").cast("bigint"))


def write_csv_reviews(df: DataFrame, path: str, max_rows_per_file: int = CSV_ROWS_PER_FILE) -> None:
    """Write a CSV export with a header, quoting where needed and doubling quotes.

    One task reads a whole file, since fields may hold line breaks; files are
    therefore kept short.
    """
    (
        df.select([F.col(c).cast("string") for c in df.columns])
        .write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("maxRecordsPerFile", max_rows_per_file)
        .csv(path)
    )


# Reference SQL (DuckDB): a lossless round trip returns the table itself.
READ_JSON_REVIEWS_SQL = """
SELECT review_id, asin, reviewer_id, reviewer_name, review_text, summary, overall, helpful,
       unix_review_time, review_time, loaded_at
FROM book_reviews
"""

READ_CSV_REVIEWS_SQL = """
SELECT line_no, product_id, rating, title, review, posted FROM product_reviews
"""
