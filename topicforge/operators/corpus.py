"""Row-level corpus operators: latest versions, null filter, limit, split, numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.functions.text import count_pieces
from topicforge.runtime import number_rows

# Seed of the review train/test split and of the online topic fits.
REVIEW_SEED = 1435876747
# Seed of the product-review split and of the EM fits.
PRODUCT_SEED = 1


def latest_versions(df: DataFrame, key: str = "review_id", version: str = "loaded_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``.

    Rows equal in key and version are copies, so any one of them may be kept.
    Written as ``row_number() = 1``, which Spark plans with a per-partition
    group limit before the shuffle on ``key`` (only candidate winners move).
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_null_text(df: DataFrame, text_col: str) -> DataFrame:
    """Remove rows whose text is null; empty and blank texts stay."""
    return df.where(F.col(text_col).isNotNull())


def limit_corpus(df: DataFrame, order_col: str, n: int = 10000) -> DataFrame:
    """The first ``n`` rows by ``order_col`` (a top-k, planned without a full sort)."""
    return df.orderBy(order_col).limit(n)


def hash_split(key: Column, seed: int, train_share: float = 0.8) -> Column:
    """'train' or 'test' from md5('<seed>:<key>'), reproducible on any partitioning.

    The first 8 hex digits of the digest, read as an unsigned 32-bit number,
    are compared with ``train_share`` x 2^32.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(value < F.lit(train_share * 2**32), F.lit("train")).otherwise(F.lit("test"))


def drop_short_docs(df: DataFrame, text_col: str, min_pieces: int = 4) -> DataFrame:
    """Keep rows whose text has at least ``min_pieces`` white-space separated pieces.

    Pieces are counted before any cleaning, empty pieces included; null text
    gives no row.
    """
    return (
        df.where(F.col(text_col).isNotNull())
        .withColumn("n_pieces", count_pieces(F.col(text_col)))
        .where(F.col("n_pieces") >= min_pieces)
    )


def number_documents(df: DataFrame, order_col: str, out_col: str = "doc_idx") -> DataFrame:
    """Gap-free zero-based ids in ``order_col`` order, independent of partitioning."""
    return number_rows(df, [F.col(order_col)], out_col)
