"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def look_up(rows: DataFrame, table: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """Add to each row the columns of ``table`` (one row for each key) for its key.

    ``count`` says how many of the ``total`` rows have a key.  Keys with over a
    thousandth of them are at most a thousand, so their entries are broadcast;
    rows with these keys are spread at random over the join that serves the
    others.  Keys that ``table`` lacks give nulls.
    """
    values = [c for c in table.columns if c not in (key, count)]
    hot = F.col(count) * HOT_SHARE > total
    often = table.where(hot).select(F.col(key).alias("_hot_key"), F.struct(*values).alias("_hot"))
    others = table.where(~hot).select(F.col(key).alias("_cold_key"), F.struct(*values).alias("_cold"), F.lit(0).alias("_cold_spread"))
    joined = rows.join(F.broadcast(often), F.col(key) == F.col("_hot_key"), "left")
    spread = F.when(F.col("_hot_key").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(*rows.columns[:1]), F.lit(1 << 20))).cast("int")
    joined = joined.withColumn("_spread", spread).join(
        others, (F.col(key) == F.col("_cold_key")) & (F.col("_spread") == F.col("_cold_spread")), "left"
    )
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *(found[c].alias(c) for c in values))
