"""Bounded-memory summaries of the token corpus.

* Frequent terms: a Misra-Gries summary per task, built from Arrow batches
  with vectorised counting and cut back to ``ceil(1 / eps)`` counters whenever
  it grows past that; the per-task summaries are merged by summing.  The
  merged estimate never exceeds a term's true count and undercounts it by at
  most eps x N (mergeable summaries), so the shuffle carries at most
  ``ceil(1 / eps)`` rows per task whatever the vocabulary size.
* Distinct terms per group: HyperLogLog++ (``approx_count_distinct``), whose
  partial sketches are merged after the shuffle, so a hot group costs no more
  than a small one.
* Length quantiles: ``percentile_approx``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.runtime import materialize


def _cut(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep positives."""
    if len(counts) <= capacity:
        return counts
    threshold = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - threshold
    return reduced[reduced > 0]


def frequent_term_summaries(tokens: DataFrame, tokens_col: str, eps: float) -> DataFrame:
    """Per-task summaries (term, cnt) plus one (null, n_tokens) row per task."""
    capacity = int(math.ceil(1.0 / eps))

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            lists = [np.asarray(x, dtype=object) for x in batch[tokens_col] if x is not None and len(x)]
            if not lists:
                continue
            terms = np.concatenate(lists)
            total += len(terms)
            counts = pd.Series(terms).value_counts()
            summary = _cut(summary.add(counts, fill_value=0).astype("int64"), capacity)
        out = pd.DataFrame({"term": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"term": [None], "cnt": [total]})], ignore_index=True)

    return tokens.select(tokens_col).mapInPandas(summarize, "term string, cnt bigint")


def frequent_terms(tokens: DataFrame, tokens_col: str = "tokens", phi: float = 0.001, eps: float = 0.0005) -> DataFrame:
    """(term, est_count) for every term whose estimated count reaches (phi - eps) x N.

    Guarantees: every term with true count >= phi x N is reported; no term
    below (phi - eps) x N is; est_count lies in [true - eps x N, true].
    """
    summaries = frequent_term_summaries(tokens, tokens_col, eps)
    # At most ceil(1 / eps) rows per task: small, written once and read twice.
    merged = materialize(summaries.groupBy("term").agg(F.sum("cnt").alias("est_count")))
    total = merged.where(F.col("term").isNull()).first()
    n_tokens = int(total["est_count"]) if total and total["est_count"] is not None else 0
    threshold = (phi - eps) * n_tokens
    result = merged.where(F.col("term").isNotNull() & (F.col("est_count") >= F.lit(threshold)))
    return result.select("term", F.col("est_count").cast("bigint").alias("est_count"))


def distinct_terms_per_group(docs: DataFrame, group_col: str, tokens_col: str = "tokens", rsd: float = 0.01) -> DataFrame:
    """(group, n_reviews, est_terms): exact documents and approximate distinct tokens per group.

    One pass: each document contributes its tokens (or one null row when it
    has none) with a flag on its first row, so the document count is exact
    and the distinct estimate ignores the null rows.
    """
    rows = docs.select(group_col, F.posexplode_outer(tokens_col).alias("_pos", "_tok"))
    return rows.groupBy(group_col).agg(
        F.sum(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1).otherwise(0)).cast("bigint").alias("n_reviews"),
        F.approx_count_distinct("_tok", rsd).cast("bigint").alias("est_terms"),
    )


def length_quantiles(lengths: DataFrame, length_col: str, quantiles: list[float], accuracy: int = 10000) -> tuple[int, list[int]]:
    """Exact row count and approximate quantiles of ``length_col``."""
    row = lengths.agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(length_col, quantiles, accuracy).alias("q")
    ).first()
    return int(row["n"]), [int(v) for v in (row["q"] or [])]
