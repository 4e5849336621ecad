"""Stop lists, the stem-aware stop lexicon and the stem dictionary.

The stop lexicon is small reference data (a few hundred words and their
stems).  It is collected once, behind a size check, and applied as a hash-set
lookup inside array filters.  Stemming is done once per *distinct* term and
the result is reused, never once per token occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.stemming import stem_terms
from topicforge.functions.text import WHITESPACE, is_short_or_numeric
from topicforge.runtime import store

# Upper bound on the stop lexicon kept on the driver (words plus stems).
MAX_LEXICON_TERMS = 200_000
# Upper bound on the corpus terms blocked through their stem that are kept on
# the driver and inlined in the plan as a hash set; beyond it the exact
# join-based filter is used.
MAX_BLOCKED_TERMS = 100_000


def stop_words(stop_terms: DataFrame, list_name: str) -> DataFrame:
    """Distinct words of one stop list: trimmed, lower-cased, empty entries dropped."""
    cleaned = F.lower(F.regexp_replace("term", f"^{WHITESPACE}+|{WHITESPACE}+$", ""))
    return (
        stop_terms.where(F.col("list_name") == list_name)
        .select(cleaned.alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


def stem_dictionary(terms: DataFrame, column: str = "term") -> DataFrame:
    """(term, stem) for every distinct value of ``column``.

    The closing aggregation (one row per term, already partitioned by term, so
    no extra exchange) is a barrier for the optimizer: predicates on ``stem``
    are evaluated above it instead of being pushed into the stemming
    projections, where substituting every step into the next would make the
    expression grow exponentially.
    """
    distinct = terms.select(F.col(column).alias("term")).where(F.col("term").isNotNull()).distinct()
    stems = stem_terms(distinct, "term", "stem")
    return stems.groupBy("term").agg(F.max("stem").alias("stem"))


def stop_lexicon(stop_terms: DataFrame, list_name: str = "extended") -> DataFrame:
    """One row per listed word or stem of a listed word, with is_word / is_stem flags."""
    words = stop_words(stop_terms, list_name)
    stems = stem_dictionary(words)
    both = words.select("term", F.lit(True).alias("is_word"), F.lit(False).alias("is_stem")).unionByName(
        stems.select(F.col("stem").alias("term"), F.lit(False).alias("is_word"), F.lit(True).alias("is_stem"))
    )
    return both.groupBy("term").agg(F.bool_or("is_word").alias("is_word"), F.bool_or("is_stem").alias("is_stem"))


def stem_blocked_terms(candidates: DataFrame, lexicon_terms: list[str], column: str = "term") -> DataFrame:
    """Candidate terms that are stop tokens by form or by stem, with the matched entry.

    ``candidates`` may be any superset of the terms to be filtered: whether a
    term is blocked depends on the term alone.  Terms already removed by the
    shape test are skipped so they are never stemmed.  Returns (term, entry),
    where entry is the term itself when it is a lexicon term, else its stem.
    """
    terms = candidates.select(F.col(column).alias("term")).where(
        F.col("term").isNotNull() & ~is_short_or_numeric(F.col("term"))
    )
    stems = stem_dictionary(terms)
    in_lex = F.col("term").isin(lexicon_terms)
    stem_in_lex = F.col("stem").isin(lexicon_terms)
    return stems.where(in_lex | stem_in_lex).select(
        "term", F.when(in_lex, F.col("term")).otherwise(F.col("stem")).alias("entry")
    )


def stem_blocked_by_table(candidates: DataFrame, lexicon: DataFrame) -> DataFrame:
    """As stem_blocked_terms, without the entries, for a lexicon table (term) of any size."""
    stems = store(stem_dictionary(candidates.where(~is_short_or_numeric(F.col("term")))), "candidate-stems")
    listed = lexicon.select("term")
    by_stem = stems.join(listed.withColumnRenamed("term", "stem"), "stem", "left_semi")
    return stems.join(listed, "term", "left_semi").select("term").union(by_stem.select("term"))


def remove_stop_tokens_exact(
    df: DataFrame, key: str, tokens_col: str, blocked: DataFrame, by_shape: bool = True
) -> DataFrame:
    """Join-based stop filter for when the blocked set is too large to collect.

    Tokens are exploded with their positions, anti-joined with the blocked
    terms, and regrouped per key in position order.  Short and digit-led
    tokens are dropped on the way if ``by_shape``.  Rows whose list becomes empty keep an
    empty list.
    """
    exploded = df.select(key, F.posexplode(tokens_col).alias("_pos", "_tok"))
    if by_shape:
        exploded = exploded.where(~is_short_or_numeric(F.col("_tok")))
    kept = exploded.join(blocked.select(F.col("term").alias("_tok")), "_tok", "left_anti")
    regrouped = kept.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_pos", "_tok"))), lambda s: s["_tok"]
        ).alias("_kept")
    )
    return (
        df.join(regrouped, key, "left")
        .withColumn(tokens_col, F.coalesce("_kept", F.array().cast("array<string>")))
        .drop("_kept")
    )
