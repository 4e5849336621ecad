"""The two review-cleaning chains: lenient (JSON reviews) and strict (CSV reviews).

Lenient: lower-case, split at each white-space character, drop basic stop
words, split at commas, keep ASCII letters, drop pieces shorter than three
letters, then drop stop tokens by form or by stem.

Strict: lower-case, split at each white-space character, keep tokens of four
or more ASCII letters, then drop stop tokens by form or by stem.

The stem-aware stop test needs, for each token, whether the token or its stem
is in the stop lexicon.  That is a property of the term alone, so it is
computed once per distinct term (from any superset of the corpus terms,
typically the raw rows before de-duplication, which needs no shuffle of the
text), collected behind a size check and applied as a hash-set filter inside
each row.  If the blocked set is larger than the bound, an exact join-based
filter is used instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.functions.text import (
    drop_terms,
    filter_stop_tokens,
    keep_alpha_tokens,
    normalize_tokens,
    tokenize,
)
from topicforge.functions.stemming import stem_terms
from topicforge.operators.lexicon import (
    MAX_BLOCKED_TERMS,
    MAX_LEXICON_TERMS,
    remove_stop_tokens_exact,
    stem_blocked_by_table,
    stem_blocked_terms,
    stop_lexicon,
    stop_words,
)
from topicforge.runtime import TooLargeError, collect_bounded, store


@dataclass(frozen=True)
class StopLists:
    """Driver-side stop data: the basic list and the stem-aware lexicon terms."""

    basic: list[str]
    words: list[str]
    lexicon: list[str]

    @staticmethod
    def from_table(stop_terms: DataFrame, max_terms: int = MAX_LEXICON_TERMS) -> "StopLists":
        """Both lists and the stems of the extended list, gathered in one bounded job.

        For work that needs the lists themselves, such as streams and saved
        units; other jobs use ``stop_data``, which has no bound.
        """
        listed = stop_words(stop_terms, "basic").select(F.lit("basic").alias("list_name"), "term").unionByName(
            stop_words(stop_terms, "extended").select(F.lit("extended").alias("list_name"), "term")
        )
        rows = collect_bounded(stem_terms(listed, "term", "stem"), 2 * max_terms)
        if rows is None:
            raise TooLargeError(f"stop lists larger than {max_terms} terms each")
        basic = sorted({r["term"] for r in rows if r["list_name"] == "basic"})
        words = sorted({r["term"] for r in rows if r["list_name"] == "extended"})
        stems = {r["stem"] for r in rows if r["list_name"] == "extended"}
        return StopLists(basic=basic, words=words, lexicon=sorted(set(words) | stems))


@dataclass(frozen=True)
class StopTables:
    """The same data as tables (term), for lists too large for the driver; tokens are then filtered by joins."""

    basic: DataFrame
    words: DataFrame
    lexicon: DataFrame


def stop_data(stop_terms: DataFrame, max_terms: int | None = None) -> StopLists | StopTables:
    """The stop lists: on the driver up to ``max_terms`` terms each, as tables beyond that."""
    try:
        return StopLists.from_table(stop_terms, MAX_LEXICON_TERMS if max_terms is None else max_terms)
    except TooLargeError:
        lexicon = store(stop_lexicon(stop_terms), "stop-lexicon")
        return StopTables(store(stop_words(stop_terms, "basic"), "stop-words"), lexicon.where("is_word").select("term"), lexicon.select("term"))


def with_lenient_tokens(df: DataFrame, key: str, text_col: str, stops: StopLists | StopTables) -> DataFrame:
    """Add 'tokens': the lenient chain up to, not including, the stop-token filter."""
    if isinstance(stops, StopLists):
        return df.withColumn("tokens", lenient_pre_tokens(F.col(text_col), stops))
    kept = without_basic_words(df.withColumn("tokens", tokenize(F.col(text_col))), key, stops)
    return kept.withColumn("tokens", normalize_tokens(F.col("tokens")))


def without_basic_words(df: DataFrame, key: str, stops: StopLists | StopTables) -> DataFrame:
    """Drop the words of the basic list from 'tokens'."""
    if isinstance(stops, StopLists):
        return df.withColumn("tokens", drop_terms(F.col("tokens"), stops.basic))
    return remove_stop_tokens_exact(df, key, "tokens", stops.basic, by_shape=False)


def without_stop_words(df: DataFrame, key: str, stops: StopLists | StopTables) -> DataFrame:
    """Drop short and digit-led tokens and the words of the extended list from 'tokens', not looking at stems."""
    if isinstance(stops, StopLists):
        return df.withColumn("tokens", filter_stop_tokens(F.col("tokens"), stops.words))
    return remove_stop_tokens_exact(df, key, "tokens", stops.words)


def lenient_pre_tokens(text: Column, stops: StopLists) -> Column:
    """Lenient chain up to, not including, the stop-token filter."""
    return normalize_tokens(drop_terms(tokenize(text), stops.basic))


def strict_pre_tokens(text: Column) -> Column:
    """Strict chain up to, not including, the stop-token filter."""
    return keep_alpha_tokens(tokenize(text))


def candidate_terms(texts: DataFrame, text_col: str, pre_tokens: Callable[[Column], Column]) -> DataFrame:
    """The terms ('term') that ``pre_tokens`` makes of the texts.

    Both chains treat each raw token by itself, so it is enough to apply them to the distinct ones.
    """
    raw = texts.select(F.explode(tokenize(F.col(text_col))).alias("term")).distinct()
    return raw.select(F.explode(pre_tokens(F.col("term"))).alias("term"))


def blocked_term_list(candidates: DataFrame, stops: StopLists, max_terms: int = MAX_BLOCKED_TERMS) -> list[str] | None:
    """Terms of ``candidates`` (column 'term') blocked by form or stem, or None if too many."""
    rows = collect_bounded(stem_blocked_terms(candidates, stops.lexicon).select("term"), max_terms)
    return None if rows is None else [r[0] for r in rows]


def remove_stemmed_stop_tokens(
    df: DataFrame,
    key: str,
    tokens_col: str,
    stops: StopLists | StopTables,
    candidates: DataFrame | None = None,
    max_blocked: int = MAX_BLOCKED_TERMS,
) -> DataFrame:
    """Drop stop tokens (shape, form or stem) from ``tokens_col``, keeping order and repeats.

    ``candidates`` is a one-column ('term') superset of the tokens to filter;
    by default the tokens of ``df`` themselves.
    """
    if candidates is None:
        candidates = df.select(F.explode(tokens_col).alias("term"))
    if isinstance(stops, StopTables):
        return remove_stop_tokens_exact(df, key, tokens_col, stem_blocked_by_table(candidates, stops.lexicon))
    blocked = blocked_term_list(candidates, stops, max_blocked)
    if blocked is not None:
        return df.withColumn(tokens_col, filter_stop_tokens(F.col(tokens_col), set(blocked) | set(stops.lexicon)))
    blocked_df = stem_blocked_terms(candidates, stops.lexicon).select("term")
    return remove_stop_tokens_exact(df, key, tokens_col, blocked_df)


def clean_lenient(
    reviews: DataFrame,
    stops: StopLists | StopTables,
    key: str = "review_id",
    text_col: str = "review_text",
    raw_texts: DataFrame | None = None,
) -> DataFrame:
    """Replace ``text_col`` by ordered token lists ('tokens') after lenient cleaning.

    ``raw_texts`` (one column named like ``text_col``) may be given as a
    superset source of candidate terms that is cheap to read, such as the raw
    table before de-duplication.  Without it, the tokens are stored before the
    stop-token filter, and both the terms and the result are taken from there.
    """
    pre = with_lenient_tokens(reviews, key, text_col, stops).drop(text_col)
    candidates = None
    if raw_texts is None or isinstance(stops, StopTables):
        pre = store(pre, "split-tokens")
    else:
        candidates = candidate_terms(raw_texts, text_col, lambda text: lenient_pre_tokens(text, stops))
    return remove_stemmed_stop_tokens(pre, key, "tokens", stops, candidates)


def clean_strict(
    docs: DataFrame,
    stops: StopLists | StopTables,
    key: str,
    text_col: str,
    raw_texts: DataFrame | None = None,
) -> DataFrame:
    """Add 'tokens' after strict cleaning of ``text_col``."""
    pre = docs.withColumn("tokens", strict_pre_tokens(F.col(text_col)))
    candidates = None
    if raw_texts is not None:
        candidates = candidate_terms(raw_texts, text_col, strict_pre_tokens)
    return remove_stemmed_stop_tokens(pre, key, "tokens", stops, candidates)
