"""Column expressions for review text: tokenising and token-list filters.

Everything here is a native Spark expression over strings or
``array<string>`` columns, so cleaning runs row by row inside the JVM with no
shuffle.  Token lists are filtered with array lambdas (``filter``,
``transform``), which keep order and repeats; ``array_except`` is avoided on
purpose because it would also drop repeated tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that separate raw tokens: space, tab, line feed,
# vertical tab, form feed and carriage return.  Non-breaking and zero-width
# spaces are ordinary characters.
WHITESPACE = r"[ \t\n\u000B\f\r]"
WHITESPACE_RUN = WHITESPACE + "+"


def tokenize(text: Column) -> Column:
    """Lower-case and split at every single white-space character.

    Empty pieces are kept (runs of white space, leading or trailing white
    space), so an empty text gives one empty token.
    """
    return F.split(F.lower(text), WHITESPACE, -1)


def split_words(text: Column) -> Column:
    """Split at runs of white space, ignoring leading and trailing white space."""
    trimmed = F.regexp_replace(text, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE_RUN, -1)
    )


def count_pieces(text: Column) -> Column:
    """Number of pieces from splitting at every white-space character."""
    return F.size(F.split(text, WHITESPACE, -1))


def drop_terms(tokens: Column, terms: Iterable[str]) -> Column:
    """Remove every token equal to one of ``terms`` (a small, driver-side set).

    Spark turns the literal list into a hash set lookup (``InSet``).
    """
    terms = sorted(set(terms))
    if not terms:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(terms))


def normalize_tokens(tokens: Column, min_len: int = 3) -> Column:
    """Split tokens at commas, keep only ASCII letters, drop short pieces."""
    pieces = F.flatten(F.transform(tokens, lambda t: F.split(t, ",", -1)))
    letters = F.transform(pieces, lambda t: F.regexp_replace(t, "[^A-Za-z]", ""))
    return F.filter(letters, lambda t: F.length(t) >= min_len)


def keep_alpha_tokens(tokens: Column, min_len: int = 4) -> Column:
    """Keep tokens made entirely of ``min_len`` or more ASCII letters."""
    pattern = r"\A[A-Za-z]{%d,}\z" % min_len
    return F.filter(tokens, lambda t: t.rlike(pattern))


def is_short_or_numeric(token: Column) -> Column:
    """The shape test shared by all stop filters: length <= 2 or a leading digit."""
    return (F.length(token) <= 2) | token.rlike(r"\A[0-9]")


def filter_stop_tokens(tokens: Column, blocked: Iterable[str]) -> Column:
    """Drop short or digit-led tokens and tokens in ``blocked`` (a bounded set)."""
    blocked = sorted(set(blocked))
    if not blocked:
        return F.filter(tokens, lambda t: ~is_short_or_numeric(t))
    return F.filter(tokens, lambda t: ~(is_short_or_numeric(t) | t.isin(blocked)))
