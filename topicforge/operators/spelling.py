"""Rare misspellings of frequent words, found from the corpus itself.

A word and its misspelling are one edit apart exactly if they agree after one
letter is deleted from one or both of them.  So each term is listed under
itself and under every text that remains without one of its letters, and terms
are joined on these.  Few terms share a remainder (those that differ from it by
one letter), so the join has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.operators.lexicon import stem_dictionary
from topicforge.runtime import store


def _listed(terms: DataFrame, side: str) -> DataFrame:
    """Each term by what remains of it: ``at`` is the place of the deleted letter, 0 for none."""
    places = terms.select(F.col("term").alias(side), F.col("n").alias(f"n_{side}"), F.explode(F.sequence(F.lit(0), F.length("term"))).alias(f"at_{side}"))
    at = F.col(f"at_{side}")
    rest = F.concat(F.substring(side, F.lit(1), at - 1), F.substring(side, at + 1, F.length(side)))
    return places.withColumn("rest", F.when(at == 0, F.col(side)).otherwise(rest))


def _letter(side: str) -> Column:
    return F.substring(side, F.col(f"at_{side}"), F.lit(1))


def corrections(counts: DataFrame, min_letters: int = 5, times_rarer: int = 20) -> DataFrame:
    """The misspelled terms of a table of distinct terms (term, n), with what they stand for.

    A term of ``min_letters`` or more is a misspelling of another that is one
    inserted, deleted or replaced letter or one swap of neighbours away, occurs
    ``times_rarer`` times as often or more and has another stem.  Of several,
    the most frequent counts, then the first by name.  Returns term, n,
    correction and n_correction.
    """
    frequent = counts.where(F.col("n") >= times_rarer)
    most = frequent.agg(F.max("n").alias("n"), F.max(F.length("term")).alias("letters")).first()
    # What no frequent term is near enough to isn't listed at all.
    rare = counts.where((F.length("term") >= min_letters) & (F.length("term") <= (most.letters or 0) + 1) & (F.col("n") * times_rarer <= (most.n or 0)))
    pairs = _listed(rare, "wrong").join(_listed(frequent, "right"), "rest").where(F.col("n_right") >= times_rarer * F.col("n_wrong"))
    apart = F.abs(F.col("at_wrong") - F.col("at_right"))
    # Without a letter each, two terms agree: it was replaced in its place, or swapped with its neighbour.
    one_edit = (F.col("at_wrong") == 0) | (F.col("at_right") == 0) | (apart == 0) | ((apart == 1) & (_letter("wrong") == _letter("right")))
    near = store(pairs.where(one_edit & (F.col("wrong") != F.col("right"))).select("wrong", "n_wrong", "right", "n_right").distinct(), "near-terms")
    stems = store(stem_dictionary(near.select(F.explode(F.array("wrong", "right")).alias("term"))), "near-stems")
    stemmed = near.join(stems.toDF("wrong", "stem_wrong"), "wrong").join(stems.toDF("right", "stem_right"), "right")
    best = F.min(F.struct((-F.col("n_right")).alias("less"), "right")).alias("best")
    chosen = stemmed.where("stem_wrong <> stem_right").groupBy("wrong", "n_wrong").agg(best)
    return chosen.select(F.col("wrong").alias("term"), F.col("n_wrong").alias("n"), F.col("best.right").alias("correction"), (-F.col("best.less")).alias("n_correction"))


def replace_terms(lists: DataFrame, key: str, tokens: str, replacements: DataFrame) -> DataFrame:
    """Replace terms (term, correction) in the token lists, once each; all else stays.

    Only the places to change are shuffled, not the lists' other tokens.
    ``key`` must be unique.
    """
    places = lists.select(F.col(key).alias("_key"), F.posexplode(tokens).alias("_at", "term"))
    changes = places.join(replacements.select("term", "correction"), "term").groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.struct("_at", "correction"))).alias("_changes")
    )
    changed = F.transform(tokens, lambda token, at: F.coalesce(F.try_element_at("_changes", at), token))
    joined = lists.join(changes, F.col(key) == F.col("_key"), "left")
    return joined.withColumn(tokens, F.when(F.col("_changes").isNull(), F.col(tokens)).otherwise(changed)).drop("_key", "_changes")
