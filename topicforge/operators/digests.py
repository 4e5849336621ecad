"""Digests: the few sentences of a group's texts that cover most of what they say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.functions.text import WHITESPACE_RUN
from topicforge.operators.records import trimmed
from topicforge.runtime import store


def sentences(text: Column) -> Column:
    """The text's sentences, which end after . ! or ? before white space; the last needs no such end."""
    return F.split(trimmed(text), f"(?<=[.!?]){WHITESPACE_RUN}", -1)


def covering_sentences(worded: DataFrame, group: str, text_id: str, n: int = 5, min_words: int = 5) -> DataFrame:
    """Choose up to ``n`` sentences for each group, one after the other.

    ``worded`` has a row for each sentence: the group, the text's id, ``at``
    (its place there) and its distinct ``words``.  A word weighs as much as the
    number of the group's texts that have it.  Each rank takes the sentence
    with the greatest value: the weights of its words that no sentence before
    it has, divided by the number of all its words; then the lower text id,
    then the earlier place.  Sentences of fewer than ``min_words`` words count
    for the weights only.  Returns group, rank, text id, at and value.

    A group may hold a large part of all sentences: each rank is a maximum that
    tasks take before the shuffle.
    """
    words = worded.select(group, text_id, F.explode("words").alias("word")).distinct()
    weights = words.groupBy(group, "word").agg(F.count("*").alias("weight"))
    long_enough = worded.where(F.size("words") >= min_words).select(group, text_id, "at", F.explode("words").alias("word"))
    weighed = long_enough.join(weights, [group, "word"]).groupBy(group, text_id, "at").agg(F.collect_list(F.struct("word", "weight")).alias("words"))
    weighed = store(weighed, "weighed-sentences")
    ranks = []
    for rank in range(1, n + 1):
        left = F.col("words")
        rows = weighed
        if ranks:
            taken = ranks[0]
            for earlier in ranks[1:]:
                taken = taken.union(earlier)
            covered = taken.groupBy(F.col(group).alias("_group")).agg(F.flatten(F.collect_list("words")).alias("_covered"))
            rows = weighed.join(covered, F.col(group) == F.col("_group"))  # a group without a sentence so far gets none later
            left = F.filter("words", lambda w: ~F.array_contains("_covered", w["word"]))
        value = F.aggregate(left, F.lit(0).cast("long"), lambda total, w: total + w["weight"]) / F.size("words")
        order = F.struct(value.alias("value"), (-F.col(text_id)).alias("id"), (-F.col("at")).alias("at"), F.transform("words", lambda w: w["word"]).alias("words"))
        best = rows.groupBy(group).agg(F.max(order).alias("best")).where("best.value > 0")
        ranks.append(store(best.select(
            group, F.lit(rank).alias("rank"), (-F.col("best.id")).alias(text_id), (-F.col("best.at")).alias("at"), "best.value", "best.words"
        ), "digest-rank"))
    chosen = ranks[0]
    for later in ranks[1:]:
        chosen = chosen.union(later)
    return chosen.drop("words")
