"""Word pairs that belong together, joined into single tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.runtime import collect_bounded

# Most phrases that are sent to every task as a set; beyond it they are looked up by a join.
MAX_BROADCAST_PHRASES = 100_000
JOINER = "_"


def _pairs(tokens: str) -> Column:
    """Each token with the next one."""
    return F.expr(f"zip_with(slice({tokens}, 1, greatest(size({tokens}) - 1, 0)), slice({tokens}, 2, greatest(size({tokens}) - 1, 0)), (a, b) -> struct(a, b))")


def phrase_table(lists: DataFrame, tokens: str, min_count: int = 5, times_chance: int = 10) -> DataFrame:
    """Pairs of different terms that follow each other often and far more than by chance.

    Returns first, second, n, n_first and n_second: how often the pair and its
    terms occur.  With N tokens in all, n * N is ``times_chance`` times n_first *
    n_second or more, and n is ``min_count`` or more.
    """
    terms = lists.select(F.explode(tokens).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    total = terms.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    pairs = lists.select(F.inline(_pairs(tokens))).toDF("first", "second").where("first <> second")
    pairs = pairs.groupBy("first", "second").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counted = pairs.join(terms.toDF("first", "n_first"), "first").join(terms.toDF("second", "n_second"), "second")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "n_first", "n_second")}  # products can pass 64 bits
    enough = wide["n"] * F.lit(total).cast("decimal(19,0)") >= times_chance * (wide["n_first"] * wide["n_second"])
    return counted.where(enough).select("first", "second", "n", "n_first", "n_second")


def _joined(tokens: str, taken: str) -> Column:
    """The tokens after joining: ``taken`` has a 1 where a phrase begins, a - where it ends and a 0 elsewhere."""
    return F.expr(
        f"filter(transform({tokens}, (t, i) -> CASE substr({taken}, i + 1, 1) WHEN '1' THEN concat(t, '{JOINER}', {tokens}[i + 1]) WHEN '0' THEN t END), t -> t IS NOT NULL)"
    )


def join_phrases(lists: DataFrame, key: str, tokens: str, phrases: DataFrame, most_broadcast: int = MAX_BROADCAST_PHRASES) -> DataFrame:
    """Replace each phrase in the token lists by one token, ``first_second``.

    Lists are read from their start: a phrase is joined unless its first token
    already belongs to the phrase before.  ``key`` must be unique.
    """
    names = phrases.select(F.concat_ws(JOINER, "first", "second").alias("phrase"))
    small = collect_bounded(names, most_broadcast)
    if small is not None:
        known = sorted(r["phrase"] for r in small)
        if not known:
            return lists
        # A 1 for each token that forms a phrase with the next one, else a 0.
        is_phrase = F.transform(_pairs(tokens), lambda p: F.concat_ws(JOINER, p["a"], p["b"]).isin(known).cast("int").cast("string"))
        marked = lists.withColumn("_marks", F.concat(F.array_join(is_phrase, ""), F.lit("0")))
    else:
        each = lists.select(key, F.posexplode(_pairs(tokens)).alias("_pos", "_pair")).withColumn("phrase", F.concat_ws(JOINER, "_pair.a", "_pair.b"))
        found = each.join(names.withColumn("_found", F.lit("1")), "phrase", "left")
        marks = found.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_found", F.lit("0")).alias("m")))).alias("_m"))
        marks = marks.select(key, F.array_join(F.transform("_m", lambda s: s["m"]), "").alias("_marks"))
        marked = lists.join(marks, key, "left").withColumn("_marks", F.concat(F.coalesce("_marks", F.lit("")), F.lit("0")))
    # Read from the left, a token that begins a phrase takes up the next one, whatever its own mark.
    taken = marked.withColumn("_taken", F.regexp_replace("_marks", "1.", "1-"))
    return taken.withColumn(tokens, _joined(tokens, "_taken")).drop("_marks", "_taken")
