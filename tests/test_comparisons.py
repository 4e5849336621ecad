"""Neighbours, keywords, phrases and topic matching against brute force on small made-up tables."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from topicforge.operators.keywords import group_keywords
from topicforge.operators.phrases import join_phrases, phrase_table


def _mixtures(n: int, seed: int) -> dict[str, list[float]]:
    rng = np.random.default_rng(seed)
    made = {f"p{i:05d}": row.tolist() for i, row in enumerate(rng.dirichlet(np.full(20, 0.15), n))}
    for i in range(n // 3):  # a third of all have the same mixture
        made[f"p{3 * i:05d}"] = [0.5, 0.5] + [0.0] * 18
    return made


def test_keywords_equal_brute_force(spark):
    rng = random.Random(3)
    docs = [(rng.choice("aaaabc"), [f"w{int(rng.paretovariate(0.7)) % 30}" for _ in range(rng.randrange(12))]) for _ in range(300)]
    docs += [("c", ["own", "own"]), ("d", [])]
    total, want = len(docs), set()
    for group in "abcd":
        size, scored = sum(g == group for g, _ in docs), []
        for term in {t for _, own in docs for t in own}:
            both, with_term = sum(g == group and term in own for g, own in docs), sum(term in own for _, own in docs)
            if both * (total - size) > (with_term - both) * size:
                cells = [(both, size, with_term), (size - both, size, total - with_term), (with_term - both, total - size, with_term)]
                cells.append((total - size - with_term + both, total - size, total - with_term))
                scored.append((-2 * sum(o * math.log(o * total / (r * c)) for o, r, c in cells if o), term, both))
        want |= {(group, i, term, both, round(-score, 6)) for i, (score, term, both) in enumerate(sorted(scored)[:10], 1)}
    rows = group_keywords(spark.createDataFrame(docs, "product string, tokens array<string>"), "product", "tokens").collect()
    assert {(*tuple(r)[:4], round(r.score, 6)) for r in rows} == want and len(rows) == len(want)
    only = spark.createDataFrame(docs, "product string, tokens array<string>").where("product = 'a'")
    assert group_keywords(only, "product", "tokens").count() == 0


def _joined(tokens: list[str], phrases: set[tuple[str, str]]) -> list[str]:
    out, i = [], 0
    while i < len(tokens):
        both = tuple(tokens[i : i + 2]) in phrases
        out.append("_".join(tokens[i : i + 1 + both]))
        i += 1 + both
    return out


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_phrases_equal_brute_force(spark, most_broadcast):
    rng = random.Random(4)
    words = ["new", "york", "city", "new", "york", *(f"w{i}" for i in range(40))]
    lists = [[rng.choice(words) for _ in range(rng.randrange(40))] for _ in range(200)] + [[], ["new"], ["new", "york"] * 30 + ["new", "new"]]
    table = spark.createDataFrame(list(enumerate(lists)), "id long, tokens array<string>")
    terms = Counter(t for own in lists for t in own)
    pairs, total = Counter(p for own in lists for p in itertools.pairwise(own)), sum(terms.values())
    want = {(a, b): n for (a, b), n in pairs.items() if a != b and n >= 5 and n * total >= 2 * terms[a] * terms[b]}
    phrases = phrase_table(table, "tokens", times_chance=2)
    assert {(r["first"], r["second"]): r.n for r in phrases.collect()} == want and want
    got = {r.id: r.tokens for r in join_phrases(table, "id", "tokens", phrases, most_broadcast).collect()}
    assert got == {i: _joined(own, set(want)) for i, own in enumerate(lists)}


@pytest.mark.parametrize("most_broadcast", [1000, 0])
def test_chained_phrases_are_joined_from_the_left(spark, most_broadcast):
    table = spark.createDataFrame([(1, ["a", "b", "a", "b", "c"]), (2, ["b", "a", "b", "c"]), (3, ["a"]), (4, [])], "id long, tokens array<string>")
    phrases = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c")], "first string, second string")
    got = {r.id: r.tokens for r in join_phrases(table, "id", "tokens", phrases, most_broadcast).collect()}
    assert got == {1: ["a_b", "a_b", "c"], 2: ["b_a", "b_c"], 3: ["a"], 4: []}
    assert join_phrases(table, "id", "tokens", phrases.limit(0), most_broadcast).where("id = 1").first().tokens == ["a", "b", "a", "b", "c"]
