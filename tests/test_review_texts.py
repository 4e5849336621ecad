"""Typed records, spelling corrections and review digests, against brute force on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

from porter_oracle import stem
from topicforge.operators.cleaning import StopLists
from topicforge.operators.spelling import corrections, replace_terms
from topicforge.plans.review_texts import review_digest, typed_reviews


def test_ratings_and_dates_in_many_forms(spark, scratch):
    # Made-up exports with deliberately unreadable values.
    stars = {"5": 5.0, " 4.5\t": 4.5, "04": 4.0, "five": None, "N/A": None, "0": None, "6": None, "5.01": None, "4.": None, "٤": None, "": None, None: None, "1e0": None}
    day = dt.date(2016, 2, 29)
    dates = {
        "2016-02-29": day, " 02/29/2016\n": day, "2016-02-29T00:00:00Z": day, "20160229": day, "2015-02-29": None, "29/02/2016": None,
        "2016-2-29": None, "2016-02-29T10:00:00Z": None, "0000-01-01": None, "soon": None, " ": None, None: None,
    }
    cases = [(r, "20160229", s, day) for r, s in stars.items()] + [("3", p, 3.0, d) for p, d in dates.items() if p != "20160229"]
    rows = [(i, "a", r, None, "Text", p) for i, (r, p, _, _) in enumerate(cases)]
    rows += [(100 + i, *row[1:]) for i, row in enumerate(rows) if i % 2] + [(500, "a", "5", None, "text", "20160229")]
    table = spark.createDataFrame(rows, "line_no long, product_id string, rating string, title string, review string, posted string")
    got = {r.line_no: r for r in typed_reviews(table, scratch).collect()}
    assert set(got) == {*range(len(cases)), 500} and sum(r.n_copies for r in got.values()) == len(rows)
    for i, (_, _, want_stars, want_date) in enumerate(cases):
        assert (got[i].stars, got[i].posted_on, got[i].n_copies) == (want_stars, want_date, 1 + i % 2)
    unread = {(r.line_no, r.column, r.value) for r in spark.read.parquet(f"{scratch}/unreadable").collect()}
    want = {(i, "rating", r) for i, (r, _, s, _) in enumerate(cases) if s is None and (r or "").strip()}
    assert unread == want | {(i, "posted", p) for i, (_, p, _, d) in enumerate(cases) if d is None and (p or "").strip()}


def _one_edit(a: str, b: str) -> bool:
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in cuts if y} | {x + c + y for x, y in cuts for c in letters} | {x + c + y[1:] for x, y in cuts if y for c in letters}
    return a != b and b in near | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}


def test_corrections_equal_brute_force(spark):
    rng, counts = random.Random(5), {}
    for _ in range(60):
        word = "".join(rng.choice("abcs") for _ in range(rng.randrange(3, 8)))
        counts[word] = rng.choice([40, 100, 100, 900])
        for _ in range(4):
            i = rng.randrange(len(word))
            other = rng.choice([word[:i] + word[i + 1 :], word[:i] + "a" + word[i:], word[:i] + "b" + word[i + 1 :], word[:i] + word[i : i + 2][::-1] + word[i + 2 :]])
            counts.setdefault(other, rng.choice([1, 2, 5, 6]))
    counts |= {"x" * 3000: 1}
    want = {}
    for term, n in counts.items():
        fits = [(-m, u) for u, m in counts.items() if len(term) >= 5 and m >= 20 * n and abs(len(u) - len(term)) < 2 and _one_edit(term, u) and stem(u) != stem(term)]
        if fits:
            want[term] = (n, min(fits)[1], -min(fits)[0])
    got = corrections(spark.createDataFrame(list(counts.items()), "term string, n long"))
    assert {r.term: (r.n, r.correction, r.n_correction) for r in got.collect()} == want and len(want) > 20
    assert corrections(spark.createDataFrame([], "term string, n long")).count() == 0


def test_terms_are_replaced_once_and_in_place(spark):
    lists = {1: ["teh", "x", "teh"], 2: [], 3: ["the", "x"], 4: None}
    table = spark.createDataFrame(list(lists.items()), "id long, tokens array<string>")
    found = spark.createDataFrame([("teh", "the"), ("the", "then")], "term string, correction string")
    got = {r.id: r.tokens for r in replace_terms(table, "id", "tokens", found).collect()}
    assert got == {1: ["the", "x", "the"], 2: [], 3: ["then", "x"], 4: None}


def _digest(reviews: list[tuple[int, str, str]]) -> set[tuple]:
    weights, found = defaultdict(Counter), defaultdict(list)
    for review_id, asin, text in reviews:
        pieces = [p.strip() for p in re.findall(r".*?[.!?]+(?=\s|\Z)|.+\Z", text, re.S)]
        worded = [(p, {w for t in p.lower().split() for w in [re.sub("[^a-z]", "", t)] if len(w) > 2 and w != "stop"}) for p in pieces]
        weights[asin].update(set().union(*(w for _, w in worded)))
        found[asin] += [(review_id, at, p, w) for at, (p, w) in enumerate(worded) if len(w) >= 5]
    out = set()
    for asin, rows in found.items():
        covered = set()
        for rank in range(1, 6 if rows else 1):
            value, review_id, at, text, words = max((sum(weights[asin][x] for x in w - covered) / len(w), -r, -at, p, w) for r, at, p, w in rows)
            if value <= 0:
                break
            out.add((asin, rank, -review_id, text, value))
            covered |= words
    return out


def test_digest_equals_brute_force(spark):
    rng = random.Random(9)
    vocabulary = [f"{a}{b}zum" for a in "bcdfg" for b in "aeiou"] + ["stop", "a.b", "no"]
    reviews = []
    for i in range(150):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 12))) + rng.choice([".", "!?", "...", ""]) for _ in range(rng.randrange(5))]
        reviews.append((i, rng.choice("xxxyz"), rng.choice([" ", "\n", " \t "]).join(parts)))
    reviews += [(200, "w", "One two three four."), (201, "v", "Bazum cazum dazum fazum gazum")]
    table = spark.createDataFrame(reviews, "review_id long, asin string, review_text string")
    got = [tuple(r) for r in review_digest(table, StopLists([], ["stop"], ["stop"])).collect()]
    want = _digest(reviews)
    assert len(got) == len(want) > 10
    assert {(a, k, r, s, round(v, 9)) for a, k, r, s, v in got} == {(*w[:4], round(w[4], 9)) for w in want}
