"""Phrases, fingerprints and conversation repair against brute force."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import Counter

import numpy as np
import pytest

from topicforge.llm import phrases
from topicforge.llm.conversations import conversation_digests, repair_conversations, repair_plan
from topicforge.llm.fingerprints import fingerprint, fit_lexicon, likeness
from topicforge.llm.phrases import count_pairs, mine_phrases

CLASHING = ["*", "1 AS n", "'k' AS code", "2 AS words", "3 AS rank", "'r' AS place", "5 AS first"]


def _phrases(rows: list[tuple], longest: int, fewest: int, best: int) -> set[tuple]:
    total, found = Counter(), Counter()
    lower = {i: i + 32 for i in range(65, 91)}
    for _, lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {k: n for k, n in found.items() if n >= fewest}
    inner = {
        (lang, p[i:j]) for (lang, p), n in found.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
        if j - i < len(p) and n >= found[lang, p[i:j]]
    }
    by_lang: dict[str, list] = {}
    for (lang, p), a in found.items():
        if len(p) > 1 and (lang, p) not in inner:
            score, k = min((1000 * a * total[lang] // (found[lang, p[:k]] * found[lang, p[k:]]), k) for k in range(1, len(p)))
            by_lang.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), found[lang, p[:k]], found[lang, p[k:]]))
    return {(lang, i, x[2].decode(), -x[1], x[3], x[4], total[lang], -x[0]) for lang, own in by_lang.items() for i, x in enumerate(sorted(own)[:best], 1)}


@pytest.mark.parametrize("numbered", [1 << 18, 5])
def test_phrases_equal_brute_force(spark, numbered):
    rng = random.Random(1)
    words = ["a", "A", "the", "über", "x\xa0y", "don't", "#1", "\x1c"]  # made-up words, some with odd signs
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", ".", "\r\n"]) for _ in range(rng.randrange(200))) for _ in range(40)]
    rows = [(i, rng.choice(["en", "de", None]), t) for i, t in enumerate([*texts, None, "", " . ", "a a a a a a"])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").selectExpr(*CLASHING).repartition(3)
    got = [tuple(r) for r in mine_phrases(docs, longest=4, fewest=6, best=20, numbered=numbered).collect()]
    assert set(got) == _phrases(rows, 4, 6, 20) and len(got) == len(set(got)) > 30
    assert mine_phrases(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    x, y = 10**37 + 7, 3 * 10**35 + 1
    table = spark.sql(f"SELECT CAST('{x}' AS decimal(38,0)) AS x, CAST('{y}' AS decimal(38,0)) AS y")
    assert table.select(phrases._thousandfold("x", "y")).first()[0] == 1000 * x // y


def test_pairs_are_counted_alike_in_tiles_and_by_sorting():
    rng = np.random.default_rng(2)
    first, second = rng.zipf(1.3, (2, 400_000)).clip(max=10**6)
    for more in (0, phrases.NAMED):
        codes = np.where(first > 5000, first + more, first)
        got = count_pairs(codes, second)
        assert Counter(zip(codes.tolist(), second.tolist(), strict=True)) == dict(zip(zip(got[0].tolist(), got[1].tolist(), strict=True), got[2].tolist(), strict=True))


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.3)) % 4000}" for _ in range(rng.randrange(100, 300))) for _ in range(150)]
    rows = [(i, t, t[: len(t) // 2] + o[: len(t) // 2]) for i, (t, o) in enumerate(zip(texts, texts[1:] + texts[:1], strict=True))]
    odd = [(None, None, ""), (900, "", " ,"), (901, "?!", "word"), (902, "one", "one"), (903, "only here", "here, ONLY")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, edited string").selectExpr(*CLASHING)
    lexicon = fit_lexicon(docs)
    prints = docs.select("doc_id", fingerprint("text", lexicon).alias("a"), fingerprint("edited", lexicon).alias("b")).select("*", likeness("a", "b").alias("near"))
    got = {r.doc_id: r for r in prints.collect()}
    edited = [got[i].near for i in range(150)]
    others = prints.alias("x").join(prints.alias("y"), "doc_id").where("doc_id < 150")
    assert np.mean(edited) > 0.15 and min(sorted(edited)[5:]) > 0 and others.count() == 150
    neighbours = spark.createDataFrame([(got[i].a, got[i + 1].a) for i in range(149)], "a string, b string").select(likeness("a", "b")).collect()
    assert np.mean([r[0] for r in neighbours]) < 0.03
    assert [got[i].near for i in (None, 900, 901, 902, 903)] == [1.0, 1.0, 0.0, 1.0, 1.0]
    assert len(fit_lexicon(docs.limit(0))) == 0


def _repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest repair by a search over all edits."""
    seen, faults = set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append(2 if not words or (role, text) in seen else int(words[-1] not in ".!?"))
        seen.add((role, text))
    follows = {" s": "s", " u": "u", "su": "u", "ua": "a", "au": "u"}
    heap, done = [(0, "", 0, " ", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in " a":
            return cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        edits = [("I", i, 5, "user", ""), ("I", i, 5, "assistant", "")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if faults[i] < 2:
                edits += [(name, i + 1, 5 * faults[i] + (name == "R"), new, text) for name, new in (("K", role), ("R", "user"), ("R", "assistant"))]
        for name, at, price, role, text in edits:
            if last + role[:1] in follows:
                heapq.heappush(heap, (cost + price, audit + name, at, role[0], (*out, (role, text))))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(6)
    made = {None: [("user", "Without an id.")]}
    for conv in range(150):  # made-up turns with every fault, null roles and texts as spaces
        texts = ["Yes.", "No!", "", " \n", "broken off", "Why? ", "ÜBER?"] + [f"Turn {i}." for i in range(20)]
        made[conv] = [(rng.choice(["system", "user", "assistant", "user", "assistant", " ", "tool"]), rng.choice(texts)) for _ in range(rng.randrange(1, 30))]
    null = {" ": None}
    rows = [(conv, 2 * i, null.get(role, role), text) for conv, turns in made.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(*CLASHING).repartition(5)
    plans, repaired = repair_conversations(table)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    turns: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        assert r.place == len(turns.setdefault(r.conv_id, []))
        turns[r.conv_id].append((r.role, r.text))
    plans = {r.conv_id: r for r in plans.collect()}
    assert plans.keys() == made.keys()
    for conv, own in made.items():
        cost, audit, out = _repair(own)
        assert (plans[conv].cost, plans[conv].audit, turns.get(conv, [])) == (cost, audit, out)
        assert plans[conv].gaps == len(own) - 1
        if out:
            assert digests[conv] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


def test_rows_repeated_and_without_turn(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 5, "assistant", "Ok."), (1, 9, None, None)]
    plans, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert tuple(plans.first()) == (1, 3, 1, 1, 0, 2, 4, "KDKD")
    assert [(r.place, r.text) for r in repaired.orderBy("place").collect()] == [(0, "Hi."), (1, "Ok.")]
    assert all(t.count() == 0 for t in repair_conversations(plans.limit(0).selectExpr("conv_id", "gaps AS turn", "audit AS role", "audit AS text")))


def test_long_conversations_are_repaired_in_stretches():
    rng = random.Random(8)
    turns = [(rng.choice(["system", "user", "assistant"]), f"Turn {i}." if rng.random() < 0.9 else f"cut {i}") for i in range(700)]
    codes = bytes(3 * "sua".index(role[0]) + (text[-1] != ".") for role, text in turns)
    assert repair_plan(codes) == _repair(turns)[:2]
