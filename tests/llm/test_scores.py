"""Language model, classifiers, repetition and site boilerplate."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicforge.llm.boilerplate import without_boilerplate
from topicforge.llm.katz import discounts, fit_katz, katz_scores
from topicforge.llm.quality import quality_scores
from topicforge.llm.repetition import longest_repeats, repetition_verdict, without_repetitive
from topicforge.llm.toxicity import toxicity_scores, without_toxic


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("label", F.lit(5))


def _brute_force_model(texts):
    """P(token | context) as a function, from counts of all tokens and pairs; None is the end of a text."""
    tokens = [w for t in texts for w in [*t.split(), None]]
    single, pairs = Counter(tokens), Counter(zip([None, *tokens], tokens, strict=False))

    def discounted(counts):
        factors = discounts(Counter(counts.values()))
        return {k: n * (factors[n] if n < len(factors) else 1) for k, n in counts.items()}

    kept, left = discounted(single), discounted(pairs)
    unknown = max(1 - sum(kept.values()) / len(tokens), 1 / (len(tokens) + 1))
    alone = {w: (1 - unknown) * n / sum(kept.values()) for w, n in kept.items()}
    chance = {}
    for h in single:
        own = {w: left[h, w] for w in single if (h, w) in pairs}
        most = single[h] - max(0.5, single[h] - sum(own.values()))
        own = {w: n / sum(own.values()) * most / single[h] for w, n in own.items()}
        weight = (1 - sum(own.values())) / (1 - sum(alone[w] for w in own))
        chance[h] = {w: own.get(w, weight * p) for w, p in alone.items()} | {"unknown": weight * unknown}
        assert sum(chance[h].values()) == pytest.approx(1)
    return lambda h, w: chance.get(h, alone | {"unknown": unknown}).get(w, chance.get(h, {"unknown": unknown})["unknown"])


@pytest.mark.parametrize(("often", "often_pairs"), [(16, 20), (1 << 18, 0), (1 << 18, 1 << 19)])
def test_model_scores_equal_brute_force_for_frequent_and_rare_pairs(spark, often, often_pairs):
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(60)) for _ in range(80)]
    texts += ["seldom together"] * 3
    chance = _brute_force_model(texts)
    test = [*texts[::5], "seldom together", "new w1 seldom w2 new new", ""]
    rows = sorted(katz_scores(_documents(spark, test), fit_katz(_documents(spark, texts), often=often, often_pairs=often_pairs)).collect())
    for r, text in zip(rows, test, strict=True):
        tokens = [*text.split(), None]
        assert r.score == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip([None, *tokens], tokens, strict=False)))


def test_base_scores_equal_brute_force_with_any_number_of_known_counts(spark):
    train, test = ["a b a", "A c d", None, "a b a"], ["a b x", "", None, " c "]
    counts = Counter(w for t in train for w in [*(t or "").encode().lower().split(), None])
    total = sum(counts.values())
    results = []
    for often in (2, 100):
        rows = sorted(katz_scores(_documents(spark, test), fit_katz(_documents(spark, train), often=often)).collect())
        results.append([r.score for r in rows])
        for r, text in zip(rows, test, strict=True):
            tokens = [*(text or "").encode().lower().split(), None]
            base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
            assert r.base_score == pytest.approx(base) and r.n_tokens == len(tokens) and r.n_known == sum(w in counts for w in tokens)
    assert results[0] == pytest.approx(results[1]) and all(x < 0 for x in results[0])
    nothing = fit_katz(_documents(spark, train).limit(0))
    assert katz_scores(_documents(spark, test), nothing).where("score <= 0").count() == len(test)


def _labelled(spark, n: int):
    """Made-up documents; insults and junk signs are planted in some, to be learned and found."""
    rng, rows = random.Random(2), []
    for i in range(n):
        words = [f"{rng.choice('bdfgklm')}{rng.choice('aeiou')}{rng.choice('nrst')}{rng.choice('aeiou')}" for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 > 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["blorkhead", "snivelwit", "grubface"]))
        rows.append((i, " ".join(words if good else [w + "$#*" for w in words]), int(toxic), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality")


def test_classifiers_find_what_is_held_out(spark):
    docs, labels = _labelled(spark, 600)
    docs = docs.union(spark.createDataFrame([(1000, None), (1001, ""), (None, "x")], "doc_id long, text string"))
    known = labels.where("doc_id < 400").union(spark.createDataFrame([(5000, None, None), (None, 1, 1)], labels.schema))
    for scores, column, threshold in ((toxicity_scores(docs, known), "toxic", 0.7), (quality_scores(docs, known), "quality", 0.3)):
        rows = scores.join(labels, "doc_id", "left").collect()
        assert len(rows) == 603 and all(0 <= r.score <= 1 for r in rows)
        held_out = [(r.score >= threshold) == bool(r[column]) for r in rows if 400 <= r.doc_id < 1000]
        assert np.mean(held_out) > 0.95
    assert toxicity_scores(docs, labels.limit(0)).where("score = 0").count() == 603
    assert quality_scores(docs, labels.limit(0)).where("score = 0.5").count() == 603
    assert without_toxic(docs, known).columns == docs.columns


def test_filters_judge_each_row_without_id_by_itself(spark):
    docs, labels = _labelled(spark, 600)
    clean, toxic = (docs.where(F.col("doc_id") == i).select(F.lit(None).cast("long").alias("doc_id"), "text") for i in (401, 404))
    left = without_toxic(docs.union(clean).union(toxic), labels.where("doc_id < 400")).where("doc_id IS NULL")
    assert [r.text for r in left.collect()] == [clean.first().text]
    good = " ".join(f"w{i}" for i in range(80))
    table = spark.createDataFrame([(None, good), (None, "x " * 80), (3, "x " * 80)], "doc_id long, text string")
    assert [r.text for r in without_repetitive(table).collect()] == [good]


def test_longest_repeats_equal_brute_force():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randrange(30)
        words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(n)]
        doc = sorted(rng.randrange(3) for _ in range(n))
        want = []
        for i in range(n):
            longest = 0
            for j in range(n):
                length = 0
                while i != j and max(i, j) + length < n and doc[i] == doc[j] == doc[i + length] == doc[j + length] and words[i + length] == words[j + length]:
                    length += 1
                longest = max(longest, length)
            want.append(longest)
        got = longest_repeats(np.array(words, dtype=np.uint64), np.array(doc, dtype=np.int64)).tolist()
        assert [x if x > 1 else 0 for x in got] == [x if x > 1 else 0 for x in want]


def test_repetition_verdict(spark):
    clean = " ".join(f"w{i}" for i in range(80))
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [clean, None, "", "a b\n\na b\n \na b #é", f"{clean} {passage}\n{passage} {passage}", "x " * 5000]
    rows = sorted(repetition_verdict(_documents(spark, texts)).collect())
    assert [r.kept for r in rows] == [True, False, False, False, False, False]
    assert [r.base_failed for r in rows] == [False, True, True, True, True, True]
    assert tuple(rows[3])[:6] == (3, 7, 8, 1, 1, 6)
    assert tuple(rows[1])[1:8] == (0,) * 7
    assert rows[4].passage_words == 90 and rows[4].longest_passage == 60


def test_passages_in_other_case_are_no_repeats(spark):
    words = " ".join(f"w{i}" for i in range(40))
    row = repetition_verdict(_documents(spark, [f"{words} {words.upper()}"])).first()
    assert (row.n_words, row.n_repeat_words, row.passage_words, row.base_failed, row.kept) == (80, 0, 0, False, True)


def test_site_boilerplate_is_relative_to_the_host(spark):
    pages = [(i, f"http://user@A.example:80/{i}", f"<script>x</script><p>Menu</p><div>page {i}<br>once</div>") for i in range(20)]
    pages += [(100 + i, f"https://b.example/{i}", f"<p>Menu</p><p>other {i}</p>" if i == 0 else f"<p>text {i} &amp; more</p>") for i in range(40)]
    pages += [(200, None, None), (201, "no url", "")]
    rows = {r.page_id: r for r in without_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(rows) == 62
    assert rows[3].text == "page 3" and (rows[3].host, rows[3].n_lines, rows[3].n_dropped) == ("a.example", 3, 2)
    assert rows[100].text == "Menu\nother 0" and rows[105].text == "text 5 & more"
    assert rows[200].text == rows[201].text == ""


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_dir):
    import corpus_pipeline

    folder = str(data_dir / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and 0 < kept.count() <= left, name
        docs, left = kept, kept.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == left
