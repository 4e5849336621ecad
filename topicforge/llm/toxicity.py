"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of a lexicon of insults (learned from the labelled
documents, whatever their language), how many of these stand near a word for
"you", capitals, punctuation, and signs of obfuscation such as digits for
letters.  Isotonic regression on documents that the trees did not see turns the
trees' output into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.labelled import labelled_sample
from topicforge.llm.text import binary_values, by_row, documents, numbered_rows, only_rows, slices
from topicforge.runtime import store

SECOND_PERSON = frozenset(
    w.encode()
    for w in "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted vosotros".split()
)
NEAR = 5  # words between an insult and the person it is meant for
UPPER = bytes(range(65, 91))
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
TO_WORDS = bytes.maketrans(UPPER + PUNCTUATION, UPPER.lower() + b" " * len(PUNCTUATION))
# Digits and signs that stand for letters, once the other signs have been taken out of the words.
TO_LETTERS = bytes.maketrans(UPPER + b"013457@$!", UPPER.lower() + b"oieastasi")
INSIDE = bytes(set(PUNCTUATION) - set(b"@$!"))
DISGUISED = re.compile(rb"[A-Za-z][0-9@$*!#._-]+[A-Za-z]")
FEATURES = (
    "words", "hits", "hit_kinds", "hit_density", "hit_weight", "near_you", "hidden_hits",
    "capitals", "exclamations", "punctuation", "disguised",
)
COLUMNS = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)


def _plain_words(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def learn_lexicon(sample: DataFrame, most_terms: int = 200) -> dict[bytes, float]:
    """Words that are at least five times as common in toxic documents, with the logarithm of that ratio.

    Only words of three letters or more in at least 0.5 % of the toxic
    documents (and three of them) count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(binary_values(batch, "text"), batch.column("label").to_pylist(), strict=True):
                seen[label].update(w for w in set(_plain_words(bytes(text))) if len(w) > 2)
            words = list(seen[0] | seen[1])
            columns = [pa.array(words, pa.binary()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "clean", "toxic"])

    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    ratio = ((F.sum("toxic") + 0.5) / (toxic + 1)) / ((F.sum("clean") + 0.5) / (clean + 1))
    terms = (
        sample.select("text", "label").mapInArrow(count, "word binary, clean long, toxic long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("n"), F.log(ratio).alias("weight"))
        .where((F.col("n") >= max(3, 0.005 * toxic)) & (F.col("weight") >= float(np.log(5))))
        .orderBy(F.desc("weight"), "word")
        .limit(most_terms)
    )
    return {bytes(r.word): r.weight for r in terms.collect()}


def _features(text: bytes, lexicon: dict[bytes, float]) -> tuple[float, ...]:
    words = _plain_words(text)
    n = max(len(words), 1)
    at = [i for i, w in enumerate(words) if w in lexicon]
    hits = [words[i] for i in at]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in at)
    disguised = len(DISGUISED.findall(text))
    hidden = max(0, sum(w in lexicon for w in text.translate(TO_LETTERS, INSIDE).split()) - len(hits)) if disguised else 0
    chars = max(len(text), 1)
    capitals = len(text) - len(text.translate(None, UPPER))
    signs = len(text) - len(text.translate(None, PUNCTUATION))
    return (
        np.log1p(len(words)), len(hits), len(set(hits)), len(hits) / n, sum(map(lexicon.__getitem__, hits)), near / n, hidden,
        capitals / chars, text.count(b"!") / chars, signs / chars, disguised / n,
    )


def toxicity_features(docs: DataFrame, lexicon: dict[bytes, float]) -> DataFrame:
    """The features of every document; null and empty texts have 0 everywhere."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_values(batch, "text")
            for a, b in slices(batch):
                rows = np.array([_features(bytes(t), lexicon) for t in texts[a:b]], dtype=np.float64)
                columns = [batch.column("doc_id").slice(a, b - a), *(pa.array(c) for c in rows.T.copy())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *FEATURES])

    return documents(docs).mapInArrow(measure, COLUMNS)


@dataclass
class ToxicityModel:
    """Fitted trees with their calibration; without trees, every score is ``share``."""

    lexicon: dict[bytes, float]
    share: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def scored(self, features: DataFrame) -> DataFrame:
        """doc_id and score of every row of features."""
        if self.trees is None:
            return features.select("doc_id", F.lit(self.share).alias("score"))
        output = _with_output(self.trees, features.select("doc_id", *FEATURES))
        return self.calibration.transform(output).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def _vectors(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def _with_output(trees: GBTClassificationModel, features: DataFrame) -> DataFrame:
    return trees.transform(_vectors(features)).withColumn("output", vector_to_array("probability")[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Learn from the labelled documents: rows of ``labels`` with doc_id and toxic (0 or 1).

    At most ``most_rows`` of them are used, a quarter of these for the
    calibration.  With labels of one kind only, or none, every score is their
    share of toxic ones (0 without labels).
    """
    sample = store(labelled_sample(docs, labels, "toxic", most_rows), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    own = sample.select("doc_id", "label").distinct()
    rows = store(toxicity_features(sample, lexicon).join(own, "doc_id"), "toxicity-features")
    for_calibration = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    kinds = {(r.c, r.label): r["count"] for r in rows.groupBy(for_calibration.alias("c"), "label").count().collect()}
    total = sum(kinds.values())
    share = sum(n for (_, label), n in kinds.items() if label) / total if total else 0.0
    if len(kinds) < 4:
        return ToxicityModel(lexicon, share)
    booster = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.3, minInstancesPerNode=5, seed=1)
    fitted = booster.fit(_vectors(rows.where(~for_calibration)))
    isotonic = IsotonicRegression(featuresCol="output", labelCol="label", predictionCol="calibrated")
    return ToxicityModel(lexicon, share, fitted, isotonic.fit(_with_output(fitted, rows.where(for_calibration))))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every document, empty ones too."""
    model = fit_toxicity(docs, labels)
    return model.scored(toxicity_features(docs, model.lexicon))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, with their columns."""
    rows = numbered_rows(docs)
    model = fit_toxicity(rows, labels)
    return only_rows(rows, model.scored(toxicity_features(by_row(rows), model.lexicon)).where(F.col("score") < threshold))
