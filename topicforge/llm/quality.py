"""Text quality from supervised subword embeddings.

Every word has a learned vector for itself and for each of its character
n-grams, all in one hashed table; a word that repeats the one before it counts
as a word of its own kind besides.  A document is the average of these vectors,
with a softmax on top.  One task trains the table on a bounded sample by
stochastic gradient descent.  As all steps before the softmax are linear, the
trained table folds into one number for each hash, which scores the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.labelled import labelled_sample
from topicforge.llm.text import MIX, binary_values, documents, mixed, slices, word_hashes

BITS = 16
NGRAMS = (3, 4)
DIMENSIONS = 10
MOST_CACHED = 600_000
AGAIN = b" again "  # no word has a space


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of the words and of their character n-grams, and the number of the word that each belongs to.

    A word's n-grams include its two ends, marked by a space.
    """
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), [len(w) + 2 for w in words])
    keys, owners = [word_hashes(words)], [np.arange(len(words))]
    for n in NGRAMS:
        if len(data) < n:
            continue
        whole = owner[n - 1 :] == owner[: len(owner) - n + 1]
        key = np.full(len(whole), n, dtype=np.uint64)
        for i in range(n):
            key = key * MIX[0] + data[i : i + len(whole)]
        keys.append(key[whole])
        owners.append(owner[: len(whole)][whole])
    return (mixed(np.concatenate(keys)) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(owners)


def _words(text: bytes) -> list[bytes]:
    """The words of a text, with AGAIN for each one that repeats the word before it."""
    words = text.split()
    return words + [AGAIN] * sum(map(eq, words, islice(words, 1, None)))


def _example(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of a document and their weights, which add up to 1."""
    words = _words(text)
    kinds = list(dict.fromkeys(words))
    if not kinds:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    times = {w: 0 for w in kinds}
    for w in words:
        times[w] += 1
    keys, owner = subwords(kinds)
    weight = np.bincount(keys, weights=np.fromiter(times.values(), np.float64)[owner], minlength=1)
    used = np.flatnonzero(weight)
    return used.astype(np.int32), (weight[used] / weight.sum()).astype(np.float32)


def train(texts: list[bytes], labels: list[int], epochs: int = 8, rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit the vectors and the softmax; returns the value of each table row, and the bias, for label 1 against 0."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    examples, step, steps = [_example(t) for t in texts], 0, epochs * len(texts)
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            used, weight = examples[i]
            now = rate * (1 - step / steps)
            step += 1
            hidden = weight @ table[used]
            scores = output @ hidden + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = error @ output
            output -= now * np.outer(error, hidden)
            bias -= now * error
            table[used] -= (now * GAIN) * np.outer(weight, back)
    return table @ (output[1] - output[0]), float(bias[1] - bias[0])


# A row's weight in a document is small; its step is as much larger.
GAIN = 50.0


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 4_000) -> tuple[np.ndarray, float]:
    """Learn from the labelled documents: rows of ``labels`` with doc_id and quality (0 or 1).

    At most ``most_rows`` of them are used, in one task.  With labels of one
    kind only, or none, every score is near their share (0.5 without labels).
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, kinds = [], []
        for batch in batches:
            texts += map(bytes, binary_values(batch, "text"))
            kinds += batch.column("label").to_pylist()
        values, bias = train(texts, kinds)
        yield pa.RecordBatch.from_pydict({"rows": [values.astype("<f4").tobytes()], "bias": [bias]})

    sample = labelled_sample(docs, labels, "quality", most_rows)
    fitted = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(learn, "rows binary, bias double").collect()
    if not fitted:
        return np.zeros(1 << BITS, np.float32), 0.0
    return np.frombuffer(fitted[0].rows, "<f4"), fitted[0].bias


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely of good quality) of every document.

    Null, empty and blank texts get the score of the bias alone.
    """
    values, bias = fit_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, complex] = {}  # of a word: the sum of its rows' values, and their number as imaginary part
        for batch in batches:
            texts = binary_values(batch, "text")
            for a, b in slices(batch):
                split = [_words(bytes(t)) for t in texts[a:b]]
                if len(known) > MOST_CACHED:
                    known.clear()
                new = list(set().union(*split).difference(known))
                keys, owner = subwords(new)
                sums = np.bincount(owner, weights=values[keys], minlength=len(new)) + 1j * np.bincount(owner, minlength=len(new))
                known.update(zip(new, sums.tolist(), strict=True))
                totals = np.array([sum(map(known.__getitem__, words)) for words in split], dtype=complex)
                scores = 1 / (1 + np.exp(-(totals.real / np.maximum(totals.imag, 1) + bias)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(scores)], ["doc_id", "score"])

    return documents(docs).mapInArrow(score, "doc_id long, score double")
