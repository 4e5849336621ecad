"""Repetition inside documents, found with suffix arrays over their words.

The suffixes of a text are sorted by prefix doubling.  Neighbours in that order
share the longest common prefixes; each interval of such prefixes is a maximal
repeated passage, and the longest one that starts at a word decides how far
repetition reaches from there.  All texts of a slice are sorted at once: words
are numbered by document, so that prefixes never match across documents.  Words
that differ in case are different ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.text import MIX, binary_values, by_row, documents, mixed, numbered_rows, only_rows, slices, word_hashes

WINDOW = 3
SYMBOLS = b"#*$%&|<>"
MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "passage_words long, longest_passage long"
)
# What adds no character to a word: white space and the later bytes of a UTF-8 character.
NO_CHARACTER = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
SLICE_BYTES = 4 << 20


def longest_repeats(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that occurs again in its document.

    ``words`` are 64-bit hashes, ``doc`` the ascending number of each word's document.
    """
    n = len(words)
    out = np.zeros(n, dtype=np.int64)
    if n < 2:
        return out
    symbols = mixed(words + doc.astype(np.uint64) * MIX[2])  # any fixed order of a document's words will do
    live = np.argsort(symbols)
    old, key, length = np.zeros(n, dtype=np.int64), symbols[live], 1
    rank, levels, pairs = np.empty(n, dtype=np.int64), [], None
    while len(live):
        # live: suffixes in order whose former prefixes were shared; old: the rank of their group; key: what tells them apart
        new = np.ones(len(live), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (old[1:] != old[:-1])
        group = np.ones(len(live), dtype=bool)
        group[1:] = old[1:] != old[:-1]
        at = np.arange(len(live))
        start = np.maximum.accumulate(np.where(new, at, 0))
        rank[live] = old + start - np.maximum.accumulate(np.where(group, at, 0))
        levels.append(rank.astype(np.int32) if n < 1 << 31 else rank.copy())
        shared = ~(new & np.append(new[1:], True))
        live = live[shared]
        if length == 2:
            pairs = live
        after = live + length
        inside = np.minimum(after, n - 1)
        second = np.where((after < n) & (doc[inside] == doc[live]), rank[inside], -1)
        step = np.lexsort((second, rank[live]))
        live, key = live[step], second[step]
        old, length = rank[live], 2 * length
    if pairs is None or not len(pairs):
        return out
    suffixes = pairs[np.argsort(rank[pairs])]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    for j in reversed(range(len(levels))):
        same = (left < n) & (right < n)
        same &= levels[j][np.minimum(left, n - 1)] == levels[j][np.minimum(right, n - 1)]
        left += same * (1 << j)
        right += same * (1 << j)
    common = left - suffixes[:-1]
    out[suffixes[:-1]] = common
    out[suffixes[1:]] = np.maximum(out[suffixes[1:]], common)
    return out


def _covered(lengths: np.ndarray) -> np.ndarray:
    """Which words lie in a passage, given the length of the passage that starts at each word."""
    at = np.arange(len(lengths))
    return np.maximum.accumulate(at + lengths) > at if len(lengths) else np.zeros(0, dtype=bool)


def _measured(texts: list[bytes], shortest_passage: int) -> dict[str, np.ndarray]:
    """The measures of some documents, by column."""
    n_words, n_dup_lines, words = [], [], []
    for text in texts:
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        n_dup_lines.append(len(lines) - len(set(lines)))
        own = text.split()
        n_words.append(len(own))
        words += own
    doc = np.repeat(np.arange(len(texts)), n_words)
    repeats = longest_repeats(word_hashes(words), doc)
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, doc, repeats)
    in_window = _covered(np.where(repeats >= WINDOW, WINDOW, 0))
    in_passage = _covered(np.where(repeats >= shortest_passage, repeats, 0))
    return {
        "n_words": np.array(n_words, dtype=np.int64),
        "word_chars": np.array([len(t.translate(None, NO_CHARACTER)) for t in texts], dtype=np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], dtype=np.int64),
        "n_dup_lines": np.array(n_dup_lines, dtype=np.int64),
        "n_repeat_words": np.bincount(doc[in_window], minlength=len(texts)),
        "passage_words": np.bincount(doc[in_passage], minlength=len(texts)),
        "longest_passage": longest,
    }


def repetition_measures(docs: DataFrame, shortest_passage: int = 8) -> DataFrame:
    """Count words, symbols, repeated lines and repeated passages of every document.

    Returns one row per document: doc_id, n_words, word_chars (characters in
    words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in three-word windows that occur twice or
    more), passage_words (words in repeated passages of ``shortest_passage``
    words or more) and longest_passage (words of the longest repeated passage).
    Null, empty and blank texts have 0 everywhere.  Other columns are not read.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_values(batch, "text")
            for a, b in slices(batch, SLICE_BYTES):
                found = _measured([bytes(t) for t in texts[a:b]], shortest_passage)
                columns = [batch.column("doc_id").slice(a, b - a), *map(pa.array, found.values())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *found])

    return documents(docs).mapInArrow(measure, MEASURES)


def repetition_verdict(docs: DataFrame, most_covered: float = 0.4, longest: int = 100) -> DataFrame:
    """Add to the measures whether each document passes the basic and the passage limits.

    base_failed: fewer than 50 words, or over half of the words in repeated
    three-word windows.  kept: neither that, nor over ``most_covered`` of the
    words in repeated passages, nor a repeated passage of over ``longest`` words.
    """
    measures = repetition_measures(docs)
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    repetitive = (F.col("passage_words") > most_covered * F.col("n_words")) | (F.col("longest_passage") > longest)
    return measures.withColumn("base_failed", base_failed).withColumn("kept", ~base_failed & ~repetitive)


def without_repetitive(docs: DataFrame) -> DataFrame:
    """The documents that pass the limits, with their columns."""
    rows = numbered_rows(docs)
    return only_rows(rows, repetition_verdict(by_row(rows)).where("kept"))
