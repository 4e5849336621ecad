"""Document fingerprints by I-Match: hashes of a text's telling terms under many random lexicons.

A term tells something about a text if it is neither in many documents nor in
hardly any: a band of inverse document frequencies is the lexicon.  Each of many
random parts of the lexicon gives one hash, of the text's distinct terms that lie
in it.  The parts are drawn so small that a text has about one term in each.
Thus a change to a text changes only the hashes of the parts that hold a term
which came or went, and the share of equal hashes says how alike two texts are.

A text with twice as many terms needs parts of half the size.  Smaller parts lie
within the larger ones, and a fingerprint has the hashes for four sizes, so that
texts with up to about eight times as many terms can be compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from topicforge.llm.text import binary_values, documents, mixed, slices, text_bytes, word_hashes

PARTS, SIZES = 64, 4
AT_ONCE = 1 << 14
MOST_RECENT = 30_000
SEEDS = mixed(np.arange(1, PARTS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
# A-Z in lower case; other ASCII characters than letters and digits separate terms.
TERM_BYTES = bytes(ord(chr(i).lower()) if i > 127 or chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> set[bytes]:
    """The distinct terms of a text."""
    return set(text.translate(TERM_BYTES).split())


def fit_lexicon(docs: DataFrame, most_common: float = 0.05, most_terms: int = 1 << 18) -> np.ndarray:
    """The hashes of the terms of the chosen band, in order, counted over all documents.

    They are in two documents at least and in no more than the share
    ``most_common`` of all.  Of these, the ``most_terms`` most common ones make
    the lexicon, which bounds what is sent to the tasks; a corpus with more has
    a narrower band.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_values(batch, "text")
            for a, b in slices(batch, 16 << 20):
                seen: Counter[bytes] = Counter()
                for text in texts[a:b]:
                    seen.update(terms(bytes(text)))
                hashes = word_hashes(list(seen)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(list(seen.values()), pa.int64())], ["term", "n"])

    counts = documents(docs).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counts.where((F.col("n") >= 2) & (F.col("n") <= most_common * docs.count()))
    found = band.orderBy(F.desc("n"), "term").limit(most_terms).select("term").toPandas()
    return np.sort(found["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint_of(text: bytes, lexicon: np.ndarray) -> str:
    """The size of the parts, and the hashes for it and the next smaller ones, in hexadecimal digits.

    A text without terms of the lexicon counts with all its terms, and one
    without any term has the fingerprint "-".
    """
    hashes = np.sort(word_hashes(list(terms(text))))
    if not len(hashes):
        return "-"
    if len(lexicon):
        known = lexicon[np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)] == hashes
        hashes = hashes[known] if known.any() else hashes
    size = int(len(hashes) - 1).bit_length()
    sums = np.zeros((SIZES, PARTS), dtype=np.uint64)
    for at in range(0, len(hashes), AT_ONCE):
        some = hashes[at : at + AT_ONCE]
        draws = some * SEEDS  # part s of size i holds the terms whose draw for s begins with this many zero bits
        part, term = np.nonzero(draws <= np.uint64((1 << 64 - size) - 1))
        draw, value = draws[part, term], mixed(some[term])
        for i in range(SIZES):
            inside = draw <= np.uint64((1 << max(0, 64 - size - i)) - 1)
            np.add.at(sums[i], part[inside], value[inside])
    short = np.where(sums == 0, 0, np.maximum(mixed(sums) >> np.uint64(48), 1)).astype(">u2")
    return f"{size:02x}{short.tobytes().hex()}"


_recent: dict[bytes, str] = {}  # fingerprints by lexicon and text, kept between the batches of a Python worker


def _remembered(text: bytes, lexicon: np.ndarray, name: bytes) -> str:
    """The fingerprint of a text, worked out once for copies that follow soon."""
    key = name + xxh3_128_digest(text)
    if key not in _recent:
        if len(_recent) >= MOST_RECENT:
            _recent.clear()
        _recent[key] = fingerprint_of(text, lexicon)
    return _recent[key]


def likeness_of(one: str | None, other: str | None) -> float | None:
    """The share of equal hashes of two fingerprints among those of parts in which either text has terms."""
    if one is None or other is None:
        return None
    if one == other:
        return 1.0
    if "-" in (one, other):
        return 0.0
    one, other = sorted((one, other))
    apart = int(other[:2], 16) - int(one[:2], 16)
    if apart >= SIZES:
        return 0.0
    x, y = (np.frombuffer(bytes.fromhex(f[2:]), ">u2").reshape(SIZES, PARTS) for f in (one, other))
    x, y = x[apart], y[0]
    return float(((x == y) & (x > 0)).sum() / max(1, ((x > 0) | (y > 0)).sum()))


def fingerprint(text: str, lexicon: np.ndarray) -> Column:
    """The fingerprint of a text column; null texts are empty.  Equal texts have equal ones."""
    shared, name = SparkContext.getOrCreate().broadcast(lexicon), xxh3_128_digest(lexicon.tobytes())

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_remembered(t, shared.value, name) for t in texts.to_pylist()], pa.string())

    return F.arrow_udf(fingerprints, "string")(text_bytes(text))


def likeness(one: str, other: str) -> Column:
    """How alike the texts of two fingerprint columns are, from 0 to 1; null if either is null."""

    def compare(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array(list(map(likeness_of, one.to_pylist(), other.to_pylist())), pa.float64())

    return F.arrow_udf(compare, "double")(one, other)
