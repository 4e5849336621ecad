"""Frequent phrases whose words belong together, counted in tiles of word pairs.

Frequent words get numbers by frequency, and every text is stored as the numbers
of its words.  The pairs that two words can form make a square, cut into tiles.
Tasks count the tiles of the most frequent words, where pairs are dense, by
address; in the others they sort the pairs.  Pairs that are frequent enough get
numbers in turn, and together with the next word they are the pairs of the next
round: phrases of three words, and so on.

Only so many numbers are given out, as tasks need them in memory.  Other frequent
words and phrases are named by hashes, and a table of bits of fixed size tells
them from rare ones, so that they are counted just as exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicforge.llm.skew import look_up
from topicforge.llm.text import MIX, binary_values, mixed, slices, text_bytes, word_hashes
from topicforge.runtime import store

SIDE = 512  # of a tile
TILES = 64  # tiles along each side of the square that can be counted by address
NAMED = np.int64(1 << 62)  # set in codes that are hashes
BITS = 27
# A-Z in lower case; what ends a piece of text becomes a full stop.
PIECE_BYTES = bytes(46 if i in b".,;:!?\n\x0b\x0c\r" else ord(chr(i).lower()) if i < 128 else i for i in range(256))


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a batch's texts by language, with a full stop wherever a piece or a text ends."""
    texts, langs = binary_values(batch, "text"), batch.column("lang").to_pylist()
    for a, b in slices(batch):
        by_lang = defaultdict(list)
        for lang, text in zip(langs[a:b], texts[a:b], strict=True):
            by_lang[lang].append(text)
        for lang, own in by_lang.items():
            yield lang, b".".join(own).translate(PIECE_BYTES).replace(b".", b" . ").split()


def _hashed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first.astype(np.uint64) * MIX[0] + second.astype(np.uint64) * MIX[1] + MIX[2])


def _name(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(2)).astype(np.int64) | NAMED


def _word_names(lang: str, words: list[bytes]) -> np.ndarray:
    return _name(word_hashes([lang.encode() + b" " + w for w in words]))


@dataclass
class Numbers:
    """The codes of frequent words or phrases: numbers from 1 for the most frequent, hashes for the others, 0 for rare ones.

    Words are found in ``words`` by language; phrases by their first part and
    last word, in arrays sorted by the hash of both.
    """

    words: dict[str, dict[bytes, int]] = field(default_factory=dict)
    first: np.ndarray | None = None
    second: np.ndarray | None = None
    hashes: np.ndarray | None = None
    numbers: np.ndarray | None = None
    others: np.ndarray | None = None

    def _frequent(self, names: np.ndarray) -> np.ndarray:
        """The names, or 0 where the table of bits says that it is rare."""
        at = names & ((1 << BITS) - 1)
        return np.where((self.others[at >> 6] >> (at & 63)) & 1 == 1, names, 0)

    def of_words(self, lang: str, words: list[bytes]) -> np.ndarray:
        codes = np.fromiter(map(self.words.get(lang, {}).get, words, repeat(0)), np.int64, len(words))
        if self.others is not None:
            missing = np.flatnonzero(codes == 0)
            missing = missing[[words[i] != b"." for i in missing.tolist()]] if len(missing) else missing
            codes[missing] = self._frequent(_word_names(lang, [words[i] for i in missing.tolist()]))
        return codes

    def of_phrases(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(first), dtype=np.int64)
        some = np.flatnonzero((first > 0) & (second > 0))
        first, second = first[some], second[some]
        hashes = _hashed(first, second)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            codes[some] = np.where((self.first[at] == first) & (self.second[at] == second), self.numbers[at], 0)
        if self.others is not None:
            codes[some] = np.where(codes[some] > 0, codes[some], self._frequent(_name(hashes)))
        return codes


def _bits(names: DataFrame) -> np.ndarray:
    """A bit for the end of each name, in a table of fixed size."""
    low = F.col("name").bitwiseAND((1 << BITS) - 1)
    marks = names.groupBy(F.shiftright(low, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(name & 63 as int))")).alias("bits")).toPandas()
    table = np.zeros(1 << BITS - 6, dtype=np.int64)
    table[marks["at"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.int64)
    return table


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of two arrays of codes, and how often each occurs."""
    codes = None
    if len(first) and max(first.max(), second.max()) >= NAMED:  # number the codes anew, as addresses have 32 bits for each
        codes, both = np.unique(np.concatenate([first, second]), return_inverse=True)
        first, second = both[: len(first)], both[len(first) :]
    tile = np.minimum(first // SIDE, TILES) * (TILES + 1) + np.minimum(second // SIDE, TILES)
    sizes = np.bincount(tile, minlength=(TILES + 1) ** 2).reshape(TILES + 1, TILES + 1)
    sizes[-1], sizes[:, -1] = 0, 0  # what lies beyond the tiles
    dense = np.argwhere(sizes >= SIDE * SIDE // 4)
    address, found, sparse = first << 32 | second, [], np.ones(len(first), dtype=bool)
    for i, j in dense.tolist():
        inside = tile == i * (TILES + 1) + j
        cells = np.bincount((first[inside] - i * SIDE) * SIDE + second[inside] - j * SIDE, minlength=SIDE * SIDE)
        full = np.flatnonzero(cells)
        found.append(((full // SIDE + i * SIDE) << 32 | (full % SIDE + j * SIDE), cells[full]))
        sparse &= ~inside
    found.append(np.unique(address[sparse], return_counts=True))
    address, n = (np.concatenate(x) for x in zip(*found, strict=True))
    first, second = address >> 32, address & 0xFFFFFFFF
    return (first, second, n) if codes is None else (codes[first], codes[second], n)


def _texts_by_lang(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_bytes().alias("text"))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _words(batch):
                seen = Counter(words)
                seen.pop(b".", None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                    ["lang", "word", "n"],
                )

    counts = _texts_by_lang(docs).mapInArrow(count, "lang string, word binary, n long")
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _numbered_words(frequent: DataFrame, most: int) -> tuple[Numbers, DataFrame]:
    """Codes for the frequent words, and a table of them: code, lang, phrase, n."""
    top = frequent.orderBy(F.desc("n"), "lang", "word").limit(most).collect()
    numbers = Numbers(words={})
    for i, row in enumerate(top, 1):
        numbers.words.setdefault(row.lang, {})[bytes(row.word)] = i
    shared = frequent.sparkSession.sparkContext.broadcast(numbers.words)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, words = batch.column("lang").to_pylist(), batch.column("word").to_pylist()
            codes = [shared.value.get(lang, {}).get(w) or int(_word_names(lang, [w])[0]) for lang, w in zip(langs, words, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int64()), *batch.columns], ["code", *batch.schema.names])

    table = frequent.mapInArrow(code, "code long, lang string, word binary, n long")
    table = store(table.select("code", "lang", F.col("word").cast("string").alias("phrase"), "n"), "frequent-words")
    if len(top) == most:
        numbers.others = _bits(table.where(F.col("code") >= int(NAMED)).select(F.col("code").alias("name")))
    return numbers, table


def _numbered_phrases(frequent: DataFrame, most: int) -> tuple[Numbers, DataFrame]:
    """Codes for the frequent phrases, given as first, second and n, and these rows with their code."""
    top = frequent.orderBy(F.desc("n"), "first", "second").limit(most).toPandas()
    first, second = top["first"].to_numpy(np.int64), top["second"].to_numpy(np.int64)
    hashes = _hashed(first, second)
    order = np.argsort(hashes)
    numbers = Numbers(first=first[order], second=second[order], hashes=hashes[order], numbers=order + 1)
    shared = frequent.sparkSession.sparkContext.broadcast(numbers)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = batch.column("first").to_numpy(), batch.column("second").to_numpy()
            codes = shared.value.of_phrases(first, second)
            codes = np.where(codes > 0, codes, _name(_hashed(first, second)))
            yield pa.RecordBatch.from_arrays([pa.array(codes), *batch.columns], ["code", *batch.schema.names])

    table = frequent.mapInArrow(code, "code long, first long, second long, n long")
    if len(top) == most:
        numbers.others = _bits(table.where(F.col("code") >= int(NAMED)).select(F.col("code").alias("name")))
    return numbers, table


def _coded_texts(docs: DataFrame, numbers: Numbers) -> DataFrame:
    """The codes of all words in order, many texts to a row; 0 for rare words and between pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _words(batch):
                codes = shared.value.of_words(lang, words)
                # All first bytes, all second bytes, and so on: most of them are zero.
                packed = pa.compress(np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"size": [len(codes)], "codes": [packed]})

    return store(_texts_by_lang(docs).mapInArrow(code, "size long, codes binary"), "coded-texts")


def _counted_phrases(texts: DataFrame, levels: list[Numbers]) -> DataFrame:
    """How often each phrase occurs that is one word longer than those that ``levels`` lead to.

    Only phrases whose beginning and end, one word shorter, are frequent can be frequent.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, packed in zip(batch.column("size").to_pylist(), batch.column("codes").to_pylist(), strict=True):
                planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd"), np.uint8).reshape(8, -1)
                words = np.ascontiguousarray(planes.T).view(np.int64).ravel()
                parts = words
                for i, level in enumerate(shared.value, 1):
                    parts = level.of_phrases(parts[:-1], words[i:])
                first, last = parts[:-1], words[len(shared.value) + 1 :]
                both = (first > 0) & (parts[1:] > 0)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in count_pairs(first[both], last[both])], ["first", "second", "n"])

    counts = texts.mapInArrow(count, "first long, second long, n long")
    return counts.groupBy("first", "second").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, longest: int = 5, fewest: int = 100, numbered: int = 1 << 18) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``fewest`` times or more in a language.

    Returns them (lang, phrase, words, n) and the number of all words of each
    language (lang, n).  ``numbered`` is how many words, and phrases of each
    length, get numbers; it changes no result.
    """
    counts = store(word_counts(docs), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    numbers, words = _numbered_words(counts.where(F.col("n") >= fewest), numbered)
    texts, levels, tables = _coded_texts(docs, numbers), [], [words]
    for _ in range(2, longest + 1):
        frequent = store(_counted_phrases(texts, levels).where(F.col("n") >= fewest), "frequent-pairs")
        numbers, coded = _numbered_phrases(frequent, numbered)
        levels.append(numbers)
        before = tables[-1].select(F.col("code").alias("first"), "lang", F.col("phrase").alias("_beginning"))
        last = words.select(F.col("code").alias("second"), F.col("phrase").alias("_last"))
        named = coded.join(before, "first").join(last, "second")
        tables.append(store(named.select("code", "lang", F.concat_ws(" ", "_beginning", "_last").alias("phrase"), "n"), "frequent-phrases"))
    phrases = tables[0].select("lang", "phrase", F.lit(1).alias("words"), "n")
    for i, table in enumerate(tables[1:], 2):
        phrases = phrases.union(table.select("lang", "phrase", F.lit(i).alias("words"), "n"))
    return phrases, totals


def mine_phrases(docs: DataFrame, longest: int = 5, fewest: int = 100, best: int = 2000, numbered: int = 1 << 18) -> DataFrame:
    """The phrases of each language that occur much more often than their parts would by chance.

    A phrase of 2 to ``longest`` words that occurs a times, ``fewest`` at least,
    is cut in two parts that occur l and r times; with n words in the language,
    its score is 1000 * a * n / (l * r), rounded down, for the cut where that is
    least, the first of equals.  A phrase that occurs only inside one longer
    phrase is left out.  Returns for the ``best`` ones of each language: lang,
    rank, phrase, a, l, r, n, score.

    Words are separated by spaces and tabs; phrases don't go beyond punctuation
    marks or line ends.  A null lang counts as "und", a null text as empty.
    """
    phrases, totals = frequent_phrases(docs, longest, fewest, numbered)
    longer = phrases.where("words > 1")
    beginning, rest = F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)")
    # A part that is as frequent as the whole occurs nowhere else.
    inner = longer.where("words > 2").select("lang", F.explode(F.array(beginning, rest)).alias("phrase"), "n").distinct()
    cuts = longer.join(inner, ["lang", "phrase", "n"], "left_anti").select(
        "lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "words"
    )
    parts = phrases.select("lang", "phrase", "n")
    cuts = cuts.withColumns({"_left": F.expr("substring_index(phrase, ' ', cut)"), "_right": F.expr("substring_index(phrase, ' ', cut - words)")})
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l")), ["lang", "_left"])
    cuts = store(cuts.join(parts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r")), ["lang", "_right"]), "phrase-cuts")
    sizes = cuts.groupBy("lang").agg(F.count("*").alias("_cuts")).join(totals, "lang")
    cuts = look_up(cuts.select("phrase", "lang", "cut", "a", "l", "r"), sizes, "lang", "_cuts", cuts.count())
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n")}
    exact = cuts.select("lang", "phrase", "cut", "a", "l", "r", "n", (wide["a"] * wide["n"]).alias("_an"), (wide["l"] * wide["r"]).alias("_lr"))
    scored = exact.withColumn("score", _thousandfold("_an", "_lr"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("x")).select("lang", "phrase", "x.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = lowest.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(256)))  # so that no task sorts all phrases of a language
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= best)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _thousandfold(x: str, y: str):
    """1000 * x / y rounded down, for whole decimals of up to 38 digits; digit by digit, as 1000 * x may have more."""
    whole, rest = F.expr(f"{x} div {y}"), F.expr(f"{x} % {y}")
    for _ in range(3):
        ten = (rest * 10).cast("decimal(38,0)")
        y_ = F.col(y)
        digit = F.floor(ten / y_)
        whole, rest = whole * 10 + digit, ten - digit * y_
    return whole.cast("long")
