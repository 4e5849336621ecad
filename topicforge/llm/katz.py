"""Katz backoff language model over words, with Good-Turing discounts.

A text's tokens are its words and one end; the text before a text counts as
ended.  A token's probability comes from its pair with the token before, if the
corpus has that pair; otherwise from the token alone, times the weight of the
context that makes all probabilities add up to 1; an unknown token gets what
the discounts of the known ones leave over.

Counts of all tokens and of all pairs lie in two tables on shared storage.  The
counts of the most frequent tokens go to every task; rarer tokens are looked up
by a join.  So do the scores of the most frequent pairs.  The pairs are dealt over
buckets, as packed arrays: texts send the other pairs to the buckets and get back
what these add to their score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicforge.llm.text import MIX, binary_values, documents, mixed, slices, word_hashes
from topicforge.runtime import store

RARE = np.uint64(1 << 63)  # set in every token's hash, so that smaller numbers can stand for frequent tokens
END = word_hashes([b" "])[0] | RARE  # no word has a space
MOST_DISCOUNTED = 5
PAIRS = "bucket int, size long, first binary, second binary, extra binary"
FOUND = "doc_id long, key long, times long, followed long, n_tokens long, n_known long, base_score double, score double"


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' tokens, and the number of the text that each belongs to."""
    split = [t.lower().split() for t in texts]
    sizes = np.array([len(words) + 1 for words in split], dtype=np.int64)
    tokens = np.full(sizes.sum(), END, dtype=np.uint64)
    inside = np.ones(len(tokens), dtype=bool)
    inside[np.cumsum(sizes) - 1] = False
    tokens[inside] = word_hashes([w for words in split for w in words]) | RARE
    return tokens, np.repeat(np.arange(len(texts)), sizes)


def _find(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in sorted keys, -1 if it isn't there."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[at] == values, at, -1)


def _counted(docs: DataFrame) -> DataFrame:
    """How often each token occurs; tasks count before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_values(batch, "text")
            for a, b in slices(batch, 4 << 20):
                keys, n = np.unique(_tokens([bytes(t) for t in texts[a:b]])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return documents(docs).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray) -> bytes:
    """64-bit values, compressed byte by byte: all first bytes, all second bytes, and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpacked(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """The values of all rows of a packed column."""
    parts = [np.empty(0, np.uint64)]
    for size, data in zip(table.column("size").to_pylist(), table.column(name).to_pylist(), strict=True):
        planes = np.frombuffer(pa.decompress(data, 8 * size, codec="zstd"), np.uint8).reshape(8, -1)
        parts.append(np.ascontiguousarray(planes.T).view(np.uint64).ravel())
    return np.concatenate(parts)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * MIX[0] + second * MIX[1] + MIX[2])


def discounts(times: dict[int, int]) -> np.ndarray:
    """Katz's factors for counts 0, 1, 2, ... from how many keys have each count; larger counts keep theirs.

    Uses the largest range of counts for which all factors lie between 0 and 1.
    If there is none, as in very small corpora, every count of 1 is halved.
    """
    for most in range(MOST_DISCOUNTED, 0, -1):
        n = [times.get(r, 0) for r in range(most + 2)]
        if not all(n[1:]):
            continue
        common = (most + 1) * n[most + 1] / n[1]
        if common >= 1:
            continue
        factors = [((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) for r in range(1, most + 1)]
        if all(0 < f < 1 for f in factors):
            return np.array([0.0, *factors])
    return np.array([0.0, 0.5])


@dataclass
class KatzModel:
    """Token and pair counts with what follows from them.

    ``tokens`` has for each token its count n, its ``weight`` as a context and
    ``opening``, what a known pair adds to the score for its context.  The arrays
    hold the same for the most frequent tokens, by rank; ``often`` are their
    sorted hashes and ``ranks`` the ranks of these.
    """

    tokens: DataFrame | None
    pairs: DataFrame | None
    buckets: int
    total: int
    distinct: int
    factors: np.ndarray
    pair_factors: np.ndarray
    unknown: float
    scale: float
    often: np.ndarray
    ranks: np.ndarray
    often_counts: np.ndarray
    weights: np.ndarray
    openings: np.ndarray
    often_pairs: np.ndarray  # sorted hashes of the most frequent pairs, and what these add to a score
    often_gains: np.ndarray

    def token_score(self, n: np.ndarray) -> np.ndarray:
        """log10 of the probability of tokens with these counts, without context."""
        factor = np.where(n < len(self.factors), self.factors[np.minimum(n, len(self.factors) - 1)], 1.0)
        return np.log10(np.where(n > 0, self.scale * factor * n / max(self.total, 1), self.unknown))

    def base_score(self, n: np.ndarray) -> np.ndarray:
        """log10 of the add-0.1 estimate for tokens with these counts."""
        return np.log10((n + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def coded(self, tokens: np.ndarray) -> np.ndarray:
        """The ranks of frequent tokens, the hashes of others."""
        at = _find(self.often, tokens)
        return np.where(at >= 0, self.ranks[at].astype(np.uint64), tokens)

    def discounted(self, n: np.ndarray) -> np.ndarray:
        """What the discounts leave of pairs' counts."""
        return n * np.where(n < len(self.pair_factors), self.pair_factors[np.minimum(n, len(self.pair_factors) - 1)], 1.0)

    def second_scores(self, second: np.ndarray, n: np.ndarray) -> np.ndarray:
        """token_score of the second tokens of a bucket's pairs; all pairs with the same rare one are in one bucket."""
        rare, counts = second >= RARE, np.zeros(len(second), dtype=np.int64)
        counts[~rare] = self.often_counts[second[~rare].astype(np.int64)]
        _, which = np.unique(second[rare], return_inverse=True)
        counts[rare] = np.bincount(which, n[rare]).astype(np.int64)[which]
        return self.token_score(counts)


def _dealt_pairs(docs: DataFrame, shared, counted: bool) -> DataFrame:
    """The pairs of all texts by bucket, packed; extra: how often each occurs if ``counted``, else its doc_id."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            texts, ids = binary_values(batch, "text"), batch.column("doc_id").to_numpy()
            for a, b in slices(batch, 4 << 20):
                tokens, doc = _tokens([bytes(t) for t in texts[a:b]])
                second = m.coded(tokens)
                first = np.append(m.coded(np.array([END])), second[:-1])  # texts begin after an end
                place = np.where(second >= RARE, mixed(second), _pair_hashes(first, second)) >> np.uint64(33)
                bucket, doc_id = place % np.uint64(m.buckets), ids[a:b][doc]
                if not counted:
                    rest = _find(m.often_pairs, _pair_hashes(first, second)) < 0
                    bucket, first, second, doc_id = bucket[rest], first[rest], second[rest], doc_id[rest]
                if not len(bucket):
                    continue
                # Like values next to each other pack well; 21 bits tell all ranks apart, and most hashes.
                low = np.uint64((1 << 21) - 1)
                order = np.argsort((bucket << np.uint64(42)) | ((first & low) << np.uint64(21)) | (second & low))
                bucket, first, second = bucket[order], first[order], second[order]
                if counted:
                    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
                    extra = np.diff(np.append(new, len(first)))
                    bucket, first, second = bucket[new], first[new], second[new]
                else:
                    extra = doc_id[order]
                starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                ends = np.append(starts[1:], len(bucket))
                columns = [[_packed(x[i:j]) for i, j in zip(starts, ends, strict=True)] for x in (first, second, extra)]
                arrays = [pa.array(bucket[starts].astype(np.int32)), pa.array(ends - starts), *(pa.array(c, pa.binary()) for c in columns)]
                yield pa.RecordBatch.from_arrays(arrays, ["bucket", "size", "first", "second", "extra"])

    return documents(docs).mapInArrow(deal, PAIRS)


def _summed_pairs(table: pa.Table) -> pa.Table:
    """One row with all pairs of a bucket, in order of their hashes, and how many have each small count."""
    first, second, n = (_unpacked(table, c) for c in ("first", "second", "extra"))
    _, at, which = np.unique(_pair_hashes(first, second), return_index=True, return_inverse=True)
    n = np.bincount(which, n.view(np.int64)).astype(np.int64)
    small = np.bincount(np.minimum(n, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)[: MOST_DISCOUNTED + 2]
    return pa.table({
        "bucket": table.column("bucket").slice(0, 1), "size": [len(n)], "first": [_packed(first[at])],
        "second": [_packed(second[at])], "extra": [_packed(n)], "small": [small.tolist()],
    })


def _context_sums(pairs: DataFrame, shared) -> DataFrame:
    """For each context, what the discounts free of its count, and the plain probability of the tokens known to follow."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for i in range(len(batch)):
                first, second, n = (_unpacked(batch.slice(i, 1), c) for c in ("first", "second", "extra"))
                n = n.view(np.int64)
                keys, which = np.unique(first, return_inverse=True)
                sums = [np.bincount(which, x) for x in (n - m.discounted(n), 10 ** m.second_scores(second, n))]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, sums)], ["key", "freed", "alone"])

    sums = pairs.select("size", "first", "second", "extra").mapInArrow(add, "key long, freed double, alone double")
    return sums.groupBy("key").agg(F.sum("freed").alias("freed"), F.sum("alone").alias("alone"))


def _context_columns(unknown: float) -> dict[str, Column]:
    """weight and opening of contexts with n, freed and alone.

    A context with frequent pairs only leaves nothing over: then they give up
    half an occurrence in all.
    """
    free = F.greatest("freed", F.lit(0.5))
    weight = F.log10(free / F.col("n") / F.greatest(1 - F.col("alone"), F.lit(unknown)))
    return {"weight": weight, "opening": F.log10((F.col("n") - free) / (F.col("n") - F.col("freed")) / F.col("n")) - weight}


def _frequent_pairs(pairs: DataFrame, model: KatzModel, shared, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of frequent pairs of frequent tokens, at most ``most`` of them, and what these add to a score."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for i in range(len(batch)):
                first, second, n = (_unpacked(batch.slice(i, 1), c) for c in ("first", "second", "extra"))
                both = (first < RARE) & (second < RARE)
                yield first[both], second[both], n[both].view(np.int64)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum((np.bincount(np.log2(n).astype(np.int64), minlength=64) for _, _, n in counts(batches)), np.zeros(64, np.int64))
        yield pa.RecordBatch.from_pydict({"power": range(64), "pairs": found})

    found = pairs.select("size", "first", "second", "extra")
    by_power = {r.power: r.pairs for r in found.mapInArrow(sizes, "power long, pairs long").groupBy("power").agg(F.sum("pairs").alias("pairs")).collect()}
    least, kept = 64, 0
    while least and kept + by_power.get(least - 1, 0) <= most:
        least, kept = least - 1, kept + by_power.get(least - 1, 0)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for first, second, n in counts(batches):
            often = np.log2(n).astype(np.int64) >= least
            first, second, n = first[often], second[often], n[often]
            gain = np.log10(m.discounted(n)) - m.second_scores(second, n) + m.openings[first.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(_pair_hashes(first, second).view(np.int64)), pa.array(gain)], ["pair", "gain"])

    rows = found.mapInArrow(gains, "pair long, gain double").toPandas()
    hashes = rows["pair"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return np.append(hashes[order], np.uint64(2**64 - 1)), np.append(rows["gain"].to_numpy(np.float64)[order], 0.0)


def fit_katz(docs: DataFrame, often: int = 1 << 18, often_pairs: int = 1 << 19) -> KatzModel:
    """Count the tokens and pairs of all texts and derive the model.

    ``often`` and ``often_pairs`` are how many token counts (2^21 at most) and
    pairs are sent to the tasks, which changes no result.  Null texts are empty.  Without documents, every
    token is unknown.
    """
    spark = docs.sparkSession
    counts = store(_counted(docs), "token-counts")
    size = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    total = size.total or 0
    times = {r.n: r["count"] for r in counts.where(F.col("n") <= MOST_DISCOUNTED + 1).groupBy("n").count().collect()}
    factors = discounts(times)
    left = sum(times.get(r, 0) * r * (1 - f) for r, f in enumerate(factors) if r) / total if total else 1.0
    unknown = max(left, 1 / (total + 1))  # never nothing
    top = counts.orderBy(F.desc("n"), "key").limit(min(often, 1 << 21)).toPandas()
    keys, n = top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(keys)
    model = KatzModel(
        None, None, max(int(spark.conf.get("spark.sql.shuffle.partitions")), total >> 21), total, size.distinct, factors, factors, unknown,
        (1 - unknown) / (1 - left) if left < 1 else 1.0, np.append(keys[order], np.uint64(2**64 - 1)), np.append(order, len(n)),
        np.append(n, 0), np.zeros(len(n) + 1), np.zeros(len(n) + 1), np.array([2**64 - 1], np.uint64), np.zeros(1),
    )
    dealt = _dealt_pairs(docs, spark.sparkContext.broadcast(model), counted=True)
    pairs = store(dealt.groupBy("bucket").applyInArrow(_summed_pairs, f"{PAIRS}, small array<long>"), "pair-counts")
    small = pairs.agg(*(F.sum(F.col("small")[r]).alias(str(r)) for r in range(MOST_DISCOUNTED + 2))).first()
    model.pair_factors = discounts({r: x or 0 for r, x in enumerate(small)})
    sums = store(_context_sums(pairs, spark.sparkContext.broadcast(model)), "context-sums")
    ranked = spark.createDataFrame(top.assign(key=range(len(top))), "key long, n long")
    frequent = sums.where("key >= 0").join(F.broadcast(ranked), "key").select("key", *(c.alias(k) for k, c in _context_columns(unknown).items())).toPandas()
    model.weights[frequent["key"]], model.openings[frequent["key"]] = frequent["weight"], frequent["opening"]
    model.tokens = store(counts.join(sums.where("key < 0"), "key", "left").select("key", "n", *(c.alias(k) for k, c in _context_columns(unknown).items())), "tokens")
    model.often_pairs, model.often_gains = _frequent_pairs(pairs, model, spark.sparkContext.broadcast(replace(model, tokens=None)), often_pairs)
    model.pairs = pairs
    return model


def _pair_gains(docs: DataFrame, model: KatzModel, shared) -> DataFrame:
    """What known pairs add to the scores of their texts, compared with backing off.

    The part that depends on a rare context is left to the join with all tokens:
    ``followed`` says how often the context ``key`` begins a known pair.
    """

    def gains(texts: pa.Table, known: pa.Table) -> pa.Table:
        m = shared.value
        first, second, doc = (_unpacked(texts, c) for c in ("first", "second", "extra"))
        know_first, know_second, n = (_unpacked(known, c) for c in ("first", "second", "extra"))
        n = n.view(np.int64)
        value = np.log10(m.discounted(n)) - m.second_scores(know_second, n)
        at = _find(_pair_hashes(know_first, know_second), _pair_hashes(first, second)) if len(n) else np.full(len(first), -1)
        first, doc, value = first[at >= 0], doc[at >= 0].view(np.int64), value[at[at >= 0]]
        rare = first >= RARE
        value = value + np.where(rare, 0.0, m.openings[np.where(rare, 0, first).astype(np.int64)])
        ids, which = np.unique(doc, return_inverse=True)
        none = np.zeros(len(ids) + int(rare.sum()), dtype=np.int64)
        return pa.table({
            "doc_id": np.append(ids, doc[rare]),
            "key": np.append(_no_token(ids), first[rare].view(np.int64)),
            "times": none,
            "followed": np.append(np.zeros(len(ids), np.int64), np.ones(int(rare.sum()), np.int64)),
            "n_tokens": none,
            "n_known": none,
            "base_score": none.astype(np.float64),
            "score": np.append(np.bincount(which, value, len(ids)), np.zeros(int(rare.sum()))),
        })

    dealt = _dealt_pairs(docs, shared, counted=False)
    return dealt.groupBy("bucket").cogroup(model.pairs.drop("small").groupBy("bucket")).applyInArrow(gains, FOUND)


def _no_token(ids: np.ndarray) -> np.ndarray:
    """A key for each document that no token has."""
    return (mixed(ids.astype(np.int64).view(np.uint64)) & ~RARE).view(np.int64)


def katz_scores(docs: DataFrame, model: KatzModel) -> DataFrame:
    """Score all texts.

    Returns one row per document: doc_id, n_tokens, n_known (tokens that the
    model's corpus has), base_score (log10 of the text's probability by single
    tokens with 0.1 added to their counts) and score (log10 of its probability
    by the model).  Null and empty texts are an end alone.  Rows that share a
    doc_id are added up.
    """
    shared = docs.sparkSession.sparkContext.broadcast(replace(model, tokens=None, pairs=None))  # tasks need the arrays only

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        # Every token of a text is also the context of one, counting the end before the text for the one after it.
        each = m.token_score(m.often_counts) + m.weights
        base = m.base_score(m.often_counts)
        for batch in batches:
            texts, ids = binary_values(batch, "text"), batch.column("doc_id").to_numpy()
            for a, b in slices(batch):
                tokens, doc = _tokens([bytes(t) for t in texts[a:b]])
                code = m.coded(tokens)
                seen = code < RARE
                rank = np.where(seen, code, 0).astype(np.int64)
                pair = m.often_gains[_find(m.often_pairs, _pair_hashes(np.append(m.coded(np.array([END])), code[:-1]), code))]
                sums = [np.bincount(doc, np.where(seen, x, 0.0), b - a) for x in (1.0, base[rank], each[rank] + pair)]
                # One row for each document and one for each of its rare tokens.
                rare = code[~seen].view(np.int64)
                none = np.zeros(len(rare), dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": np.append(ids[a:b], ids[a:b][doc[~seen]]),
                    "key": np.append(_no_token(ids[a:b]), rare),
                    "times": np.append(np.zeros(b - a, np.int64), none + 1),
                    "followed": np.append(np.zeros(b - a, np.int64), none),
                    "n_tokens": np.append(np.bincount(doc, minlength=b - a), none),
                    "n_known": np.append(sums[0].astype(np.int64), none),
                    "base_score": np.append(sums[1], none),
                    "score": np.append(sums[2], none),
                })

    found = documents(docs).mapInArrow(score, FOUND).union(_pair_gains(docs, model, shared)).join(model.tokens, "key", "left")
    n = F.coalesce("n", F.lit(0))
    base = F.log10((n + 0.1) / (model.total + 0.1 * (model.distinct + 1)))
    alone = _token_score(n, model) + F.coalesce("weight", F.lit(0.0))
    return found.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_score") + F.col("times") * base).alias("base_score"),
        F.sum(F.col("score") + F.col("times") * alone + F.col("followed") * F.coalesce("opening", F.lit(0.0))).alias("score"),
    )


def _token_score(n: Column, model: KatzModel) -> Column:
    """KatzModel.token_score as a column."""
    out = F.when(n == 0, float(np.log10(model.unknown)))
    for r in range(1, len(model.factors)):
        out = out.when(n == r, float(model.token_score(np.array(r))))
    return out.otherwise(F.log10(n * (model.scale / max(model.total, 1))))
