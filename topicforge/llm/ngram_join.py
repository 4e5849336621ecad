"""Near-duplicate documents: a Jaccard join of word n-grams with adaptive prefixes.

Two sets that are similar enough share an n-gram among the rarest few of each,
their prefixes; and if both prefixes are longer by k n-grams, they share 1 + k.
Documents whose prefix holds common n-grams, which would give many candidates,
get longer prefixes and must share correspondingly more with a candidate.

* How common an n-gram is comes from a table of fixed size that counts all
  n-grams of the corpus by hash.  It orders every prefix in the same way.
* Documents with equal sets are one class, and only its first document is joined.
* Parity bits of each set, 512 or more, bound the difference of two sets from
  below, which settles most candidates without the sets.  The rest is compared in full.
* Of three or more documents that share an n-gram, all are first compared with
  one of them.  Documents linked to the same one need no comparison.
* Very long lists are cut into blocks, and each two blocks meet in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from topicforge.llm.components import components
from topicforge.llm.skew import look_up
from topicforge.llm.text import MIX, binary_values, by_row, doc_key, documents, has_own_ids, mixed, numbered_rows, one_of_each, slices, word_hashes
from topicforge.runtime import store

SLOT_BITS = 20
CHUNKS = 256
PARITY_BITS = 512
LONG_LIST = 3
BLOCK = 4096


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text as sorted hashes; a shorter text is one n-gram, an empty one has none."""
    split = [t.lower().split() for t in texts]
    hashes, at = word_hashes([w for own in split for w in own]), 0
    for own in split:
        mine = hashes[at : at + len(own)]
        at += len(own)
        length = min(words, len(mine))
        if not length:
            yield mine
            continue
        key = np.full(len(mine) - length + 1, length, dtype=np.uint64)
        for i in range(length):
            key = key * MIX[0] + mine[i : i + len(key)]
        yield np.unique(mixed(key))


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        texts, ids = binary_values(batch, "text"), batch.column("doc_id").to_pylist()
        for a, b in slices(batch):
            yield from zip(ids[a:b], shingle_sets([bytes(t) for t in texts[a:b]], words), strict=True)


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def ngram_counts(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the n-grams of each slot occur, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for _, grams in _sets(batches, words):
            np.add.at(table, _slots(grams), 1)
        yield pa.RecordBatch.from_pydict({"chunk": range(CHUNKS), "counts": [c.tobytes() for c in table.reshape(CHUNKS, -1)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), binary_values(batch, "counts"), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["chunk", "counts"]
        )

    schema = "chunk long, counts binary"
    rows = documents(docs).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    table = np.zeros((CHUNKS, (1 << SLOT_BITS) // CHUNKS), dtype=np.int64)
    for row in rows:
        table[row.chunk] = np.frombuffer(row.counts, np.int64)
    return table.ravel()


PROFILE = (
    "doc_id long, n long, class binary, level int, cost double, parity binary, fine binary, keys array<long>, sides array<int>"
)
PROFILE_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int32())]


def _folded(parity: np.ndarray, size: int) -> np.ndarray:
    """The same parity bits in ``size`` bytes."""
    return np.bitwise_xor.reduce(parity.reshape(-1, size), axis=0)


def _fine_difference(x: bytes, y: bytes) -> int:
    """How far two sets differ at least, by the parity bits that both have."""
    size = min(len(x), len(y))
    both = (_folded(np.frombuffer(p, np.uint8), size) for p in (x, y)) if size else ()
    return int(np.bitwise_count(np.bitwise_xor(*both)).sum()) if size else 0


def _prefix(doc_id: int, grams: np.ndarray, counts: np.ndarray, usual: float, percent: int) -> tuple:
    """What the join needs of one document.

    A key stands for an n-gram, or for two blocks of the documents with a very
    common one; a side tells these blocks apart.
    """
    n = len(grams)
    if not n:
        return doc_id, 0, None, 0, 0.0, b"", b"", [], []
    found = counts[_slots(grams)]
    shortest = n - -(-percent * n // 100) + 1
    order = np.lexsort((grams, found))
    common = np.maximum(found[order] - usual, 0)
    cost = float(common[:shortest].sum())
    # Similar sets share n - shortest + 1 n-grams at least, so no more may be asked for.
    level = min(1 + int(np.log2(1 + cost / 64) / 2), n - shortest + 1)
    length = shortest + level - 1
    keys, blocks = grams[order[:length]], 1 + (common[:length] // BLOCK).astype(np.int64)
    sides = np.full(length, 2)
    for i in np.flatnonzero(blocks > 1):
        own, every = int(mixed(np.array([doc_id], np.uint64))[0]) % int(blocks[i]), np.arange(blocks[i])
        low, high = np.minimum(own, every).astype(np.uint64), np.maximum(own, every).astype(np.uint64)
        paired = mixed(keys[i] + low * MIX[1] + high * MIX[2] + np.uint64(1))
        keys, sides = np.append(keys, paired), np.append(sides, np.where(every == own, 2, own > every))
    single = np.append(blocks == 1, np.ones(len(keys) - length, dtype=bool))
    # The more n-grams may differ, the more bits it takes to tell sets apart.
    bits = PARITY_BITS << max(0, int(np.ceil(np.log2(6 * n * (100 - percent) / (100 + percent) / PARITY_BITS + 1e-9))))
    fine = np.packbits(np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1)
    parity = _folded(fine, PARITY_BITS // 8).tobytes()
    return doc_id, n, xxh3_128_digest(grams.tobytes()), level, cost, parity, fine.tobytes() if bits > PARITY_BITS else b"", keys[single].view(np.int64), sides[single]


def profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, class, parity bits and prefix of every document's set."""
    table = ngram_counts(docs, words)
    middle = float(np.median(table))
    usual = middle + 4 * middle**0.5 + 1  # what other n-grams in the same slot account for
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        names = [c.split()[0] for c in PROFILE.split(", ")]
        for doc_id, grams in _sets(batches, words):
            rows.append(_prefix(doc_id, grams, shared.value, usual, percent))
            if len(rows) == 2000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PROFILE_TYPES, strict=True)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PROFILE_TYPES, strict=True)], names)

    return documents(docs).mapInArrow(profile, PROFILE)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, with all rows of a key together."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, first: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that share a key, and that sizes and parity bits do not tell apart.

    ``first``: only pairs with the most central document of each list of LONG_LIST or more.
    Otherwise: all pairs but those linked to the same such document.
    """
    for table in _whole_groups(batches):
        key, doc, n, side, level, hub, cost = (
            table.column(c).to_numpy() for c in ("key", "doc_id", "n", "side", "level", "hub", "cost")
        )
        parity = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(key), -1)
        fine, found = table.column("fine").to_pylist(), []

        def test(i: np.ndarray, j: np.ndarray) -> None:
            small, large = np.minimum(n[i], n[j]), np.maximum(n[i], n[j])
            ok = (100 * small >= percent * large) & (doc[i] != doc[j]) & ((side[i] == 2) | (side[i] != side[j]))
            ok &= first | (hub[i] != hub[j]) | (hub[i] < 0)
            i, j = i[ok], j[ok]
            apart = np.bitwise_count(parity[i] ^ parity[j]).sum(axis=1, dtype=np.int64)
            most = (n[i] + n[j]) * (100 - percent) / (100 + percent)
            i, j, most = (x[apart <= most] for x in (i, j, most))
            near = np.fromiter((_fine_difference(fine[a], fine[b]) for a, b in zip(i.tolist(), j.tolist(), strict=True)), np.int64, len(i)) <= most
            found.append((i[near], j[near]))

        if first:
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sizes = np.diff(np.append(starts, len(key)))
            # The document with the most common prefix has the fewest n-grams of its own; of equals, the smallest id.
            top = cost == np.repeat(np.maximum.reduceat(cost, starts), sizes)
            smallest = np.minimum.reduceat(np.where(top, doc, np.iinfo(np.int64).max), starts)
            centre = top & (doc == np.repeat(smallest, sizes))
            at = np.repeat(np.maximum.reduceat(np.where(centre, np.arange(len(key)), 0), starts), sizes)
            long = np.flatnonzero(np.repeat(sizes >= LONG_LIST, sizes))
            test(at[long], long)
        else:
            i, step = np.arange(len(key) - 1), 1
            while len(i):
                i = i[i + step < len(key)]
                i = i[key[i] == key[i + step]]
                test(i, i + step)
                step += 1
        if found:
            i, j = (np.concatenate(x) for x in zip(*found, strict=True))
            columns = [np.minimum(doc[i], doc[j]), np.maximum(doc[i], doc[j]), np.minimum(level[i], level[j])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "needed"])


def _linked(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar enough, by full comparison."""
    pairs = store(pairs, "candidates")
    uses = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("uses"))
    bit = F.pmod(F.xxhash64("id"), F.lit(1 << 23))
    marks = uses.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))")).alias("bits"))
    wanted = np.zeros(1 << 17, dtype=np.int64)
    for row in marks.collect():
        wanted[row.at] = row.bits
    shared, total = docs.sparkSession.sparkContext.broadcast(wanted), pairs.count()

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            some = batch.filter(pa.array((shared.value[bits >> 6] >> (bits & 63)) & 1 == 1))
            rows = [(doc_id, grams.tobytes()) for doc_id, grams in _sets([some], words)]
            ids, grams = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(grams, pa.binary())], ["id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(binary_values(batch, "grams_a"), binary_values(batch, "grams_b"), strict=True)
            similar = []
            for x, y in both:
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared_grams = len(x) + len(y) - len(np.union1d(x, y))
                similar.append(100 * shared_grams >= percent * (len(x) + len(y) - shared_grams))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    hashed = documents(docs).withColumn("bit", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 23)))
    sets = store(hashed.mapInArrow(needed, "id long, grams binary").join(uses, "id"), "candidate-sets")
    with_a = look_up(pairs.select("a", "b"), sets.withColumnsRenamed({"id": "a", "grams": "grams_a"}), "a", "uses", total)
    with_b = look_up(with_a, sets.withColumnsRenamed({"id": "b", "grams": "grams_b"}), "b", "uses", total)
    return store(with_b.mapInArrow(compare, "a long, b long"), "linked")


def _near_duplicate_rows(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """near_duplicates where several rows have the same id or none."""
    rows = numbered_rows(docs)
    ids = rows.select(F.col("_row").alias("doc_id"), doc_key().alias("id"))
    found = near_duplicates(by_row(rows), words, percent).join(ids, "doc_id")
    found = store(found.select("id", "n_shingles", "component_id"), "near-duplicate-rows")
    total = found.count()
    uses = found.groupBy("id").agg(F.count("*").alias("uses"), (F.count("*") > 1).alias("shared"))
    names = look_up(found, uses, "id", "uses", total).groupBy("component_id").agg(
        F.count("*").alias("rows"), F.min(F.struct("shared", "id")).alias("name")
    )
    return look_up(found, names, "component_id", "rows", total).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("name.id").alias("component_id")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are similar.

    Two documents are linked if their n-grams in common are at least
    ``percent`` of all their n-grams.  Returns one row per document: doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to.  A
    text of fewer than ``words`` words counts as one n-gram; null, empty and
    blank texts are linked with nothing.  Other columns are not read.

    Rows without an id count as document -1.  Rows may share an id: each is
    compared by itself and has a row of its own in the result, and a component
    is then named after the smallest doc_id that no other row has, if there is one.
    """
    if not has_own_ids(docs):
        return _near_duplicate_rows(docs, words, percent)
    all_profiles = store(profiles(docs, words, percent), "ngram-profiles")
    classes = store(
        all_profiles.where("n > 0").groupBy("class").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id")), "ngram-classes"
    )
    firsts = all_profiles.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi").where("n > 0")
    firsts = firsts.dropDuplicates(["doc_id"])
    listed = firsts.select("doc_id", F.explode(F.arrays_zip("keys", "sides")).alias("k")).select("doc_id", "k.keys", "k.sides")
    shared = (
        listed.groupBy(F.col("keys").alias("key")).agg(F.collect_list(F.struct("doc_id", F.col("sides").alias("side"))).alias("docs"))
        .where(F.size("docs") > 1).select("key", F.inline("docs"))
    )
    about = all_profiles.select("doc_id", "n", "level", "cost", "parity", "fine")
    postings = store(shared.join(about, "doc_id"), "ngram-postings")

    def candidates(rows: DataFrame, first: bool) -> DataFrame:
        grouped = rows.repartition("key").sortWithinPartitions("key")
        pairs = grouped.mapInArrow(lambda batches: _candidates(batches, percent, first), "a long, b long, needed int")
        return pairs.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("needed").alias("needed")).where("n >= needed").select("a", "b")

    central = _linked(docs, candidates(postings.withColumn("hub", F.lit(-1).cast("long")), True), words, percent)
    hubs = central.select(F.explode(F.array(F.struct(F.col("a").alias("doc_id"), F.col("b").alias("hub")), F.struct(F.col("b").alias("doc_id"), F.col("a").alias("hub")))).alias("x")).select("x.*")
    hub_of = hubs.groupBy("doc_id").agg(F.min("hub").alias("hub"))
    others = _linked(docs, candidates(postings.join(hub_of, "doc_id", "left").fillna(-1, ["hub"]), False), words, percent)
    component_of = components(central.union(others))
    classes = classes.join(component_of, F.col("first_id") == F.col("node"), "left").select(
        "class", "copies", F.coalesce("component", "first_id").alias("component")
    )
    grouped = look_up(all_profiles.select("doc_id", "n", "class"), classes, "class", "copies", all_profiles.count())
    return grouped.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its columns."""
    rows = numbered_rows(docs)
    return one_of_each(rows, near_duplicates(by_row(rows), words, percent), "component_id")
