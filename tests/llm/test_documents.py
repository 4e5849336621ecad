"""Deduplication, near duplicates, shards, packing and byte-level BPE against brute force or the libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from topicforge.llm.byte_bpe import PATTERN, decode_documents, encode_documents, merge, read_ranks
from topicforge.llm.exact_dedup import exact_duplicates, without_duplicates
from topicforge.llm.ngram_join import SLOT_BITS, _prefix, near_duplicates, shingle_sets, without_near_duplicates
from topicforge.llm.packing import best_filling, fill_windows, pack_documents
from topicforge.llm.sharding import assign_shards, write_shards
from topicforge.llm.text import numbered_rows

# Made-up texts: null, empty, blank, odd signs, repeated, one very long one.
TEXTS = [None, "", " \n\t", "a b", "a b", "A b", "ÜBER über x \x1c y", "don't stop 12 #!? 👍🏽 <|endoftext|>", "w " * 9000, "x" * 3000]
# Columns whose names the operators use themselves.
CLASHING = ["*", "'k' AS key", "CAST(null AS int) AS n", "1 AS range", "7 AS shard", "'c' AS class", "9 AS hash", "'r' AS _row"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(enumerate(TEXTS * 3)) + [(None, "a b")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(*CLASHING).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {-1 if r.doc_id is None else r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, texts, keep):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    rows = exact_duplicates(docs, keep).collect()
    assert len(rows) == len(texts)
    for r in rows:
        group = groups[texts[r.doc_id]]
        assert r.keep_id == (min if keep == "smallest" else max)(group) and r.group_size == len(group)
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert without_duplicates(docs, keep).columns == docs.columns
    assert without_duplicates(docs, keep).count() == len(groups)


def test_repeated_rows_and_rows_without_id_are_told_apart(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "d e f"), (None, "d e f"), (None, "g h i"), (7, "g h i")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for left in (without_duplicates(table, "largest"), without_duplicates(table), without_near_duplicates(table)):
        assert sorted(r.text for r in left.collect()) == ["a b c", "d e f", "g h i"]
    assert {r.doc_id for r in without_duplicates(table, "largest").collect()} == {1, None, 7}


def test_copies_over_many_partitions_are_one_group(spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(F.col("id").cast("string")).alias("text"))
    rows = exact_duplicates(many).where("group_size > 1").groupBy("keep_id", "group_size").count().collect()
    assert [tuple(r) for r in rows] == [(1, 2000, 2000)]


def _shingles(text: str, words: int) -> set:
    own = text.encode().lower().split()
    return {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, docs, texts, words, percent):
    rng, made = random.Random(7), dict(texts)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    for i in range(100, 190):  # copies of one text with 0 to 6 words changed, after a passage that all share
        own = list(base if i % 3 else [f"v{rng.randrange(500)}" for _ in range(100)])
        for _ in range(rng.randrange(7)):
            own[rng.randrange(len(own))] = f"u{rng.randrange(10**6)}"
        made[i] = " ".join(["the", "shared", "opening", "passage", *own])
    sets = {i: _shingles(t, words) for i, t in made.items()}
    component = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(component)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
        if component == before:
            break
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string").selectExpr(*CLASHING)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, words, percent).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in sets}
    assert without_near_duplicates(table, words, percent).count() == len(set(component.values()))


def test_short_texts_of_very_common_shingles_can_still_be_linked():
    counts = np.full(1 << SLOT_BITS, 100_000)
    short, longer = shingle_sets([b"a b c d e f g h", b"a b c d e f g h i"], 5)
    levels = [_prefix(i, grams, counts, 1.0, 80)[3] for i, grams in enumerate((short, longer))]
    assert min(levels) <= len(np.intersect1d(short, longer)) == 4


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "abc")
    rows = [(None, one), (None, other), (3, one), (4, f"{other} more"), (5, third), (5, one), (5, third), (6, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(-1, 36, 3), (-1, 36, 4), (3, 36, 3), (4, 37, 4), (5, 36, 5), (5, 36, 3), (5, 36, 5), (6, 0, 6)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_a_text_that_fills_much_of_a_shard_stays_whole(spark):
    # Copies of one text make up 0.6 of a shard, and rows without an id as much as another.
    rows = [(i, "copy" * 5) for i in range(600)] + [(None, f"{i:020}") for i in range(1000)] + [(1000 + i, f"{i:020}x") for i in range(2290)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=4).collect()
    assert len(got) == len(rows) and len({r.shard for r in got if 0 <= r.doc_id < 600}) == 1
    size = Counter()
    for r in got:
        size[r.shard] += r.size
    assert len(size) == 4 and max(size.values()) - min(size.values()) <= 0.02 * sum(size.values())


def test_shards_are_even_and_keep_equal_texts(spark, docs, texts, scratch):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("repeat(cast(id % 2500 as string), cast(id % 70 as int))").alias("text"))
    rows = assign_shards(many, shards=8).collect()
    size, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    text = {r.doc_id: r.text for r in many.collect()}
    for r in rows:
        shard_of[text[r.doc_id]].add(r.shard)
        assert r.size == len(text[r.doc_id]) + 1
    assert max(size.values()) - min(size.values()) <= 300
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    write_shards(docs, f"{scratch}/shards", shards=4)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(texts)


def test_fillings_use_every_piece_and_fill_best():
    rng = random.Random(3)
    for _ in range(50):
        counts = Counter(rng.randrange(1, 21) for _ in range(rng.randrange(12)))
        sums = {0}
        for length in counts.elements():
            sums |= {s + length for s in sums}
        filling = best_filling(counts, 20)
        assert sum(k * v for k, v in filling.items()) == max(s for s in sums if s <= 20)
        assert all(v <= counts[k] for k, v in filling.items())
        used = Counter()
        for pattern, times in fill_windows(counts, 20):
            assert sum(k * v for k, v in pattern.items()) <= 20
            used.update({k: v * times for k, v in pattern.items()})
        assert used == counts


def test_packed_pieces_hold_all_tokens_once(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs, path, end_id=2, window=64, with_ids=True).collect()
    ids, sequences = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) <= 64
        ids[r.doc_id] += r.ids
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    assert max(sequences.values()) <= 64


def test_packing_leaves_no_words_in_the_memory_of_workers(spark, docs):
    def known(batches):
        from topicforge.llm.packing import _encoders

        for _ in batches:
            yield pa.RecordBatch.from_pydict({"encoders": [len(_encoders)], "words": [sum(len(e.often) + len(e.new) for e in _encoders)]})

    pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2).count()
    left = spark.range(64).repartition(8).mapInArrow(known, "encoders long, words long").agg(F.sum("encoders"), F.sum("words")).first()
    assert left[0] > 0 and left[1] == 0


def test_byte_tokens_equal_the_library_and_decode_back(docs, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in decode_documents(encode_documents(docs, path), path).collect():
        assert r.ids == library.encode_ordinary(texts[r.doc_id]) and bytes(r.decoded).decode() == texts[r.doc_id]
    rng = random.Random(5)
    for _ in range(300):
        piece = "".join(rng.choice("abetnré中") for _ in range(rng.randrange(1, 40)))
        assert merge(piece.encode(), ranks) == library.encode_ordinary(piece) or len(library.encode_ordinary(piece)) == 0


def test_empty_tables(empty):
    path = os.environ["TOKENIZER_DIR"]
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == assign_shards(empty).count() == 0
    assert pack_documents(empty, os.path.join(path, "word_bpe_49k.json"), 2).count() == 0
    assert encode_documents(empty, os.path.join(path, "byte_bpe_multi_50k.tiktoken")).count() == 0


def test_only_rows_without_ids_of_their_own_are_copied(spark, scratch):
    spark.createDataFrame([(1, "a b"), (None, "a b"), (3, None)], "doc_id long, text string").write.parquet(scratch)
    table = spark.read.parquet(scratch)
    assert numbered_rows(table).inputFiles() == table.inputFiles()
    assert sorted(r._row for r in numbered_rows(table).collect()) == [-1, 1, 3]
    twice = numbered_rows(table.union(table))
    assert not set(twice.inputFiles()) & set(table.inputFiles()) and twice.select("_row").distinct().count() == 6
