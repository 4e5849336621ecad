"""Exact deduplication by sorting documents on their content.

Range partitioning by sampled splitters brings equal texts next to each other;
each task then compares neighbours in full and labels every run of equal texts.
Splitters are texts' first bytes and hashes, which keeps the sample on the
driver small, and doc_ids, which spreads the copies of one very common text over
as many partitions as their number asks for.  Runs that
touch a partition's edge are joined afterwards from one summary per edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.llm.text import by_row, documents, numbered_rows, one_of_each
from topicforge.runtime import store

FIRST, LAST = 1, 2
RUNS = "doc_id long, keep_id long, group_size long, text_sha256 string, part int, edge int"
ROWS_OUT = 50_000


class _Run:
    """The documents of one text, as far as they have been read."""

    def __init__(self, text: pa.Scalar, edge: int):
        self.text, self.edge, self.ids = pa.scalar(text.as_py(), text.type), edge, []

    def rows(self, part: int, largest: bool) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate(self.ids)
        keep = ids.max() if largest else ids.min()
        digest = hashlib.sha256(self.text.as_buffer()).hexdigest()
        for at in range(0, len(ids), ROWS_OUT):
            some = ids[at : at + ROWS_OUT]
            yield _rows(some, [keep], [len(ids)], [digest], part, self.edge, [len(some)])


def _rows(ids, keep, sizes, digests, part: int, edge: int, times) -> pa.RecordBatch:
    """One row for each id; keep, sizes and digests hold one value for each run of ``times`` rows."""
    run = np.repeat(np.arange(len(times)), times)
    columns = {
        "doc_id": pa.array(ids),
        "keep_id": pa.array(np.asarray(keep, dtype=np.int64)[run]),
        "group_size": pa.array(np.asarray(sizes, dtype=np.int64)[run]),
        "text_sha256": pa.array(digests, pa.string()).take(pa.array(run)),
        "part": pa.array(np.full(len(run), part, dtype=np.int32)),
        "edge": pa.array(np.full(len(run), edge, dtype=np.int32)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _label_runs(batches: Iterator[pa.RecordBatch], largest: bool) -> Iterator[pa.RecordBatch]:
    """Label the runs of equal texts in one sorted partition."""
    part, run = TaskContext.get().partitionId(), None
    for batch in batches:
        texts, ids = batch.column("text"), batch.column("doc_id").to_numpy()
        if not len(ids):
            continue
        if run is None:
            run = _Run(texts[0], FIRST)
        new = np.empty(len(ids), dtype=bool)
        new[0] = texts[0] != run.text
        new[1:] = ~pc.equal(texts.slice(1), texts.slice(0, len(ids) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        run.ids.append(ids[: starts[0]] if len(starts) else ids)
        if not len(starts):
            continue
        yield from run.rows(part, largest)
        if len(starts) > 1:
            inner, times = ids[starts[0] : starts[-1]], np.diff(starts)
            keep = (np.maximum if largest else np.minimum).reduceat(inner, starts[:-1] - starts[0])
            digests = [hashlib.sha256(texts[i].as_buffer()).hexdigest() for i in starts[:-1].tolist()]
            yield _rows(inner, keep, times, digests, part, 0, times)
        run = _Run(texts[int(starts[-1])], 0)
        run.ids.append(ids[starts[-1] :])
    if run is not None:
        run.edge |= LAST
        yield from run.rows(part, largest)


def _joined_edges(edges: list, largest: bool) -> list[tuple[int, int, int, int]]:
    """(part, edge, keep_id, group_size) of the runs that go on in the next partition.

    ``edges`` has two rows for each partition at most, in order.  Equal SHA-256
    digests stand for equal texts here.
    """
    chains: list[list] = []
    for row in edges:
        last = chains[-1][-1] if chains else None
        if last is not None and last.part != row.part and last.text_sha256 == row.text_sha256:
            chains[-1].append(row)
        else:
            chains.append([row])
    pick = max if largest else min
    return [
        (row.part, row.edge, pick(x.keep_id for x in chain), sum(x.group_size for x in chain))
        for chain in chains
        if len(chain) > 1
        for row in chain
    ]


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every document, which of the documents with the same text stays.

    Returns one row per document: doc_id, keep_id (the document of its group
    that stays: the smallest or the largest doc_id, as ``keep`` says),
    group_size, kept and text_sha256.  Texts are equal when every byte is; a
    null text counts as an empty one, and empty texts are equal to each other.
    Rows that share a doc_id get a row each, with the same decision if their
    texts are equal.  Other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    largest, spark = keep == "largest", docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents(docs).withColumns({"head": F.substring("text", 1, 32), "hash": F.xxhash64("text")})
    ordered = keyed.repartitionByRange(parts, "head", "hash", "doc_id").sortWithinPartitions("head", "hash", "text")
    runs = store(ordered.mapInArrow(lambda batches: _label_runs(batches, largest), RUNS), "content-runs")
    edges = (
        runs.where("edge > 0")
        .groupBy("part", "edge")
        .agg(*(F.first(c).alias(c) for c in ("text_sha256", "group_size", "keep_id")))
        .orderBy("part", "edge")
        .collect()
    )
    joined = spark.createDataFrame(_joined_edges(edges, largest), "part int, edge int, all_keep long, all_size long")
    return runs.join(F.broadcast(joined), ["part", "edge"], "left").select(
        "doc_id",
        F.coalesce("all_keep", "keep_id").alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("doc_id") == F.coalesce("all_keep", "keep_id")).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of each text, the one with the smallest or largest doc_id, with its columns."""
    rows = numbered_rows(docs)
    return one_of_each(rows, exact_duplicates(by_row(rows), keep), "keep_id", keep == "largest")
