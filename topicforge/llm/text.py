"""Words and word hashes of document texts, shared by the training-data operators.

A word is a run of characters other than ASCII white space, with A-Z in lower
case.  UTF-8 uses no ASCII byte inside a longer character, so splitting and
lower-casing the encoded text gives the same words as doing so by character.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from topicforge.runtime import store

ROW_COLUMNS = re.compile("_row_*", re.IGNORECASE)
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def text_bytes(name: str = "text") -> Column:
    """The text column as UTF-8 bytes, null texts as empty ones."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def doc_key() -> Column:
    """The document's id; rows without one count as document -1."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long"))


def has_own_ids(docs: DataFrame) -> bool:
    """Whether no two rows have the same id."""
    return docs.groupBy(doc_key()).count().where("count > 1").isEmpty()


def documents(docs: DataFrame) -> DataFrame:
    """Only what the operators read: doc_id and the text's bytes, under fixed names."""
    return docs.select(doc_key().alias("doc_id"), text_bytes().alias("text"))


def numbered_rows(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``_row``: the id, if every row has its own.

    If ids are repeated, the rows are numbered in a stored copy.  A column of
    that name gets one more underscore at its end, until only_rows takes it off.
    """
    renamed = docs.withColumnsRenamed({c: f"{c}_" for c in docs.columns if ROW_COLUMNS.fullmatch(c)})
    if has_own_ids(docs):
        return renamed.withColumn("_row", doc_key())
    return store(renamed.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def by_row(rows: DataFrame) -> DataFrame:
    """The texts of numbered rows, with these numbers as ids."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def only_rows(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered rows whose numbers are the doc_ids of ``kept``, with the columns they had before."""
    return rows.join(kept.select(F.col("doc_id").alias("_kept_row")), F.col("_row") == F.col("_kept_row"), "left_semi").drop("_row").withColumnsRenamed(
        {c: c[:-1] for c in rows.columns if ROW_COLUMNS.fullmatch(c) and c != "_row"}
    )


def one_of_each(rows: DataFrame, groups: DataFrame, group: str, largest: bool = False) -> DataFrame:
    """Of the numbered rows in each group, the one with the smallest or largest doc_id."""
    ids = rows.select(F.col("_row").alias("doc_id"), doc_key().alias("_id"))
    best = (F.max if largest else F.min)(F.struct("_id", "doc_id"))
    return only_rows(rows, groups.select("doc_id", group).join(ids, "doc_id").groupBy(group).agg(best.alias("best")).select("best.doc_id"))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits can serve as a key."""
    x = (x ^ (x >> np.uint64(32))) * MIX[0]
    return (x ^ (x >> np.uint64(29))) * MIX[1]


def slices(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> list[tuple[int, int]]:
    """Row ranges of a batch with about ``most_bytes`` of text each, one row at least."""
    ends = np.cumsum([len(x) for x in binary_values(batch, "text")], dtype=np.int64)
    if not len(ends):
        return []
    marks = np.searchsorted(ends, np.arange(most_bytes, ends[-1] + most_bytes, most_bytes), side="right")
    edges = np.unique(np.concatenate([[0], marks, [len(ends)]]))
    return list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))


def binary_values(batch: pa.RecordBatch, name: str) -> list[memoryview]:
    """Views of a binary column's values, without copies."""
    column = batch.column(name)
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1]
    view = memoryview(data) if data is not None else memoryview(b"")
    return [view[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
