"""Shards of nearly equal size by range partitioning at sampled splitters.

Documents are ordered by the hash of their text.  A size-weighted sample of
that order gives quantile boundaries for many small ranges; ranges that turn
out overfull are subdivided, a single very common text by doc_id.  The ranges,
whose exact sizes are then known, are dealt to the shards, largest first.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicforge.llm.text import doc_key, text_bytes
from topicforge.runtime import store

LEAST = -(1 << 63)
KEYED = "doc_id long, size long, text_crc32 long, key long"


def _sampled(share: Column, seed: int) -> Column:
    """True with probability ``share``, decided by the row's doc_id, or by chance for rows without one."""
    by_id = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    return F.when(F.col("doc_id") == -1, F.rand(seed)).otherwise(by_id) < share


def _quantiles(sample: list[tuple[int, int, float]], width: float) -> list[tuple[int, int]]:
    """Boundaries (key, doc_id) after every ``width`` of the sample's weight.

    They fall between keys, so that equal texts stay in one range, except
    inside a key that is wider than that itself.
    """
    out, total = [], 0.0
    for key, doc_id, weight in sorted(sample):
        if int((total + weight) / width) > int(total / width):
            out.append((key, doc_id if out and out[-1][0] == key else LEAST))
        total += weight
    return out


def _in_ranges(keyed: DataFrame, bounds: list[tuple[int, int]]) -> DataFrame:
    """Add the number of the range that each row's (key, doc_id) lies in."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("key").to_pylist(), batch.column("doc_id").to_pylist(), strict=True)
            found = np.fromiter((bisect_right(bounds, row) for row in rows), np.int32, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "range"])

    return keyed.mapInArrow(find, f"{KEYED}, range int")


def _dealt(ranges: list, bounds: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """The shard of each range: the largest first, each to the shard with the fewest bytes.

    The ranges of one very common text stay together if they fit in a shard.
    """
    share = sum(r.bytes for r in ranges) / shards
    units: dict[tuple[int, int], list] = {}
    for r in ranges:
        key = bounds[r.range - 1][0] if r.range else None
        inside = r.range and (bounds[r.range - 1][1] > LEAST or r.range < len(bounds) and bounds[r.range][0] == key)
        units.setdefault((1, key) if inside else (0, r.range), []).append(r)
    parts = []
    for unit in units.values():
        parts += [unit] if sum(r.bytes for r in unit) <= share else [[r] for r in unit]
    load, shard_of = [(0, shard) for shard in range(shards)], {}
    for size, _, unit in sorted(((sum(r.bytes for r in u), u[0].range, u) for u in parts), reverse=True):
        least, shard = heapq.heappop(load)
        heapq.heappush(load, (least + size, shard))
        shard_of |= {r.range: shard for r in unit}
    return shard_of


def assign_shards(docs: DataFrame, shards: int = 16, ranges_per_shard: int = 128, sample_rows: int = 40_000) -> DataFrame:
    """Deal documents to shards whose sizes in bytes are nearly equal.

    A document's size is its text's UTF-8 bytes plus one; a null text has none.
    Returns one row per document: doc_id, size, text_crc32, shard (from 0) and
    slot (its place in the shard, without gaps from 0).  Equal texts share a
    shard unless they would fill more than that.  A document larger than
    a shard's share makes its shard larger.  The driver holds about
    ``sample_rows`` sampled keys and one row for each range.
    """
    keyed = store(
        docs.select(doc_key().alias("doc_id"), text_bytes().alias("text")).select(
            "doc_id",
            (F.octet_length("text") + 1).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            F.xxhash64("text").alias("key"),
        ),
        "shard-keys",
    )
    total = keyed.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    if not total.rows:
        return keyed.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # A range may be large by its bytes or by its rows; a row's weight is its share of both.
    weight = F.col("size") / (2.0 * total.bytes) + 1 / (2.0 * total.rows)
    width = 1 / (shards * ranges_per_shard)
    seed, share = 0, F.least(weight * sample_rows, F.lit(1.0))
    picked = keyed.where(_sampled(share, seed)).select("key", "doc_id", (weight / share).alias("weight"))
    bounds = sorted(set(_quantiles([tuple(r) for r in picked.collect()], width)))
    while True:
        ranged = _in_ranges(keyed, bounds)
        ranges = ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.sum(weight).alias("weight"), F.max(weight).alias("most")
        ).collect()
        over = {r.range: r.weight for r in ranges if r.weight > 3 * width and r.weight > 2 * r.most}
        if not over:
            break
        seed += 1
        share = F.least(weight * sample_rows / sum(over.values()), F.lit(1.0))
        inside = ranged.where(F.col("range").isin(list(over)) & _sampled(share, seed))
        samples: dict[int, list] = {}
        for r in inside.select("range", "key", "doc_id", (weight / share).alias("weight")).collect():
            samples.setdefault(r.range, []).append((r.key, r.doc_id, r.weight))
        more = {b for sample in samples.values() for b in _quantiles(sample, width)} - set(bounds)
        if not more:
            break
        bounds = sorted({*bounds, *more})
    shard_of, before, filled = _dealt(ranges, bounds, shards), {}, [0] * shards
    for r in sorted(ranges):
        before[r.range] = filled[shard_of[r.range]]
        filled[shard_of[r.range]] += r.rows
    places = docs.sparkSession.createDataFrame([(k, shard_of[k], before[k]) for k in shard_of], "range int, shard int, before long")
    place = F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    return (
        ranged.withColumn("place", place)
        .join(F.broadcast(places), "range")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot"))
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the documents to one folder for each shard (``shard=N``), with all their columns.

    Each document needs a doc_id of its own.  A column ``shard`` of the
    documents gives way to the folder's number.
    """
    places = assign_shards(docs, shards).select(F.col("doc_id").alias("_id"), "shard")
    plain = docs.drop("shard")
    plain.join(places, doc_key() == F.col("_id")).drop("_id").write.partitionBy("shard").parquet(path)
