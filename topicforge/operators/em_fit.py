"""Expectation-maximisation LDA with the documents kept in place.

Spark's own EM optimiser sends the topic weights of every document and of every
term to and from its graph's edges in each iteration.  Here each task keeps its
documents, with their topic weights, in the cache; only the terms' weights
travel, summed up per task.  The update is that of Spark's optimiser, and the
result is saved in its format, so it loads as a ``DistributedLDAModel``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, DistributedLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicforge.functions.vectors import vector_indices, vector_values
from topicforge.runtime import new_work_dir

# A row holds a document, or (with a first_term) one task's sums for TERMS_PER_ROW terms.
_STATE = "id bigint, terms array<int>, counts array<double>, weights binary, first_term int"
_STATE_COLUMNS = ["id", "terms", "counts", "weights", "first_term"]
TERMS_PER_ROW = 1024
# (document, term) pairs handled at once: small enough for a core's cache.
_PAIRS_AT_ONCE = 8192
_EDGES_PER_FILE = 1_000_000


def _random_shares(ids: np.ndarray, terms: np.ndarray, seed: int, k: int) -> np.ndarray:
    """Random positive numbers for each pair and topic that depend on the pair and seed alone."""
    h = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + terms.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    factors = np.random.default_rng(seed).integers(1, 1 << 63, k, dtype=np.uint64) | np.uint64(1)
    return ((h[:, None] * factors) >> np.uint64(40)).astype(np.float32) + np.float32(1.0)


def _add_by_term(sums: np.ndarray, terms: np.ndarray, shares: np.ndarray) -> None:
    order = np.argsort(terms, kind="stable")
    ordered = terms[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    sums[ordered[starts]] += np.add.reduceat(shares[order], starts, axis=0)


def _binary_rows(matrix: np.ndarray) -> pa.Array:
    """A binary value for each row of a contiguous matrix."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.strides[0])
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(matrix)])


def _pass(state: DataFrame, size: int, k: int, seed: int, alpha: float, term_shares) -> DataFrame:
    """One iteration over all documents; without ``term_shares`` (a broadcast), the random start."""

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, k))
        for batch in batches:
            if not batch.num_rows:
                continue
            terms = batch.column("terms").flatten().to_numpy()
            counts = batch.column("counts").flatten().to_numpy().astype(np.float32)
            ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
            starts = np.r_[0, ends[:-1]]
            if term_shares is None:
                ids = batch.column("id").to_numpy()
            else:
                old = np.frombuffer(b"".join(batch.column("weights").to_pylist()), np.float32).reshape(-1, k) + np.float32(alpha - 1)
            new = np.empty((batch.num_rows, k), np.float32)
            first = 0
            while first < len(ends):
                last = max(first + 1, int(np.searchsorted(ends, starts[first] + _PAIRS_AT_ONCE, "right")))
                pairs = slice(starts[first], ends[last - 1])
                lengths = ends[first:last] - starts[first:last]
                if term_shares is None:
                    shares = _random_shares(np.repeat(ids[first:last], lengths), terms[pairs], seed, k)
                else:
                    shares = np.repeat(old[first:last], lengths, axis=0)
                    shares *= term_shares.value[terms[pairs]]
                shares *= (counts[pairs] / shares.sum(axis=1))[:, None]
                new[first:last] = np.add.reduceat(shares, starts[first:last] - starts[first], axis=0)
                _add_by_term(sums, terms[pairs], shares)
                first = last
            columns = [batch.column("id"), batch.column("terms"), batch.column("counts"), _binary_rows(new), pa.nulls(batch.num_rows, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, _STATE_COLUMNS)
        for first in range(0, size, TERMS_PER_ROW):
            part = sums[first:first + TERMS_PER_ROW]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(1, pa.int64()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.float64())),
                     pa.array([part.astype(np.float32).tobytes()], pa.binary()), pa.array([first], pa.int32())],
                    _STATE_COLUMNS,
                )

    return state.mapInArrow(update, _STATE)


def _term_weights(state: DataFrame, size: int, k: int) -> np.ndarray:
    """The terms' topic weights, summed over the tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, weights in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[first] = sums.get(first, 0.0) + np.frombuffer(weights, np.float32).astype(np.float64)
        for first, total in sums.items():
            yield pa.record_batch({"first_term": pa.array([first], pa.int32()), "weights": pa.array([total.tobytes()], pa.binary())})

    parts = state.where("first_term IS NOT NULL").select("first_term", "weights").repartition("first_term")
    weights = np.zeros((size, k))
    for row in parts.mapInArrow(add, "first_term int, weights binary").collect():
        part = np.frombuffer(row["weights"]).reshape(-1, k)
        weights[row["first_term"]:row["first_term"] + len(part)] = part
    return weights


def _documents(state: DataFrame) -> DataFrame:
    return state.where("first_term IS NULL")


def _saved(lda: LDA, state: DataFrame, weights: np.ndarray) -> DistributedLDAModel:
    """The fit as a model of Spark's: that of a single document, saved, with its tables replaced."""
    spark = state.sparkSession
    size, k = weights.shape
    path = new_work_dir(spark, "em-fit")
    one = spark.createDataFrame([(Vectors.sparse(size, [0], [1.0]),)], ["features"])
    lda.copy({lda.maxIter: 0}).fit(one).save(path)

    def floats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.frombuffer(b"".join(batch.column("weights").to_pylist()), np.float32).astype(np.float64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * np.int32(k)), pa.array(flat))
            yield pa.record_batch({"id": batch.column("id"), "w": lists})

    def write(df: DataFrame, column: str | None, name: str) -> None:
        if column:
            df = MLUtils.convertVectorColumnsFromML(df.withColumn(column, array_to_vector(column)), column)
        df.write.mode("overwrite").option("maxRecordsPerFile", _EDGES_PER_FILE).parquet(f"{path}/oldModel/data/{name}")

    used = np.flatnonzero(weights.any(axis=1))
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1, dtype=np.int32) * np.int32(k)), pa.array(weights[used].ravel()))
    terms = spark.createDataFrame(pa.table({"id": pa.array(-1 - used), "w": lists}))
    documents = _documents(state)
    vertices = documents.select("id", "weights").mapInArrow(floats, "id bigint, w array<double>").unionByName(terms)
    write(vertices.withColumnRenamed("w", "topicWeights"), "topicWeights", "topicCounts")
    write(spark.createDataFrame([(weights.sum(axis=0).tolist(),)], "globalTopicTotals array<double>"), "globalTopicTotals", "globalTopicTotals")
    pairs = documents.select(F.col("id").alias("srcId"), F.inline(F.arrays_zip("terms", "counts")))
    write(pairs.select("srcId", (-1 - F.col("terms").cast("bigint")).alias("dstId"), F.col("counts").alias("tokenCounts")), None, "tokenCounts")
    model = DistributedLDAModel.load(path)
    return model.copy({model.maxIter: lda.getMaxIter()})


def fit_in_place(lda: LDA, data: DataFrame, size: int, alpha: float, eta: float) -> DistributedLDAModel:
    """Fit ``lda`` (optimizer 'em') on ``data.features``, whose terms' weights must fit the driver.

    The documents are stored every ``checkpointInterval`` iterations, so a
    lost executor costs no more than those since.  Only the latest copy is
    kept, and none after the fit.  ``data`` must be
    checkpointed: documents are numbered as Spark's optimiser does it.
    """
    spark = data.sparkSession
    k, seed, interval = lda.getK(), lda.getSeed(), lda.getCheckpointInterval()
    tasks = spark.sparkContext.defaultParallelism
    pairs = F.filter(F.arrays_zip(vector_indices(F.col("features")).alias("t"), vector_values(F.col("features")).alias("c")), lambda p: p["c"] != 0)
    numbered = data.select(F.monotonically_increasing_id().alias("id"), pairs.alias("_p")).where(F.size("_p") > 0)
    state = numbered.select("id", F.col("_p.t").alias("terms"), F.col("_p.c").alias("counts")).coalesce(tasks)
    shared, cached = None, None
    copies: list[str] = []  # folders that this fit has made

    def keep_copies(n: int) -> None:
        while len(copies) > n:
            folder = spark._jvm.org.apache.hadoop.fs.Path(copies.pop(0))
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)

    for done in range(lda.getMaxIter() + 1):
        state = _pass(state, size, k, seed, alpha, shared)
        if interval > 0 and done % interval == 0:
            path = new_work_dir(spark, "em-state")
            state.write.parquet(path)
            copies.append(path)
            state, now_cached = spark.read.schema(_STATE).parquet(path), None
        else:
            state = now_cached = state.persist(StorageLevel.MEMORY_AND_DISK)
        weights = _term_weights(state, size, k)
        if cached is not None:
            cached.unpersist()
        cached = now_cached
        keep_copies(1)
        if done < lda.getMaxIter():
            shares = (weights + eta - 1) / (weights.sum(axis=0) + size * (eta - 1))
            shared = spark.sparkContext.broadcast(shares.astype(np.float32))
            state = _documents(state).coalesce(tasks)
    model = _saved(lda, state, weights)
    if cached is not None:
        cached.unpersist()
    keep_copies(0)
    return model
