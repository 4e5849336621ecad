"""Session-level helpers: scratch locations, bounded collection, global numbering."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class TooLargeError(RuntimeError):
    """Raised when data meant for the driver exceeds its declared bound."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    Intermediate tables written by jobs live below it, never in a folder local
    to one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir to a shared location"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the checkpoint root (not created yet)."""
    return f"{checkpoint_root(spark)}/topicforge/{label}-{uuid.uuid4().hex[:12]}"


def collect_bounded(df: DataFrame, max_rows: int) -> list | None:
    """Collect ``df`` to the driver if it has at most ``max_rows`` rows, else None.

    Only ``max_rows + 1`` rows are ever fetched, so the check itself is bounded.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return rows


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    A large input is split into many scan partitions and passes through
    unchanged; a small file that arrives as one or two splits (for example a
    Parquet file with a single row group) would otherwise leave CPU-heavy text
    work on one core.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the copy.

    Used where one derived table feeds several consumers, so the work behind
    it runs once, and as an optimizer barrier (filters on derived columns are
    not pushed back into the expressions that produced them).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The way to compute a table once and use it several times: later readers
    prune columns and push filters into the copy, and a lost executor costs
    only the tasks that it was running.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, order_by: list[Column], out_col: str, start: int = 0) -> DataFrame:
    """Give rows gap-free consecutive numbers in ``order_by`` order, in parallel.

    The rows are stored first, since a range sort reads its input twice; it takes
    its sample from the stored order columns alone.  The sort is materialised once with a checkpoint (so its
    partitioning cannot change between the two passes), then each partition's
    size is counted; the prefix sums of those counts (one row per partition,
    so small by construction) are broadcast and added to each row's position
    inside its partition.  Unlike a window without PARTITION BY, no single
    task ever holds all rows.  ``order_by`` must be a total order for the
    numbering to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    ordered = store(df, "rows-to-number").orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    sizes = ordered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.withColumn(
        "_off",
        F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_pid", F.coalesce("_off", F.lit(0)).alias("_off"))
    numbered = ordered.join(F.broadcast(offsets), pid == F.col("_pid"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return numbered.withColumn(out_col, F.col("_off") + position + F.lit(start)).drop("_mid", "_pid", "_off")
