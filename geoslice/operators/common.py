"""Small plan helpers shared by the operators."""

from __future__ import annotations

import gc
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.session import checkpoint_dir

# Largest derived table (slices, layer keys) that is shipped to every executor.
# A slice row is ~60 bytes, so the bound keeps a broadcast under ~100 MB.
MAX_BROADCAST_ROWS = 1_500_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The table is persisted first so the count and the join read the same rows
    once.  Above ``max_rows`` the plain DataFrame is returned and the join falls
    back to a shuffle join (with AQE skew splitting).
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with one more column, evaluated once per row however often later steps use it.

    A generator keeps the optimizer from copying the expression into its uses,
    which inside a higher-order function would repeat it for every element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_ordinal(df: DataFrame, order: list, name: str = "ordinal") -> DataFrame:
    """Sort ``df`` globally and number the rows 1, 2, ... in that order.

    Rows are range-partitioned and sorted within partitions; the ordinal is the
    partition's offset plus the row's index inside the partition, taken from
    ``monotonically_increasing_id`` (partition id in the upper bits).  Only one
    count per partition reaches the driver, never the rows.
    """
    # The input is computed once: the range sort samples it, then sorts it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = source.orderBy(*order).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    ordered = ordered.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets, running = [], 0
    for row in sorted(counts.collect(), key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running, row["_first"]))
        running += row["_n"]
    if not offsets:
        return ordered.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("long"))
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset long, _first long")
    numbered = ordered.join(F.broadcast(offset_df), "_pid") \
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
    return numbered.drop("_pid", "_mid", "_offset", "_first")



def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    A reliable checkpoint of an uncached plan computes it twice (once to count,
    once to write); persisting first makes the write read the cached blocks,
    which are released once the checkpoint files exist.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    saved = cached.checkpoint()
    cached.unpersist()
    return saved


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files, cached rows and checkpoints of tables that nothing refers to any more.

    Spark does so once the driver has collected its garbage.  Left alone that may take until its heap is
    full, while a job of many steps fills the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def save_and_reread(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Unlike a checkpoint, the table read back has a known size, so Spark itself
    decides by its threshold whether a join may broadcast it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
