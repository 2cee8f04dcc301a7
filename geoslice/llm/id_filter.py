"""Select long rows by a table of ids without shuffling the rows that don't matter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of the filter that every executor gets: 8 MB, whatever the number of ids.
FILTER_BITS = 1 << 26


def _slot(ids: Column) -> Column:
    return F.pmod(F.xxhash64(ids), F.lit(FILTER_BITS)) + 1


def _marked(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``rows`` with ``_maybe``: false only if the row's id is certainly not among ``ids``."""
    slot = _slot(F.col(id_col))
    bits = ids.select(_slot(F.col(id_col)).alias("_slot")).groupBy(F.bitmap_bucket_number("_slot").alias("_bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_bucket", "left") \
        .withColumn("_maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")


def rows_among(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The ``rows`` whose id is in ``ids`` (one column ``id_col``); a null id never is."""
    return _marked(rows, ids, id_col).where("_maybe").drop("_maybe").join(ids, id_col, "left_semi").select(*rows.columns)


def rows_except(rows: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The ``rows`` whose id is not in ``ids``; only rows that may be are shuffled to make sure."""
    marked = _marked(rows, ids, id_col)
    doubtful = marked.where("_maybe").drop("_maybe").join(ids, id_col, "left_anti")
    return marked.where("not _maybe").select(*rows.columns).unionByName(doubtful.select(*rows.columns))
