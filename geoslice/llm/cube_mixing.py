"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source gets the same expected number of copies, the
source's target over its size.  Whole copies are certain; the fraction left is an
inclusion probability, to be rounded to 0 or 1 so that the source's words and
documents keep their totals.  A point of fractions moves along directions that
leave both totals unchanged until a coordinate reaches 0 or 1.  Blocks of
documents do this in parallel; each leaves at most two fractions, which meet in
fewer blocks, until one small block per source is left to be landed.
"""

from __future__ import annotations

import hashlib
import random

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslice.llm.words import word_count
from geoslice.operators.common import cut_lineage, save_and_reread
from geoslice.session import checkpoint_dir

# Documents per block on average; a block is the unit of parallel work and fits in memory many times over.
BLOCK = 4096
STATE = "s int, id string, size long, p double, block long"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source, source_size, target, s`` with ``s`` numbering the sources.

    ``sizes`` has a row per source.  In order of code points, null last, the
    sources take turns at ``weights`` and divide ``share`` times all words in
    proportion.  No target exceeds ``most`` times its source: what is over is
    divided among the others again.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("s"), F.lit(len(weights))) + 1)
    ranked = sizes.withColumn("s", F.row_number().over(by_name) - 1).withColumn("w", weight) \
        .withColumn("cap", most * F.col("source_size"))
    # Sources fill up in order of cap over weight; the level is what the others then get per unit of weight.
    order = Window.orderBy(F.col("cap") / F.col("w"), "s")
    everything = Window.partitionBy()
    left = ranked.withColumn("full", F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        .withColumn("open", F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))) \
        .withColumn("level", (share * F.sum("source_size").over(everything) - F.col("full")) / F.col("open"))
    level = F.min(F.when(F.col("level") * F.col("w") <= F.col("cap"), F.struct(F.col("cap") / F.col("w"), "s", "level"))).over(everything)
    return left.withColumn("at", level["level"]).select(
        "source", "source_size", F.when(F.col("at").isNull(), F.col("cap"))
        .otherwise(F.least("cap", F.col("at") * F.col("w"))).alias("target"), "s")


def _draw(*parts) -> float:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=7).digest()) / (1 << 56)


def _move(units: list[list], rng: random.Random) -> bool:
    """Move two or three fractions without changing their number of documents or words until one is 0 or 1."""
    if len(units) == 3 and len({u[1] for u in units}) > 1:
        a, b, c = (u[1] for u in units)
        direction = (c - b, a - c, b - a)
    elif len(units) == 3 or units[0][1] == units[1][1]:
        direction = (1, -1, 0)[:len(units)]
    else:
        return False
    forth = min((1 - u[2]) / d if d > 0 else u[2] / -d for u, d in zip(units, direction) if d)
    back = min(u[2] / d if d > 0 else (1 - u[2]) / -d for u, d in zip(units, direction) if d)
    step = forth if rng.random() * (forth + back) < back else -back
    for u, d in zip(units, direction):
        u[2] += step * d
        if u[2] < 1e-9 or u[2] > 1 - 1e-9:
            u[2] = float(round(u[2]))
    return True


def flight(rows: pd.DataFrame) -> pd.DataFrame:
    """Round all fractions ``p`` of one block but the two of the smallest documents; the draws follow from the ids."""
    rows = rows.sort_values(["size", "id"], ascending=[False, True])
    units = [[i, size, p] for i, size, p in zip(range(len(rows)), rows["size"].tolist(), rows["p"].tolist())]
    rng = random.Random(_draw(len(rows), int(rows["s"].iloc[0]), rows["id"].iloc[0]))
    held: list[list] = []
    for unit in units:
        if 0 < unit[2] < 1:
            held.append(unit)
            if len(held) == 3:
                _move(held, rng)
                held = [u for u in held if 0 < u[2] < 1]
    if len(held) == 2:
        _move(held, rng)
    return rows.assign(p=[u[2] for u in units])


def _land(rows: pd.DataFrame) -> pd.DataFrame:
    """Round what is left of one source, largest first, each time to the side nearer to the words still due."""
    rows = flight(rows)
    due, out = 0.0, {}
    for i, size, p in sorted(zip(rows.index, rows["size"], rows["p"]), key=lambda r: (-r[1], r[0])):
        if 0 < p < 1:
            due += size * p
            out[i] = float(due >= size / 2)
            due -= size * out[i]
    return rows.assign(p=[out.get(i, p) for i, p in zip(rows.index, rows["p"])])


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns per row ``<id_col>, size, source_size, target, copies, taken``: words
    of the text (0 for null), of its source, the source's target, whole copies
    taken and their words.  Null is a source of its own.  Results depend only on
    ids, sizes and sources, so reruns agree.  Rows that repeat an id, size and
    source share one draw.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = cut_lineage(docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = save_and_reread(source_targets(totals.select("source", "source_size"), weights, share, most))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # One row per source, so the join needs no shuffle of documents while the sources are few.
    placed = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"]) \
        .withColumn("whole", F.floor(rate + 1e-12)).withColumn("p", F.greatest(rate - F.col("whole"), F.lit(0.0)))
    units = placed.where("p > 0 and size > 0").select(
        "s", F.coalesce(F.col("_id").cast("string"), F.lit("")).alias("id"), "size", "p").distinct()
    count = totals.agg(F.max("n")).first()[0] or 0
    blocks, settled = max(1, -(-count // BLOCK)), None
    while True:
        step = flight if blocks > 1 else _land
        moved = cut_lineage(units.withColumn("block", F.pmod(F.xxhash64("id", F.lit(blocks)), F.lit(blocks)))
                            .groupBy("s", "block").applyInPandas(step, STATE).drop("block"))
        done = moved.where("p in (0.0, 1.0)")
        settled = done if settled is None else settled.unionByName(done)
        if blocks == 1:
            break
        units = moved.where("p not in (0.0, 1.0)")
        blocks = -(-2 * blocks // BLOCK)
    chosen = settled.where("p = 1").select(F.col("s").alias("_s"), F.col("id").alias("_key"), F.col("size").alias("_size"), F.lit(1).alias("one"))
    key = F.coalesce(F.col("_id").cast("string"), F.lit(""))
    copies = (F.col("whole") + F.coalesce("one", F.lit(0))).cast("long")
    return placed.join(chosen, (F.col("s") == F.col("_s")) & (key == F.col("_key")) & (F.col("size") == F.col("_size")), "left") \
        .select(F.col("_id").alias(id_col), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
