"""Exact near-duplicate groups: a set-similarity join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  In any fixed order of shingles, two linked sets share one within
their first ``n - ceil(t * n) + 1`` shingles (the prefix), so only prefixes are
joined.  The order puts rare shingles first, so that passages which many texts
share hardly ever take part.  It needs no exact frequencies, only the same order for all
texts: shingles are counted by hash in a table of cells, which grows with the corpus up
to a size that every task can hold.  A text whose prefix has only shingles of
its own leaves at once.

Texts with equal sets are one node.  Groups may hold any number of nodes, so
pairs are not enumerated within them: nodes are first compared with a few leaders
per prefix shingle, all in one go, and only nodes that are then still in
different groups are compared with each other.  No link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.llm.id_filter import rows_among
from geoslice.llm.shingles import SHINGLE_WORDS, mix, shingle_sets
from geoslice.operators.common import cut_lineage, free_unused
from geoslice.operators.components import connected_components
from geoslice.session import checkpoint_dir

# Cells by which shingles are ordered: one for this many bytes of text, within bounds of 1 to 64 MB.
BYTES_PER_CELL = 256
CELL_BITS = (20, 26)
# Text counted by one task at least, unless cores would idle: each task sends a count for almost every cell.
TASK_BYTES = 1 << 28
# Cells travel in ranges of this many.
RANGE_BITS = 16
# Classes by which the suffix filter bounds the overlap of two sets.
CLASSES = 256
# A class of this size may hold more.
FULL_CLASS = 32767
# Leaders of a shingle, with which nodes are compared before groups are compared with each other.
LEADERS = 3


def _prefix_length(n: int, percent: int) -> int:
    return n - (percent * n + 99) // 100 + 1 if n else 0


def _set_key(shingles: np.ndarray) -> int:
    return int(mix(shingles ^ np.uint64(0x5BD1E9955BD1E995)).sum(dtype=np.uint64).astype(np.int64)) if len(shingles) else 0


def _describe(words: int):
    """Per text: id, the number to look it up by, size and key of its set, and sizes of its classes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, classes = [], [], []
            for s in shingle_sets(batch.column(2), words):
                sizes.append(len(s))
                keys.append(_set_key(s))
                classes.append(np.minimum(np.bincount((s & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES),
                                          FULL_CLASS).astype(np.int16))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(classes, pa.list_(pa.int16()))], ["id", "look", "n", "key", "classes"])
    return run


def _count_cells(words: int, cells: int):
    """How many shingles of a task's texts fall into each cell, in ranges of cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, size = np.zeros(cells, np.uint32), [], 0
        for batch in batches:
            for s in shingle_sets(batch.column(0), words):
                waiting.append((s & np.uint64(cells - 1)).astype(np.int64))
                size += len(s)
                if size > cells:
                    counts += np.bincount(np.concatenate(waiting), minlength=cells).astype(np.uint32)
                    waiting, size = [], 0
        if size:
            counts += np.bincount(np.concatenate(waiting), minlength=cells).astype(np.uint32)
        for k, part in enumerate(counts.reshape(-1, 1 << RANGE_BITS)):
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part.tobytes()])], ["part", "counts"])
    return run


def _add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum counts of equal ranges, which follow each other, and keep them as eighths of a doubling in one byte."""
    def result():
        levels = (8 * np.log2(1.0 + total)).astype(np.uint8)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([levels.tobytes()])], ["part", "levels"])
    part = total = None
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
            if k != part:
                if part is not None:
                    yield result()
                part, total = k, np.zeros(1 << RANGE_BITS, np.uint64)
            total += values
    if part is not None:
        yield result()


def shingle_levels(docs: DataFrame, words: int) -> np.ndarray:
    """A level for each cell that rises with the number of shingles in it, over the whole column ``text``; 64 MB at most."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(size // BYTES_PER_CELL).bit_length(), CELL_BITS[0]), CELL_BITS[1])
    tasks = max(2 * docs.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    counted = docs.select("text").coalesce(tasks).mapInArrow(_count_cells(words, 1 << bits), "part int, counts binary")
    added = counted.repartition("part").sortWithinPartitions("part").mapInArrow(_add_cells, "part int, levels binary")
    levels = np.zeros((1 << bits - RANGE_BITS, 1 << RANGE_BITS), np.uint8)
    for row in added.collect():
        levels[row.part] = np.frombuffer(row.levels, np.uint8)
    return levels.reshape(-1)


def _postings(words: int, percent: int, shared_levels):
    """The shingles in each text's prefix with their places in the order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared_levels.value
        mask = np.uint64(len(levels) - 1)
        for batch in batches:
            keys, tokens, places = [], [], []
            for s in shingle_sets(batch.column(0), words):
                # Shingles of one level stay in the order of their hashes.
                prefix = s[np.argsort(levels[s & mask], kind="stable")[:_prefix_length(len(s), percent)]]
                tokens.append(prefix)
                keys.append(np.full(len(prefix), _set_key(s), np.int64))
                places.append(np.arange(len(prefix), dtype=np.int32))
            if tokens:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in ([t.view(np.int64) for t in tokens], keys, places)],
                                                 ["token", "key", "i"])
    return run


def _own_texts(words: int):
    """Keep the texts whose set is that of the key beside them, for ids that come with several texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_set_key(s) for s in shingle_sets(batch.column(1), words)]
            yield batch.filter(pa.array([k == own for k, own in zip(keys, batch.column(0).to_pylist())], pa.bool_()))
    return run


def _verify(words: int, percent: int):
    """Keep the pairs whose texts link; each text's set is made once per run of equal neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a = batch.column(0).to_pylist()
            linked, known, last = [], None, None
            for i, right in enumerate(shingle_sets(batch.column(3), words)):
                if known != a[i]:
                    known, last = a[i], next(shingle_sets(batch.column(2).slice(i, 1), words))
                shared = len(np.intersect1d(last, right, assume_unique=True))
                linked.append(100 * shared >= percent * (len(last) + len(right) - shared))
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])
    return run


def _length_fits(percent: int):
    return (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))


def _position_fits(percent: int):
    """The first shared shingle and all that can follow it suffice for the overlap needed."""
    return (100 + percent) * F.least(F.col("na") - F.col("ia"), F.col("nb") - F.col("ib")) \
        >= percent * (F.col("na") + F.col("nb"))


def _suffix_fits(percent: int):
    """Two sets share no more of a class than the smaller one holds; two full classes may share anything."""
    def shared(x: Column, y: Column) -> Column:
        return F.when(F.least(x, y) < FULL_CLASS, F.least(x, y).cast("long")).otherwise(F.least("na", "nb"))
    most = F.aggregate(F.zip_with("ca", "cb", shared), F.lit(0).cast("long"), lambda s, x: s + x)
    return (100 + percent) * most >= percent * (F.col("na") + F.col("nb"))


def link_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = SHINGLE_WORDS, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets link, directly or through others.

    Words are runs of characters other than space and U+0009-U+000D, with A-Z
    lower-cased; a text of fewer than ``words`` words is one shingle.  Two texts
    link when ``100 * shared >= percent * union``.  Null, empty and blank texts
    have no shingle and link with nothing.  Rows that repeat an id are grouped
    by their own texts; a null id groups like any other and is never the
    smallest unless alone.  Other columns are ignored, whatever their names.

    Returns per row ``<id_col>, n_shingles, component_id`` (the group's smallest id).
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    # Texts are looked up by a hash of the id; those without an id by a hash of their own.
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .select("id", F.when(F.col("id").isNotNull(), F.xxhash64("id")).otherwise(F.xxhash64("text")).alias("look"), "text")
    id_type = docs.schema["id"].dataType.simpleString()
    described = cut_lineage(docs.mapInArrow(_describe(words), f"id {id_type}, look long, n long, key long, classes array<smallint>"))
    nodes = described.where("n > 0").groupBy("key").agg(F.min("id").alias("id"), F.min("look").alias("look"), F.min("n").alias("n"))

    levels = spark.sparkContext.broadcast(shingle_levels(docs, words))
    postings = docs.select("text").mapInArrow(_postings(words, percent, levels), "token long, key long, i int")
    frequent = postings.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1").select("token")
    # Copies of a text fall together before rows meet by text.
    members = cut_lineage(postings.join(frequent, "token").distinct().join(nodes.select("key", "n"), "key"))
    free_unused(spark)

    def checked(pairs: DataFrame) -> DataFrame:
        """Links among candidate pairs ``a, b`` of node keys: suffix filter, then the texts, once per pair."""
        side = described.where("n > 0").dropDuplicates(["key"]).select("key", "n", "classes")
        first = side.toDF("a", "na", "ca")
        second = side.toDF("b", "nb", "cb")
        likely = cut_lineage(pairs.distinct().join(first, "a").join(second, "b").where(_suffix_fits(percent)).select("a", "b"))
        wanted = likely.select(F.col("a").alias("key")).unionByName(likely.select(F.col("b").alias("key"))).distinct() \
            .join(nodes, "key").select("key", "look")
        texts = rows_among(docs, wanted.select("look").distinct(), "look").join(wanted, "look").select("key", "text")
        # One copy of each text is enough, however many rows hold it.
        texts = cut_lineage(texts.mapInArrow(_own_texts(words), "key long, text string").groupBy("key").agg(F.first("text").alias("text")))
        with_texts = likely.join(texts.toDF("b", "tb"), "b").join(texts.toDF("a", "ta"), "a").select("a", "b", "ta", "tb")
        linked = cut_lineage(with_texts.mapInArrow(_verify(words, percent), "a long, b long"))
        del likely, wanted, texts, with_texts
        free_unused(spark)
        return linked

    # Sets of similar sizes share leaders, so that the length filter spares most of them.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent)))
    banded = members.withColumn("band", band)
    leaders = banded.groupBy("token", "band") \
        .agg(F.array(*[F.min(F.struct(F.xxhash64("key", F.lit(turn)).alias("h"), "key", "n", "i")) for turn in range(LEADERS)]).alias("l"),
             F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high") \
        .select("token", "band", F.explode(F.array_distinct(F.transform("l", lambda x: x.dropFields("h")))).alias("l")) \
        .select("token", "band", F.col("l.key").alias("a"), F.col("l.n").alias("na"), F.col("l.i").alias("ia"))
    sized = banded.select("token", "band", F.col("key").alias("b"), F.col("n").alias("nb"), F.col("i").alias("ib"))
    # Two leaders meet each other twice.
    stars = checked(sized.join(leaders, ["token", "band"]).where("a <> b").where(_length_fits(percent) & _position_fits(percent))
                    .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))
    groups = connected_components(stars, "a", "b")
    placed = cut_lineage(members.join(groups.withColumnRenamed("node", "key"), "key", "left")
                         .withColumn("g", F.coalesce("component", "key")).drop("component"))
    mixed = placed.groupBy("token").agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low <> high").select("token")
    per_group = placed.join(mixed, "token").groupBy("token", "g") \
        .agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("i").alias("first"))
    left = per_group.toDF("token", "ga", "la", "ha", "fa")
    right = per_group.toDF("token", "gb", "lb", "hb", "fb")
    # Two groups meet at a shingle only where some of their sizes and places pass the filters.
    meet = left.join(right, "token").where("ga < gb") \
        .where((100 * F.col("ha") >= percent * F.col("lb")) & (100 * F.col("hb") >= percent * F.col("la"))) \
        .where((100 + percent) * F.least(F.col("ha") - F.col("fa"), F.col("hb") - F.col("fb")) >= percent * (F.col("la") + F.col("lb"))) \
        .select("token", "ga", "gb", "lb", "hb", "fb")
    a = placed.select("token", F.col("g").alias("ga"), F.col("key").alias("a"), F.col("n").alias("na"), F.col("i").alias("ia"))
    b = placed.select("token", F.col("g").alias("gb"), F.col("key").alias("b"), F.col("n").alias("nb"), F.col("i").alias("ib"))
    # So a node stands for itself only at groups that may hold a match for it.
    able = meet.join(a, ["token", "ga"]).where((100 * F.col("na") >= percent * F.col("lb")) & (100 * F.col("hb") >= percent * F.col("na"))) \
        .where((100 + percent) * F.least(F.col("na") - F.col("ia"), F.col("hb") - F.col("fb")) >= percent * (F.col("na") + F.col("lb")))
    across = checked(able.select("token", "gb", "a", "na", "ia").join(b, ["token", "gb"])
                     .where(_length_fits(percent) & _position_fits(percent)).select("a", "b"))

    linked = connected_components(stars.unionByName(across), "a", "b").withColumnRenamed("node", "key")
    named = nodes.select("key", "id").join(linked, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_key = named.join(smallest, "component").select("key", "component_id")
    return described.select("id", "n", "key").join(of_key, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
