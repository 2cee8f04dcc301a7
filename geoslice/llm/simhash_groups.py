"""Near duplicates by fingerprint: SimHash values that differ in few bits, found through a covering code.

Of two 64-bit fingerprints with three or fewer differing bits, one of the two
halves differs in one bit at most.  The anchors of a half are the words of the
perfect Hamming code of length 31: every value lies within one bit of exactly
one anchor, its home.  A value one bit further away lies within two bits of the
same anchor.  So each fingerprint visits all anchors within two bits (16 at
most), and is compared there with those at home.

Anchors that are home to far more fingerprints than others would cost the square of
their number.  Fingerprints there are grouped by the 64-bit values near them instead:
if two differ in three bits, some value is one bit from one and two from the
other, and all that come within two bits of a value link to one that comes
within one bit.  That costs a fixed number of rows for each fingerprint.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoslice.operators.common import cut_lineage
from geoslice.operators.components import connected_components
from geoslice.session import checkpoint_dir

SHINGLE_WORDS = 3
SEED = 42
# The distance at which fingerprints link; the two halves and the code's radius are chosen for it.
MAX_BITS = 3
# Fingerprints at one home, beyond four times the mean of a random corpus, from which they are grouped by near values.
CROWD = 1000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
# Long texts are read in blocks of about this many bytes.
BLOCK_BYTES = 1 << 22

# Bits of a half that each check of the Hamming code covers; bit positions count from 1.
_CHECKS = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
# By result of the checks: the bits to flip to reach each anchor within two bits, the home first.
_STEPS = [[0]] + [[1 << (s - 1)] + [(1 << (p - 1)) | (1 << ((p ^ s) - 1)) for p in range(1, 32) if p < p ^ s] for s in range(1, 32)]


def _word_blocks(text: str | None) -> Iterator[list[bytes]]:
    data = (text or "").encode().translate(_LOWER)
    at = 0
    while at < len(data):
        cut = _SPACE.search(data, at + BLOCK_BYTES)
        to = cut.start() if cut else len(data)
        yield data[at:to].split()
        at = to


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number: each bit as in most of its shingles' hashes."""
    total, ones, rest = 0, np.zeros(64, np.int64), []
    for block in _word_blocks(text):
        rest += block
        if len(rest) >= words:
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(rest[i:i + words]), SEED) for i in range(len(rest) - words + 1)], "<u8")
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
            rest = rest[len(rest) - words + 1:]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(rest), SEED) if rest else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["id", "fp"])
    return run


def _syndrome(half: Column) -> Column:
    bits = [F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))) % 2, k) for k, mask in enumerate(_CHECKS)]
    return bits[0] + bits[1] + bits[2] + bits[3] + bits[4]


def _at_anchors(prints: DataFrame) -> DataFrame:
    """Each fingerprint (``fp``) at every anchor within two bits of either half: ``half, anchor, fp, home``."""
    # A half has 32 bits; its lowest isn't looked at.
    halves = [F.struct(F.lit(n).alias("half"), F.shiftrightunsigned("fp", by).bitwiseAND(F.lit(0x7FFFFFFF)).alias("value"))
              for n, by in enumerate((1, 33))]
    steps = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _STEPS])
    return prints.select("fp", F.inline(F.array(*halves))) \
        .select("fp", "half", "value", F.posexplode(F.get(steps, _syndrome(F.col("value")))).alias("n", "flip")) \
        .select("half", F.col("value").bitwiseXOR(F.col("flip")).alias("anchor"), "fp", (F.col("n") == 0).alias("home"))


def _links_by_near_values(prints: DataFrame) -> DataFrame:
    """Enough links ``a, b`` to connect all of ``prints`` that differ in up to three bits, without comparing pairs."""
    signed = np.array([sum(1 << b for b in bits) for k in range(3) for bits in combinations(range(64), k)], np.uint64).view(np.int64)
    flips = prints.sparkSession.createDataFrame([(signed.tolist(),)], "flips array<long>")
    near = prints.crossJoin(F.broadcast(flips)).select("fp", F.explode("flips").alias("flip")) \
        .select(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"), "fp", (F.bit_count("flip") <= 1).alias("close"))
    # No value has more than 2,081 fingerprints within two bits.
    return near.groupBy("value").agg(F.min(F.when(F.col("close"), F.col("fp"))).alias("a"), F.collect_set("fp").alias("all")) \
        .where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def fingerprint_links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints (``fp``) differing in up to three bits."""
    placed = _at_anchors(prints)
    share = prints.count() * 4 // 2 ** 26
    crowded = cut_lineage(placed.where("home").groupBy("half", "anchor").count().where(F.col("count") > crowd + share).select("half", "anchor"))
    visits, homes = placed, placed.where("home")
    links = None
    if crowded.limit(1).count():
        links = _links_by_near_values(placed.join(crowded, ["half", "anchor"]).select("fp").distinct())
        visits = placed.join(crowded, ["half", "anchor"], "left_anti")
    differ = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = visits.select("half", "anchor", F.col("fp").alias("a")).join(homes.select("half", "anchor", F.col("fp").alias("b")), ["half", "anchor"]) \
        .where((F.col("a") != F.col("b")) & (differ <= MAX_BITS)).select("a", "b")
    return found if links is None else found.unionByName(links)


def group_by_simhash(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     words: int = SHINGLE_WORDS, crowd: int = CROWD) -> DataFrame:
    """Group documents whose fingerprints differ in up to three bits, directly or through others.

    Words are runs of characters other than space and U+0009-U+000D, with A-Z
    lower-cased; a text of fewer than ``words`` words is one shingle.  Null,
    empty and blank texts have fingerprint zero and link like any other.  Rows
    that repeat an id are grouped by their own texts; a null id groups like any
    other and is never the smallest unless all are null.  Other columns are ignored.

    Returns per row ``<id_col>, fp, component_id`` (the group's smallest id).
    """
    checkpoint_dir(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    described = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                            .mapInArrow(_fingerprints(words), f"id {kind}, fp long"))
    prints = cut_lineage(described.groupBy("fp").agg(F.min("id").alias("id")))
    groups = connected_components(fingerprint_links(prints.select("fp"), crowd), "a", "b").withColumnRenamed("node", "fp")
    named = prints.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_print = named.join(smallest, "component").select("fp", "component_id")
    return described.join(of_print, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
