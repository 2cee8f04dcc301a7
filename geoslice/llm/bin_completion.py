"""Pack documents into training sequences of fixed length with little padding.

Only the numbers of pieces per length matter for the packing, and there are at
most as many lengths as a sequence has tokens.  That small table is solved by
bin completion: the longest piece left opens a sequence, the fillings around it
are searched, and the best one is repeated as often as its pieces last.  That is
the incumbent.  Where it needs more sequences than the tokens alone, its last sequences are packed anew by branch and bound:
all undominated fillings are tried in turn, as long as what they waste leaves a chance to save a sequence.  Spark
tokenizes the texts, numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslice.llm.token_ids import word_tokenizer
from geoslice.operators.common import cut_lineage
from geoslice.session import checkpoint_dir

CAPACITY = 2048
# Partial fillings examined one by one; where that doesn't settle the best, a table of all sums does.
LISTED_FILLINGS = 20_000
# The last sequences of the incumbent that are packed anew together, and the steps after which the incumbent stays.
TAIL = 30
STEPS = 200_000


def _fullest(gap: int, counts: dict[int, int]) -> list[int]:
    """Lengths that leave the least of ``gap`` unused, from the set of all sums that can be reached, one bit each."""
    sizes, reached, fits = [s for s in counts if s <= gap and counts[s]], [1], (1 << gap + 1) - 1
    for size in sizes:
        sums, left, times = reached[-1], min(counts[size], gap // size), 1
        while left:
            times = min(times, left)
            sums |= sums << size * times & fits
            left, times = left - times, 2 * times
        reached.append(sums)
    total, chosen = reached[-1].bit_length() - 1, []
    for size, before in zip(sizes[::-1], reached[-2::-1]):
        while not before >> total & 1:
            total -= size
            chosen.append(size)
    return chosen


def _best_filling(gap: int, lengths: list[int], counts: dict[int, int]) -> list[int]:
    """Lengths that leave the least of ``gap`` unused, from ``counts`` (``lengths`` are its keys, ascending).

    Depth first, longest pieces first, so the first leaf is the best-fit filling
    and the incumbent.  A branch ends when nothing more fits; fillings that
    another piece would still fit into are dominated and never count.
    """
    best, least, seen = [], gap, 0
    # A node is the gap left, the longest piece allowed next, and what was chosen.
    stack = [(gap, gap, ())]
    while stack and least:
        left, longest, chosen = stack.pop()
        seen += 1
        if left < least:
            best, least = list(chosen), left
        if seen > LISTED_FILLINGS:
            return _fullest(gap, counts)
        if left <= longest and counts.get(left, 0) > chosen.count(left):
            return [*chosen, left]
        at = bisect_right(lengths, min(left, longest)) - 1
        while at >= 0 and counts[lengths[at]] <= chosen.count(lengths[at]):
            at -= 1
        if at < 0:
            continue
        size = lengths[at]
        if at and size > 1:
            stack.append((left, size - 1, chosen))  # the same gap without this length
        stack.append((left - size, size, (*chosen, size)))
    return best


def _incumbent(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns that use every piece once, each with the best filling around the longest piece left."""
    counts = {size: n for size, n in counts.items() if n}
    lengths, patterns = sorted(counts), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        pattern = {longest: 1}
        for size in _best_filling(capacity - longest, lengths, counts) if longest < capacity else []:
            pattern[size] = pattern.get(size, 0) + 1
        counts[longest] += 1
        times = min(counts[size] // n for size, n in pattern.items())
        for size, n in pattern.items():
            counts[size] -= n * times
            if not counts[size]:
                lengths.remove(size)
        patterns.append((pattern, times))
    return patterns


def _fillings(gap: int, sizes: list[int], counts: dict[int, int], waste: int, start: int = 0) -> Iterator[tuple[int, ...]]:
    """All fillings of ``gap`` that no further piece fits into and that leave ``waste`` at most, longest pieces first.

    While one is given out, ``counts`` lacks its pieces.  ``sizes`` are descending.
    """
    for i in range(start, len(sizes)):
        size = sizes[i]
        if size <= gap and counts[size]:
            counts[size] -= 1
            for rest in _fillings(gap - size, sizes, counts, waste, i):
                yield size, *rest
            counts[size] += 1
    if gap <= waste and not any(counts[s] and s <= gap for s in sizes):
        yield ()


def _pack_within(bins: int, counts: dict[int, int], capacity: int) -> list[tuple[int, ...]] | None:
    """Fillings of at most ``bins`` sequences with all pieces, or None if there are none or they aren't found in time."""
    sizes, failed, steps = sorted(counts, reverse=True), {}, 0

    def search(waste: int) -> list[tuple[int, ...]] | None:
        nonlocal steps
        longest = next((s for s in sizes if counts[s]), None)
        if longest is None:
            return []
        state = tuple(counts.values())
        if failed.get(state, -1) >= waste or steps > STEPS:
            return None
        counts[longest] -= 1
        for rest in _fillings(capacity - longest, sizes, counts, waste):
            steps += 1
            if (found := search(waste - capacity + longest + sum(rest))) is not None:
                return [(longest, *rest), *found]
            if steps > STEPS:
                return None
        counts[longest] += 1
        failed[state] = waste
        return None
    return search(bins * capacity - sum(s * n for s, n in counts.items()))


def complete_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({length: pieces per sequence}, sequences)`` that use every piece once, in few sequences."""
    patterns = _incumbent(counts, capacity)
    if sum(times for _, times in patterns) <= -(-sum(s * n for s, n in counts.items()) // capacity):
        return patterns
    tail: list[dict[int, int]] = []
    while patterns and len(tail) < TAIL:
        pattern, times = patterns.pop()
        taken = min(times, TAIL - len(tail))
        tail += [pattern] * taken
        if times > taken:
            patterns.append((pattern, times - taken))
    while True:
        pieces = Counter()
        for pattern in tail:
            pieces.update(pattern)
        found = _pack_within(len(tail) - 1, dict(pieces), capacity)
        if found is None:
            return patterns + [(pattern, 1) for pattern in tail]
        tail = [dict(Counter(filling)) for filling in found]


def _pieces(tokenizer: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            rows: list[list] = [[], [], [], [], []]
            for i, ids in enumerate(encoder.encode_all(batch.column(1))):
                ids += b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    for column, value in zip(rows, (i, piece, at // 4, len(part) // 4, zlib.crc32(part))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows[0], pa.int64())), pa.array(rows[1], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in rows[2:])], ["id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """Place every document, as token ids and a closing 0, into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that drops white space; by
    default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names.  Only
    documents longer than a sequence are cut.  Null and empty texts are the
    closing 0 alone; repeated rows are packed each.

    Returns per piece ``<id_col>, piece, start, length, ids_crc32, sequence_id,
    offset``; a sequence's pieces follow each other without gaps from 0.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {chosen.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    # Written once: the numbering below relies on the same partitions and order each time.
    pieces = cut_lineage(chosen.mapInArrow(_pieces(tokenizer, capacity), schema)) \
        .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    # At most ``capacity`` rows, however many documents there are.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in complete_bins(counts, capacity):
        offset = 0
        for size, n in pattern.items():
            places.append((size, used[size], used[size] + n * times, n, sequence, offset))
            used[size] += n * times
            offset += n * size
        sequence += times
    # Each pattern uses up a length, so the places stay under capacity times its distinct lengths.
    table = spark.createDataFrame(places, "size long, low long, high long, each long, first_sequence long, first_offset long")
    number = F.col("first") + F.row_number().over(Window.partitionBy("part", "length").orderBy("row")) - 1
    numbered = pieces.join(first, ["part", "length"]).withColumn("number", number)
    turn = F.col("number") - F.col("low")
    return numbered.join(F.broadcast(table), (F.col("length") == F.col("size")) & (F.col("number") >= F.col("low"))
                         & (F.col("number") < F.col("high"))).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + (turn % F.col("each")) * F.col("length")).alias("offset"))
