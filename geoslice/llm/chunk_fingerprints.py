"""Document fingerprints by content-defined chunking.

A rolling gear hash over the last 32 bytes decides where a text is cut, so an
insertion moves the cuts near it and no others.  A fingerprint is the set of the
chunks' digests with their lengths.  Two fingerprints are compared by the length
of the chunks they share.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A chunk has 32 to 512 bytes.  Cuts are rarer before the usual length than after it, which narrows the lengths.
LEAST, USUAL, MOST = 32, 96, 512
_RARE, _OFTEN = np.uint32(0xFE000000), np.uint32(0xF8000000)
_GEAR = np.random.default_rng(96).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end."""
    size = len(data)
    if size <= LEAST:
        return [size] if size else []
    rolling = _GEAR[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8, 16):  # sums of 2, 4, ... 32 shifted gears
        rolling[shift:] += rolling[:-shift] << np.uint32(shift)
    often = np.flatnonzero((rolling & _OFTEN) == 0)
    rare = (rolling[often] & _RARE) == 0
    ends, start = [], 0
    for at, strict in zip((often + 1).tolist(), rare.tolist()):
        while at - start > MOST:
            start += MOST
            ends.append(start)
        length = at - start
        if length >= USUAL or (strict and length >= LEAST):
            start = at
            ends.append(at)
    while size - start > MOST:
        start += MOST
        ends.append(start)
    if start < size:
        ends.append(size)
    return ends


def fingerprint(text: str) -> dict[str, int]:
    """Digest and length in bytes of each distinct chunk of ``text``."""
    data, start, chunks = text.encode(), 0, {}
    for end in chunk_ends(data):
        chunks[hashlib.blake2b(data[start:end], digest_size=8).hexdigest()] = end - start
        start = end
    return chunks


def containment(one: dict[str, int], other: dict[str, int]) -> float:
    """Share of the longer fingerprint, by length, that both hold; 1 for two empty ones."""
    longer = max(sum(one.values()), sum(other.values()))
    return sum(size for digest, size in one.items() if digest in other) / longer if longer else 1.0


def as_text(chunks: dict[str, int]) -> str:
    """A fingerprint as sorted ``digest:length`` parts; equal texts give equal strings."""
    return ",".join(f"{digest}:{size}" for digest, size in sorted(chunks.items()))


def in_order_with_next(docs: DataFrame, id_col: str, text_col: str, parts: int) -> DataFrame:
    """Deal ``id, text`` by descending id over ``parts`` partitions, each sorted, with the row that follows its last.

    Cuts are existing ids, at most one per partition.  The first document after
    each cut also goes to the partition before it, marked ``borrowed``; after the
    last document comes the first one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.coalesce(F.col(id_col).cast("long"), F.lit(-1 << 63)).alias("key"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    found = rows.agg(F.max("key").alias("top"), F.percentile_approx("key", shares, 100 * parts).alias("cuts")).first()
    top, cuts = found["top"], sorted({*(found["cuts"] or [])} - {found["top"]}, reverse=True)
    # Part 0 has the ids above the first cut, part k those from the k-th cut down to the next.
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda c: F.col("key") <= c))
    before = F.when(F.col("key") == top, len(cuts)).when(F.col("key").isin(cuts), part - 1)
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(0).alias("borrowed")),
                                     F.when(before.isNotNull(), F.struct(before.alias("part"), F.lit(1).alias("borrowed")))))
    return rows.select("id", "text", "key", F.inline(places)).repartitionById(len(cuts) + 1, "part") \
        .sortWithinPartitions("borrowed", F.col("key").desc(), "text").select("id", "text", "borrowed")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text against the next one and against itself with its second half replaced by the next one's start."""
    waiting: deque = deque(maxlen=1)
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = None
    for batch in batches:
        kind = batch.schema.field(0).type
        out = []
        for key, value, borrowed in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            text = value.as_py()
            own = None
            if waiting:
                last, words, marks = waiting.pop()
                half = len(words) // 2
                edited = words[:len(words) - half] + text[:half]
                own, changed = fingerprint(text), fingerprint(edited)
                out.append((last, len(words), hashlib.sha256(edited.encode()).hexdigest(), as_text(marks), as_text(changed),
                            containment(marks, changed), containment(marks, own)))
            if borrowed:
                break
            waiting.append((key, text, own if own is not None else fingerprint(text)))
        if out:
            types = [kind, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how well the method finds them alike.

    The edited version keeps the first half of a text and goes on with the start
    of the next document by descending id (after the last: the first).  Null
    texts count as empty; rows with equal ids follow each other by text; a null
    id comes last.  ``id_col`` holds integers.

    Returns ``<id_col>, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    return in_order_with_next(docs, id_col, text_col, parts).mapInArrow(
        _compare, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double").withColumnRenamed("id", id_col)
