"""Column expressions on the words of whole texts, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of characters other than space, tab, newline, U+000B, U+000C and carriage return.
SPACES = "[\\x20\\x09-\\x0D]+"
A_WORD = "[^\\x20\\x09-\\x0D]"


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def word_hashes(words: Column) -> Column:
    """A 64-bit hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def paired_hashes(hashes: Column, gap: int) -> Column:
    """Hash of every element with the one ``gap`` places on; ``gap`` elements fewer than ``hashes``.

    Pairs of pairs cover windows of 4, 8, ... words in one short pass each.
    """
    size = F.greatest(F.size(hashes) - gap, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), size), F.slice(hashes, F.lit(gap + 1), size), lambda a, b: F.xxhash64(a, b))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")
