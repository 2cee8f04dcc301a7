"""Validity slicing: cut each (country, slug) group into year ranges with a fixed set of regions.

The chain is ``normalize_validity -> validity_boundaries -> time_slices ->
slice_members -> sliced_regions``.  Boundaries and slices are tiny (a group has
a few dozen distinct years), so the slices table is broadcast after a size
check and every join against the region rows is a hash join on the group keys
with a range residual: no shuffle of the region rows at all, except where the
default mode must count versions per id and slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslice.operators.common import broadcast_if_bounded
from geoslice.schema import (ATTRIBUTE_OPEN_END, GROUP_KEYS, LAYER_ROW_COLUMNS, OPEN_END,
                             OPEN_START, SLICED_COLUMNS)

END_MODES = ("inclusive", "exclusive")


def _start(lo: int = OPEN_START):
    return F.coalesce(F.col("year_start"), F.lit(lo)).cast("int")


def _end(hi: int = OPEN_END):
    return F.coalesce(F.col("year_end"), F.lit(hi)).cast("int")


def normalize_validity(regions: DataFrame, lo: int = OPEN_START, hi: int = OPEN_END) -> DataFrame:
    """One row per source row with open validity bounds made explicit.

    Missing starts become ``lo`` and missing ends ``hi``; inverted and
    zero-length ranges are kept as they are.
    """
    return regions.select("region_id", "country", "node_type_slug",
                          _start(lo).alias("year_start"), _end(hi).alias("year_end"))


def validity_boundaries(regions: DataFrame) -> DataFrame:
    """Distinct boundary years of every group, from all starts and ends.

    Every row counts, including null ids, malformed geometry, inverted ranges and
    repeats.  Null country or slug values form their own groups.  The distinct is
    a partial-then-final hash aggregate, so only a few dozen rows per group and
    map task are shuffled whatever the skew.
    """
    norm = normalize_validity(regions)
    return (norm.select(*GROUP_KEYS, F.explode(F.array("year_start", "year_end")).alias("boundary"))
            .distinct())


def time_slices(boundaries: DataFrame) -> DataFrame:
    """Closed slices ``[b_i, b_{i+1} - 1]`` between consecutive boundaries of a group."""
    w = Window.partitionBy(*GROUP_KEYS).orderBy("boundary")
    return (boundaries
            .select(*GROUP_KEYS, F.col("boundary").alias("slice_start"),
                    (F.lead("boundary").over(w) - 1).alias("slice_end"))
            .where(F.col("slice_end").isNotNull()))


def group_slices(regions: DataFrame, broadcast_rows: int | None = None) -> DataFrame:
    """The slices of every group, counted and marked for broadcast when small enough."""
    slices = time_slices(validity_boundaries(regions))
    if broadcast_rows is None:
        return broadcast_if_bounded(slices)
    return broadcast_if_bounded(slices, broadcast_rows)


def _covering(rows: DataFrame, slices: DataFrame, end_mode: str, hi: int = OPEN_END) -> DataFrame:
    """Join rows to the slices of their group that they cover.

    The equality on both group keys keeps this a hash join (broadcast when the
    slices are small); the year test is a residual condition.
    """
    if end_mode not in END_MODES:
        raise ValueError(f"end_mode must be one of {END_MODES}")
    s = slices.alias("s")
    r = rows.alias("r")
    start = F.coalesce(F.col("r.year_start"), F.lit(OPEN_START))
    end = F.coalesce(F.col("r.year_end"), F.lit(hi))
    cond = ((F.col("r.country") == F.col("s.country"))
            & (F.col("r.node_type_slug") == F.col("s.node_type_slug"))
            & (start <= F.col("s.slice_start")))
    if end_mode == "inclusive":
        cond = cond & (end >= F.col("s.slice_end"))
    else:
        cond = cond & (end > F.col("s.slice_end"))
    return r.join(s, cond, "inner")


def slice_members(regions: DataFrame, end_mode: str = "inclusive",
                  slices: DataFrame | None = None) -> DataFrame:
    """Which versions belong to each slice of their group.

    Membership is containment of the slice in the normalised validity range.  In
    the default mode the end year is inclusive, so a version ending at E also
    covers the one-year slice [E, E] when E + 1 is a boundary; ``"exclusive"``
    treats the end year as exclusive.  Rows with a null id are members too and
    repeated rows give repeated members.
    """
    if slices is None:
        slices = group_slices(regions)
    narrow = regions.select("region_id", *GROUP_KEYS, "year_start", "year_end")
    joined = _covering(narrow, slices, end_mode)
    return joined.select(F.col("s.country").alias("country"),
                         F.col("s.node_type_slug").alias("node_type_slug"),
                         "s.slice_start", "s.slice_end", F.col("r.region_id").alias("region_id"))


def _sliced_projection(carry: tuple[str, ...] = ()) -> list:
    """Sliced row columns: slice years replace the version's, level becomes an integer string.

    ``carry`` names extra source columns (e.g. geometry checked once per
    version) passed through unchanged.
    """
    cols = []
    for c in SLICED_COLUMNS:
        if c == "year_start":
            cols.append(F.col("s.slice_start").alias("year_start"))
        elif c == "year_end":
            cols.append(F.col("s.slice_end").alias("year_end"))
        elif c == "level":
            # Truncate toward zero, then print as an integer ('3' from 3.9).
            cols.append(F.col("r.level").cast("long").cast("string").alias("level"))
        else:
            cols.append(F.col(f"r.{c}").alias(c))
    cols.extend(F.col(f"r.{c}").alias(c) for c in carry)
    return cols


def slices_of_ids(regions: DataFrame, slices: DataFrame | None = None) -> DataFrame:
    """Per id of a group, the ``slices`` it is in, each with ``copies``: how many of its versions cover it."""
    if slices is None:
        slices = group_slices(regions)
    keys = ["region_id", *GROUP_KEYS]
    covered = _covering(regions.where(F.col("region_id").isNotNull()).select(*keys, "year_start", "year_end"), slices, "inclusive")
    counted = covered.groupBy(*[F.col(f"r.{k}") for k in keys], "slice_start", "slice_end").agg(F.count(F.lit(1)).alias("copies"))
    return counted.groupBy(*keys).agg(F.collect_list(F.struct("slice_start", "slice_end", "copies")).alias("slices"))


def weighted_sliced_regions(regions: DataFrame, slices: DataFrame | None = None, carry: tuple[str, ...] = (),
                            prepare: Callable[[DataFrame], DataFrame] | None = None, of_ids: DataFrame | None = None) -> DataFrame:
    """Sliced rows of the default mode, each carrying ``copies``, its repeat count.

    With k versions of an id covering a slice (inclusive end, open end 10000),
    each version whose attributes qualify (open end 9999) appears k times.  The
    repeat count k is aggregated on ids and years alone.  Each source row then meets the few
    slices of its id once, and is copied to them last, so its geometry is never shuffled
    more than once.  Consumers that
    only count rows sum ``copies`` instead of materialising the repeats.

    ``prepare`` may change or add columns of the source rows (see ``carry``).  It runs on the rows that are copied
    and not where only ids and years are read, so costly work such as checking geometry is done once.
    ``of_ids`` is ``slices_of_ids``, for callers that need it more than once.
    """
    rows = regions.where(F.col("region_id").isNotNull())
    keys = ["region_id", *GROUP_KEYS]
    of_id = slices_of_ids(regions, slices) if of_ids is None else of_ids
    own = F.filter("slices", lambda s: (F.coalesce("year_start", F.lit(OPEN_START)) <= s["slice_start"])
                   & (F.coalesce("year_end", F.lit(ATTRIBUTE_OPEN_END)) >= s["slice_end"]))
    full = prepare(rows) if prepare else rows
    # The lists of slices are hashed: rows with geometry are too wide to broadcast or to sort.
    copied = full.join(of_id.hint("shuffle_hash") if prepare else of_id, keys).select(F.struct(*full.columns).alias("r"), F.explode(own).alias("s"))
    return copied.select(*_sliced_projection(carry), "s.copies")


def sliced_regions(regions: DataFrame, end_mode: str = "inclusive", dedupe: bool = False,
                   slices: DataFrame | None = None, carry: tuple[str, ...] = (),
                   prepare: Callable[[DataFrame], DataFrame] | None = None, of_ids: DataFrame | None = None) -> DataFrame:
    """The central table: every member version with its attributes, per slice.

    * default (``end_mode="inclusive"``, ``dedupe=False``): k versions of one id
      covering a slice give k*k rows, as the view's join-back does;
    * ``dedupe=True``: each member version once per slice (k rows);
    * ``end_mode="exclusive"``: members by exclusive end year, once each.

    Rows with a null id, country or slug never appear; slices without members
    produce nothing.  ``prepare`` and ``of_ids`` are those of ``weighted_sliced_regions``.
    """
    if end_mode == "inclusive" and not dedupe:
        weighted = weighted_sliced_regions(regions, slices, carry, prepare, of_ids)
        return (weighted.withColumn("_rep", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
                .select(*SLICED_COLUMNS, *carry))
    if slices is None:
        slices = group_slices(regions)
    rows = regions.where(F.col("region_id").isNotNull())
    covered = _covering(prepare(rows) if prepare else rows, slices, end_mode)
    return covered.select(*_sliced_projection(carry))


def select_layer(sliced: DataFrame, country: str, slug: str, year_start: int,
                 year_end: int) -> DataFrame:
    """Rows of one group whose slice contains the requested year range.

    Equal years give an as-of lookup; a range spanning two slices gives nothing.
    The equalities reach the scan as pushed filters.
    """
    return (sliced.where((F.col("country") == F.lit(country))
                         & (F.col("node_type_slug") == F.lit(slug))
                         & (F.col("year_start") <= F.lit(year_start))
                         & (F.col("year_end") >= F.lit(year_end)))
            .select(*LAYER_ROW_COLUMNS))


def layer_as_of_year(sliced: DataFrame, year: int) -> DataFrame:
    """For every group at once, the sliced rows valid in ``year``."""
    return (sliced.where((F.col("year_start") <= F.lit(year)) & (F.col("year_end") >= F.lit(year)))
            .select(*LAYER_ROW_COLUMNS))
