"""Data-quality and coverage reports over the region view, its slices and its catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoslice.operators.temporal import (group_slices, slice_members, sliced_regions,
                                         weighted_sliced_regions)
from geoslice.schema import GROUP_KEYS, OPEN_END, OPEN_START, REGION_COLUMNS

LAYER_KEYS = ["country", "node_type_slug", "year_start", "year_end"]


def catalog_path_collisions(paths: DataFrame) -> DataFrame:
    """File paths that several catalog rows would write (e.g. ports of many countries)."""
    return (paths.groupBy("endpoint_geojson")
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.countDistinct("country").alias("countries"),
                 F.countDistinct(*LAYER_KEYS).alias("layers"),
                 F.sum("regions_count").cast("long").alias("regions"))
            .where(F.col("catalog_rows") > 1))


def split_layers(paths: DataFrame) -> DataFrame:
    """Layers the catalog splits over several rows (mixed id prefixes, levels or labels)."""
    return (paths.groupBy(*LAYER_KEYS)
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.countDistinct("country_code").alias("codes"),
                 (F.countDistinct("level") + F.max(F.col("level").isNull().cast("int"))).alias("levels"),
                 F.countDistinct("node_type_name").alias("type_names"),
                 F.countDistinct("endpoint_geojson").alias("paths"))
            .where(F.col("catalog_rows") > 1)
            .select(*LAYER_KEYS, "catalog_rows", "codes", F.col("levels").cast("long"),
                    "type_names", "paths"))


def layer_feature_counts(regions: DataFrame) -> DataFrame:
    """Per layer: features a file holds versus rows with geometry that the catalog counts."""
    weighted = weighted_sliced_regions(regions)
    return (weighted.groupBy(*LAYER_KEYS)
            .agg(F.sum("copies").cast("long").alias("features"),
                 F.sum(F.when(F.col("geometry").isNotNull(), F.col("copies")).otherwise(0))
                 .cast("long").alias("mapped"))
            .withColumn("catalogued", F.col("mapped") > 0))


def country_layer_summary(paths: DataFrame) -> DataFrame:
    """Per country: catalog rows, distinct layers, distinct paths and mapped regions."""
    return (paths.where(F.col("country").isNotNull()).groupBy("country")
            .agg(F.count(F.lit(1)).alias("catalog_rows"),
                 F.countDistinct("node_type_slug", "year_start", "year_end").alias("layers"),
                 F.countDistinct("endpoint_geojson").alias("paths"),
                 F.sum("regions_count").cast("long").alias("regions")))


def region_slice_history(regions: DataFrame) -> DataFrame:
    """Per (group, id): number of slices, first and last year, and whether they are contiguous.

    Slices of a group are disjoint, so the union is one unbroken range exactly
    when the lengths of the distinct slices add up to its span.
    """
    dedupe = sliced_regions(regions, dedupe=True)
    keys = [*GROUP_KEYS, "region_id"]
    distinct_slices = dedupe.select(*keys, "year_start", "year_end").distinct()
    return (distinct_slices.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("slices"),
                 F.min("year_start").alias("first_year"),
                 F.max("year_end").alias("last_year"),
                 F.sum((F.col("year_end") - F.col("year_start") + 1).cast("long")).alias("_years"))
            .withColumn("contiguous", F.col("_years") == (F.col("last_year") - F.col("first_year") + 1))
            .drop("_years"))


def duplicate_version_report(regions: DataFrame) -> DataFrame:
    """Ids with several versions covering one slice, which the default join multiplies.

    ``versions`` is the member count; ``sliced_rows`` the rows the default mode
    emits for that id and slice (usually versions squared).
    """
    slices = group_slices(regions)
    keys = [*GROUP_KEYS, "slice_start", "slice_end", "region_id"]
    members = (slice_members(regions, slices=slices).where(F.col("region_id").isNotNull())
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
               .where(F.col("versions") > 1))
    weighted = (weighted_sliced_regions(regions, slices)
                .groupBy(*GROUP_KEYS, F.col("year_start").alias("slice_start"), "region_id")
                .agg(F.sum("copies").cast("long").alias("sliced_rows")))
    return (members.join(weighted, [*GROUP_KEYS, "slice_start", "region_id"], "left")
            .select(*keys, "versions", F.coalesce("sliced_rows", F.lit(0)).cast("long").alias("sliced_rows")))


def boundary_only_rows(regions: DataFrame) -> DataFrame:
    """Source rows that shape their group's slices but reach no sliced row, with the reason.

    Reasons, first that applies: ``null_key`` (country or slug null),
    ``null_id``, ``inverted`` (normalised start after end), ``no_slice``.  The
    last two come from an anti join against the broadcast slices.
    """
    src = regions.select("region_id", *GROUP_KEYS, "year_start", "year_end")
    null_key = src.where(F.col("country").isNull() | F.col("node_type_slug").isNull()) \
        .withColumn("reason", F.lit("null_key"))
    keyed = src.where(F.col("country").isNotNull() & F.col("node_type_slug").isNotNull())
    null_id = keyed.where(F.col("region_id").isNull()).withColumn("reason", F.lit("null_id"))
    with_id = keyed.where(F.col("region_id").isNotNull())
    slices = group_slices(regions)
    s = slices.alias("s")
    r = with_id.alias("r")
    cond = ((F.col("r.country") == F.col("s.country"))
            & (F.col("r.node_type_slug") == F.col("s.node_type_slug"))
            & (F.coalesce(F.col("r.year_start"), F.lit(OPEN_START)) <= F.col("s.slice_start"))
            & (F.coalesce(F.col("r.year_end"), F.lit(OPEN_END)) >= F.col("s.slice_end")))
    unsliced = r.join(s, cond, "left_anti")
    inverted = (F.coalesce(F.col("year_start"), F.lit(OPEN_START))
                > F.coalesce(F.col("year_end"), F.lit(OPEN_END)))
    unsliced = unsliced.withColumn("reason", F.when(inverted, "inverted").otherwise("no_slice"))
    return null_key.unionByName(null_id).unionByName(unsliced) \
        .select("region_id", *GROUP_KEYS, "year_start", "year_end", "reason")


def repeated_versions(regions: DataFrame) -> DataFrame:
    """Source rows delivered more than once, identical in all columns (nulls equal)."""
    return (regions.groupBy(*REGION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("region_id", *GROUP_KEYS, "year_start", "year_end",
                    F.length("geometry").cast("int").alias("geometry_length"), "copies"))


def region_id_conflicts(regions: DataFrame) -> DataFrame:
    """Ids used in more than one (country, slug) pair, null counting as a value."""
    pairs = (regions.where(F.col("region_id").isNotNull())
             .groupBy("region_id", *GROUP_KEYS).agg(F.count(F.lit(1)).alias("n")))
    return (pairs.groupBy("region_id")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("groups"),
                 F.countDistinct("country").alias("countries"))
            .where(F.col("groups") > 1))


def regions_by_year(regions: DataFrame, from_year: int = 2000, to_year: int = 2035) -> DataFrame:
    """Distinct regions (and those with geometry) valid in each year of each group.

    Validity uses exclusive end years.  Each version expands to at most
    ``to_year - from_year + 1`` years after repeats are collapsed map-side.
    """
    norm = (regions.where(F.col("region_id").isNotNull() & F.col("country").isNotNull()
                          & F.col("node_type_slug").isNotNull())
            .select("region_id", *GROUP_KEYS,
                    F.greatest(F.coalesce("year_start", F.lit(OPEN_START)), F.lit(from_year)).alias("lo"),
                    F.least(F.coalesce("year_end", F.lit(OPEN_END)) - 1, F.lit(to_year)).alias("hi"),
                    F.col("geometry").isNotNull().alias("mapped"))
            .where(F.col("lo") <= F.col("hi"))
            .groupBy("region_id", *GROUP_KEYS, "lo", "hi").agg(F.max("mapped").alias("mapped")))
    per_id = (norm.select("region_id", *GROUP_KEYS, "mapped",
                          F.explode(F.sequence("lo", "hi")).alias("year"))
              .groupBy(*GROUP_KEYS, "year", "region_id").agg(F.max("mapped").alias("mapped")))
    return (per_id.groupBy(*GROUP_KEYS, "year")
            .agg(F.count(F.lit(1)).alias("regions"),
                 F.sum(F.col("mapped").cast("long")).alias("mapped"))
            .select(*GROUP_KEYS, "year", "regions", F.col("mapped").cast("long")))


def slice_changes(regions: DataFrame) -> DataFrame:
    """Per non-empty slice: distinct ids, and ids added or removed since the previous one.

    One full outer join on (group, id, slice) compares each slice's ids with
    those of its predecessor, shifted forward to the slice that follows it.
    """
    weighted = weighted_sliced_regions(regions)
    ids = weighted.select(*GROUP_KEYS, F.col("year_start").alias("slice_start"),
                          F.col("year_end").alias("slice_end"), "region_id").distinct()
    order = Window.partitionBy(*GROUP_KEYS).orderBy("slice_start")
    nonempty = (ids.select(*GROUP_KEYS, "slice_start", "slice_end").distinct()
                .withColumn("prev_slice_start", F.lag("slice_start").over(order))
                .withColumn("next_slice_start", F.lead("slice_start").over(order)))
    current = ids.select(*GROUP_KEYS, "slice_start", "region_id", F.lit(True).alias("in_s"))
    shifted = (ids.join(nonempty.select(*GROUP_KEYS, "slice_start", "next_slice_start"),
                        [*GROUP_KEYS, "slice_start"])
               .where(F.col("next_slice_start").isNotNull())
               .select(*GROUP_KEYS, F.col("next_slice_start").alias("slice_start"), "region_id",
                       F.lit(True).alias("in_p")))
    both = current.join(shifted, [*GROUP_KEYS, "slice_start", "region_id"], "full_outer")
    counts = (both.groupBy(*GROUP_KEYS, "slice_start")
              .agg(F.count(F.when(F.col("in_s"), 1)).alias("regions"),
                   F.count(F.when(F.col("in_s") & F.col("in_p").isNull(), 1)).alias("added"),
                   F.count(F.when(F.col("in_p") & F.col("in_s").isNull(), 1)).alias("removed")))
    return (nonempty.join(counts, [*GROUP_KEYS, "slice_start"], "left")
            .select(*GROUP_KEYS, "slice_start", "slice_end", "prev_slice_start",
                    F.coalesce("regions", F.lit(0)).cast("long").alias("regions"),
                    F.coalesce("added", F.lit(0)).cast("long").alias("added"),
                    F.coalesce("removed", F.lit(0)).cast("long").alias("removed")))

