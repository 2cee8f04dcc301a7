"""The layer catalog: which layers exist, for which years, with how many regions, at which path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.functions.paths import layer_endpoint
from geoslice.operators.common import with_ordinal
from geoslice.operators.temporal import weighted_sliced_regions
from geoslice.schema import CATALOG_COLUMNS, CATALOG_KEYS, SLICED_COLUMNS

# HyperLogLog sketch size for approximate distinct counts: 2^14 registers give a
# relative standard error of about 0.8%, and small sets are counted exactly.
HLL_LG_K = 14


def _mappable(col_geometry="geometry", col_slug="node_type_slug", col_id="region_id"):
    return (F.col(col_geometry).isNotNull() & F.col(col_slug).isNotNull()
            & (F.length(F.col(col_id)) >= 1))


def mappable_regions(sliced: DataFrame) -> DataFrame:
    """Sliced rows that can appear on a map: a geometry (even malformed), a slug and an id prefix.

    Used for the catalog only; layer files still include rows without geometry.
    """
    return sliced.where(_mappable()).select(*SLICED_COLUMNS)


def _catalog_groups(weighted: DataFrame) -> DataFrame:
    return (weighted.where(_mappable())
            .withColumn("country_code", F.substring("region_id", 1, 2))
            .groupBy(*CATALOG_KEYS))


def region_catalog_from_weighted(weighted: DataFrame) -> DataFrame:
    """Count mappable rows per catalog key from rows that carry a ``copies`` weight."""
    return (_catalog_groups(weighted)
            .agg(F.sum("copies").cast("long").alias("regions_count"))
            .select(*CATALOG_KEYS, "regions_count"))


def region_catalog(regions: DataFrame, of_ids: DataFrame | None = None) -> DataFrame:
    """Count mappable region rows per layer.

    Keys: country, ``country_code`` (first two characters of the id), level,
    slug, type label and slice.  The count is of rows, not distinct ids, so
    repeated and squared rows count; it sums the repeat weight of the sliced
    rows instead of materialising them.  Partial aggregation happens before the
    shuffle, so a hot layer costs one row per map task.  ``of_ids`` is that of ``weighted_sliced_regions``.
    """
    return region_catalog_from_weighted(weighted_sliced_regions(regions, of_ids=of_ids))


def approx_regions_per_layer(regions: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """The catalog's row count plus a HyperLogLog estimate of distinct ids per layer."""
    weighted = weighted_sliced_regions(regions)
    return (_catalog_groups(weighted)
            .agg(F.sum("copies").cast("long").alias("regions_count"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("region_id", lg_k)).cast("long")
                 .alias("approx_regions"))
            .select(*CATALOG_KEYS, "regions_count", "approx_regions"))


def layer_paths(catalog: DataFrame, base_url: str) -> DataFrame:
    """Add ``endpoint_geojson`` (relative file name) and ``path_geojson`` (public URL)."""
    endpoint = layer_endpoint(F.col("country_code"), F.col("node_type_slug"),
                              F.col("year_start"), F.col("year_end"))
    return (catalog.withColumn("endpoint_geojson", endpoint)
            .withColumn("path_geojson", F.concat(F.lit(base_url), F.col("endpoint_geojson")))
            .select(*CATALOG_COLUMNS))


def catalog_order() -> list:
    """Ascending on the seven keys with nulls last; strings in binary order, level as text."""
    return [F.col(k).asc_nulls_last() for k in CATALOG_KEYS]


def order_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with ``ordinal``, their 1-based position in published order."""
    return with_ordinal(catalog, catalog_order()).select(*CATALOG_COLUMNS, F.col("ordinal").cast("int"))


def filter_countries(catalog: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Rows whose country code equals one of ``codes`` exactly; no codes means all rows."""
    if not codes:
        return catalog
    return catalog.where(F.col("country_code").isin(list(codes)))


def distinct_levels(catalog: DataFrame) -> DataFrame:
    """Distinct non-null slugs of a (filtered) catalog: the slugs combined across countries."""
    return catalog.select("node_type_slug").where(F.col("node_type_slug").isNotNull()).distinct()
