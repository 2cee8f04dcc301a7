"""Job entry points over a data folder holding the ``region_versions`` table.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns
the job's result DataFrame without collecting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geoslice.operators import catalog as cat
from geoslice.operators import containment
from geoslice.operators import reports as rep
from geoslice.operators import temporal as tmp
from geoslice.sources.regions import region_table

# Public base URL of the published layer files.
DEFAULT_BASE_URL = "https://maps.example.org/data/regions/"
# Codes of the example filter run: an exact code, the prefix every port shares,
# and a wrong-case code that must match nothing.
EXAMPLE_CODES = ("KB", "WP", "kb")


def _regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_table(spark, data_dir)


def _paths(spark, data_dir, base_url=DEFAULT_BASE_URL) -> DataFrame:
    return cat.layer_paths(cat.region_catalog(_regions(spark, data_dir)), base_url)


def load_region_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regions(spark, data_dir)


def normalize_validity(spark, data_dir, lo: int = 1, hi: int = 10000) -> DataFrame:
    return tmp.normalize_validity(_regions(spark, data_dir), lo, hi)


def validity_boundaries(spark, data_dir) -> DataFrame:
    return tmp.validity_boundaries(_regions(spark, data_dir))


def time_slices(spark, data_dir) -> DataFrame:
    return tmp.time_slices(tmp.validity_boundaries(_regions(spark, data_dir)))


def slice_members(spark, data_dir) -> DataFrame:
    return tmp.slice_members(_regions(spark, data_dir))


def slice_members_exclusive(spark, data_dir) -> DataFrame:
    return tmp.slice_members(_regions(spark, data_dir), end_mode="exclusive")


def sliced_regions(spark, data_dir) -> DataFrame:
    return tmp.sliced_regions(_regions(spark, data_dir))


def sliced_regions_dedupe(spark, data_dir) -> DataFrame:
    return tmp.sliced_regions(_regions(spark, data_dir), dedupe=True)


def sliced_regions_exclusive(spark, data_dir) -> DataFrame:
    return tmp.sliced_regions(_regions(spark, data_dir), end_mode="exclusive")


def select_layer(spark, data_dir, country: str = "KEMBARA", slug: str = "wood-pulp-concession",
                 year_start: int = 2021, year_end: int = 2021) -> DataFrame:
    return tmp.select_layer(tmp.sliced_regions(_regions(spark, data_dir)), country, slug,
                            year_start, year_end)


def layer_as_of_year(spark, data_dir, year: int = 2021) -> DataFrame:
    return tmp.layer_as_of_year(tmp.sliced_regions(_regions(spark, data_dir)), year)


def mappable_regions(spark, data_dir) -> DataFrame:
    return cat.mappable_regions(tmp.sliced_regions(_regions(spark, data_dir)))


def region_catalog(spark, data_dir) -> DataFrame:
    return cat.region_catalog(_regions(spark, data_dir))


def approx_regions_per_layer(spark, data_dir) -> DataFrame:
    return cat.approx_regions_per_layer(_regions(spark, data_dir))


def layer_paths(spark, data_dir, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return _paths(spark, data_dir, base_url)


def order_catalog(spark, data_dir, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return cat.order_catalog(_paths(spark, data_dir, base_url))


def filter_countries(spark, data_dir, codes: Sequence[str] = EXAMPLE_CODES,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return cat.filter_countries(_paths(spark, data_dir, base_url), codes)


def distinct_levels(spark, data_dir, codes: Sequence[str] = EXAMPLE_CODES) -> DataFrame:
    return cat.distinct_levels(cat.filter_countries(_paths(spark, data_dir), codes))


def catalog_path_collisions(spark, data_dir) -> DataFrame:
    return rep.catalog_path_collisions(_paths(spark, data_dir))


def split_layers(spark, data_dir) -> DataFrame:
    return rep.split_layers(_paths(spark, data_dir))


def layer_feature_counts(spark, data_dir) -> DataFrame:
    return rep.layer_feature_counts(_regions(spark, data_dir))


def country_layer_summary(spark, data_dir) -> DataFrame:
    return rep.country_layer_summary(_paths(spark, data_dir))


def region_slice_history(spark, data_dir) -> DataFrame:
    return rep.region_slice_history(_regions(spark, data_dir))


def duplicate_version_report(spark, data_dir) -> DataFrame:
    return rep.duplicate_version_report(_regions(spark, data_dir))


def boundary_only_rows(spark, data_dir) -> DataFrame:
    return rep.boundary_only_rows(_regions(spark, data_dir))


def repeated_versions(spark, data_dir) -> DataFrame:
    return rep.repeated_versions(_regions(spark, data_dir))


def region_id_conflicts(spark, data_dir) -> DataFrame:
    return rep.region_id_conflicts(_regions(spark, data_dir))


def regions_by_year(spark, data_dir, from_year: int = 2000, to_year: int = 2035) -> DataFrame:
    return rep.regions_by_year(_regions(spark, data_dir), from_year, to_year)


def slice_changes(spark, data_dir) -> DataFrame:
    return rep.slice_changes(_regions(spark, data_dir))


def locate_ports(spark, data_dir, year: int = 2021) -> DataFrame:
    """The regions of every type that contain each port in one year."""
    return containment.locate_ports(tmp.layer_as_of_year(tmp.weighted_sliced_regions(_regions(spark, data_dir)), year))
