"""Job entry points that turn the region table into features and files.

Each takes ``(spark, data_dir)``; jobs that write files put them under
``output_root(spark)`` unless a ``root`` is given.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.operators import catalog as cat
from geoslice.operators import features as feat
from geoslice.operators import temporal as tmp
from geoslice.plans import export as ex
from geoslice.plans.region_jobs import DEFAULT_BASE_URL
from geoslice.plans.update import update_export_folders
from geoslice.schema import DEFAULT_MAX_BYTES
from geoslice.session import output_root
from geoslice.sources.layer_files import read_layer_files
from geoslice.sources.regions import region_table, spread_small_scan


def _assigned(spark, data_dir, base_url=DEFAULT_BASE_URL, codes=None, carry: tuple[str, ...] = (), prepare=None) -> DataFrame:
    regions = region_table(spark, data_dir)
    of_ids = tmp.slices_of_ids(regions).persist(StorageLevel.MEMORY_AND_DISK)
    paths = cat.filter_countries(cat.layer_paths(cat.region_catalog(regions, of_ids), base_url), codes)
    return feat.assign_layers(tmp.sliced_regions(regions, carry=carry, prepare=prepare, of_ids=of_ids), paths, carry)


def _features(spark, data_dir, base_url=DEFAULT_BASE_URL) -> DataFrame:
    return feat.assigned_features(_assigned(spark, data_dir, base_url, carry=feat.CHECKED_GEOMETRY, prepare=feat.with_checked_geometry))


def quarantine_bad_geometry(spark, data_dir, root: str | None = None) -> DataFrame:
    """Rows with malformed geometry; also written as a Parquet side table under the root."""
    bad = feat.quarantine_bad_geometry(region_table(spark, data_dir))
    target = (root or output_root(spark)).rstrip("/") + f"/quarantine/bad_geometry/run-{uuid.uuid4().hex[:12]}"
    bad.write.parquet(target)
    return spark.read.parquet(target)


def normalize_geometry(spark, data_dir) -> DataFrame:
    return feat.normalize_geometry(region_table(spark, data_dir))


def to_features(spark, data_dir) -> DataFrame:
    return feat.to_features(tmp.sliced_regions(region_table(spark, data_dir), carry=feat.CHECKED_GEOMETRY, prepare=feat.with_checked_geometry))


def assign_layers(spark, data_dir, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return _assigned(spark, data_dir, base_url)


def feature_collections(spark, data_dir, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    regions = region_table(spark, data_dir)
    paths = cat.layer_paths(cat.region_catalog(regions), base_url)
    carry = feat.CHECKED_GEOMETRY
    sliced = tmp.sliced_regions(regions, carry=carry, prepare=feat.with_checked_geometry)
    features = feat.assigned_features(feat.assign_layers(sliced, paths, carry))
    requested = paths.select(F.col("endpoint_geojson").alias("path"))
    return feat.feature_collections(features.where(~F.col("bad_item")), requested)


def layer_geometry_types(spark, data_dir) -> DataFrame:
    return feat.layer_geometry_types(_assigned(spark, data_dir, carry=feat.GEOMETRY_TYPE, prepare=feat.with_geometry_type))


def layer_vertex_counts(spark, data_dir) -> DataFrame:
    return feat.layer_vertex_counts(_assigned(spark, data_dir, carry=feat.GEOMETRY_COUNTS, prepare=feat.with_geometry_counts))


def layer_sizes(spark, data_dir, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    return feat.layer_sizes(_features(spark, data_dir), max_bytes)


def write_layers(spark, data_dir, root: str | None = None) -> DataFrame:
    """Write every path's FeatureCollection under the root; report path, features, bytes."""
    features = _features(spark, data_dir)
    # A feature without text adds nothing, but its path gets a file.
    valid = features.withColumn("feature", F.when(~F.col("bad_item"), F.col("feature"))).withColumn("bad_item", F.lit(False))
    report = ex.write_layer_features(valid, root or output_root(spark))
    return report.select("path", F.col("items").alias("features"), "bytes")


def build_catalog_file(spark, data_dir, root: str | None = None,
                       base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return ex.build_catalog_file(region_table(spark, data_dir), root or output_root(spark), base_url)


def export_layer_files(spark, data_dir, root: str | None = None, base_url: str = DEFAULT_BASE_URL,
                       codes: Sequence[str] | None = None) -> DataFrame:
    return ex.export_layer_files(region_table(spark, data_dir), root or output_root(spark), base_url, codes)


def combine_levels(spark, data_dir, root: str | None = None,
                   base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    report = ex.combine_levels(region_table(spark, data_dir), root or output_root(spark), base_url)
    return report.drop("status")


def export_regions(spark, data_dir, root: str | None = None, base_url: str = DEFAULT_BASE_URL,
                   codes: Sequence[str] | None = None, max_bytes: int | None = None) -> DataFrame:
    return ex.export_regions(region_table(spark, data_dir), root or output_root(spark), base_url,
                             codes, max_bytes)


def rerun_after_stop(spark, data_dir, root: str | None = None, base_url: str = DEFAULT_BASE_URL,
                     codes: Sequence[str] | None = None, max_bytes: int | None = None) -> DataFrame:
    """Run the export twice on one root, the second run standing for a restart after a stop.

    Writes are atomic replacements and nothing unlisted is touched, so the
    second run's report and files equal those of one uninterrupted run.
    """
    target = root or output_root(spark)
    ex.export_regions(region_table(spark, data_dir), target, base_url, codes, max_bytes).collect()
    return ex.export_regions(region_table(spark, data_dir), target, base_url, codes, max_bytes)


def update_export_folder(spark, data_dir, root: str | None = None, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Write the layer files whose features changed, for every stored export folder; report all layers."""
    files = spread_small_scan(read_layer_files(spark, f"{data_dir.rstrip('/')}/layer_files.parquet"))
    features = _features(spark, data_dir, base_url)
    return update_export_folders(files, features, root or output_root(spark))
