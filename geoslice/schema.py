"""Declared schemas and column names shared by the operators."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# The region view, one row per version of a region.  Declared, never inferred:
# an all-null column (``biome`` in some layers) must keep its type.
REGION_SCHEMA = StructType([
    StructField("region_id", StringType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
    StructField("node_type_slug", StringType()),
    StructField("node_type_name", StringType()),
    StructField("level", DoubleType()),
    StructField("biome", StringType()),
    StructField("parent_name", StringType()),
    StructField("parent_node_type_name", StringType()),
    StructField("year_start", IntegerType()),
    StructField("year_end", IntegerType()),
    StructField("geometry", StringType()),
])
REGION_COLUMNS = [f.name for f in REGION_SCHEMA.fields]

GROUP_KEYS = ["country", "node_type_slug"]

# Open validity bounds.  A missing start is year 1 and a missing end is 10000 when
# slicing; when sliced rows fetch their attributes an open end counts as 9999.
OPEN_START = 1
OPEN_END = 10000
ATTRIBUTE_OPEN_END = 9999

# Columns of a sliced region row, in output order.
SLICED_COLUMNS = ["region_id", "name", "country", "node_type_slug", "node_type_name", "level",
                  "biome", "parent_name", "parent_node_type_name", "year_start", "year_end",
                  "geometry"]

# Columns of one layer request (no level).
LAYER_ROW_COLUMNS = ["name", "region_id", "biome", "geometry", "node_type_name", "node_type_slug",
                     "year_start", "year_end", "parent_name", "parent_node_type_name", "country"]

# The seven catalog group keys, in sort order.
CATALOG_KEYS = ["country", "country_code", "level", "node_type_slug", "node_type_name",
                "year_start", "year_end"]
CATALOG_COLUMNS = CATALOG_KEYS + ["regions_count", "endpoint_geojson", "path_geojson"]

# Properties of every written feature, in the order they are written.
FEATURE_PROPERTIES = ["name", "biome", "country", "region_id", "year_end", "year_start",
                      "parent_name", "node_type_name", "node_type_slug", "parent_node_type_name"]

# A folder listing with file text, the in-table form of an export folder.
LAYER_FILE_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("bytes", LongType()),
    StructField("modified", TimestampType()),
    StructField("content", StringType()),
])

PUBLISHED_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("bytes", LongType()),
    StructField("modified", TimestampType()),
    StructField("etag", StringType()),
])

GEOJSON_SUFFIX = ".geo.json"
# Budget above which a file is simplified; a megabyte is 10^6 bytes.
DEFAULT_MAX_BYTES = 6_500_000
CRS_WGS84 = "EPSG:4326"
