"""Export folders as tables: listings, file text, parsed features and published objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.functions.geojson import one_json_object
from geoslice.operators.common import with_value
from geoslice.schema import FEATURE_PROPERTIES, LAYER_FILE_SCHEMA, PUBLISHED_SCHEMA

# Feature fields read from layer files; geometry stays JSON text.
# Years may be written as 2001.0, which an integer field would not take.
_PROPERTY_TYPES = {"year_start": "double", "year_end": "double"}
FEATURE_STRUCT = ("struct<id: string, type: string, geometry: string, properties: struct<"
                  + ", ".join(f"{p}: {_PROPERTY_TYPES.get(p, 'string')}" for p in FEATURE_PROPERTIES)
                  + ">>")
COLLECTION_SCHEMA = f"type: string, features: array<{FEATURE_STRUCT}>"
RAW_COLLECTION_SCHEMA = "type: string, crs: string, features: array<string>"


def read_layer_files(spark: SparkSession, source: str) -> DataFrame:
    """A table of files (``path``, ``bytes``, ``modified``, ``content``) stored as Parquet."""
    return spark.read.schema(LAYER_FILE_SCHEMA).parquet(source)


def read_published(spark: SparkSession, source: str) -> DataFrame:
    """A listing of published objects (``path``, ``bytes``, ``modified``, ``etag``) stored as Parquet."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(source)


def scan_export_folder(spark: SparkSession, root: str, with_content: bool = True,
                       glob: str | None = None) -> DataFrame:
    """List (and optionally read) every file under ``root`` as the layer-file table.

    Uses the ``binaryFile`` source with recursive lookup; without
    ``with_content`` the file bodies are never read.  Paths are made relative
    to ``root``.  Like every Spark file source it skips names starting with
    ``.`` or ``_``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(root)
    base = F.regexp_replace(F.col("path"), r"^.*?" + _root_pattern(root) + "/?", "")
    cols = [base.alias("path"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified")]
    if with_content:
        cols.append(F.decode(F.col("content"), "UTF-8").alias("content"))
    else:
        cols.append(F.lit(None).cast("string").alias("content"))
    return df.select(*cols)


def _root_pattern(root: str) -> str:
    import re
    tail = root.rstrip("/").split("://")[-1]
    return re.escape(tail)


def parse_collections(files: DataFrame, raw: bool = False) -> DataFrame:
    """Parse each file's text as a FeatureCollection (``parsed`` column; fields NULL when it does not parse).

    With ``raw`` the features stay JSON text, ready to be written again unchanged, and so does the ``crs`` member.
    """
    schema = RAW_COLLECTION_SCHEMA if raw else COLLECTION_SCHEMA
    return with_value(files, "parsed", one_json_object(F.col("content"), schema))


def read_geojson(files: DataFrame) -> DataFrame:
    """One row per feature of every file that parses as an object with a ``features`` array.

    Columns: path, feature_index (0-based), id, geometry (JSON text, NULL for
    JSON null) and the ten properties.  Empty, truncated and ``"features":
    null`` files yield nothing.  Each file is parsed by one task; features are
    spread by the explode that follows.
    """
    parsed = parse_collections(files)
    exploded = parsed.select("path", F.posexplode(F.col("parsed.features")).alias("feature_index", "f"))
    # Spread the features of each file over many tasks before any geometry work.
    exploded = exploded.repartition("path", "feature_index")
    def value(name: str) -> Column:
        field = F.col(f"f.properties.{name}")
        return field if name not in _PROPERTY_TYPES else F.when(field == F.floor(field), field.try_cast("int"))
    return exploded.select("path", F.col("feature_index").cast("int"), F.col("f.id").alias("id"),
                           F.col("f.geometry").alias("geometry"),
                           *[value(p).alias(p) for p in
                             ["name", "biome", "country", "region_id", "year_start", "year_end",
                              "parent_name", "node_type_name", "node_type_slug",
                              "parent_node_type_name"]])
