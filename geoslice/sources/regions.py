"""Reading the region view with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoslice.schema import REGION_COLUMNS, REGION_SCHEMA


def _conform(df: DataFrame) -> DataFrame:
    """Project to the declared columns and types, in order; a missing column is an error."""
    if missing := [c for c in REGION_COLUMNS if c not in df.columns]:
        raise ValueError(f"the region source lacks the columns {missing}")
    return df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in REGION_SCHEMA.fields))


def read_regions(spark: SparkSession, source: str, fmt: str = "parquet",
                 columns: list[str] | None = None, **options) -> DataFrame:
    """Scan the region view as a DataFrame with the declared schema.

    ``fmt`` is ``"parquet"`` (a file or folder), ``"table"`` (a catalog table name)
    or ``"jdbc"`` (``source`` is the JDBC URL; pass ``dbtable`` and, for a
    partitioned read, ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` or ``predicates``).  Every row is kept as delivered: no
    trimming, case change or de-duplication.  ``columns`` prunes the projection;
    Catalyst pushes it (and later filters) into the scan.
    """
    if fmt == "parquet":
        df = spark.read.schema(REGION_SCHEMA).parquet(source)
    elif fmt == "table":
        df = spark.read.table(source)
    elif fmt == "jdbc":
        predicates = options.pop("predicates", None)
        table = options.pop("dbtable")
        props = {k: str(v) for k, v in options.items()
                 if k not in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")}
        if predicates:
            df = spark.read.jdbc(source, table, predicates=predicates, properties=props)
        elif "partitionColumn" in options:
            df = spark.read.jdbc(source, table, column=options["partitionColumn"],
                                 lowerBound=int(options["lowerBound"]),
                                 upperBound=int(options["upperBound"]),
                                 numPartitions=int(options["numPartitions"]), properties=props)
        else:
            df = spark.read.jdbc(source, table, properties=props)
    else:
        raise ValueError(f"unknown region source format: {fmt}")
    df = _conform(df)
    if columns:
        unknown = set(columns) - set(REGION_COLUMNS)
        if unknown:
            raise ValueError(f"unknown region columns: {sorted(unknown)}")
        df = df.select(*columns)
    return df


# Scans with more splits than this (about 2 GB) are never dealt anew.
SMALL_SPLITS = 16


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Deal a scan of few splits over one partition per core, ``SMALL_SPLITS`` at most.

    A small table stored as one file or row group is read by a single task, and
    the geometry work downstream would run on one core.  Counting the partitions
    of a plain scan plans it without running a job.
    """
    wanted = min(SMALL_SPLITS, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df


def region_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``region_versions`` Parquet table inside a data folder."""
    return spread_small_scan(read_regions(spark, f"{data_dir.rstrip('/')}/region_versions.parquet"))
