"""Emit files that need publishing as they appear in the export folder.

Each arriving file row is compared with the fixed listing of published
objects (a stream-static join) and emitted with its reason; a path is emitted
once (de-duplicated in streaming state).  The Parquet file sink with a
checkpoint makes the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geoslice.operators.files import publish_changed_files
from geoslice.schema import LAYER_FILE_SCHEMA


def file_stream(spark: SparkSession, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LAYER_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_streaming_changed_files(spark: SparkSession, files: DataFrame, published: DataFrame, out_dir: str,
                                checkpoint: str) -> DataFrame:
    changed = publish_changed_files(files.dropDuplicates(["path"]), published)
    query = (changed.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start(out_dir))
    query.awaitTermination()
    return spark.read.schema(changed.schema).parquet(out_dir)
