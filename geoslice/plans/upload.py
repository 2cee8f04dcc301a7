"""Copy changed files to a published folder, in parallel and without copying any twice."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoslice.session import checkpoint_dir
from geoslice.sinks.files import open_root, unsafe_path

RECORD = "path string, bytes long, status string"


def _copier(root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = open_root(root)
        for batch in batches:
            done = []
            for path, content, size, modified in zip(batch["path"], batch["content"], batch["bytes"], batch["modified"]):
                target = posixpath.join(base, path)
                there = filesystem.get_file_info(target)
                data = (content or "").encode()
                # The rule by which changed files are found: same size and not older means published.
                if there.is_file and there.size == len(data) and (pd.isna(modified) or there.mtime_ns // 1000 >= modified):
                    done.append((path, size, "present"))
                    continue
                filesystem.create_dir(posixpath.dirname(target), recursive=True)
                part = posixpath.join(posixpath.dirname(target), f".{posixpath.basename(target)}.{uuid.uuid4().hex}.tmp")
                with filesystem.open_output_stream(part) as out:
                    out.write(data)
                filesystem.move(part, target)
                done.append((path, size, "uploaded"))
            yield pd.DataFrame(done, columns=["path", "bytes", "status"])
    return copy


def upload_files(changed: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Copy the ``changed`` files (by ``path``) of a listing with contents to the same paths under ``root``.

    Each file appears complete or not at all.  A file already there with the
    same size and no older time is left alone, so an upload that was stopped goes on where it
    ended, and so does a retried task.  Nothing is ever deleted.  Unsafe paths are ``rejected``.

    Returns the record of the upload (``path, bytes, status``), saved beside the
    checkpoints when all files have been handled.
    """
    spark = files.sparkSession
    listed = files.join(changed.select("path").distinct(), "path", "left_semi").select("path", "content", "bytes", F.unix_micros("modified").alias("modified"))
    # Contents differ in size by orders of magnitude, so files are dealt one by one.
    copied = listed.where(~unsafe_path(F.col("path"))).repartition("path").mapInPandas(_copier(root), RECORD)
    rejected = listed.where(unsafe_path(F.col("path"))).select("path", "bytes", F.lit("rejected").alias("status"))
    record = f"{checkpoint_dir(spark)}/upload-{uuid.uuid4().hex}"
    copied.unionByName(rejected).write.parquet(record)
    return spark.read.schema(RECORD).parquet(record)
