"""Digests of parsed JSON values, and of bags of them."""

from __future__ import annotations

import json
import struct
from decimal import ROUND_HALF_UP, Decimal
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_NINTH = Decimal("1e-9")


def _number(text: str) -> int | float:
    """A JSON number rounded to nine decimals; whole ones are equal however they are written."""
    value = float(text)
    if len(text.partition(".")[2]) > 9 and abs(value) < 1e15:
        value = float(Decimal(text).quantize(_NINTH, ROUND_HALF_UP))
    return int(value) if value.is_integer() else value


def value_digest(text: str | None) -> tuple[int, int]:
    """128 bits that agree for JSON texts with equal values; the order of keys doesn't matter."""
    value = json.loads(text or "null", parse_float=_number)
    return struct.unpack("<qq", blake2b(json.dumps(value, sort_keys=True).encode(), digest_size=16).digest())


@F.pandas_udf(StructType([StructField("high", LongType()), StructField("low", LongType())]))
def json_digest(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([value_digest(t) for t in texts], columns=["high", "low"], dtype="int64")


def bag_digest(digest: str) -> Column:
    """Aggregate a column of digests into one that ignores their order but counts repeats.

    Sums merge in any order, so a bag of any size is digested where its values are.
    """
    total = lambda part: F.coalesce(F.sum(F.col(f"{digest}.{part}").cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
    return F.struct(F.count(digest).alias("values"), total("high").alias("high"), total("low").alias("low"))
