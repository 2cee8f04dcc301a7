"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, json_cols=False):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, str):
        try:
            return int(v) if int(v) == v else float(v)
        except (TypeError, ValueError):
            return str(v)
    return str(v)


def assert_same_rows(df, data_dir: str, sql: str, columns: list[str] | None = None,
                     json_columns: tuple[str, ...] = ()):
    """Multiset equality of rows, with named columns in the same order."""
    cols, expected = duckdb_rows(data_dir, sql)
    spark_cols = df.columns
    if columns is not None:
        assert spark_cols == columns, (spark_cols, columns)
    assert [c.lower() for c in spark_cols] == [c.lower() for c in cols], (spark_cols, cols)
    got = df.collect()

    def key(row):
        out = []
        for c, v in zip(spark_cols, row):
            if c in json_columns and v is not None:
                out.append(json.dumps(json.loads(v), sort_keys=True))
            else:
                out.append(_norm(v))
        return tuple(out)

    got_c = Counter(key(tuple(r)) for r in got)
    exp_c = Counter(key(tuple(r)) for r in expected)
    missing = exp_c - got_c
    extra = got_c - exp_c
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra;"
        f" e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
    return len(got)
