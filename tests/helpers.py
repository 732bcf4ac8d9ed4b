"""Comparison helpers: run DuckDB SQL over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == int(v):
            return int(v)
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(sql, data_dir)
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert scols == dcols, (scols, dcols)
    if ordered:
        assert srows == drows
    else:
        missing = Counter(drows) - Counter(srows)
        extra = Counter(srows) - Counter(drows)
        assert not missing and not extra, (
            f"{len(srows)} vs {len(drows)} rows; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}"
        )
