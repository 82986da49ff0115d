"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet inputs."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "listings", "census_lga_g01", "census_lga_g02", "nsw_lga_code", "nsw_lga_suburb",
    "yellow_trips", "green_trips", "trending_videos", "video_categories", "movie_reviews",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm(float(v))
    return v


def normalise(rows, columns=None):
    out = Counter()
    for r in rows:
        vals = [r[c] for c in columns] if columns is not None and hasattr(r, "asDict") else list(r)
        out[tuple(_norm(v) for v in vals)] += 1
    return out


def assert_same(spark_df, sql: str, data_dir: str, columns: list[str] | None = None) -> None:
    """Spark rows equal SQL rows as multisets over ``columns`` (default: all, in order)."""
    cols = columns or spark_df.columns
    got = normalise(spark_df.select(*cols).collect())
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    want = normalise([tuple(r[i] for i in idx) for r in res.fetchall()])
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; unexpected {extra}")
