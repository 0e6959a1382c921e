"""Run a DuckDB reference query over Parquet tables and normalise rows for comparison."""

import math
import os

import duckdb

TABLES = ["film_reviews", "films", "review_uploads", "embeddings"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], sorted(repr(tuple(norm(x) for x in r)) for r in cur.fetchall())


def spark_rows(df):
    return df.columns, sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())
