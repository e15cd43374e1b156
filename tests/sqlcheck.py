"""Compare a query's DataFrame with the DuckDB SQL that states its result, over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["tweet_records", "labelled_tweets", "window_updates", "lexicon", "range_requests", "consumer_offsets", "rated_posts"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", (v - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float) and v == int(v):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f"`{f.name}`").cast("timestamp")).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(f"`{f.name}`", "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = []
    types = [f.dataType for f in df.schema.fields]
    for row in df.select(*cols).collect():
        vals = []
        for v, t in zip(row, types):
            if v is not None and isinstance(t, (T.TimestampType, T.TimestampNTZType)):
                vals.append(("ts", v))
            elif v is not None and isinstance(t, T.DateType):
                vals.append(("date", v))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(df: DataFrame, con, sql: str) -> str | None:
    """None when equal as multisets of rows (same column names); otherwise a short description."""
    names, expected = duck_rows(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:3]
    missing = list((b - a).items())[:3]
    return f"rows differ: spark {len(got)} vs sql {len(expected)}; only spark {extra}; only sql {missing}"
