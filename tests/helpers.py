"""Shared helpers: multiset comparison of Spark rows with DuckDB results."""

import datetime
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = ["listen_events", "song_records", "log_lines", "song_files", "field_maps"]


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def duck_frames(frames, sql):
    """Run SQL over pandas frames registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con.execute(sql).fetchall()


def planned(df):
    """The physical plan as made before any part has run."""
    return df._jdf.queryExecution().sparkPlan().toString()
