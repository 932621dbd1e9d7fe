"""Order-insensitive comparison of Spark results with SQL run in DuckDB."""

import datetime
import decimal
import glob
import math
import os

import duckdb


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of_spark(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=sort_key)


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)


def assert_same(df, sql: str, root: str):
    got = rows_of_spark(df)
    want = duckdb_rows(sql, root)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
