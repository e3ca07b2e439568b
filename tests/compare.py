"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["partd_claims", "npi_snapshots", "op_payments", "ndc_codes", "county_rankings",
          "zip_county", "county_area", "county_measures", "op_refresh", "op_addresses"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return normalized(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    left = spark_rows(df)
    right = sql_rows(con, sql)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    bad = [(a, b) for a, b in zip(left, right) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} sql {bad[0][1]}"
