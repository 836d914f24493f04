"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


class SqlResult:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(data_dir: str, sql: str) -> SqlResult:
    con = duckdb.connect()
    for file in os.listdir(data_dir):
        name, path = file.removesuffix(".parquet"), os.path.join(data_dir, file)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return SqlResult(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _sort_key(row):
    return tuple(("\x00" if v is None else "\x01nan" if isinstance(v, float) and math.isnan(v)
                  else f"{v + 0.0:.6e}" if isinstance(v, float) else str(v)) for v in row)


def same_value(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, expected: SqlResult, rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Multiset equality of rows; floats within tolerance, NaN equal NaN."""
    columns = list(spark_df.columns)
    assert expected.columns == columns, (expected.columns, columns)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected.rows), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(columns, g, w):
            assert same_value(a, b, rel, abs_tol), (c, g, w)
