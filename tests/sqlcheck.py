"""Compare a Spark result with the DuckDB result of the SQL stored beside a job."""

from __future__ import annotations

import math
import os

import duckdb

from gridcast.plans.reference_sql import statement


# Jobs that return what another job's statement computes, or some of its columns.
SAME_AS = {
    "read_feature_table": ("build_feature_table", "*"),
    "refresh_feature_table": ("build_feature_table", "area_code, ts, price_eur_mwh, lag_168h, rolling_mean_168h"),
}


def sql_of(name: str) -> str:
    source, columns = SAME_AS.get(name, (name, "*"))
    return f"SELECT {columns} FROM ({statement(source)})"


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def _same(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def assert_matches_sql(df, name: str, data_dir: str, sql: str | None = None):
    cols, expected = duck_rows(data_dir, sql if sql is not None else sql_of(name))
    assert df.columns == cols
    got = sorted([tuple(r) for r in df.collect()], key=_key)
    expected = sorted(expected, key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(g, e)), (g, e)
