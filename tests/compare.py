"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime
import json
import math
import os

import duckdb

TABLES = ("death_lines", "population_cells", "source_files", "loaded_files", "department_features")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(v):
    if v is None:
        return (0,)
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _close(a, b, json_columns, name):
    if name in json_columns and a is not None and b is not None:
        return json.loads(a) == json.loads(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, (), name) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, json_columns=()):
    """The Spark DataFrame and the SQL give the same multiset of rows."""
    names, expected = duckdb_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = [tuple(_norm(v) for v in row) for row in df.collect()]
    want = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(want), (len(got), len(want))
    if json_columns:
        idx = [names.index(c) for c in json_columns]
        strip = lambda r: tuple(None if i in idx else v for i, v in enumerate(r))
        got.sort(key=lambda r: tuple(_key(v) for v in strip(r)))
        want.sort(key=lambda r: tuple(_key(v) for v in strip(r)))
    else:
        got.sort(key=lambda r: tuple(_key(v) for v in r))
        want.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, w in zip(got, want):
        ok = all(_close(a, b, json_columns, n) for a, b, n in zip(g, w, names))
        assert ok, f"row differs:\n spark  {g}\n duckdb {w}"
