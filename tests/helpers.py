"""Comparison helpers: Spark results against DuckDB or pandas, as bags of rows."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["readings", "respondents", "region_profiles", "accounts", "corpus", "doc_labels",
          "word_dict", "word_lists", "file_listing", "sheet_cells", "image_records"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def rows_of(records) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=_key)


def same(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_bag(got: list, expected: list, columns=None, rel=1e-7):
    assert len(got) == len(expected), f"row counts differ: {len(got)} != {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not all(same(x, y, rel) for x, y in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ ({columns}); first: {bad[0]}"


def compare_with_sql(spark_df, con, sql: str, rel=1e-7):
    got = rows_of([tuple(r) for r in spark_df.collect()])
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert list(spark_df.columns) == names, f"columns differ: {spark_df.columns} != {names}"
    assert_same_bag(got, expected, names, rel)
