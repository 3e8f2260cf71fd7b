"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _split(row, digits):
    """Exact part (everything but floats) and float part of a normalised row."""
    exact, floats = [], []
    for v in row:
        if isinstance(v, (float, decimal.Decimal)) and not isinstance(v, bool):
            exact.append("<f>")
            floats.append(float(v))
        else:
            exact.append(_norm(v, digits))
    return tuple(exact), tuple(floats)


def _close(x: tuple, y: tuple, rel: float) -> bool:
    return all(
        (a is None and b is None) or (a is not None and b is not None and (math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
                                                                          or (math.isnan(a) and math.isnan(b))))
        for a, b in zip(x, y)
    )


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 12, check_names: bool = True, rel: float = 1e-9) -> int:
    """Order-insensitive multiset comparison; floats compared with a relative tolerance."""
    s_cols, s_rows = rows_of(spark_df)
    d_cols, d_rows = duck(data_dir, sql)
    if check_names:
        assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    ga: dict = {}
    gb: dict = {}
    for rows, g in ((s_rows, ga), (d_rows, gb)):
        for r in rows:
            e, f = _split(r, digits)
            g.setdefault(e, []).append(f)
    problems = []
    for k in set(ga) | set(gb):
        xa = sorted(ga.get(k, []), key=lambda t: tuple((v is None, v or 0.0) for v in t))
        xb = sorted(gb.get(k, []), key=lambda t: tuple((v is None, v or 0.0) for v in t))
        if len(xa) != len(xb) or not all(_close(p, q, rel) for p, q in zip(xa, xb)):
            problems.append((k, xa[:3], xb[:3]))
    assert not problems, f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; {len(problems)} differing groups: {problems[:4]}"
    return len(s_rows)
