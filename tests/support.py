"""Helpers for tests: run reference SQL in DuckDB and compare with Spark results."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("instruments", "weekly_bars", "hourly_bars", "bar_pages", "trade_ticks", "model_votes", "strategy_configs")


def data_dir(name: str) -> str:
    """A folder of test tables (``sf0.001``, ``sf0.01``, ``odd``...) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in df.collect()]
    return pd.DataFrame(rows, columns=df.columns)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime as _dt

        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return [_norm(x) for x in seq]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str],
                rel: float = 1e-9, abs_: float = 1e-9, max_report: int = 5) -> None:
    """Same column names, same keys, values equal within a tolerance."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))

    def index(pdf):
        out = {}
        for rec in pdf.to_dict("records"):
            rec = {k: _norm(v) for k, v in rec.items()}
            key = tuple(rec[k] for k in keys)
            assert key not in out, f"duplicate key {key}"
            out[key] = rec
        return out

    a, b = index(spark_pdf), index(duck_pdf)
    missing, extra = set(b) - set(a), set(a) - set(b)
    assert not missing and not extra, f"keys only in SQL: {sorted(missing, key=str)[:5]}; only in Spark: {sorted(extra, key=str)[:5]}"
    bad = []
    for k, ra in a.items():
        rb = b[k]
        for c in spark_pdf.columns:
            if not _close(ra[c], rb[c], rel, abs_):
                bad.append((k, c, ra[c], rb[c]))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:max_report]}"
