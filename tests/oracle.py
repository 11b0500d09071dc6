"""Helpers that compare a Spark job's result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["engine_cycles", "telemetry_lines", "tuning_trials", "scored_rows", "tree_nodes", "scenarios"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                 abs_tol: float = 1e-9) -> list[str]:
    """Differences between two result tables matched on their key columns (empty when equal)."""
    problems = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    g = {tuple(_norm(x) for x in r[keys]): r for _, r in got.iterrows()} if keys else {(): got.iloc[0]} if len(got) else {}
    w = {tuple(_norm(x) for x in r[keys]): r for _, r in want.iterrows()} if keys else {(): want.iloc[0]} if len(want) else {}
    if set(g) != set(w):
        extra = list(set(g) - set(w))[:3]
        miss = list(set(w) - set(g))[:3]
        problems.append(f"keys differ: extra {extra} missing {miss}")
    for k in set(g) & set(w):
        for c in want.columns:
            a, b = _norm(g[k][c]), _norm(w[k][c])
            if a is None or b is None:
                if not (a is None and b is None):
                    problems.append(f"{k} {c}: {a!r} vs {b!r}")
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{k} {c}: {a!r} vs {b!r}")
            elif hasattr(a, "__len__") and not isinstance(a, str):
                if list(a) != list(b):
                    problems.append(f"{k} {c}: {a!r} vs {b!r}")
            elif a != b:
                problems.append(f"{k} {c}: {a!r} vs {b!r}")
        if len(problems) > 20:
            break
    return problems
