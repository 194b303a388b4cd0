"""Comparison of a Spark result with a DuckDB result, row by row."""

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo is None else pd.Timestamp(v).tz_convert(None)
        except Exception:
            return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return v.tolist()
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def _same(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=0.0) or float(a) == float(b)
        except (TypeError, ValueError):
            return False
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 0.0, limit: int = 5):
    """Multiset equality of the two results over the Spark result's columns."""
    cols = list(spark_df.columns)
    left = spark_df.toPandas()
    assert list(duck_df.columns)[: len(cols)] == cols or set(cols) <= set(duck_df.columns), (
        cols,
        list(duck_df.columns),
    )
    a = sorted(_rows(left, cols), key=_key)
    b = sorted(_rows(duck_df, cols), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:limit]}"
