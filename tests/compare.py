"""Order-insensitive comparison of query results with reference SQL results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        # A date read back as midnight compares equal to the date itself.
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return round(v, places)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    if isinstance(v, int):
        return float(v) if places is not None else v
    return v


def normalized_rows(pdf: pd.DataFrame, places: int = 9) -> Counter:
    """A multiset of rows with values made comparable across engines."""
    out = Counter()
    for row in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(v, places) for v in row)] += 1
    return out


def diff(actual: pd.DataFrame, expected: pd.DataFrame, places: int = 9) -> str:
    """Empty when both frames hold the same rows (in any order), else a summary."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a, e = normalized_rows(actual, places), normalized_rows(expected, places)
    if a == e:
        return ""
    extra, missing = a - e, e - a
    return (f"{sum(a.values())} rows vs {sum(e.values())} expected; "
            f"unexpected {list(extra.items())[:3]}; missing {list(missing.items())[:3]}")
