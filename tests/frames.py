"""Helpers to compare Spark results with expected rows."""

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())  # a struct, whose fields come in order
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if v is pd.NaT:
        return None
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(rel):
    return [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def same_rows(a, b, ordered=False):
    if ordered:
        return a == b
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    return sorted(a, key=key) == sorted(b, key=key)
