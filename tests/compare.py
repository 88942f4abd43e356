"""Multiset comparison of a Spark result with expected rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dict):
        return json.dumps({str(k): _norm(x) for k, x in sorted(v.items())}, sort_keys=True)
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x) for x in v])
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out.append(tuple(_norm(d[c]) for c in cols))
    return out


def assert_same(actual, expected):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra} (n_actual={len(actual)}, n_expected={len(expected)})"
