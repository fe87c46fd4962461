"""Comparison of a Spark result with expected rows as multisets.

Rows are grouped by their non-float values; within a group, floats are
matched with a relative tolerance, NaN equal to NaN.
"""

import datetime as dt
import math
from collections import defaultdict


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _plain(v.item())
    return v


def _key(row):
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(a, b, rel, abs_):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_plain(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    rows = [tuple(_plain(v) for v in r) for r in res.fetchall()]
    return rows, [d[0] for d in res.description]


def assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9):
    actual = [tuple(_plain(v) for v in r) for r in actual]
    expected = [tuple(_plain(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    groups = defaultdict(list)
    for r in actual:
        groups[_key(r)].append(r)
    missing = []
    for e in expected:
        bucket = groups.get(_key(e), [])
        for i, a in enumerate(bucket):
            if _close(a, e, rel, abs_):
                bucket.pop(i)
                break
        else:
            missing.append(e)
    extra = [r for b in groups.values() for r in b]
    assert not missing, f"{len(missing)} missing, e.g. {missing[:3]}; unmatched {extra[:3]}"
