"""Order-free comparison of result rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same_rows(actual, expected, label=""):
    a = Counter(tuple(norm(x) for x in r) for r in actual)
    e = Counter(tuple(norm(x) for x in r) for r in expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {sum((e - a).values())} rows missing, {sum((a - e).values())} extra\n"
                             f"missing e.g. {missing}\nextra e.g. {extra}")
