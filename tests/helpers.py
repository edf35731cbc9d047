"""Where the test tables lie, and comparison of results as multisets of rows, floats rounded."""

from __future__ import annotations

import math
import os
from collections import Counter


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same(df, con, sql: str) -> None:
    rel = con.sql(sql)
    want = rel.fetchall()
    got = df.collect()
    assert df.columns == rel.columns
    g, w = as_multiset(got), as_multiset(want)
    assert g == w, f"only spark: {list((g - w).items())[:3]} only sql: {list((w - g).items())[:3]}"
