"""Comparison helpers for tests."""

import math
from collections import Counter


def _norm(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(_norm(v, digits) for v in value)
    return value


def multiset(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
