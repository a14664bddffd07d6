"""Sort keys: a column name and a direction, applied left to right.

A key is written ``"col"`` (ascending) or ``("col", True)`` (descending).
Keys compare as Spark compares the column type: text by code point, numbers
numerically.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import Any, Union

from pyspark.sql import Column
from pyspark.sql import functions as F

SortKey = Union[str, tuple[str, bool]]


def desc(name: str) -> tuple[str, bool]:
    return (name, True)


def asc(name: str) -> tuple[str, bool]:
    return (name, False)


def normalize(keys: Sequence[SortKey]) -> list[tuple[str, bool]]:
    return [(k, False) if isinstance(k, str) else (k[0], bool(k[1])) for k in keys]


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    """Column orderings for ``orderBy`` / ``sortWithinPartitions`` / windows."""
    out = []
    for name, descending in normalize(keys):
        out.append(F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_last())
    return out


def before(keys: Sequence[SortKey], bound: Sequence[Any]) -> Column:
    """True when a row's key tuple sorts strictly before the literal ``bound``."""
    ks = normalize(keys)
    expr: Column | None = None
    for (name, descending), value in reversed(list(zip(ks, bound))):
        c, v = F.col(name), F.lit(value)
        strict = c > v if descending else c < v
        expr = strict if expr is None else strict | ((c == v) & expr)
    assert expr is not None
    return expr


def python_order(keys: Sequence[SortKey]):
    """A ``key=`` function that sorts Python tuples in the order of ``keys``."""
    ks = normalize(keys)

    def cmp(a, b):
        for (_, descending), x, y in zip(ks, a, b):
            if x == y:
                continue
            less = x < y
            if descending:
                less = not less
            return -1 if less else 1
        return 0

    return functools.cmp_to_key(cmp)


def bucket_search(keys: Sequence[SortKey], bounds: Sequence[Sequence[Any]]) -> Column:
    """Number of ``bounds`` (sorted) that a row's key is at or after.

    Built as a balanced tree of comparisons with the literal bounds, so a row
    is placed with about log2(len(bounds)) comparisons inside generated code.
    """

    def build(lo: int, hi: int) -> Column:
        # Result lies in [lo, hi]; bounds[lo:hi] are still undecided.
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(before(keys, bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))
