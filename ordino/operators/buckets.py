"""Bucket assignment: fixed ranges, leading characters, reproducible hashes,
and lookup in a computed boundary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordino.functions.hashing import HASH_MODULUS, string_hash31
from ordino.functions.text import first_char


def range_bucket(
    col: Column | str,
    thresholds: Sequence[float],
    descending: bool = True,
    closed: str = "right",
) -> Column:
    """Order-preserving bucket from fixed thresholds.

    With ``descending`` (thresholds from high to low, e.g. 20, 10) bucket 0
    holds the highest keys. ``closed='right'`` puts a key equal to a
    threshold in the lower range; ``'left'`` in the upper one. The outer
    buckets are unbounded and a NULL key goes to the last bucket, so no row
    is lost.
    """
    c = F.col(col) if isinstance(col, str) else col
    ts = sorted(thresholds, reverse=descending)
    hits = []
    for t in ts:
        if descending:
            passed = (c <= F.lit(t)) if closed == "right" else (c < F.lit(t))
        else:
            passed = (c > F.lit(t)) if closed == "right" else (c >= F.lit(t))
        hits.append(passed.cast("int"))
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return F.when(c.isNull(), F.lit(len(ts))).otherwise(total).cast("int")


def prefix_bucket(col: Column | str, length: int = 1) -> Column:
    """Leading ``length`` characters, an order-preserving key; an empty key is an error."""
    c = F.col(col) if isinstance(col, str) else col
    prefix = first_char(c) if length == 1 else F.substring(c, 1, length)
    return F.when(F.length(c) > 0, prefix).otherwise(
        F.raise_error(F.lit("empty key has no prefix bucket"))
    )


def hash_bucket(col: Column | str, n: int, wrap: bool = True) -> Column:
    """Reproducible shard: a 31-multiplier string hash, then mod ``n``.

    ``wrap`` folds the hash mod 2**31 (the non-negative Java-style value);
    otherwise it folds mod ``n`` at every step.
    """
    modulus = HASH_MODULUS if wrap else n
    return F.pmod(string_hash31(col, modulus), F.lit(n)).cast("int")


def lookup_bucket(col: Column | str, lowers: Sequence[float]) -> Column:
    """Largest ``i`` with ``lowers[i] <= value``, 0 below all; the top is open.

    ``lowers`` is a collected boundary table (one value per bucket, sorted),
    so its size is the bucket count, not the data size.
    """
    c = F.col(col) if isinstance(col, str) else col
    arr = F.array(*[F.lit(float(v)) for v in lowers])
    n_le = F.size(F.filter(arr, lambda b: b <= c.cast("double")))
    return F.greatest(n_le - 1, F.lit(0)).cast("int")
