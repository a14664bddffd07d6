"""Reproducible hashes for sharding and sampling.

Both are pure SQL expressions, so any engine that implements MD5 and integer
arithmetic gives the same shard or sample for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the folded string hash: 2**31, the non-negative int range.
HASH_MODULUS = 2147483648


def string_hash31(col: Column | str, modulus: int = HASH_MODULUS) -> Column:
    """Fold h = (31*h + code point) mod ``modulus`` over the characters.

    With the default modulus this is the non-negative form of a Java-style
    string hash; a small modulus (the shard count) folds without overflow.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.aggregate(
        F.split(c, ""),
        F.lit(0).cast("bigint"),
        lambda h, ch: F.pmod(h * 31 + F.ascii(ch).cast("bigint"), F.lit(modulus).cast("bigint")),
    )


def md5_priority(seed: int, col: Column | str) -> Column:
    """First eight hex digits of MD5('<seed>:<value>') as a bigint in [0, 2**32)."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.concat(F.lit(f"{seed}:"), c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
