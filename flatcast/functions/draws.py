"""Seeded, partition-independent random draws.

Every draw is a pure function of ``(seed, purpose, key...)`` computed with the
built-in 64-bit xxHash.  Unlike ``rand()``, the result does not depend on how
rows are partitioned or on task retries, so a re-run or a lost executor
reproduces exactly the same rows.  ``purpose`` separates independent draws
made for the same row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash64(seed: int, purpose: str, *keys: Column | str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[_col(k) for k in keys])


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double strictly inside (0, 1) from the top 53 bits of the hash."""
    bits = F.shiftrightunsigned(hash64(seed, purpose, *keys), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, purpose: str, *keys: Column | str) -> Column:
    """N(0, 1) by the Box-Muller transform of two independent uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def uniform_int(seed: int, purpose: str, low: Column, high: Column, *keys: Column | str) -> Column:
    """An integer uniform over ``[low, high]``, both inclusive."""
    span = (high - low + F.lit(1)).cast("long")
    return (low.cast("long") + F.floor(uniform(seed, purpose, *keys) * span).cast("long")).cast("int")
