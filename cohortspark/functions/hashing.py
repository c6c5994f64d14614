"""Keyed pseudo-random draws that do not depend on partitioning or row order.

Spark's ``rand`` changes with partitioning, so a recomputed table could get
different noise or ids. Every draw here is a pure function of a secret and the
cell it belongs to (table, row key, column), computed with SHA-256.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# 52 bits of the digest give a uniform draw on [0, 1) at double precision.
_BITS = 13  # hex digits
_SCALE = float(16**_BITS)


def hidden(spark: SparkSession, secret: str) -> Column:
    """The secret as a value that queries look up in a table of one row, so that no plan or event log shows it."""
    return spark.createDataFrame([(secret,)], "secret string").scalar()


def _digest(secret: str | Column, parts: list) -> Column:
    cols = [secret if isinstance(secret, Column) else F.lit(secret)] + [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    return F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256)


def keyed_unit(secret: str | Column, parts: list, offset: int = 0) -> Column:
    """A uniform draw on [0, 1) from hex digits ``offset``.. of the keyed digest."""
    hexpart = F.substring(_digest(secret, parts), 1 + offset, _BITS)
    return F.conv(hexpart, 16, 10).cast("double") / F.lit(_SCALE)


def keyed_uniform_int(secret: str | Column, parts: list, low: int, high: int) -> Column:
    """A uniform integer in low..high (both included)."""
    span = high - low + 1
    hexpart = F.substring(_digest(secret, parts), 1, 15)
    return (F.pmod(F.conv(hexpart, 16, 10).cast("long"), F.lit(span)) + F.lit(low)).cast("long")


def keyed_normal(secret: str | Column, parts: list) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_unit(secret, parts, 0)
    u2 = keyed_unit(secret, parts, 20)
    # 1 - u1 lies in (0, 1], so the logarithm is finite.
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)


def keyed_order(secret: str | Column, key) -> Column:
    """A secret sort key for a row key (used for keyed permutations)."""
    return _digest(secret, [key])
