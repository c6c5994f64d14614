"""Date, unit and numeric column expressions shared by the operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortspark.settings import DEFAULT_UNIT, OPEN_END


def day(col) -> Column:
    """The calendar day of a timestamp (or date) column."""
    return F.to_date(col)


def open_end(col) -> Column:
    """The day of an end timestamp, or the open-stay sentinel when it is missing."""
    return F.coalesce(F.to_date(col), F.lit(OPEN_END))


def days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    return F.datediff(later, earlier).cast("int")


def unit_key(col) -> Column:
    """A lab unit as matched against the lab map: NULL and empty become DEFAULT."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.lit(DEFAULT_UNIT)).otherwise(c)


def round_half_up(col, scale: int) -> Column:
    """Round a double half away from zero and type it as decimal(18, scale)."""
    return F.round(col, scale).cast(f"decimal(18,{scale})")


def exact_mean(sql_expr: str, scale: int) -> Column:
    """Mean of a decimal SQL expression, rounded half away from zero to ``scale`` places, exactly.

    The sum is kept as an exact decimal in units of the last place and divided
    with integer division, so a mean that lands on a half unit is never nudged by
    binary floating point. Used inside an aggregation; NULL when the group has no
    value. ``sql_expr`` may be conditional, e.g. ``case when severe = 1 then value end``.
    """
    unit = format(Decimal(1).scaleb(-scale), "f")
    u = f"cast(sum(({sql_expr}) * {10**scale}) as decimal(38,0))"
    n = f"count({sql_expr})"
    q = f"((2 * abs({u}) + {n}) div (2 * {n}))"
    signed = f"(case when {u} < 0 then -{q} else {q} end)"
    return F.expr(
        f"case when {n} > 0 then cast(cast({signed} as decimal(20,0)) * {unit} as decimal(18,{scale})) end"
    )
