"""Column-level helpers built only from Spark's built-in functions."""

from cohortspark.functions.columns import (
    day,
    days_between,
    exact_mean,
    open_end,
    round_half_up,
    unit_key,
)
from cohortspark.functions.hashing import keyed_normal, keyed_uniform_int, keyed_unit
from cohortspark.functions.patterns import literal_prefix, match_patterns

__all__ = [
    "day",
    "days_between",
    "exact_mean",
    "open_end",
    "round_half_up",
    "unit_key",
    "keyed_normal",
    "keyed_uniform_int",
    "keyed_unit",
    "literal_prefix",
    "match_patterns",
]
