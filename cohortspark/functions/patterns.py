"""Code patterns in which '%' stands for any text and '_' for one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WILDCARDS = "%_"


def literal_prefix(pattern: str) -> Column:
    """The text of a column before the first wildcard (the whole pattern when there is none)."""
    return F.regexp_extract(pattern, f"^[^{WILDCARDS}]*", 0)


def match_patterns(values: DataFrame, patterns: DataFrame) -> DataFrame:
    """Join the distinct texts in ``value`` to the rows whose ``pattern`` they match.

    The text before a pattern's first wildcard is the join key: each value is cut to all its beginnings, and only
    pairs that agree there are tried. No cross product is formed.
    """
    starts = values.select("value", F.explode(F.sequence(F.lit(0), F.length("value"))).alias("n")).select(
        "value", F.expr("substring(value, 1, n)").alias("prefix"))
    # A control character as escape sign leaves backslashes in codes alone.
    keyed = patterns.withColumn("prefix", literal_prefix("pattern"))
    return starts.join(keyed, "prefix").filter(F.like("value", F.col("pattern"), F.lit("\x01"))).drop("prefix")
