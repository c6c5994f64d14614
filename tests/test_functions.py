"""Column helpers: exact decimal means, keyed draws and wildcard patterns."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortspark.functions.columns import exact_mean
from cohortspark.functions.hashing import keyed_uniform_int
from cohortspark.functions.patterns import match_patterns

VALUES = st.lists(st.integers(min_value=-10**12, max_value=10**12).map(lambda u: Decimal(u).scaleb(-5)),
                  min_size=1, max_size=12)


@settings(max_examples=25, deadline=None)
@given(groups=st.lists(VALUES, min_size=1, max_size=4))
def test_exact_mean_matches_decimal_arithmetic(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, value decimal(18,5)")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean("value", 5).alias("m")).collect()}
    for g, vals in enumerate(groups):
        want = (sum(vals) / Decimal(len(vals))).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
        assert got[g] == want


def test_exact_mean_of_no_values_is_null(spark):
    df = spark.createDataFrame([(1, None)], "g int, value decimal(18,5)")
    assert df.groupBy("g").agg(exact_mean("value", 5).alias("m")).collect()[0].m is None


def test_keyed_uniform_int_covers_range_evenly(spark):
    # "k" is a made-up key for the test.
    df = spark.range(7000).select(keyed_uniform_int("k", ["T", F.col("id")], -3, 3).alias("v"))
    counts = {r.v: r["count"] for r in df.groupBy("v").count().collect()}
    assert set(counts) == set(range(-3, 4))
    assert all(800 <= c <= 1200 for c in counts.values())


def like(pattern, text):
    if not pattern:
        return text == ""
    if pattern[0] == "%":
        return any(like(pattern[1:], text[i:]) for i in range(len(text) + 1))
    if not text:
        return False
    return (pattern[0] == "_" or pattern[0] == text[0]) and like(pattern[1:], text[1:])


@settings(max_examples=15, deadline=None)
@given(st.sets(st.text(alphabet="AB%_\\.|:", max_size=6), min_size=1, max_size=40),
       st.sets(st.text(alphabet="AB\\.|:", max_size=6), min_size=1, max_size=40))
def test_patterns_match_as_described(spark, patterns, texts):
    got = match_patterns(spark.createDataFrame([(x,) for x in texts], "value string"),
                         spark.createDataFrame([(x,) for x in patterns], "pattern string"))
    want = {(x, p) for x in texts for p in patterns if like(p, x)}
    assert sorted(map(tuple, got.select("value", "pattern").collect())) == sorted(want)
    assert all(text.startswith(re.match("[^%_]*", pattern)[0]) for text, pattern in want)
