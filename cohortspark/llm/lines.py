"""Quality rules for documents, which also count how often a host repeats its lines in different documents.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.tables import read_table, stored

BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
#: Percentage of words in repeated three-word windows above which a document fails.
MOST_REPEATED = 50
#: A line is boilerplate of its host if more different documents than this have it ...
MOST_DOCUMENTS = 20
#: ... unless their sets of lines are on average as similar as this. Lines that only near copies of a text share stay.
SIMILARITY = 0.8
#: Hash functions that each name a document by its smallest line key; more of them judge the similarity more exactly.
SEEDS = 32
#: A document that keeps less than this part of its characters is rejected.
LEAST_LEFT = 0.5


def line_key(line: Column) -> Column:
    """A hash of a line in its normalised form: trimmed, lower case, numbers as 0. Null for a line without words."""
    plain = F.btrim(line, F.lit(BLANK))
    return F.when(plain != "", F.xxhash64(F.regexp_replace(F.lower(plain), "[0-9]+", "0")))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(text, "[\t-\r]", " "), " "), "")


def line_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, its boilerplate lines and a verdict.

    doc_id, text_key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; ``boilerplate``, the keys of its
    lines that more than MOST_DOCUMENTS different documents of its host have; n_line_chars and n_boilerplate_chars;
    base_failed and kept. Lines that only near copies share are no boilerplate, so a text is not rejected for being
    copied. The host is ``source``; missing ones are one host. A missing text has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("host"), text.alias("text"),
        split_words(text).alias("words"), F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANK)) != "").alias("lines"),
    )
    hashed = split.select(
        "*", F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda x, i: F.xxhash64(x, F.get("words", i + 1), F.get("words", i + 2))).alias("windows"),
    )
    # Windows sorted by hash have their likes beside them. Of the repeated ones, in order of place, each adds the words
    # up to the next, three at most.
    sorted_ = hashed.withColumn("windows", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: x.h == F.get("windows", k).h
    repeated = sorted_.withColumn("windows", F.sort_array(F.array_compact(F.transform(
        "windows", lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x.i)))))
    counted = stored(repeated.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "host", F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(
            F.transform("windows", lambda x, k: F.least(F.coalesce(F.get("windows", k + 1) - x, F.lit(3)), F.lit(3))),
            F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_key(x).alias("key"), F.length(x).alias("chars"))).alias("lines"),
    ))

    keys = counted.select("row", "host", "text_key", F.explode(F.array_distinct("lines.key")).alias("key"))
    common = stored(keys.groupBy("host", "key").agg(F.countDistinct("text_key").alias("texts")).where(F.col("texts") > MOST_DOCUMENTS))
    # Under one hash, texts have the same smallest key as often as they are similar. Of texts that share all but a part x
    # of their lines, that part has a smallest key of its own; at similarity s, x is (1 - s) / (1 + s).
    names = F.transform(F.sequence(F.lit(1), F.lit(SEEDS)),
                        lambda seed: F.array_min(F.transform("lines.key", lambda x: F.xxhash64(x, seed))))
    different = (1 - SIMILARITY) / (1 + SIMILARITY)
    boilerplate = stored(
        counted.select("row", names.alias("names")).join(keys.join(common, ["host", "key"]).drop("text_key"), "row")
        .select("host", "key", "texts", F.explode("names").alias("name"))
        .groupBy("host", "key", "texts").agg((F.countDistinct("name") / SEEDS).alias("names"))
        .where(F.col("names") - 1 > different * (F.col("texts") - 1))
        .select("host", "key")
    )
    removed = (
        counted.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
        .join(boilerplate, ["host", "key"])
        .groupBy("row").agg(F.collect_set("key").alias("boilerplate"), F.sum("chars").alias("n_boilerplate_chars"))
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    left = F.col("n_line_chars") - F.col("n_boilerplate_chars")
    return (
        counted.withColumn("n_line_chars", F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, b: a + b))
        .join(removed, "row", "left")
        .withColumn("n_boilerplate_chars", F.coalesce("n_boilerplate_chars", F.lit(0)))
        .withColumn("base_failed", base_failed)
        .select(
            "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "boilerplate",
            "n_line_chars", "n_boilerplate_chars", "base_failed",
            (~F.col("base_failed") & (left >= LEAST_LEFT * F.col("n_line_chars"))).alias("kept"),
        )
    )


def without_lines(text: Column, keys: Column) -> Column:
    """The text without the lines of the given keys."""
    lines = F.filter(F.split(text, "\n"), lambda x: ~F.coalesce(F.array_contains(keys, line_key(x)), F.lit(False)))
    return F.when(F.size(keys) > 0, F.array_join(lines, "\n")).otherwise(text)


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """The counts of each document and whether the quality rules keep it."""
    return line_rules(read_table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_boilerplate_chars")
