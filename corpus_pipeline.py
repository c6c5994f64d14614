"""Prepare a corpus for training in five stages, each written out and read again before the next.

1. quality: drop documents that fail the quality rules, and their hosts' boilerplate lines from the rest.
2. near_copies: keep one document of every class of near copies.
3. benchmarks: drop documents that hold passages of benchmark items.
4. private: replace personal data and secrets in the texts by their kind.
5. packing: place the documents in training sequences.

Every stage but the last returns the columns of its input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.benchmarks import find_items
from cohortspark.llm.lines import line_rules, without_lines
from cohortspark.llm.near_copies import near_copies
from cohortspark.llm.packing import packed_texts
from cohortspark.llm.private import redact_private
from cohortspark.llm.tables import read_table, stored


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def _verdicts(docs: DataFrame, verdicts: DataFrame, more: Column | None = None, more_name: str = "") -> DataFrame:
    """The documents for which there is a verdict by doc_id and text, with one more column of the verdict if asked for.

    Rows that repeat both id and text have one verdict. A missing text counts as empty.
    """
    own = F.xxhash64(F.coalesce("text", F.lit("")))
    name, key = _free_name(docs, "verdict_id"), _free_name(docs, "verdict_key")
    verdicts = verdicts.select(F.col("doc_id").alias(name), F.col("text_key").alias(key), *([] if more is None else [more.alias(more_name)]))
    joined = docs.join(stored(verdicts.dropDuplicates([name, key])), F.col("doc_id").eqNullSafe(F.col(name)) & (own == F.col(key)))
    return joined.drop(name, key)


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring the column n_chars, if there is one, up to the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines.

    A missing text counts as empty and fails. Repeated rows all pass or all fail. A missing source is a host of its own.
    """
    lines = _free_name(docs, "boilerplate")
    kept = _verdicts(docs, line_rules(docs).where("kept"), F.col("boilerplate"), lines)
    return _with_length(kept.withColumn("text", without_lines(F.col("text"), F.col(lines))).select(*docs.columns))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The document with the smallest id of every class of near copies; of rows that repeat it, one.

    A missing id counts as the largest. A document without words is a class of its own.
    """
    first = stored(near_copies(docs).where("first").select("doc_id", "text_key", "same_rows"))
    more = _verdicts(docs, first.where("same_rows > 1"))
    return _verdicts(docs, first.where("same_rows = 1")).unionAll(more.dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items. One without a text is clean; repeated rows share a verdict."""
    clean = find_items(docs, read_table(spark, location, "benchmark")).where("not contaminated")
    return _verdicts(docs, clean)


def without_private_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind. A missing text stays missing."""
    return _with_length(redact_private(docs))


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The place of every document, or piece of a long one, in the training sequences, with the piece's text.

    A missing text is an empty piece. Equal texts never share a sequence, and equal lengths are placed by doc_id.
    """
    return packed_texts(docs)


STAGES = [
    ("quality", quality),
    ("near_copies", one_of_near_copies),
    ("benchmarks", without_benchmarks),
    ("private", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents below a folder of tables."""
    docs = read_table(spark, location, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, location))
    return STAGES[-1][1](spark, docs, location)
