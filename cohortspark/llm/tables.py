"""Small shared steps of the text operators: reading a table, keeping a result in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import work_dir

#: Stands for a missing id where ids are compared: such a document comes after all others.
LAST_ID = 2**63 - 1


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def work_folder(spark: SparkSession) -> str:
    """A new path in the folder that the cluster shares."""
    return f"{work_dir(spark)}/text-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a result once to the shared work folder and read it back.

    Later steps then start from files that every executor can read, also after one is lost, and Spark knows the
    true size of the table when it chooses a join.
    """
    spark = df.sparkSession
    path = work_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text with the keys that joins need: ``rank`` orders documents, ``text_key`` tells rows apart
    that share an id. A missing text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(LAST_ID)).alias("rank"), F.xxhash64("text").alias("text_key")
    )


def digest(column: Column | str) -> Column:
    """SHA-256 as lower-case hex."""
    return F.sha2(F.col(column).cast("binary") if isinstance(column, str) else column, 256)


def mark_copies(texts: DataFrame) -> DataFrame:
    """Add ``copied``: whether a document with a smaller id has exactly the same text.

    Equal texts are told by a 64-bit hash and their length. Only groups of two and more are joined back, so
    the join is a broadcast unless copies are very many; then Spark shuffles and splits a hot group.
    """
    length = F.octet_length("text")
    groups = stored(
        texts.groupBy("text_key", length.alias("size"))
        .agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
        .where("first < last")
        .select(F.col("text_key").alias("group_key"), "size", "first")
    )
    same = (F.col("text_key") == F.col("group_key")) & (length == F.col("size"))
    return texts.join(groups, same, "left").select(
        *texts.columns, F.coalesce(F.col("rank") > F.col("first"), F.lit(False)).alias("copied")
    )
