"""Streaming ingest of the fact table into a de-duplicated fact store with a quarantine.

The fact files are read as a stream with the declared schema. Rows missing a
required column go to the quarantine; the others are de-duplicated on a hash of the
whole row by Structured Streaming's state store and appended to the store. Both sinks
are Parquet file sinks with their own checkpoints, so a restarted run resumes
from its last committed batch and never writes a batch twice. Facts arrive late
(loaded weeks after they happened), so no watermark drops them: the de-duplication
state keeps the hash of every distinct row. At large scale use the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``) so the state spills to
local disk and is checkpointed incrementally.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cohortspark.schemas import OBSERVATION_FACT

REQUIRED = ("patient_num", "encounter_num", "concept_cd", "start_date")


def _nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType, True) for f in schema.fields])


def _required_present() -> F.Column:
    cond = None
    for c in REQUIRED:
        part = F.col(c).isNotNull()
        cond = part if cond is None else (cond & part)
    return cond


def _row_hash() -> F.Column:
    """256 bits of a whole row, with NULL told apart from every value."""
    cells = [F.coalesce(F.concat(F.lit("="), F.col(f.name).cast("string")), F.lit("-")) for f in OBSERVATION_FACT.fields]
    return F.unhex(F.sha2(F.to_json(F.array(*cells)), 256))


def stream_table(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file, or a folder of them, as a stream; a missing one is an error."""
    reader = spark.readStream.schema(_nullable(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    spark.read.schema(_nullable(schema)).parquet(source)  # fails if there is nothing to read
    # A stream takes a single file only as a pattern; this one matches just the source.
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def ingest_facts(spark: SparkSession, source: str, store_dir: str,
                 max_files_per_trigger: int | None = None) -> tuple[str, str]:
    """Run the ingest stream over every file now in ``source`` and stop; returns (store, quarantine).

    ``source`` is a Parquet file or a folder of them; a missing one is an error.

    Reruns pick up only files not seen before (the checkpoints record them).
    """
    stream = stream_table(spark, source, OBSERVATION_FACT, max_files_per_trigger)
    store = os.path.join(store_dir, "facts")
    quarantine = os.path.join(store_dir, "quarantine")
    ok = _required_present()
    good = stream.filter(ok).withColumn("_row", _row_hash()).dropDuplicates(["_row"]).drop("_row")
    bad = stream.filter(~ok | ok.isNull())
    q1 = (good.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", os.path.join(store_dir, "_checkpoints", "facts"))
          .trigger(availableNow=True).start(store))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", os.path.join(store_dir, "_checkpoints", "quarantine"))
          .trigger(availableNow=True).start(quarantine))
    q1.awaitTermination()
    q2.awaitTermination()
    return store, quarantine


def ingest_summary(spark: SparkSession, store: str, quarantine: str) -> DataFrame:
    """Per concept code: distinct stored facts and quarantined rows."""
    schema = _nullable(OBSERVATION_FACT)
    stored = spark.read.schema(schema).parquet(store).groupBy("concept_cd").agg(
        F.count(F.lit(1)).cast("long").alias("stored_facts"))
    held = spark.read.schema(schema).parquet(quarantine).groupBy("concept_cd").agg(
        F.count(F.lit(1)).cast("long").alias("quarantined_rows"))
    return stored.join(held, "concept_cd", "full").select(
        "concept_cd",
        F.coalesce("stored_facts", F.lit(0)).cast("long").alias("stored_facts"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
    )
