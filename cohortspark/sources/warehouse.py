"""Reading the warehouse and side tables with declared types."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortspark import schemas

# Source types that may be widened to the declared type without losing meaning.
_COMPATIBLE = {
    ("timestamp", "timestamp_ntz"),
    ("timestamp_ntz", "timestamp"),
    ("int", "bigint"),
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("float", "double"),
    ("date", "timestamp_ntz"),
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lives under ``location`` (a folder of ``name.parquet`` files or folders)."""
    return os.path.join(location, f"{name}.parquet")


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns with their declared types, failing on a missing or mistyped column."""
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        have = found[field.name].simpleString()
        want = field.dataType.simpleString()
        if have != want:
            decimal_ok = have.startswith("decimal") and want.startswith("decimal")
            if not decimal_ok and (have, want) not in _COMPATIBLE:
                raise SchemaMismatch(f"{name}: column {field.name} is {have}, expected {want}")
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name) if have != want else F.col(field.name))
    return df.select(*cols)


def union_tables(tables: Sequence[DataFrame], name: str) -> DataFrame:
    """One table from several with the same declared columns, for sites that split theirs."""
    return reduce(DataFrame.unionByName, (conform(df, schemas.TABLES[name], name) for df in tables))


def read_table(spark: SparkSession, location: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table from parquet and conform it to its declared schema."""
    schema = schema or schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(location, name)), schema, name)


@dataclass
class Warehouse:
    """The four warehouse tables of one snapshot."""

    facts: DataFrame
    visits: DataFrame
    patients: DataFrame
    concepts: DataFrame


def read_warehouse(spark: SparkSession, locations: str | list[str], concepts_location: str | None = None) -> Warehouse:
    """Read facts, visits, patients and concepts with declared types.

    ``locations`` may name several folders; their fact tables are combined by
    column name (sites that split facts across tables). Visits, patients and
    concepts come from the first folder.
    """
    locs = [locations] if isinstance(locations, str) else list(locations)
    first = locs[0]
    return Warehouse(
        facts=union_tables([read_table(spark, loc, "observation_fact") for loc in locs], "observation_fact"),
        visits=read_table(spark, first, "visit_dimension"),
        patients=read_table(spark, first, "patient_dimension"),
        concepts=read_table(spark, concepts_location or first, "concept_dimension"),
    )


def warehouse_conformance(spark: SparkSession, location: str) -> DataFrame:
    """One row per warehouse table: its name, row count and distinct patients.

    All four tables are read with their declared schemas (a missing or mistyped
    column fails the read), then counted in one job.
    """
    wh = read_warehouse(spark, location)
    parts = []
    for name, df, has_patient in (
        ("observation_fact", wh.facts, True),
        ("visit_dimension", wh.visits, True),
        ("patient_dimension", wh.patients, True),
        ("concept_dimension", wh.concepts, False),
    ):
        patients = F.count_distinct("patient_num") if has_patient else F.lit(None).cast("bigint")
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), patients.alias("patients")).select(
                F.lit(name).alias("table_name"), "row_count", "patients"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
