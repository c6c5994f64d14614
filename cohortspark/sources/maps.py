"""Loading the site's code, lab, medication and procedure maps and the cohort definitions.

Maps are tables like any other: they are joined without hints, so that Spark picks the join by their size, and no part
of a plan depends on how many rows they have.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.schemas import COHORT_DEFINITIONS
from cohortspark.settings import STANDARD_FAMILIES, Settings
from cohortspark.sources.warehouse import read_table

U071_LABEL = "covidU071"
TEST_LABELS = ("covidpos", "covidneg", U071_LABEL)


def conform_code_map(code_map: DataFrame) -> DataFrame:
    """Distinct (code, local_code) pairs, with U07.1 codes in dotted and undotted form."""
    base = code_map.select("code", "local_code")
    u071 = base.filter(F.col("code") == U071_LABEL)
    undotted = u071.filter(F.col("local_code").contains("U07.1")).select(
        "code", F.replace(F.col("local_code"), F.lit("U07.1"), F.lit("U071")).alias("local_code")
    )
    dotted = u071.filter(F.col("local_code").contains("U071")).select(
        "code", F.replace(F.col("local_code"), F.lit("U071"), F.lit("U07.1")).alias("local_code")
    )
    return base.unionByName(undotted).unionByName(dotted).distinct()


@dataclass
class Maps:
    """The four conformed maps of a site."""

    code: DataFrame
    lab: DataFrame
    med: DataFrame
    proc: DataFrame

    def labelled(self, *labels: str) -> DataFrame:
        """(code, local_code) rows of the given labels."""
        return self.code.filter(F.col("code").isin(list(labels)))

    def labels_with_prefix(self, prefix: str) -> DataFrame:
        """(label suffix, local_code) for labels such as ``race_patient:white``."""
        return self.code.filter(F.col("code").startswith(prefix)).select(
            F.expr(f"substring(code, {len(prefix) + 1})").alias("label"), "local_code"
        )


def read_mappings(spark: SparkSession, location: str, settings: Settings | None = None,
                  code_map: DataFrame | None = None, lab_map: DataFrame | None = None,
                  med_map: DataFrame | None = None, proc_map: DataFrame | None = None) -> Maps:
    """Load and conform the maps from ``location`` (or take replacements).

    Exact repeats are removed, and U07.1 codes come in both forms.
    """
    given = {"code_map": code_map, "lab_map": lab_map, "med_map": med_map, "proc_map": proc_map}
    raw = {name: df if df is not None else read_table(spark, location, name) for name, df in given.items()}
    return Maps(conform_code_map(raw["code_map"]), *(raw[name].distinct() for name in ("lab_map", "med_map", "proc_map")))


def conformed_maps(maps: Maps) -> DataFrame:
    """One row per distinct map row: map name, label, local code and (for labs) local unit."""
    null = F.lit(None).cast("string")
    parts = [
        maps.code.select(F.lit("code").alias("map_name"), F.col("code").alias("label"),
                            "local_code", null.alias("local_unit")),
        maps.lab.select(F.lit("lab").alias("map_name"), F.col("std_loinc").alias("label"),
                           F.col("local_lab_code").alias("local_code"), F.col("local_lab_units").alias("local_unit")),
        maps.med.select(F.lit("med").alias("map_name"), F.col("med_class").alias("label"),
                           F.col("local_med_code").alias("local_code"), null.alias("local_unit")),
        maps.proc.select(F.lit("proc").alias("map_name"), F.col("proc_group").alias("label"),
                            F.col("local_proc_code").alias("local_code"), null.alias("local_unit")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def site_code_map(code_map: DataFrame, icu_units: DataFrame, diagnosis_prefix: str) -> DataFrame:
    """A site's code map: U07.1 in both forms under its diagnosis prefix, and its ICU units for facts with a location.

    ``icu_units`` is an outside list with the units in ``local_code``; they take no prefix.
    """
    both = code_map.sparkSession.createDataFrame(
        [(U071_LABEL, diagnosis_prefix + code) for code in ("U07.1", "U071")], "code string, local_code string")
    return (
        code_map.select("code", "local_code").filter(F.col("code") != U071_LABEL).unionByName(both)
        .unionByName(icu_units.select(F.lit("icu_fact_location_cd").alias("code"), "local_code")).distinct()
    )


def with_prefix(standard: DataFrame, column: str, prefix: str) -> DataFrame:
    """A site's map from a standard code list: the prefix before each code, with ``{code_type}`` standing for its type."""
    before = F.lit(prefix)
    if "{code_type}" in prefix:
        before = F.replace(before, F.lit("{code_type}"), F.col("code_type"))
    return standard.withColumn(column, F.concat(before, F.col(column)))


def without_prefix(site_map: DataFrame, column: str) -> DataFrame:
    """A standard code list from a site's map: everything up to the first colon is removed from each code."""
    return site_map.withColumn(column, F.expr(f"substring({column}, instr({column}, ':') + 1)"))


def default_definitions(spark: SparkSession, settings: Settings) -> DataFrame:
    """Definitions of the standard cohorts: one per quarter of 2020 and 2021, censored at the site's own date.

    PosAdm is in both releases. The other families exist if either release wants them, flagged for those that do.
    """
    extra = int(settings.extra_cohorts_shared), int(settings.extra_cohorts_local)
    families = {family: (1, 1) if family == "PosAdm" else extra for family in STANDARD_FAMILIES}
    rows = []
    for year in (2020, 2021):
        for quarter in range(1, 5):
            first = dt.date(year, 3 * quarter - 2, 1)
            last = dt.date(year + quarter // 4, 3 * quarter % 12 + 1, 1) - dt.timedelta(days=1)
            rows += [(f"{family}{year}Q{quarter}", *flags, settings.censor_date, first, last)
                     for family, flags in families.items() if any(flags)]
    return spark.createDataFrame(rows, COHORT_DEFINITIONS)


def read_definitions(spark: SparkSession, location: str, settings: Settings | None = None, definitions: DataFrame | None = None) -> DataFrame:
    """Cohort definitions, read from ``location`` or given, with the censor date resolved (cohort's own, else the site's)."""
    settings = settings or Settings()
    if settings.default_cohorts:
        return default_definitions(spark, settings)
    defs = read_table(spark, location, "cohort_definitions") if definitions is None else definitions
    return defs.withColumn(
        "source_data_updated_date",
        F.coalesce(F.col("source_data_updated_date"), F.lit(settings.censor_date)),
    )
