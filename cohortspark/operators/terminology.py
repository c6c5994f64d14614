"""Terminology and mapping checks: ontology expansion of the maps and the lab-map report.

The concept hierarchy is a table of materialised paths: a descendant's path
starts with its ancestor's path (paths end in a backslash, so a text prefix is
also a whole-segment prefix). Instead of a prefix nested-loop join, every path
is exploded into its ancestor prefixes and joined on equality.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import unit_key
from cohortspark.settings import NOT_COLLECTED

POSITIVE_ROOT = "\\Lab\\SARS-CoV-2\\Positive\\"
NEGATIVE_ROOT = "\\Lab\\SARS-CoV-2\\Negative\\"
MEDICATION_ROOT = "\\Medications\\"
PROCEDURE_ROOT = "\\Procedures\\"


def codes_under_path(concepts: DataFrame, code_map: DataFrame, positive_root: str = POSITIVE_ROOT,
                     negative_root: str = NEGATIVE_ROOT) -> DataFrame:
    """The code map plus (covidpos|covidneg, code) for every concept code at or below a root path."""
    c = concepts.filter(F.col("concept_cd").isNotNull())
    add = c.filter(F.col("concept_path").startswith(positive_root)).select(
        F.lit("covidpos").alias("code"), F.col("concept_cd").alias("local_code")).unionByName(
        c.filter(F.col("concept_path").startswith(negative_root)).select(
            F.lit("covidneg").alias("code"), F.col("concept_cd").alias("local_code")))
    return code_map.select("code", "local_code").unionByName(add).distinct()


def ancestor_prefixes(concepts: DataFrame) -> DataFrame:
    """(concept_cd, concept_path, prefix) for every proper ancestor path prefix of each coded concept.

    A path ``\\A\\B\\C\\`` yields ``\\A\\`` and ``\\A\\B\\``. Built with ``split`` and
    ``slice`` per row; the output is the concept table times its depth.
    """
    c = concepts.filter(F.col("concept_cd").isNotNull()).select("concept_cd", "concept_path")
    parts = F.split(F.col("concept_path"), "\\\\")
    # "\A\B\C\" splits into ["", "A", "B", "C", ""]; proper prefixes keep 2..n-2 elements.
    n = F.size(parts)
    with_parts = c.withColumn("parts", parts).withColumn("n", n)
    exploded = with_parts.select(
        "concept_cd", "concept_path", "parts",
        F.explode(F.sequence(F.lit(2), F.greatest(F.col("n") - 2, F.lit(1)))).alias("k"),
    ).filter(F.col("k") <= F.col("n") - 2)
    return exploded.select(
        "concept_cd", "concept_path",
        F.concat(F.array_join(F.slice("parts", 1, F.col("k")), "\\"), F.lit("\\")).alias("prefix"),
    )


def descendants(concepts: DataFrame, codes: DataFrame, root: str | None = None) -> DataFrame:
    """(code, descendant) pairs: a descendant's path starts with a path of the code and is longer.

    ``codes`` has a column ``code``. With ``root``, both paths must lie under it.
    """
    c = concepts
    if root is not None:
        c = c.filter(F.col("concept_path").startswith(root))
    anchors = c.filter(F.col("concept_cd").isNotNull()).join(
        codes.select(F.col("code").alias("concept_cd")).distinct(), "concept_cd", "left_semi").select(
        F.col("concept_cd").alias("code"), F.col("concept_path").alias("prefix"))
    return ancestor_prefixes(c).join(anchors, "prefix").select(
        "code", F.col("concept_cd").alias("descendant")).distinct()


def expand_lab_map(lab_map: DataFrame, concepts: DataFrame) -> DataFrame:
    """Add each descendant code of a mapped lab code, inheriting unit, scale and names.

    A (std_loinc, descendant) pair already in the map is not added again.
    """
    m = lab_map.distinct()
    pairs = descendants(concepts, m.select(F.col("local_lab_code").alias("code")))
    new = m.join(pairs.withColumnRenamed("code", "local_lab_code"), "local_lab_code").drop("local_lab_code") \
        .withColumnRenamed("descendant", "local_lab_code")
    existing = m.select("std_loinc", "local_lab_code").distinct()
    new = new.join(existing, ["std_loinc", "local_lab_code"], "left_anti")
    return m.unionByName(new.select(*m.columns)).distinct()


def _expand_coded_map(m: DataFrame, concepts: DataFrame, facts: DataFrame, label: str, code: str,
                      root: str) -> DataFrame:
    m = m.distinct()
    pairs = descendants(concepts, m.select(F.col(code).alias("code")), root)
    used = facts.select(F.col("concept_cd").alias("descendant")).distinct()
    pairs = pairs.join(used, "descendant", "left_semi")
    new = m.select(label, F.col(code).alias("code")).distinct().join(pairs, "code").select(
        label, F.lit("Expand").alias("code_type"), F.col("descendant").alias(code))
    new = new.join(m.select(label, code).distinct(), [label, code], "left_anti")
    return m.unionByName(new.select(*m.columns)).distinct()


def expand_med_map(med_map: DataFrame, concepts: DataFrame, facts: DataFrame,
                   root: str = MEDICATION_ROOT) -> DataFrame:
    """Add descendant drug codes under the medication root that occur in the facts (code type Expand)."""
    return _expand_coded_map(med_map, concepts, facts, "med_class", "local_med_code", root)


def expand_proc_map(proc_map: DataFrame, concepts: DataFrame, facts: DataFrame,
                    root: str = PROCEDURE_ROOT) -> DataFrame:
    """Add descendant procedure codes under the procedure root that occur in the facts (code type Expand)."""
    return _expand_coded_map(proc_map, concepts, facts, "proc_group", "local_proc_code", root)


def name_labs(lab_map: DataFrame, concepts: DataFrame) -> DataFrame:
    """Replace each local lab name by the smallest concept name of its code, where there is one."""
    names = concepts.filter(F.col("concept_cd").isNotNull() & F.col("name_char").isNotNull()).groupBy(
        F.col("concept_cd").alias("local_lab_code")).agg(F.min("name_char").alias("concept_name"))
    m = lab_map.distinct()
    return m.join(names, "local_lab_code", "left").withColumn(
        "local_lab_name", F.coalesce("concept_name", "local_lab_name")).select(*m.columns)


def lab_unit_profile(facts: DataFrame, lab_map: DataFrame, since: dt.date = dt.date(2019, 1, 1),
                     no_modifier_only: bool = False,
                     mapped_units_only: bool = False, fold_unit_case: bool = False) -> DataFrame:
    """Per mapped lab code and unit since ``since``: fact count, mean and sample deviation of raw values.

    NULL and empty units are both DEFAULT. Repeated facts count. Aggregation is
    partial per task, so a code holding a large share of all facts is still
    reduced before the shuffle. Site options: only facts without a modifier
    (``modifier_cd = '@'``), only units that the map names, units compared in
    lower case.
    """
    f = facts.filter(F.col("start_date") >= F.lit(dt.datetime.combine(since, dt.time())))
    if no_modifier_only:
        f = f.filter(F.col("modifier_cd") == "@")
    mapped = lab_map.select(F.col("local_lab_code").alias("concept_cd")).distinct()
    f = f.join(mapped, "concept_cd", "left_semi")
    unit = unit_key("units_cd")
    if fold_unit_case:
        unit = F.lower(unit)
    f = f.withColumn("_unit", unit)
    if mapped_units_only:
        units = lab_map.select(F.col("local_lab_code").alias("concept_cd"),
                               (F.lower(unit_key("local_lab_units")) if fold_unit_case
                                else unit_key("local_lab_units")).alias("_unit")).distinct()
        f = f.join(units, ["concept_cd", "_unit"], "left_semi")
    v = F.col("nval_num").cast("double")
    return f.groupBy(F.col("concept_cd").alias("local_lab_code"), F.col("_unit").alias("local_lab_units")).agg(
        F.count(F.lit(1)).cast("long").alias("num_facts"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stdev_value"),
    )


def lab_map_report(lab_map: DataFrame, profile: DataFrame) -> DataFrame:
    """Reconcile the lab map with the unit profile on (code, unit), one verdict per row."""
    m = lab_map.distinct().withColumn("local_lab_units", unit_key("local_lab_units"))
    p = profile.withColumn("local_lab_units", unit_key("local_lab_units"))
    keys = ["local_lab_code", "local_lab_units"]
    profiled_codes = p.select(F.col("local_lab_code")).distinct().withColumn("code_in_data", F.lit(1))
    mapped = m.join(p, keys, "left").join(profiled_codes, "local_lab_code", "left")
    mapped = mapped.withColumn(
        "notes",
        F.when(F.col("num_facts").isNotNull(), F.lit("matched"))
        .when(F.col("code_in_data").isNull(), F.lit("code not in data"))
        .otherwise(F.lit("unit not in data")),
    )
    std = m.select("local_lab_code", "std_loinc", "std_lab_units", "std_lab_name").distinct()
    unmapped = p.join(m.select(*keys), keys, "left_anti").join(std, "local_lab_code").select(
        "std_loinc", "std_lab_units", "std_lab_name", F.lit(None).cast("double").alias("scale_factor"),
        "local_lab_code", "local_lab_units", F.lit(None).cast("string").alias("local_lab_name"),
        "num_facts", "mean_value", "stdev_value", F.lit("unit in data but unmapped").alias("notes"))
    cols = ["std_loinc", "std_lab_units", "std_lab_name", "scale_factor", "local_lab_code", "local_lab_units",
            "local_lab_name", "num_facts", "mean_value", "stdev_value", "notes"]
    both = mapped.select(*cols).unionByName(unmapped.select(*cols))
    na = float(NOT_COLLECTED)
    return both.select(
        "std_loinc", "std_lab_units", "std_lab_name",
        F.coalesce("scale_factor", F.lit(0.0)).alias("scale_factor"),
        "local_lab_code",
        F.coalesce("local_lab_units", F.lit("((null))")).alias("local_lab_units"),
        F.coalesce("local_lab_name", F.lit("((missing))")).alias("local_lab_name"),
        F.coalesce("num_facts", F.lit(0)).cast("long").alias("num_facts"),
        F.coalesce("mean_value", F.lit(na)).alias("mean_value"),
        F.coalesce("stdev_value", F.lit(na)).alias("stdev_value"),
        "notes",
    )


def lab_codes(report: DataFrame, drop_unmapped: bool = False) -> DataFrame:
    """The shareable lab-code report: no counts or statistics; commas become semicolons."""

    def safe(c):
        return F.replace(F.col(c), F.lit(","), F.lit(";")).alias(c)

    out = report.select(
        "std_loinc", "std_lab_units", "std_lab_name", "scale_factor",
        safe("local_lab_code"), safe("local_lab_units"), safe("local_lab_name"), safe("notes"))
    if drop_unmapped:
        out = out.filter(F.col("scale_factor") != 0)
    return out
