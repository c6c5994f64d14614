"""Cohort construction: members are (cohort, patient_num) with an index date and a censor date.

A candidate is (patient, family, index date). ``assign_cohorts`` places it in
every defined cohort of its family whose date bounds hold the index date (a NULL
bound is open) and whose censor date is not before it. Cohort definitions are a
small, fixed table, so they are broadcast; candidates are per patient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.schemas import MEMBER_COLUMNS
from cohortspark.settings import (
    ADMITTED_FAMILIES,
    NOT_ADMITTED_FAMILIES,
    STANDARD_FAMILIES,
    Settings,
)


#: First day on which a registry entry counts.
REGISTRIES_SINCE = dt.date(2017, 1, 1)


def family_of(cohort_col) -> F.Column:
    """The family of a cohort name: a standard family prefix, else the name itself."""
    c = F.col(cohort_col) if isinstance(cohort_col, str) else cohort_col
    expr = c
    # No standard family name is a prefix of another, so the order of the tests does not matter.
    for fam in sorted(STANDARD_FAMILIES, key=len, reverse=True):
        expr = F.when(c.startswith(fam), F.lit(fam)).otherwise(expr)
    return expr


def assign_cohorts(candidates: DataFrame, definitions: DataFrame) -> DataFrame:
    """Members from (patient_num, family, index_date) candidates and resolved definitions."""
    defs = definitions.select(
        "cohort",
        family_of("cohort").alias("family"),
        "source_data_updated_date",
        "earliest_adm_date",
        "latest_adm_date",
    )
    idx = F.col("index_date")
    cond = (
        (F.col("c.family") == F.col("d.family"))
        & (F.col("earliest_adm_date").isNull() | (F.col("earliest_adm_date") <= idx))
        & (F.col("latest_adm_date").isNull() | (idx <= F.col("latest_adm_date")))
        & (F.col("source_data_updated_date") >= idx)
    )
    return (
        candidates.alias("c")
        .join(F.broadcast(defs.alias("d")), cond)
        .select("cohort", "patient_num", idx.alias("admission_date"), "source_data_updated_date")
    )


def _anchor_admission(anchors: DataFrame, stays: DataFrame, window: tuple[int, int]) -> DataFrame:
    """Earliest admission within ``window`` days of each patient's anchor day.

    An equi-join on patient with a band condition; the anchors are one row per
    patient, so the join output is at most the patient's stays.
    """
    lo, hi = window
    joined = anchors.join(
        stays.select("patient_num", "admission_date"),
        "patient_num",
    ).filter(
        F.col("admission_date").between(F.date_add("anchor_date", lo), F.date_add("anchor_date", hi))
    )
    return joined.groupBy("patient_num", "family").agg(F.min("admission_date").alias("index_date"))


def cohort_positive_admitted(firsts: DataFrame, stays: DataFrame, definitions: DataFrame,
                             settings: Settings | None = None) -> DataFrame:
    """PosAdm: index is the earliest admission from 7 days before to 14 after the first positive."""
    settings = settings or Settings()
    anchors = firsts.filter(F.col("first_pos_date").isNotNull()).select(
        "patient_num", F.lit("PosAdm").alias("family"), F.col("first_pos_date").alias("anchor_date"))
    return assign_cohorts(_anchor_admission(anchors, stays, settings.admission_window), definitions)


def cohort_fallback_admitted(firsts: DataFrame, stays: DataFrame, definitions: DataFrame,
                             settings: Settings | None = None) -> DataFrame:
    """U071Adm / NegAdm: the same band on the first U07.1 code, else the first negative, for never-positive patients."""
    settings = settings or Settings()
    anchors = firsts.filter(F.col("first_pos_date").isNull()).select(
        "patient_num",
        F.when(F.col("first_u071_date").isNotNull(), F.lit("U071Adm")).otherwise(F.lit("NegAdm")).alias("family"),
        F.coalesce("first_u071_date", "first_neg_date").alias("anchor_date"),
    ).filter(F.col("anchor_date").isNotNull())
    return assign_cohorts(_anchor_admission(anchors, stays, settings.admission_window), definitions)


def cohort_not_admitted(firsts: DataFrame, members: DataFrame, definitions: DataFrame) -> DataFrame:
    """PosNotAdm / U071NotAdm / NegNotAdm: tested patients in no cohort yet, indexed on their anchor day."""
    left = firsts.join(members.select("patient_num").distinct(), "patient_num", "left_anti")
    candidates = left.select(
        "patient_num",
        F.when(F.col("first_pos_date").isNotNull(), F.lit("PosNotAdm"))
        .when(F.col("first_u071_date").isNotNull(), F.lit("U071NotAdm"))
        .otherwise(F.lit("NegNotAdm")).alias("family"),
        F.coalesce("first_pos_date", "first_u071_date", "first_neg_date").alias("index_date"),
    ).filter(F.col("index_date").isNotNull())
    return assign_cohorts(candidates, definitions)


def standard_cohorts(firsts: DataFrame, stays: DataFrame, definitions: DataFrame,
                     settings: Settings | None = None) -> DataFrame:
    """All standard members: admitted, fallback-admitted, then not-admitted families."""
    admitted = cohort_positive_admitted(firsts, stays, definitions, settings).unionByName(
        cohort_fallback_admitted(firsts, stays, definitions, settings))
    return admitted.unionByName(cohort_not_admitted(firsts, admitted, definitions))


def _definition(definitions: DataFrame, cohort: str, settings: Settings, earliest: dt.date | None = None):
    """The bounds of one named cohort as literal columns (defaults when it is not defined)."""
    rows = definitions.filter(F.col("cohort") == cohort).take(1)
    if rows:
        r = rows[0]
        return (r["earliest_adm_date"] if r["earliest_adm_date"] is not None else None,
                r["latest_adm_date"], r["source_data_updated_date"] or settings.censor_date)
    return earliest, None, settings.censor_date


def first_in_bounds(events: DataFrame, date_col: str, cohort: str, earliest: dt.date | None,
                    latest: dt.date | None, censor: dt.date) -> DataFrame:
    """One member per patient: the earliest event day within the bounds and not after the censor date."""
    d = F.col(date_col)
    cond = d <= F.lit(censor)
    if earliest is not None:
        cond = cond & (d >= F.lit(earliest))
    if latest is not None:
        cond = cond & (d <= F.lit(latest))
    return events.filter(cond).groupBy("patient_num").agg(F.min(d).alias("admission_date")).select(
        F.lit(cohort).alias("cohort"), "patient_num", "admission_date",
        F.lit(censor).alias("source_data_updated_date"))


def cohort_other_admitted(stays: DataFrame, members: DataFrame, definitions: DataFrame,
                          settings: Settings | None = None, cohort: str = "OtherAdm") -> DataFrame:
    """OtherAdm: patients in no cohort so far, indexed on their first admission within the bounds."""
    settings = settings or Settings()
    earliest, latest, censor = _definition(definitions, cohort, settings, dt.date(2017, 1, 1))
    left = stays.join(members.select("patient_num").distinct(), "patient_num", "left_anti")
    return first_in_bounds(left, "admission_date", cohort, earliest, latest, censor)


def cohort_other_not_admitted(visits: DataFrame, members: DataFrame, definitions: DataFrame,
                              settings: Settings | None = None, cohort: str = "OtherNotAdm") -> DataFrame:
    """OtherNotAdm: everyone left, indexed on their first visit of any kind (compared by day)."""
    settings = settings or Settings()
    earliest, latest, censor = _definition(definitions, cohort, settings, dt.date(2017, 1, 1))
    v = visits.select("patient_num", F.to_date("start_date").alias("visit_date"))
    left = v.join(members.select("patient_num").distinct(), "patient_num", "left_anti")
    return first_in_bounds(left, "visit_date", cohort, earliest, latest, censor)


def cohort_registry(registry: DataFrame, definitions: DataFrame, members: DataFrame | None = None,
                    settings: Settings | None = None, cohort: str = "MISC") -> DataFrame:
    """MISC: registry patients indexed on their earliest registry date from the cohort's start on.

    With ``members`` given, only patients not yet assigned are added (add mode);
    without, the registry cohort replaces all others (replace mode).
    """
    settings = settings or Settings()
    earliest, latest, censor = _definition(definitions, cohort, settings, dt.date(2017, 1, 1))
    reg = registry.select("patient_num", "misc_date")
    if members is not None:
        reg = reg.join(members.select("patient_num").distinct(), "patient_num", "left_anti")
    return first_in_bounds(reg, "misc_date", cohort, earliest, latest, censor)


def registry_definitions(entries: DataFrame, settings: Settings) -> DataFrame:
    """One cohort for each registry, named as stored, in both releases."""
    return entries.select(
        F.col("registry").alias("cohort"), F.lit(1).alias("include_in_phase1"), F.lit(1).alias("include_in_phase2"),
        F.lit(settings.censor_date).alias("source_data_updated_date"), F.lit(REGISTRIES_SINCE).alias("earliest_adm_date"),
        F.lit(settings.censor_date).alias("latest_adm_date")).distinct()


def cohort_registries(entries: DataFrame, settings: Settings) -> DataFrame:
    """Members of every registry, indexed on their earliest entry from 2017 to the censor date; entries without a date don't count."""
    counted = entries.where(F.col("entry_date").between(F.lit(REGISTRIES_SINCE), F.lit(settings.censor_date)))
    return counted.groupBy(F.col("registry").alias("cohort"), "patient_num").agg(F.min("entry_date").alias("admission_date")).withColumn(
        "source_data_updated_date", F.lit(settings.censor_date))


def cohort_all_admitted(stays: DataFrame, patients: DataFrame, definitions: DataFrame,
                        settings: Settings | None = None, max_age: int | None = 25,
                        cohort: str = "AllAdm") -> DataFrame:
    """AllAdm: every patient's first admission from the study start, for ages 0..max_age; may overlap others."""
    settings = settings or Settings()
    earliest, latest, censor = _definition(definitions, cohort, settings)
    start = max(d for d in (earliest, settings.eval_start_date) if d is not None)
    young = patients.filter(F.col("age_in_years_num") >= 0)
    if max_age is not None:
        young = young.filter(F.col("age_in_years_num") <= max_age)
    s = stays.join(young.select("patient_num"), "patient_num", "left_semi")
    return first_in_bounds(s, "admission_date", cohort, start, latest, censor)


def cohort_all_encounters(visits: DataFrame, settings: Settings | None = None,
                          cohort: str = "AllNotAdm") -> DataFrame:
    """AllNotAdm: every patient's first visit of any kind from the study start to the censor date."""
    settings = settings or Settings()
    v = visits.select("patient_num", F.to_date("start_date").alias("visit_date"))
    return first_in_bounds(v, "visit_date", cohort, settings.eval_start_date, None, settings.censor_date)


def patient_roster(members: DataFrame) -> DataFrame:
    """One row per cohort patient with the earliest index date across cohorts."""
    return members.groupBy("patient_num").agg(F.min("admission_date").alias("first_admission_date"))


def union_members(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*MEMBER_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*MEMBER_COLUMNS))
    return out


__all__ = [
    "ADMITTED_FAMILIES",
    "NOT_ADMITTED_FAMILIES",
    "assign_cohorts",
    "cohort_positive_admitted",
    "cohort_fallback_admitted",
    "cohort_not_admitted",
    "standard_cohorts",
    "cohort_other_admitted",
    "cohort_other_not_admitted",
    "cohort_registry",
    "cohort_registries",
    "registry_definitions",
    "cohort_all_admitted",
    "cohort_all_encounters",
    "patient_roster",
    "union_members",
]
