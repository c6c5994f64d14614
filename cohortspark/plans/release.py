"""The two releases of a site run and the description of each output table.

Each output is described once (its columns in file order, key, count columns
and drop guards); the disclosure steps, the CSV rendering and the saved tables
are all driven from that description.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.operators import disclosure as D
from cohortspark.operators import terminology as T
from cohortspark.operators.patients import span_days
from cohortspark.operators.reports import DIAG_PROC_MED_COUNTS
from cohortspark.plans.study import Study


@dataclass(frozen=True)
class OutputSpec:
    name: str
    key: tuple[str, ...]
    counts: tuple[str, ...] = ()
    guards: tuple[str, ...] = ()
    lab_strata: bool = False
    age_sex: bool = False


_LAB_COUNTS = ("pts_all", "pts_ever_severe", "pts_never_severe")

AGGREGATES = {
    "DailyCounts": OutputSpec(
        "DailyCounts", ("cohort", "calendar_date"),
        ("cumulative_pts_all", "cumulative_pts_icu", "cumulative_pts_dead", "cumulative_pts_severe",
         "cumulative_pts_severe_icu", "cumulative_pts_severe_dead", "pts_in_hosp_on_this_date",
         "pts_in_icu_on_this_date", "pts_severe_in_hosp_on_date", "pts_severe_in_icu_on_date"),
        ("cumulative_pts_all",)),
    "ClinicalCourse": OutputSpec(
        "ClinicalCourse", ("cohort", "days_since_admission"),
        ("pts_all_in_hosp", "pts_all_in_icu", "pts_all_dead", "pts_severe_by_this_day",
         "pts_ever_severe_in_hosp", "pts_ever_severe_in_icu", "pts_ever_severe_dead"),
        ("pts_all_in_hosp", "pts_all_dead", "pts_severe_by_this_day")),
    "AgeSex": OutputSpec("AgeSex", ("cohort", "age_group", "sex"), ("pts_all", "pts_ever_severe"), (),
                         age_sex=True),
    "Labs": OutputSpec("Labs", ("cohort", "loinc", "days_since_admission"), _LAB_COUNTS, ("pts_all",),
                       lab_strata=True),
    "DiagProcMed": OutputSpec("DiagProcMed", ("cohort", "concept_type", "concept_code"),
                              tuple(DIAG_PROC_MED_COUNTS),
                              ("pts_all_before_adm", "pts_all_since_adm", "pts_all_dayN14toN1")),
    "RaceByLocalCode": OutputSpec("RaceByLocalCode", ("cohort", "race_local_code", "race_std"),
                                  ("pts_all", "pts_ever_severe")),
    "RaceByStandardCode": OutputSpec("RaceByStandardCode", ("cohort", "race_std"), ("pts_all", "pts_ever_severe")),
}

LAB_CODES = OutputSpec("LabCodes", ("std_loinc", "local_lab_code", "local_lab_units"))

PATIENT_TABLES = {
    "LocalPatientClinicalCourse": OutputSpec("LocalPatientClinicalCourse",
                                             ("cohort", "patient_num", "days_since_admission")),
    "LocalPatientSummary": OutputSpec("LocalPatientSummary", ("cohort", "patient_num")),
    "LocalPatientObservations": OutputSpec(
        "LocalPatientObservations",
        ("cohort", "patient_num", "days_since_admission", "concept_type", "concept_code")),
    "LocalPatientRace": OutputSpec("LocalPatientRace", ("cohort", "patient_num", "race_local_code", "race_std")),
    "LocalPatientMapping": OutputSpec("LocalPatientMapping", ("patient_num",)),
}

SHARED_NAMES = list(AGGREGATES) + ["LabCodes"]
LOCAL_NAMES = ["Local" + n for n in AGGREGATES] + list(PATIENT_TABLES)


def spec_of(name: str) -> OutputSpec:
    if name in AGGREGATES:
        return AGGREGATES[name]
    if name.startswith("Local") and name[5:] in AGGREGATES:
        return AGGREGATES[name[5:]]
    if name == "LabCodes":
        return LAB_CODES
    return PATIENT_TABLES[name]


#: The stage of a study that holds each aggregate.
_STAGES = {
    "DailyCounts": "daily_counts",
    "ClinicalCourse": "clinical_course_counts",
    "AgeSex": "age_sex",
    "Labs": "lab_stats",
    "DiagProcMed": "diag_proc_med",
    "RaceByLocalCode": "race_by_local_code",
    "RaceByStandardCode": "race_by_standard_code",
}


def exact_aggregate(study: Study, name: str) -> DataFrame:
    """An exact aggregate over every cohort (no site id yet)."""
    return getattr(study, _STAGES[name])


def exact_aggregates(study: Study) -> dict[str, DataFrame]:
    """The seven exact aggregates."""
    return {name: exact_aggregate(study, name) for name in _STAGES}


def protect(df: DataFrame, spec: OutputSpec, study: Study) -> DataFrame:
    """Shared-release disclosure steps in order: shared cohorts, blur, mask, suppress, drop."""
    s = study.settings
    k = s.mask_threshold
    out = D.keep_shared_cohorts(df, study.definitions)
    out = D.blur(out, spec.name, list(spec.key), list(spec.counts), s.blur, s.secret, s.blur_method)
    if spec.lab_strata:
        out = D.mask_lab_strata(out, k)
    else:
        out = D.mask_small_counts(out, list(spec.counts), k)
    if spec.age_sex:
        if s.mask_mean_age:
            out = D.mask_mean_age(out, k)
        if s.suppress_age_sex:
            out = D.suppress_age_sex(out)
    if s.drop_small_rows:
        out = D.drop_small_rows(out, list(spec.guards), k)
    return out


def shared_table(study: Study, name: str) -> DataFrame:
    """One shareable aggregate, with the site id first; only what it needs is built."""
    return D.stamp_site(protect(exact_aggregate(study, name), AGGREGATES[name], study), study.settings.siteid)


def lab_code_report(study: Study) -> DataFrame:
    """LabCodes without the site id: the lab-map reconciliation, made shareable."""
    maps = study.maps
    profile = T.lab_unit_profile(study.facts, maps.lab, study.settings.eval_start_date)
    return T.lab_codes(T.lab_map_report(maps.lab, profile))


def shared_release(study: Study) -> dict[str, DataFrame]:
    """The eight shareable tables, each with the site id first."""
    out = {name: shared_table(study, name) for name in AGGREGATES}
    out["LabCodes"] = D.stamp_site(lab_code_report(study), study.settings.siteid)
    return out


def _pseudo(study: Study, df: DataFrame) -> DataFrame:
    return D.pseudonymize(df, study.study_ids) if study.settings.replace_patient_num else df


def released_course(study: Study) -> DataFrame:
    """LocalPatientClinicalCourse as spans of days: released cohorts and days with a flag, under study numbers."""
    return _pseudo(study, D.drop_empty_days(D.keep_local_cohorts(study.course_spans, study.definitions)))


def in_key_order(study: Study, name: str, df: DataFrame) -> DataFrame:
    """A table of a release sorted by its key. Days are made after their spans are sorted, as these are far fewer."""
    key = list(spec_of(name).key)
    if name != "LocalPatientClinicalCourse":
        return df.orderBy(*key)
    parts = int(study.spark.conf.get("spark.sql.shuffle.partitions"))
    spans = released_course(study).repartitionByRange(parts, *key).sortWithinPartitions(*key)
    return D.stamp_site(span_days(spans), study.settings.siteid)


def local_release(study: Study) -> dict[str, DataFrame]:
    """The twelve site-only tables: exact aggregates and pseudonymised patient tables."""
    site = study.settings.siteid
    out = {"Local" + name: D.stamp_site(df, site) for name, df in exact_aggregates(study).items()}
    summary = D.keep_local_cohorts(study.summary, study.definitions)
    observations = D.keep_local_cohorts(
        study.observations.select("cohort", "patient_num", "days_since_admission", "concept_type",
                                  "concept_code", "value"), study.definitions)
    race = D.keep_local_cohorts(study.race, study.definitions)

    out["LocalPatientClinicalCourse"] = D.stamp_site(span_days(released_course(study)), site)
    out["LocalPatientSummary"] = D.stamp_site(_pseudo(study, summary), site)
    out["LocalPatientObservations"] = D.stamp_site(_pseudo(study, observations), site)
    out["LocalPatientRace"] = D.stamp_site(_pseudo(study, race), site)
    out["LocalPatientMapping"] = D.stamp_site(study.study_ids, site)
    return out


def row_counts(tables: dict[str, DataFrame], release: str | None = None) -> DataFrame:
    """One row per table with its row count, computed in a single job over the union of counts."""
    parts = []
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        if release is not None:
            part = part.select(F.lit(release).alias("release"), "table_name", "row_count")
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
