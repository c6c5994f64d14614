"""Ready-to-run jobs: each takes a session and the folder holding the site's tables.

Every job reads the warehouse, the maps and the cohort definitions from
``location`` (one ``<table>.parquet`` per table), builds what it reports with
the library's operators, and returns a DataFrame. Jobs that write (CSV files,
saved tables, persisted stages, the fact store) write under the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import secrets as _secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.operators import cohorts as C
from cohortspark.operators import conditions as N
from cohortspark.operators import disclosure as D
from cohortspark.operators import events as E
from cohortspark.operators import network as G
from cohortspark.operators import quality as Q
from cohortspark.operators import observations as O
from cohortspark.operators import reports as A
from cohortspark.operators import review as W
from cohortspark.operators import terminology as T
from cohortspark.plans import release as R
from cohortspark.plans.study import Study
from cohortspark.session import together, work_dir
from cohortspark.settings import Settings
from cohortspark.sinks import files as S
from cohortspark.sources.maps import conformed_maps as _conformed_maps
from cohortspark.sources.maps import read_definitions, read_mappings, site_code_map, with_prefix, without_prefix
from cohortspark.sources.warehouse import read_table, read_warehouse
from cohortspark.sources.warehouse import warehouse_conformance as _conformance
from cohortspark.streaming.census import census, follow_feeds
from cohortspark.streaming.ingest import ingest_facts, ingest_summary

SECRET_CONF = "spark.cohortspark.secret"
#: Settings of the standard study, whose last day is fixed.
STANDARD = Settings(censor_date=dt.date(2021, 11, 30))


def _secret(spark: SparkSession) -> str:
    """The site's secret for keyed noise, from the session; a fresh random one when none is configured."""
    value = spark.conf.get(SECRET_CONF, None)
    if not value:
        value = _secrets.token_hex(16)
        spark.conf.set(SECRET_CONF, value)
    return value


def _run_dir(spark: SparkSession, location: str, kind: str) -> str:
    tag = hashlib.sha256(os.path.abspath(location).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), kind, tag)


def _study(spark, location, study: Study | None = None, **kw) -> Study:
    """A study with the standard settings over ``location``, or the one given (shared by several reports)."""
    if study is not None:
        return study
    return Study(spark, location, **{"settings": STANDARD} | kw)


# ---------------------------------------------------------------- sources and checks
def warehouse_conformance(spark: SparkSession, location: str) -> DataFrame:
    return _conformance(spark, location)


def conformed_maps(spark: SparkSession, location: str) -> DataFrame:
    return _conformed_maps(read_mappings(spark, location))


def late_fact_profile(spark: SparkSession, location: str) -> DataFrame:
    return Q.late_fact_profile(read_table(spark, location, "observation_fact"))


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    wh = read_warehouse(spark, location)
    return Q.warehouse_violations(wh.facts, wh.visits, wh.patients, wh.concepts)


# ---------------------------------------------------------------- events
def test_events(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).tests


def test_events_by_value(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return E.test_events_by_value(s.facts, s.maps)


def first_tests(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).firsts


def admissions(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).admissions


def icu_stays(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).icu_stays


def icu_stays_by_location(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return E.icu_stays_by_location(s.facts, s.visits, s.maps, s.population, s.settings.eval_start_date)


def admissions_from_feed(spark: SparkSession, location: str) -> DataFrame:
    return _study(spark, location, stays_from="feed").admissions


def icu_stays_from_feed(spark: SparkSession, location: str) -> DataFrame:
    return _study(spark, location, stays_from="feed").icu_stays


def deaths(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).deaths


# ---------------------------------------------------------------- cohorts
def cohort_positive_admitted(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return C.cohort_positive_admitted(s.firsts, s.admissions, s.definitions, s.settings)


def cohort_fallback_admitted(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return C.cohort_fallback_admitted(s.firsts, s.admissions, s.definitions, s.settings)


def cohort_not_admitted(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    admitted = C.cohort_positive_admitted(s.firsts, s.admissions, s.definitions, s.settings).unionByName(
        C.cohort_fallback_admitted(s.firsts, s.admissions, s.definitions, s.settings))
    return C.cohort_not_admitted(s.firsts, admitted, s.definitions)


def standard_cohorts(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).members


def _extended_stays(s: Study, since) -> DataFrame:
    return E.admissions(s.visits, s.facts, s.maps, None, since)


def cohort_other_admitted(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    import datetime as dt

    s = _study(spark, location, study)
    stays = _extended_stays(s, dt.date(2016, 1, 1))
    return C.cohort_other_admitted(stays, s.members, s.definitions, s.settings)


def cohort_other_not_admitted(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    import datetime as dt

    s = _study(spark, location, study)
    stays = _extended_stays(s, dt.date(2016, 1, 1))
    other_adm = C.cohort_other_admitted(stays, s.members, s.definitions, s.settings)
    so_far = C.union_members(s.members, other_adm)
    return C.cohort_other_not_admitted(s.visits, so_far, s.definitions, s.settings)


def cohort_registry(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return C.cohort_registry(s.registry, s.definitions, None, s.settings)


def cohort_all_admitted(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    stays = _extended_stays(s, s.settings.eval_start_date)
    return C.cohort_all_admitted(stays, s.patients, s.definitions, s.settings)


def cohort_all_encounters(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return C.cohort_all_encounters(s.visits, s.settings)


def patient_roster(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return C.patient_roster(_study(spark, location, study).members)


def cohort_catalog(spark: SparkSession, location: str) -> DataFrame:
    return A.cohort_catalog(read_definitions(spark, location, STANDARD))


# ---------------------------------------------------------------- observations and outcomes
def obs_tests(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_tests


def obs_registry(spark: SparkSession, location: str) -> DataFrame:
    return _study(spark, location, extensions=("misc",)).obs_registry


def obs_icd9(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_icd9


def obs_icd10(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_icd10


def obs_medications(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_medications


def obs_labs(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_labs


def obs_procedures(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_procedures


def obs_severe_labs(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_severe_labs


def obs_severe_diagnoses(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).obs_severe_diagnoses


def all_observations(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).observations


def severity(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).severity


def death_dates(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).death_dates


def adjusted_death_dates(spark: SparkSession, location: str) -> DataFrame:
    return _study(spark, location, settings=STANDARD.with_(adjust_death_date=True)).death_dates


# ---------------------------------------------------------------- patient tables
def date_spine(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).spine


def patient_days(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).panel


def hospital_days(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).hospital_panel


def local_patient_clinical_course(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.course, s.settings.siteid)


def age_bands(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).age_bands


def resolved_sex(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).sex


def discharge_status(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).discharge


def first_icu(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).first_icu


def local_patient_summary(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.summary, s.settings.siteid)


def local_patient_observations(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.observations.select(
        "cohort", "patient_num", "days_since_admission", "concept_type", "concept_code", "value"),
        s.settings.siteid)


def local_patient_race(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.race, s.settings.siteid)


# ---------------------------------------------------------------- aggregates
def daily_counts(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.daily_counts, s.settings.siteid)


def cumulative_icu(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).cumulative_icu


def clinical_course(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.clinical_course_counts, s.settings.siteid)


def age_sex(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.age_sex, s.settings.siteid)


def lab_stats(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.lab_stats, s.settings.siteid)


def concept_windows(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return _study(spark, location, study).concept_windows


def diag_proc_med(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.diag_proc_med, s.settings.siteid)


def race_by_local_code(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.race_by_local_code, s.settings.siteid)


def race_by_standard_code(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(s.race_by_standard_code, s.settings.siteid)


# ---------------------------------------------------------------- disclosure control
def blur_uniform(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    spec = R.AGGREGATES["DailyCounts"]
    return D.blur_uniform(s.daily_counts, spec.name, list(spec.key), list(spec.counts), 3, _secret(spark))


def blur_gaussian(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    spec = R.AGGREGATES["DailyCounts"]
    return D.blur_gaussian(s.daily_counts, spec.name, list(spec.key), list(spec.counts), 3, _secret(spark))


def mask_small_counts(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.mask_small_counts(s.clinical_course_counts, list(R.AGGREGATES["ClinicalCourse"].counts), 10)


def mask_lab_strata(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return D.mask_lab_strata(_study(spark, location, study).lab_stats, 10)


def suppress_age_sex(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    return D.suppress_age_sex(_study(spark, location, study).age_sex).select(
        "cohort", "age_group", "sex", "mean_age", "pts_all", "pts_ever_severe")


def drop_small_rows(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    spec = R.AGGREGATES["DiagProcMed"]
    masked = D.mask_small_counts(s.diag_proc_med, list(spec.counts), 10)
    return D.drop_small_rows(masked, list(spec.guards), 10).select(
        "cohort", "concept_type", "concept_code", *spec.guards)


def keep_shared_cohorts(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.keep_shared_cohorts(s.daily_counts, s.definitions).groupBy("cohort").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


def keep_local_cohorts(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.keep_local_cohorts(s.summary, s.definitions).groupBy("cohort").agg(
        F.count(F.lit(1)).cast("long").alias("members"))


def drop_empty_days(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(D.drop_empty_days(s.course), s.settings.siteid)


def study_ids(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    summary = D.keep_local_cohorts(s.summary, s.definitions)
    mapping = D.study_ids(summary, s.settings.secret, s.settings.replace_patient_num)
    return D.stamp_site(mapping, s.settings.siteid)


def pseudonymized_patient_tables(spark: SparkSession, location: str) -> DataFrame:
    settings = STANDARD.with_(replace_patient_num=True, secret=_secret(spark))
    tables = R.local_release(_study(spark, location, settings=settings))
    parts = []
    for name in ("LocalPatientClinicalCourse", "LocalPatientSummary", "LocalPatientObservations",
                 "LocalPatientRace"):
        parts.append(tables[name].agg(
            F.count(F.lit(1)).cast("long").alias("row_count"),
            F.count_distinct("patient_num").cast("long").alias("distinct_ids"),
        ).select(F.lit(name).alias("table_name"), "row_count", "distinct_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp_site(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(R.lab_code_report(s), s.settings.siteid).select(
        "siteid", "std_loinc", "local_lab_code", "local_lab_units")


def shared_labs(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(R.protect(s.lab_stats, R.AGGREGATES["Labs"], s), s.settings.siteid)


def shared_diag_proc_med(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(R.protect(s.diag_proc_med, R.AGGREGATES["DiagProcMed"], s), s.settings.siteid)


def shared_age_sex(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(R.protect(s.age_sex, R.AGGREGATES["AgeSex"], s), s.settings.siteid)


# ---------------------------------------------------------------- terminology
def covid_codes_under_path(spark: SparkSession, location: str) -> DataFrame:
    concepts = read_table(spark, location, "concept_dimension")
    return T.codes_under_path(concepts, read_table(spark, location, "code_map"))


def expanded_lab_map(spark: SparkSession, location: str) -> DataFrame:
    return T.expand_lab_map(read_table(spark, location, "lab_map"), read_table(spark, location, "concept_dimension"))


def expanded_med_map(spark: SparkSession, location: str) -> DataFrame:
    return T.expand_med_map(read_table(spark, location, "med_map"), read_table(spark, location, "concept_dimension"),
                            read_table(spark, location, "observation_fact"))


def expanded_proc_map(spark: SparkSession, location: str) -> DataFrame:
    return T.expand_proc_map(read_table(spark, location, "proc_map"),
                             read_table(spark, location, "concept_dimension"),
                             read_table(spark, location, "observation_fact"))


def lab_names_from_concepts(spark: SparkSession, location: str) -> DataFrame:
    named = T.name_labs(read_table(spark, location, "lab_map"), read_table(spark, location, "concept_dimension"))
    return named.select("std_loinc", "local_lab_code", "local_lab_units", "local_lab_name")


def lab_unit_profile(spark: SparkSession, location: str) -> DataFrame:
    maps = read_mappings(spark, location)
    return T.lab_unit_profile(read_table(spark, location, "observation_fact"), maps.lab,
                              STANDARD.eval_start_date)


def lab_map_report(spark: SparkSession, location: str) -> DataFrame:
    maps = read_mappings(spark, location)
    profile = T.lab_unit_profile(read_table(spark, location, "observation_fact"), maps.lab,
                                 STANDARD.eval_start_date)
    return T.lab_map_report(maps.lab, profile)


def lab_codes(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    return D.stamp_site(R.lab_code_report(s), s.settings.siteid)


# ---------------------------------------------------------------- setting up a site and reviewing its run
def default_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """The standard cohorts of a site without a table of definitions, each with its number of members."""
    s = Study(spark, location, STANDARD.with_(default_cohorts=True, extra_cohorts_local=True))
    counts = s.members.groupBy("cohort").agg(F.count_distinct("patient_num").alias("members"))
    return s.definitions.join(counts, "cohort", "left").select(
        *s.definitions.columns, F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def site_maps(spark: SparkSession, location: str, lab_prefix: str = "SITE|LOINC:", diagnosis_prefix: str = "SITE|ICD10:",
              prefix: str = "SITE|{code_type}:") -> DataFrame:
    """The maps of a site that files standard codes under its own prefixes, made from the standard code lists."""
    code_map = read_table(spark, location, "code_map")
    standard = {name: without_prefix(read_table(spark, location, name), column) for name, column in (
        ("lab_map", "local_lab_code"), ("med_map", "local_med_code"), ("proc_map", "local_proc_code"))}
    return _conformed_maps(read_mappings(
        spark, location,
        code_map=site_code_map(code_map, code_map.filter("code = 'icu_location_cd'"), diagnosis_prefix),
        lab_map=with_prefix(standard["lab_map"], "local_lab_code", lab_prefix),
        med_map=with_prefix(standard["med_map"], "local_med_code", prefix),
        proc_map=with_prefix(standard["proc_map"], "local_proc_code", prefix)))


def map_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Which labels of the maps the site's data use, to find a wrong code or prefix before it empties a column."""
    names = ("code_map", "med_map", "proc_map", "observation_fact", "visit_dimension", "patient_dimension")
    return W.map_coverage(*(read_table(spark, location, name) for name in names))


def lab_value_outliers(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Lab values outside their plausible range per standard lab and local unit, a sign of wrong scale factors."""
    s = _study(spark, location, study)
    return W.lab_value_outliers(O.scaled_labs(s.member_facts, s.maps, s.settings), read_table(spark, location, "lab_ranges"))


def cohort_overlap(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Patients that cohorts and cohort families share, add-on cohorts included."""
    s = _study(spark, location, study)
    jobs = (standard_cohorts, cohort_other_admitted, cohort_other_not_admitted, cohort_registry, cohort_all_admitted,
            cohort_all_encounters)
    return W.cohort_overlap(s.stage("all_cohorts", C.union_members(*(job(spark, location, study=s) for job in jobs))))


def cohort_snapshots(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Members of each cohort after every monthly load, to see when a cohort has settled enough to release it."""
    s = _study(spark, location, study)
    tests = E.test_evidence(s.facts, s.maps, "import_date").withColumn("loaded", F.to_date("import_date"))
    stays = E.stay_evidence(s.visits, s.facts, s.maps, "inpatient", None, s.settings.eval_start_date, with_load=True)
    return W.cohort_changes(tests, stays.withColumnRenamed("s", "admission_date"), s.definitions, s.settings)


def matched_controls(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """For each admitted positive patient an admitted negative one of the same quarter, age band and sex."""
    s = _study(spark, location, study)
    ages = s.age_bands.select("patient_num", "age_group").distinct()

    def people(family: str) -> DataFrame:
        members = s.members.filter(C.family_of("cohort") == family)
        first = members.groupBy("patient_num").agg(F.min("admission_date").alias("index_date"))
        return first.join(ages, "patient_num").join(s.sex, "patient_num")

    return W.matched_controls(people("PosAdm"), people("NegAdm"))


def new_conditions(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Conditions that first appear a month or more after admission, in positive patients and their matched controls."""
    s = _study(spark, location, study)
    return N.new_conditions(matched_controls(spark, location, s), s.concept_windows)


def condition_sequences(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """How often one new condition follows another, in positive and in negative patients."""
    return N.condition_sequences(_study(spark, location, study).concept_windows)


def severity_model(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """How age, sex and earlier diagnoses together change a positive patient's odds of becoming severe."""
    s = _study(spark, location, study)
    patients = s.members.where(C.family_of("cohort").isin("PosAdm", "PosNotAdm")).select("patient_num").distinct()
    outcomes = s.stage("severe_patients", patients.join(s.severity, "patient_num", "left").groupBy("patient_num").agg(
        F.coalesce(F.max("severe"), F.lit(0)).alias("severe")))
    earlier = s.concept_windows.where("concept_type = 'DIAG-ICD10' and (in_before_adm = 1 or in_dayn14ton1 = 1)")
    feature = lambda df, kind, column: df.select("patient_num", F.concat(F.lit(f"{kind}:"), column).alias("feature"))
    features = feature(s.age_bands, "age", "age_group").unionByName(feature(s.sex, "sex", "sex")).unionByName(
        feature(earlier, "dx", "concept_code"))
    return N.severity_model(outcomes, s.stage("patient_features", features.distinct()))


def merged_people(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Patient numbers that share visits and so belong to one person, and whether a cohort counts that person twice."""
    s = _study(spark, location, study)
    return Q.merged_people(s.visits, s.members)


def survival_curve(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Survival by day since the index date, allowing for members whose follow-up ends early."""
    return W.survival_curve(_study(spark, location, study).summary)


def release_check(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Compare the shared aggregates with the exact ones of the same run and look for small counts in them."""
    s = _study(spark, location, study)
    shared, local = R.shared_release(s), R.local_release(s)
    out = None
    for name, spec in R.AGGREGATES.items():
        row = W.compare_release(name, shared[name], D.keep_shared_cohorts(local["Local" + name], s.definitions),
                                list(spec.key), list(spec.counts))
        out = row if out is None else out.unionByName(row)
    return out


def recoverable_counts(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Masked counts of the shared age-by-sex table that its visible totals give away."""
    return W.recoverable_counts(shared_age_sex(spark, location, study))


# ---------------------------------------------------------------- sinks and releases
def csv_lines(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    s = _study(spark, location, study)
    summary = D.stamp_site(s.summary, s.settings.siteid)
    return S.csv_lines(summary, list(R.PATIENT_TABLES["LocalPatientSummary"].key))


def _all_tables(study: Study) -> dict[str, DataFrame]:
    return {**R.shared_release(study), **R.local_release(study)}


def _write_release(study: Study, tables: dict[str, DataFrame], kind: str, prefix: str | None = None) -> dict[str, DataFrame]:
    """Save the tables in key order, write the CSV text of each, and return the saved tables.

    Table names begin with ``prefix``, by default the kind of release and the site, so that sites can share a catalog.
    """
    out_dir = _run_dir(study.spark, study.location, kind)
    ordered = {name: R.in_key_order(study, name, df) for name, df in tables.items()}
    saved = S.save_tables(ordered, prefix or f"{kind}_{study.settings.siteid.lower()}_", os.path.join(out_dir, "tables"))
    together(lambda name: _write_csv(study, name, study.spark.table(saved[name]), out_dir), saved)
    return {name: study.spark.table(table) for name, table in saved.items()}


def _write_csv(study: Study, name: str, df: DataFrame, out_dir: str) -> int:
    """Write one table of a release as CSV text, those that grow with the patients in parts; returns the number of lines."""
    if name in R.PATIENT_TABLES:
        return S.write_csv_parts(R.in_key_order(study, name, df), _csv_folder(out_dir, name))
    return S.write_csv(df, list(R.spec_of(name).key), _csv_folder(out_dir, name))


def _csv_folder(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "csv", "shared" if name in R.SHARED_NAMES else "local", name)


def export_release_csv(spark: SparkSession, location: str) -> DataFrame:
    out_dir = _run_dir(spark, location, "export")

    study = _study(spark, location)

    def write(name: str, df: DataFrame) -> tuple[str, int, str]:
        return name, _write_csv(study, name, df, out_dir), ",".join(df.columns)

    tables = _all_tables(study)
    rows = together(write, tables, tables.values())
    return spark.createDataFrame(rows, "table_name string, line_count bigint, header string")


def save_release_tables(spark: SparkSession, location: str, prefix: str = "release_") -> DataFrame:
    out_dir = _run_dir(spark, location, "tables")
    saved = S.save_tables(_all_tables(_study(spark, location)), prefix, out_dir)
    return R.row_counts({table: spark.table(table) for table in saved.values()}).withColumnRenamed(
        "table_name", "saved_table")


def shared_release(spark: SparkSession, location: str, study: Study | None = None, prefix: str | None = None) -> DataFrame:
    """Save and export the eight shareable tables; the rows of each saved table."""
    study = _study(spark, location, study)
    return R.row_counts(_write_release(study, R.shared_release(study), "shared_release", prefix))


def local_release(spark: SparkSession, location: str, study: Study | None = None, prefix: str | None = None) -> DataFrame:
    """Save and export the twelve site-only tables; the rows of each saved table."""
    return _local_release(_study(spark, location, study), "local_release", prefix)


def _local_release(study: Study, kind: str, prefix: str | None = None) -> DataFrame:
    return R.row_counts(_write_release(study, R.local_release(study), kind, prefix))


def live_site_run(spark: SparkSession, location: str, facts: list[DataFrame], standard: dict[str, DataFrame], icu_units: DataFrame,
                  definitions: DataFrame, lab_prefix: str = "LAB:", prefix: str = "{code_type}:", settings: Settings | None = None) -> DataFrame:
    """Save and export the local release of a live site, and count each cohort's members and their outcomes.

    The site keeps its facts in several tables and files standard codes under its own prefixes. ``standard`` holds the lists
    of standard codes as lab_map, med_map and proc_map, and ``icu_units`` an outside list of ICU units in ``local_code``.
    Cohorts without a censor date end on the day of the run, unless the settings have one.
    """
    columns = {"lab_map": ("local_lab_code", lab_prefix), "med_map": ("local_med_code", prefix), "proc_map": ("local_proc_code", prefix)}
    maps = {name: with_prefix(standard[name], *columns[name]) for name in columns}
    study = Study(spark, location, settings, icu_units=icu_units, tables={"observation_fact": facts, "cohort_definitions": definitions, **maps})
    _write_release(study, R.local_release(study), "live_site_run")
    members = study.summary.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("members"), *(F.count_if(F.col(flag) == 1).alias(flag) for flag in ("severe", "icu", "dead", "still_in_hospital")))
    observations = study.observations_untagged.groupBy("cohort").agg(F.count(F.lit(1)).alias("observations"))
    return members.join(observations, "cohort", "left").fillna(0, "observations")


def site_release_run(spark: SparkSession, location: str, resume: bool = True) -> DataFrame:
    """Both releases from one snapshot: stages persisted once, tables saved, CSV files written."""
    out_dir = _run_dir(spark, location, "site_run")
    study = _study(spark, location, stage_dir=os.path.join(out_dir, "_stages"), resume=resume)
    saved = _write_release(study, _all_tables(study), "site_run")
    counts_shared = R.row_counts({n: df for n, df in saved.items() if n in R.SHARED_NAMES}, "shared")
    counts_local = R.row_counts({n: df for n, df in saved.items() if n not in R.SHARED_NAMES}, "local")
    return counts_shared.unionByName(counts_local)


def all_patients_release(spark: SparkSession, location: str) -> DataFrame:
    """Run the local release on every patient and count the members of each cohort."""
    study = _study(spark, location, extensions=("other",))
    _local_release(study, "all_patients_release")
    return study.members.groupBy("cohort").agg(F.count(F.lit(1)).cast("long").alias("members"))


def misc_registry_release(spark: SparkSession, location: str) -> DataFrame:
    return _local_release(_study(spark, location, extensions=("misc",)), "misc_registry_release")


def registry_releases(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Release every registry of a site as a cohort of its own: shared and local tables, saved and exported apart.

    Returns how much of each aggregate is shared, for every registry, also one without members.
    """
    s = _study(spark, location, study, extensions=("registries",))
    local = _write_release(s, R.local_release(s), "registries_local")
    shared = _write_release(s, R.shared_release(s), "registries_shared")
    extent = reduce(DataFrame.unionByName, (
        G.release_extent(name, local["Local" + name], shared[name], list(spec.counts), s.settings.mask_threshold)
        for name, spec in R.AGGREGATES.items()))
    names = F.explode(F.array(*map(F.lit, R.AGGREGATES))).alias("table_name")
    return s.definitions.select("cohort", names).join(extent, ["cohort", "table_name"], "left").fillna(0)


def _cells(tables: dict[str, DataFrame]) -> DataFrame:
    """All counts of the given aggregates, one a row."""
    return reduce(DataFrame.unionByName, (
        G.release_cells(name, df, list(R.AGGREGATES[name].key), list(R.AGGREGATES[name].counts)) for name, df in tables.items()))


def _site_releases(spark: SparkSession, location: str, sites: dict[str, dict[str, DataFrame]], kind: str,
                   names: tuple[str, ...]) -> dict[str, list[DataFrame]]:
    """Save the named shared tables of each site's registries under the site's name; per table, those of all sites."""
    def release(site: str) -> dict[str, DataFrame]:
        study = Study(spark, location, STANDARD.with_(siteid=site), extensions=("registries",), tables=sites[site])
        tables = {name: R.shared_table(study, name) for name in names}
        saved = S.save_tables(tables, f"{kind}_{site.lower()}_", os.path.join(_run_dir(spark, location, kind), site))
        return {name: spark.table(table) for name, table in saved.items()}

    released = together(release, sites)
    return {name: [tables[name] for tables in released] for name in names}


def network_release(spark: SparkSession, location: str, sites: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Release the registries of several sites and combine the shared tables into network totals with bounds.

    ``sites`` gives each site's own warehouse tables by name; other tables, such as the maps, come from ``location``.
    """
    released = _site_releases(spark, location, sites, "network", tuple(R.AGGREGATES))
    cells = reduce(DataFrame.unionByName, (_cells({name: df}) for name, tables in released.items() if name != "Labs" for df in tables))
    dropping = [name for name, spec in R.AGGREGATES.items() if spec.guards and STANDARD.drop_small_rows]
    return G.combine_sites(cells, len(sites), dropping, STANDARD.mask_threshold)


def network_labs(spark: SparkSession, location: str, sites: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Pool the lab statistics that several sites share into network means and deviations; ``sites`` as in network_release."""
    return G.pool_labs(reduce(DataFrame.unionByName, _site_releases(spark, location, sites, "network_labs", ("Labs",))["Labs"]))


def differencing_check(spark: SparkSession, location: str, previous: dt.date = dt.date(2021, 10, 31)) -> DataFrame:
    """Small groups that follow from subtracting the registries' shared release of an earlier day from today's.

    The earlier release is made again from the facts and visits that had been loaded by ``previous``.
    """
    def release(tables: dict[str, DataFrame]) -> DataFrame:
        study = Study(spark, location, STANDARD, extensions=("registries",), tables=tables)
        return study.stage("cells", _cells({name: R.shared_table(study, name) for name in R.AGGREGATES}))

    earlier = {name: read_table(spark, location, name).where(F.to_date("import_date") <= F.lit(previous))
               for name in ("observation_fact", "visit_dimension")}
    return G.small_differences(*together(release, (earlier, {})), STANDARD.mask_threshold)


def hospital_census(spark: SparkSession, location: str, until: dt.date = dt.date(2021, 11, 30)) -> DataFrame:
    """Patients in hospital and in intensive care on each day, from feeds read as streams; a later call takes in new files only."""
    feeds = (f"{location}/{name}.parquet" for name in ("admission_feed", "icu_feed"))
    return census(follow_feeds(spark, *feeds, _run_dir(spark, location, "census")), until)


def all_admissions_release(spark: SparkSession, location: str) -> DataFrame:
    return _local_release(_study(spark, location, extensions=("alladm",)), "all_admissions_release")


def feed_stays_release(spark: SparkSession, location: str) -> DataFrame:
    return _local_release(_study(spark, location, stays_from="feed"), "feed_stays_release")


def fact_stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    store_dir = _run_dir(spark, location, "fact_store")
    store, quarantine = ingest_facts(spark, f"{location}/observation_fact.parquet", store_dir)
    return ingest_summary(spark, store, quarantine)


def flagship(spark: SparkSession, location: str, study: Study | None = None) -> DataFrame:
    """Admitted-around-first-positive members by quarter, age band and sex, with severity (exact AgeSex)."""
    s = _study(spark, location, study)
    return D.stamp_site(s.age_sex.filter(F.col("cohort").startswith("PosAdm")), s.settings.siteid)

