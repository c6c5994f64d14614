"""Hand-worked boundary cases of the operators, on small tables built here."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import cohorts as C
from cohortspark.operators import disclosure as D
from cohortspark.operators import events as E
from cohortspark.operators import observations as O
from cohortspark.operators import outcomes as V
from cohortspark.operators import patients as P
from cohortspark.operators import reports as A
from cohortspark.settings import Settings
from cohortspark.sources.maps import Maps, conform_code_map

d = dt.date
ts = dt.datetime
CENSOR = d(2021, 11, 30)

DEFS_SCHEMA = ("cohort string, include_in_phase1 int, include_in_phase2 int, source_data_updated_date date, "
               "earliest_adm_date date, latest_adm_date date")
MEMBERS_SCHEMA = "cohort string, patient_num bigint, admission_date date, source_data_updated_date date"
FACT_SCHEMA = ("patient_num bigint, encounter_num bigint, concept_cd string, start_date timestamp_ntz, "
               "end_date timestamp_ntz, nval_num decimal(18,5), units_cd string, tval_char string, location_cd string")


def quarters(spark, family):
    rows = []
    for y in (2020, 2021):
        for q in range(4):
            start = d(y, 3 * q + 1, 1)
            end = (d(y, 3 * q + 4, 1) if q < 3 else d(y + 1, 1, 1)) - dt.timedelta(days=1)
            rows.append((f"{family}{y}Q{q + 1}", 1, 1, CENSOR, start, end))
    return rows


def definitions(spark, *families):
    rows = []
    for fam in families:
        rows += quarters(spark, fam)
    return spark.createDataFrame(rows, DEFS_SCHEMA)


def maps_of(spark, code_rows, lab_rows=(), med_rows=(), proc_rows=()):
    code = conform_code_map(spark.createDataFrame(list(code_rows), "code string, local_code string"))
    lab = spark.createDataFrame(list(lab_rows), "std_loinc string, std_lab_units string, std_lab_name string, "
                                "scale_factor double, local_lab_code string, local_lab_units string, "
                                "local_lab_name string")
    med = spark.createDataFrame(list(med_rows), "med_class string, code_type string, local_med_code string")
    proc = spark.createDataFrame(list(proc_rows), "proc_group string, code_type string, local_proc_code string")
    return Maps(code, lab, med, proc)


def facts(spark, rows):
    full = []
    for r in rows:
        r = dict(r)
        full.append((r.get("patient_num", 1), r.get("encounter_num", 1), r["concept_cd"], r["start_date"],
                     r.get("end_date"), r.get("nval_num"), r.get("units_cd"), r.get("tval_char"),
                     r.get("location_cd")))
    return spark.createDataFrame(full, FACT_SCHEMA)


def firsts_df(spark, rows):
    return spark.createDataFrame(rows, "patient_num bigint, first_pos_date date, first_neg_date date, "
                                 "first_u071_date date")


def stays_df(spark, rows):
    return spark.createDataFrame(rows, "patient_num bigint, admission_date date, discharge_date date")


# ------------------------------------------------------------------ cohorts
def test_admission_band_includes_minus_7_and_plus_14_only(spark):
    p = d(2020, 5, 10)
    firsts = firsts_df(spark, [(i, p, None, None) for i in range(1, 5)])
    stays = stays_df(spark, [(1, p - dt.timedelta(8), p), (2, p - dt.timedelta(7), p),
                             (3, p + dt.timedelta(14), p + dt.timedelta(20)),
                             (4, p + dt.timedelta(15), p + dt.timedelta(20))])
    got = C.cohort_positive_admitted(firsts, stays, definitions(spark, "PosAdm"))
    assert sorted(r.patient_num for r in got.collect()) == [2, 3]


def test_earliest_admission_picks_quarter(spark):
    firsts = firsts_df(spark, [(1, d(2020, 4, 3), None, None)])
    stays = stays_df(spark, [(1, d(2020, 3, 30), d(2020, 4, 2)), (1, d(2020, 4, 5), d(2020, 4, 6))])
    got = C.cohort_positive_admitted(firsts, stays, definitions(spark, "PosAdm")).collect()
    assert [(r.cohort, r.admission_date) for r in got] == [("PosAdm2020Q1", d(2020, 3, 30))]


def test_negative_admitted_then_positive_not_admitted_is_posnotadm(spark):
    firsts = firsts_df(spark, [(1, d(2020, 8, 1), d(2020, 3, 10), None)])
    stays = stays_df(spark, [(1, d(2020, 3, 12), d(2020, 3, 14))])
    defs = definitions(spark, "PosAdm", "U071Adm", "NegAdm", "PosNotAdm", "U071NotAdm", "NegNotAdm")
    got = C.standard_cohorts(firsts, stays, defs).collect()
    assert [(r.cohort, r.admission_date) for r in got] == [("PosNotAdm2020Q3", d(2020, 8, 1))]


def test_null_bounds_are_open_and_censor_limits(spark):
    defs = spark.createDataFrame([("OpenEnded", 1, 1, d(2020, 6, 30), None, None)], DEFS_SCHEMA)
    cands = spark.createDataFrame([(1, "OpenEnded", d(2019, 1, 1)), (2, "OpenEnded", d(2020, 7, 1))],
                                  "patient_num bigint, family string, index_date date")
    got = C.assign_cohorts(cands, defs).collect()
    assert [r.patient_num for r in got] == [1]


# ------------------------------------------------------------------ stays
def test_stays_open_dropped_and_deduplicated(spark):
    maps = maps_of(spark, [("inpatient_inout_cd", "I"), ("inpatient_location_cd", "Inpatient"),
                           ("inpatient_concept_cd", "ENC:INPATIENT")])
    visits = spark.createDataFrame([
        (1, 10, ts(2020, 5, 1, 8), None, "I", "Clinic"),  # no end: open
        (1, 11, ts(2020, 6, 5, 8), ts(2020, 6, 1, 8), "I", "Clinic"),  # ends before it starts
        (1, 12, ts(2020, 7, 1, 8), ts(2020, 7, 3, 8), "I", "Inpatient"),  # found twice
        (1, 13, ts(2018, 7, 1, 8), ts(2018, 7, 3, 8), "I", "Inpatient"),  # before the study start
    ], "patient_num bigint, encounter_num bigint, start_date timestamp_ntz, end_date timestamp_ntz, "
       "inout_cd string, location_cd string")
    f = facts(spark, [dict(encounter_num=12, concept_cd="ENC:INPATIENT", start_date=ts(2020, 7, 1, 9))])
    got = sorted((r.admission_date, r.discharge_date)
                 for r in E.admissions(visits, f, maps, None, d(2019, 1, 1)).collect())
    assert got == [(d(2020, 5, 1), d(2199, 1, 1)), (d(2020, 7, 1), d(2020, 7, 3))]


# ------------------------------------------------------------------ observations
def members_df(spark, rows):
    return spark.createDataFrame(rows, MEMBERS_SCHEMA)


def test_diagnosis_window_edges(spark):
    idx = d(2020, 6, 1)
    m = members_df(spark, [("C", 1, idx, CENSOR)])
    f = facts(spark, [
        dict(concept_cd="DIAG|ICD10:A1", start_date=ts(2019, 6, 1) + dt.timedelta(0)),  # index - 366
        dict(concept_cd="DIAG|ICD10:A2", start_date=ts(2019, 6, 2)),  # index - 365
        dict(concept_cd="DIAG|ICD10:A3", start_date=ts(2021, 11, 30, 23)),  # censor day
        dict(concept_cd="DIAG|ICD10:A4", start_date=ts(2021, 12, 1)),  # day after
        dict(concept_cd="DIAG|icd10:A5", start_date=ts(2020, 6, 1)),  # other case: not the prefix
    ])
    got = sorted((r.concept_code, r.days_since_admission) for r in O.obs_icd10(m, f).collect())
    assert got == [("A2", -365), ("A3", (CENSOR - idx).days)]
    assert O.obs_diagnoses(m, f, "", "DIAG-ICD10").count() == 0


def test_lab_daily_mean_and_log(spark):
    maps = maps_of(spark, [], lab_rows=[("L1", "u", "lab", 10.0, "LAB:X", "mg", "x"),
                                        ("L1", "u", "lab", 10.0, "LAB:X", "DEFAULT", "x")])
    m = members_df(spark, [("C", 1, d(2020, 6, 1), CENSOR)])
    day = ts(2020, 6, 3, 10)
    f = facts(spark, [
        dict(concept_cd="LAB:X", start_date=day, nval_num=Decimal("1"), units_cd="mg"),
        dict(concept_cd="LAB:X", start_date=day, nval_num=Decimal("3"), units_cd="mg"),
        dict(concept_cd="LAB:X", start_date=day, nval_num=Decimal("-2"), units_cd="mg"),
        dict(concept_cd="LAB:X", start_date=day, nval_num=None, units_cd="mg"),
    ])
    (r,) = O.obs_labs(m, f, maps).collect()
    assert r.value == Decimal("20.00000") and r.logvalue == Decimal("3.0204248861")


def test_lab_units_null_and_empty_match_default(spark):
    maps = maps_of(spark, [], lab_rows=[("L1", "u", "lab", 1.0, "LAB:X", "DEFAULT", "x")])
    m = members_df(spark, [("C", 1, d(2020, 6, 1), CENSOR)])
    f = facts(spark, [
        dict(concept_cd="LAB:X", start_date=ts(2020, 6, 2), nval_num=Decimal("4"), units_cd=None),
        dict(concept_cd="LAB:X", start_date=ts(2020, 6, 3), nval_num=Decimal("6"), units_cd=""),
        dict(concept_cd="LAB:X", start_date=ts(2020, 6, 4), nval_num=Decimal("8"), units_cd="other"),
    ])
    assert sorted(r.days_since_admission for r in O.obs_labs(m, f, maps).collect()) == [1, 2]


def test_no_scale_factor_is_cut(spark):
    m = members_df(spark, [("C", 1, d(2020, 6, 1), CENSOR)])
    f = facts(spark, [dict(concept_cd=c, start_date=ts(2020, 6, 2), nval_num=Decimal("100000000"), units_cd=None)
                      for c in ("LAB:FINE", "LAB:COARSE")])
    maps = maps_of(spark, [], lab_rows=[("F", "u", "lab", 0.000000000012345, "LAB:FINE", "DEFAULT", "x"),
                                        ("C", "u", "lab", 2500.5, "LAB:COARSE", "DEFAULT", "x")])
    assert {r.concept_code: r.value for r in O.obs_labs(m, f, maps).collect()} == {
        "F": Decimal("0.00123"), "C": Decimal("250050000000.00000")}
    large = maps_of(spark, [], lab_rows=[("L", "u", "lab", 2500000.0, "LAB:FINE", "DEFAULT", "x")])
    assert O.obs_labs(m, f.withColumn("nval_num", F.lit(Decimal("0.5")).cast("decimal(18,5)")), large).first().value == 1250000


def test_maps_of_any_length_take_one_path(spark):
    def results(extra):
        more = range(extra)
        maps = maps_of(spark, [("covidpos", "T:P"), ("covidU071", "U07.1"), *(("covidpos", f"T:{i}") for i in more)],
                       [("L1", "u", "lab", 2.0, "LAB:X", "DEFAULT", "x"), *(("L1", "u", "lab", 2.0, f"LAB:{i}", "DEFAULT", "x") for i in more)],
                       [("M", "ATC", "ATC:1"), *(("M", "ATC", f"ATC:N{i}") for i in more)],
                       [("G", "CPT4", "CPT4:1%"), ("G", "CPT4", "CPT4:33"), *(("G", "CPT4", f"CPT4:N{i}") for i in more)])
        return [E.test_events(f, maps), O.obs_labs(m, f, maps), O.obs_medications(m, f, maps), O.obs_procedures(m, f, maps)]

    m = members_df(spark, [("C", 1, d(2020, 6, 1), CENSOR)])
    codes = ("T:P", "U071", "LAB:X", "ATC:1", "CPT4:12", "CPT4:2", "CPT4:33", "OTHER:1", "DIAG|ICD10:A")
    f = facts(spark, [dict(concept_cd=c, start_date=ts(2020, 6, 2), nval_num=Decimal("4"), units_cd=None) for c in codes])
    operators = lambda df: re.findall(r"[A-Z][A-Za-z]+(?= )", re.sub(r"#\d+|\[.*|\(.*", " ", df._jdf.queryExecution().optimizedPlan().toString()))
    for short, long in zip(results(10), results(20_000), strict=True):
        got = sorted(map(tuple, long.collect()))
        assert got and got == sorted(map(tuple, short.collect()))
        assert operators(short) == operators(long)
    kept = O.relevant_facts(f, maps_of(spark, [], [("L", "u", "l", 1.0, "LAB:X", "DEFAULT", "x")], [("M", "ATC", "ATC:1")], [("G", "CPT4", "CPT4:1%")]), Settings())
    assert sorted(r.concept_cd for r in kept.collect()) == ["ATC:1", "CPT4:12", "DIAG|ICD10:A", "LAB:X"]


def test_procedure_patterns(spark):
    proc = [("CTChest", "CPT4", "CPT4:7_25_"), ("ECMO", "ICD10PCS", "ICD10PCS:5A1%"), ("CPR", "CPT4", "CPT4:92950")]
    codes = spark.createDataFrame([("CPT4:71250",), ("CPT4:712500",), ("ICD10PCS:5A1935Z",), ("ICD10PCS:5B1",),
                                   ("CPT4:92950",), ("cpt4:92950",)], "concept_cd string")
    pmap = spark.createDataFrame(proc, "proc_group string, code_type string, local_proc_code string")
    got = sorted((r.concept_cd, r.proc_group) for r in O.resolve_procedure_codes(codes, pmap).collect())
    assert got == [("CPT4:71250", "CTChest"), ("CPT4:92950", "CPR"), ("ICD10PCS:5A1935Z", "ECMO")]


# ------------------------------------------------------------------ outcomes
def obs_rows(spark, rows):
    schema = ("cohort string, patient_num bigint, concept_type string, concept_code string, calendar_date date, "
              "days_since_admission int, value decimal(18,5), logvalue decimal(18,10)")
    return spark.createDataFrame(rows, schema)


def test_severity_window(spark):
    idx = d(2020, 6, 1)
    m = members_df(spark, [("C", i, idx, CENSOR) for i in range(1, 5)])
    offs = {1: -1, 2: 0, 3: 30, 4: 31}
    o = obs_rows(spark, [("C", i, "SEVERE-DIAG", "ARDS", idx + dt.timedelta(k), k, Decimal(-999), Decimal(-999))
                         for i, k in offs.items()])
    got = {r.patient_num: r.severe for r in V.severity(m, o).collect()}
    assert got == {1: 0, 2: 1, 3: 1, 4: 0}


def test_death_dates_floor_and_adjustment(spark):
    idx = d(2020, 6, 1)
    m = members_df(spark, [("C", 1, idx, CENSOR), ("C", 2, idx, CENSOR)])
    dead = spark.createDataFrame([(1, d(1900, 1, 1)), (2, idx + dt.timedelta(5))], "patient_num bigint, death_date date")
    sev = spark.createDataFrame([("C", 1, 1, idx + dt.timedelta(4)), ("C", 2, 0, None)],
                                "cohort string, patient_num bigint, severe int, severe_date date")
    o = obs_rows(spark, [("C", 2, "DIAG-ICD10", "X", idx + dt.timedelta(8), 8, Decimal(-999), Decimal(-999))])
    plain = {r.patient_num: r.death_date for r in V.death_dates(m, dead, sev).collect()}
    assert plain == {1: idx + dt.timedelta(4), 2: idx + dt.timedelta(5)}
    moved = {r.patient_num: r.death_date for r in V.death_dates(m, dead, sev, o, adjust=True).collect()}
    assert moved[2] == idx + dt.timedelta(8)


# ------------------------------------------------------------------ patient tables
def test_hospital_and_icu_days(spark):
    idx = d(2020, 6, 1)
    m = members_df(spark, [("C", 1, idx, d(2020, 6, 10))])
    stays = stays_df(spark, [(1, idx, idx + dt.timedelta(2)), (1, idx + dt.timedelta(5), idx + dt.timedelta(5)),
                             (1, idx - dt.timedelta(3), idx + dt.timedelta(8))])  # began before index: ignored
    icu = spark.createDataFrame([(1, idx + dt.timedelta(2), idx + dt.timedelta(3))],
                                "patient_num bigint, icu_start_date date, icu_end_date date")
    sev = spark.createDataFrame([("C", 1, 0, None)], "cohort string, patient_num bigint, severe int, severe_date date")
    dead = spark.createDataFrame([], "cohort string, patient_num bigint, death_date date")
    hosp = P.stay_days(m, stays, "admission_date", "discharge_date")
    icu_days = P.icu_hospital_days(hosp, P.stay_days(m, icu, "icu_start_date", "icu_end_date"))
    course = P.clinical_course(P.hospital_days(P.patient_days(m, sev, dead), hosp), icu_days)
    rows = {r.days_since_admission: (r.in_hospital, r.in_icu) for r in course.collect()}
    assert len(rows) == 10
    assert [k for k, v in sorted(rows.items()) if v[0] == 1] == [0, 1, 2, 5]
    assert [k for k, v in sorted(rows.items()) if v[1] == 1] == [2]


def test_resolved_sex(spark):
    maps = maps_of(spark, [("sex_patient:male", "M"), ("sex_patient:female", "F"), ("sex_fact:male", "DEM|SEX:M"),
                           ("sex_fact:female", "DEM|SEX:F")])
    pats = spark.createDataFrame([(1, "M"), (2, "U"), (3, "M"), (4, None)], "patient_num bigint, sex_cd string")
    f = facts(spark, [dict(patient_num=1, concept_cd="DEM|SEX:F", start_date=ts(2020, 1, 1)),
                      dict(patient_num=2, concept_cd="DEM|SEX:F", start_date=ts(2020, 1, 1)),
                      dict(patient_num=3, concept_cd="DEM|SEX:F", start_date=ts(2020, 1, 1)),
                      dict(patient_num=3, concept_cd="DEM|SEX:M", start_date=ts(2020, 1, 1))])
    pop = spark.createDataFrame([(i,) for i in range(1, 5)], "patient_num bigint")
    got = {r.patient_num: r.sex for r in P.resolve_sex(pats, f, maps, pop).collect()}
    assert got == {1: "other", 2: "female", 3: "male", 4: "other"}


def test_discharge_status(spark):
    m = members_df(spark, [("C", 1, d(2021, 11, 1), CENSOR), ("C", 2, d(2021, 11, 1), CENSOR),
                           ("C", 3, d(2021, 11, 1), CENSOR)])
    stays = stays_df(spark, [(1, d(2021, 11, 1), CENSOR), (2, d(2021, 11, 5), d(2199, 1, 1))])
    got = {r.patient_num: (r.last_discharge_date, r.still_in_hospital) for r in P.discharge_status(m, stays).collect()}
    assert got == {1: (CENSOR, 0), 2: (d(1900, 1, 1), 1), 3: (d(1900, 1, 1), 0)}


def test_age_bands(spark):
    m = members_df(spark, [("C", i, d(2020, 6, 1), CENSOR) for i in range(1, 7)])
    pats = spark.createDataFrame([(1, 2), (2, 3), (3, 25), (4, 80), (5, -1), (6, None)],
                                 "patient_num bigint, age_in_years_num int")
    got = {r.patient_num: (r.age_group, r.age) for r in P.age_bands(m, pats).collect()}
    assert got == {1: ("00to02", 2), 2: ("03to05", 3), 3: ("21to25", 25), 4: ("80plus", 80), 5: ("other", -999),
                   6: ("other", -999)}


# ------------------------------------------------------------------ reports
SUMMARY_SCHEMA = "cohort string, patient_num bigint, icu_date date, icu int, severe int"


def test_cumulative_icu_counts_ever_severe_from_icu_day(spark):
    idx = d(2020, 6, 1)
    spine = spark.createDataFrame([("C", idx + dt.timedelta(k), k) for k in range(5)],
                                  "cohort string, calendar_date date, days_since_first int")
    summary = spark.createDataFrame([("C", 1, idx + dt.timedelta(1), 1, 1)], SUMMARY_SCHEMA)
    got = {r.calendar_date: r.cumulative_pts_severe_icu for r in A.cumulative_icu(spine, summary).collect()}
    assert [got[idx + dt.timedelta(k)] for k in range(5)] == [0, 1, 1, 1, 1]


def test_lab_stats_strata(spark):
    schema = ("cohort string, patient_num bigint, concept_type string, concept_code string, calendar_date date, "
              "days_since_admission int, value decimal(18,5), logvalue decimal(18,10), severe int")
    obs = spark.createDataFrame([
        ("C", 1, "LAB-LOINC", "L", d(2020, 6, 1), 0, Decimal("10"), Decimal("2.3"), 0),
        ("C", 2, "LAB-LOINC", "L", d(2020, 6, 1), 0, Decimal("20"), Decimal("3.0"), 0),
    ], schema)
    (r,) = A.lab_stats(obs).collect()
    assert r.pts_all == 2 and r.mean_value_all == Decimal("15.00000") and r.stdev_value_all == Decimal("7.07107")
    assert r.pts_ever_severe == 0 and r.mean_value_ever_severe == Decimal("-999.00000")
    assert r.stdev_log_value_ever_severe == Decimal("-999")


def test_exact_mean_of_a_half_unit(spark):
    schema = ("cohort string, patient_num bigint, concept_type string, concept_code string, calendar_date date, "
              "days_since_admission int, value decimal(18,5), logvalue decimal(18,10), severe int")
    obs = spark.createDataFrame([
        ("C", 1, "LAB-LOINC", "L", d(2020, 6, 1), 0, Decimal("0.00001"), Decimal("0"), 1),
        ("C", 2, "LAB-LOINC", "L", d(2020, 6, 1), 0, Decimal("0.00002"), Decimal("0"), 1),
    ], schema)
    (r,) = A.lab_stats(obs).collect()
    assert r.mean_value_all == Decimal("0.00002")  # 0.000015 rounds half away from zero


def test_concept_windows_cut_icd_codes(spark):
    schema = ("cohort string, patient_num bigint, concept_type string, concept_code string, calendar_date date, "
              "days_since_admission int, value decimal(18,5), logvalue decimal(18,10), severe int")
    obs = spark.createDataFrame([
        ("C", 1, "DIAG-ICD10", "E11.9", d(2020, 5, 12), -20, Decimal(-999), Decimal(-999), 0),
        ("C", 1, "DIAG-ICD10", "E11.65", d(2020, 7, 6), 35, Decimal(-999), Decimal(-999), 0),
    ], schema)
    (w,) = A.concept_windows(obs).collect()
    assert (w.concept_code, w.in_before_adm, w.in_dayn14ton1, w.in_since_adm, w.in_day0to29, w.in_day30to89,
            w.in_day30plus, w.in_day90plus, w.first_offset) == ("E11", 1, 0, 1, 0, 1, 1, 0, -20)
    (p,) = A.diag_proc_med(A.concept_windows(obs)).collect()
    assert p.pts_all_1st_day0to29 == 0 and p.pts_all_1st_day30plus == 0 and p.pts_all_before_adm == 1


# ------------------------------------------------------------------ disclosure control
def test_mask_small_counts(spark):
    df = spark.createDataFrame([(1, 0), (2, 9), (3, 10), (4, -999)], "k int, n bigint")
    got = {r.k: r.n for r in D.mask_small_counts(df, ["n"], 10).collect()}
    assert got == {1: -99, 2: -99, 3: 10, 4: -999}
    assert D.mask_small_counts(df, ["n"], 0).collect() == df.collect()


def test_mask_lab_strata_masks_both(spark):
    cols = {"pts_all": 25, "pts_ever_severe": 3, "pts_never_severe": 22}
    stats = ", ".join(f"{s}_{k} decimal(18,5)" for k in ("all", "ever_severe", "never_severe")
                      for s in ("mean_value", "stdev_value", "mean_log_value", "stdev_log_value"))
    row = [cols["pts_all"], cols["pts_ever_severe"], cols["pts_never_severe"]] + [Decimal(1)] * 12
    df = spark.createDataFrame([tuple(row)], "pts_all bigint, pts_ever_severe bigint, pts_never_severe bigint, "
                               + stats)
    (r,) = D.mask_lab_strata(df, 10).collect()
    assert r.pts_all == 25 and r.pts_ever_severe == -99 and r.pts_never_severe == -99
    assert r.mean_value_never_severe == Decimal(-99) and r.mean_value_all == Decimal(1)


def test_drop_small_rows_and_empty_days(spark):
    labs = spark.createDataFrame([(1, 5), (2, 12), (3, -99)], "k int, pts_all bigint")
    assert sorted(r.k for r in D.drop_small_rows(labs, ["pts_all"], 10).collect()) == [2]
    assert D.drop_small_rows(labs, [], 10).count() == 3  # AgeSex and race tables have no guards
    panel = spark.createDataFrame([(1, 0, 0, 0, 0), (2, 0, 0, -999, 0), (3, 1, 0, 0, 0)],
                                  "k int, in_hospital int, severe int, in_icu int, dead int")
    assert sorted(r.k for r in D.drop_empty_days(panel).collect()) == [2, 3]


def test_blur_is_bounded_keyed_and_keeps_sentinels(spark):
    # "s1" is a made-up secret for the test.
    df = spark.createDataFrame([(i, 100, -999) for i in range(200)], "k int, n bigint, na bigint")
    a = D.blur_uniform(df, "T", ["k"], ["n", "na"], 3, "s1").collect()
    b = D.blur_uniform(df.repartition(7), "T", ["k"], ["n", "na"], 3, "s1").collect()
    assert sorted(a) == sorted(b)
    vals = [r.n for r in a]
    assert all(97 <= v <= 103 for v in vals) and len(set(vals)) == 7
    assert all(r.na == -999 for r in a)
    g = D.blur_gaussian(df, "T", ["k"], ["n"], 3, "s1").collect()
    assert all(97 <= r.n <= 103 for r in g)
    assert D.blur_uniform(df, "T", ["k"], ["n"], 0, None).collect() == df.collect()
    with pytest.raises(ValueError):
        D.blur_uniform(df, "T", ["k"], ["n"], 3, None)


def test_study_ids_are_a_keyed_permutation(spark):
    # "secret" is a made-up key for the test.
    summary = spark.createDataFrame([("C", i) for i in range(1, 301)] + [("D", i) for i in range(1, 50)],
                                    "cohort string, patient_num bigint")
    m = D.study_ids(summary, "secret", enabled=True, buckets=16)
    rows = m.collect()
    assert sorted(r.study_num for r in rows) == list(range(1, 301))
    again = {r.patient_num: r.study_num for r in D.study_ids(summary.repartition(5), "secret", True, 16).collect()}
    assert again == {r.patient_num: r.study_num for r in rows}
    assert {r.patient_num: r.study_num for r in D.study_ids(summary).collect()} == {i: i for i in range(1, 301)}


def test_stamp_site_validates(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert D.stamp_site(df, "SITE1").columns == ["siteid", "a"]
    for bad in ("1SITE", "SITE-1", "A" * 21, ""):
        with pytest.raises(ValueError):
            D.stamp_site(df, bad)
    with pytest.raises(ValueError):
        Settings(siteid="bad id")


# ------------------------------------------------------------------ options
def test_first_colon_cut_and_distinct_race_patients(spark):
    idx = d(2020, 6, 1)
    m = members_df(spark, [("C", 1, idx, CENSOR)])
    f = facts(spark, [dict(concept_cd="DIAG|ICD10:J80", start_date=ts(2020, 6, 2))])
    s = Settings(icd10_prefix="DIAG|", diagnosis_code_after_first_colon=True)
    assert [r.concept_code for r in O.obs_icd10(m, f, s).collect()] == ["J80"]
    race = spark.createDataFrame([("C", 1, "W", "white"), ("C", 1, "w2", "white")],
                                 "cohort string, patient_num bigint, race_local_code string, race_std string")
    sev = spark.createDataFrame([("C", 1, 1, idx)], "cohort string, patient_num bigint, severe int, severe_date date")
    assert A.race_by_standard_code(race, sev).collect()[0].pts_all == 2
    assert A.race_by_standard_code(race, sev, distinct_patients=True).collect()[0].pts_all == 1


def test_lab_profile_site_options(spark):
    from cohortspark.operators import terminology as T

    lab = spark.createDataFrame([("L", "u", "n", 1.0, "LAB:A", "mmHg", None)],
                                "std_loinc string, std_lab_units string, std_lab_name string, scale_factor double, "
                                "local_lab_code string, local_lab_units string, local_lab_name string")
    rows = [("LAB:A", "mmHg", "@"), ("LAB:A", "mmhg", "@"), ("LAB:A", "kPa", "@"), ("LAB:A", "mmHg", "X")]
    fx = spark.createDataFrame([(c, u, m, Decimal("1"), ts(2020, 1, 1)) for c, u, m in rows],
                               "concept_cd string, units_cd string, modifier_cd string, nval_num decimal(18,5), "
                               "start_date timestamp_ntz")
    plain = {(r.local_lab_units, r.num_facts) for r in T.lab_unit_profile(fx, lab).collect()}
    assert plain == {("mmHg", 2), ("mmhg", 1), ("kPa", 1)}
    opts = T.lab_unit_profile(fx, lab, no_modifier_only=True, mapped_units_only=True, fold_unit_case=True)
    assert {(r.local_lab_units, r.num_facts) for r in opts.collect()} == {("mmhg", 2)}
