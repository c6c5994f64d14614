"""Invariants of a whole study on the smallest tables and on the odd tables (nulls, repeats, repeated keys)."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortspark.plans import release as R
from cohortspark.plans.jobs import STANDARD
from cohortspark.plans.study import Study
from cohortspark.settings import Settings


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def study(request, spark):
    import os

    return Study(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param), STANDARD)


def unique(df, key):
    return df.groupBy(*key).count().filter(F.col("count") > 1).count() == 0


def test_output_keys_are_unique(study):
    tables = {**R.shared_release(study), **R.local_release(study)}
    for name, df in tables.items():
        assert unique(df, list(R.spec_of(name).key)), name


def test_standard_families_are_disjoint(study):
    fam = study.members.select("patient_num", F.regexp_extract("cohort", "^([A-Za-z0-9]+?)(20[0-9]{2}Q[1-4])$", 1)
                               .alias("family"))
    assert fam.groupBy("patient_num").agg(F.count_distinct("family").alias("n")).filter("n > 1").count() == 0


def test_icu_only_in_hospital_and_flags_stay_on(study):
    c = study.course
    assert c.filter((F.col("in_icu") == 1) & (F.col("in_hospital") != 1)).count() == 0
    w = Window.partitionBy("cohort", "patient_num").orderBy("days_since_admission")
    prev = c.select("severe", "dead", F.lag("severe").over(w).alias("ps"), F.lag("dead").over(w).alias("pd"))
    assert prev.filter((F.col("severe") < F.col("ps")) | (F.col("dead") < F.col("pd"))).count() == 0


def test_cumulative_counts_never_fall(study):
    w = Window.partitionBy("cohort").orderBy("calendar_date")
    dc = study.daily_counts
    cols = ["cumulative_pts_all", "cumulative_pts_icu", "cumulative_pts_dead", "cumulative_pts_severe"]
    lagged = dc.select(*[F.col(c) - F.lag(c).over(w) for c in cols])
    for c in lagged.columns:
        assert lagged.filter(F.col(c) < 0).count() == 0


def test_lab_strata_add_up(study):
    labs = study.lab_stats
    assert labs.filter(F.col("pts_all") != F.col("pts_ever_severe") + F.col("pts_never_severe")).count() == 0


def test_age_sex_margins_add_up(study):
    a = study.age_sex
    total = a.filter((F.col("age_group") == "all") & (F.col("sex") == "all")).select("cohort", F.col("pts_all").alias("t"))
    by_sex = a.filter((F.col("age_group") == "all") & (F.col("sex") != "all")).groupBy("cohort").agg(
        F.sum("pts_all").alias("s"))
    assert total.join(by_sex, "cohort").filter(F.col("t") != F.col("s")).count() == 0


def test_shared_counts_hide_small_cells(study):
    shared = R.shared_release(study)
    for name, df in shared.items():
        spec = R.spec_of(name)
        for c in spec.counts:
            assert df.filter((F.col(c) >= 0) & (F.col(c) < 10)).count() == 0, (name, c)


def test_results_do_not_depend_on_partitioning(spark, study):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = Study(spark, study.location, STANDARD).diag_proc_med
        assert sorted(again.collect()) == sorted(study.diag_proc_med.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_study_ids_permute_released_patients(spark, study):
    s = Study(spark, study.location, STANDARD.with_(replace_patient_num=True, secret="made-up test secret"))
    local = R.local_release(s)
    mapping = local["LocalPatientMapping"]
    n = mapping.count()
    assert sorted(r.study_num for r in mapping.collect()) == list(range(1, n + 1))
    summary = local["LocalPatientSummary"]
    assert summary.count() == R.local_release(study)["LocalPatientSummary"].count()
    assert summary.join(mapping.select(F.col("study_num").alias("patient_num")), "patient_num", "left_anti").count() == 0


def test_custom_cohort_step_and_icu_from_location(spark, study):
    from cohortspark.operators import cohorts as C

    def first_visit_of_the_rest(s, members):
        rest = C.cohort_other_not_admitted(s.visits, members, s.definitions, s.settings, cohort="SiteOwn")
        return C.union_members(members, rest)

    s = Study(spark, study.location, STANDARD, cohort_steps=(first_visit_of_the_rest,), icu_from_location=True)
    counts = {r.cohort: r["count"] for r in s.members.groupBy("cohort").count().collect()}
    assert "SiteOwn" in counts
    assert s.members.groupBy("patient_num").agg(F.count_distinct(
        F.col("cohort") == "SiteOwn").alias("n")).filter("n > 1").count() == 0
    assert s.icu_stays.filter(F.col("icu_end_date") < F.col("icu_start_date")).count() == 0
    assert unique(R.local_release(s)["LocalPatientSummary"], ["cohort", "patient_num"])
