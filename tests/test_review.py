"""Reviews of maps, cohorts and releases, on small tables made up for the tests and on the smallest table set."""

import datetime as dt

import pandas as pd

from cohortspark.operators import review as W
from cohortspark.plans import jobs
from cohortspark.plans.jobs import STANDARD
from cohortspark.plans.study import Study
from cohortspark.settings import Settings
from cohortspark.sources.maps import default_definitions, with_prefix, without_prefix

d = dt.date


def test_default_definitions_follow_the_two_switches(spark):
    only = default_definitions(spark, STANDARD).orderBy("cohort").collect()
    assert [r.cohort for r in only] == [f"PosAdm{y}Q{q}" for y in (2020, 2021) for q in (1, 2, 3, 4)]
    assert (only[3].earliest_adm_date, only[3].latest_adm_date) == (d(2020, 10, 1), d(2020, 12, 31))
    more = default_definitions(spark, Settings(extra_cohorts_shared=True)).collect()
    assert len(more) == 48
    assert {(r.include_in_phase1, r.include_in_phase2) for r in more if not r.cohort.startswith("PosAdm")} == {(1, 0)}


def test_prefixes(spark):
    codes = spark.createDataFrame([("ATC", "A:B:1"), ("ATC", "C%")], "code_type string, c string")
    bare = without_prefix(codes, "c")
    assert {r.c for r in bare.collect()} == {"B:1", "C%"}
    assert {r.c for r in with_prefix(bare, "c", "X|{code_type}:").collect()} == {"X|ATC:B:1", "X|ATC:C%"}
    assert {r.c for r in with_prefix(bare, "c", "").collect()} == {"B:1", "C%"}


def test_hidden_counts_that_totals_give_away():
    rows = [("all", "all", 30), ("all", "male", 18), ("all", "female", -99), ("young", "all", 15), ("old", "all", 15),
            ("young", "male", 12), ("young", "female", -99), ("old", "male", -99), ("old", "female", -99)]
    table = pd.DataFrame(rows, columns=["age_group", "sex", "n"]).assign(cohort="c", measure="pts_all")
    found = {(r.age_group, r.sex): r.true_value for r in W.solve_margins(table).itertuples()}
    assert found == {("all", "female"): 12, ("young", "female"): 3, ("old", "male"): 6, ("old", "female"): 9}
    square = table.assign(n=[40, -99, -99, -99, -99, -99, -99, -99, -99])
    assert W.solve_margins(square).empty


def test_release_comparison_finds_each_kind_of_fault(spark):
    schema = "cohort string, sex string, n int"
    local = spark.createDataFrame([("a", "f", 20), ("a", None, 5), ("b", "f", 30), ("c", "f", 4)], schema)
    shared = spark.createDataFrame([("a", "f", 20), ("a", None, -99), ("b", "f", 31), ("x", "f", 7)], schema)
    row = W.compare_release("T", shared, local, ["cohort", "sex"], ["n"]).first()
    assert tuple(row) == ("T", 4, 1, 1, 1, 1, 1, 1)
    assert tuple(W.compare_release("T", shared.limit(0), local.limit(0), ["cohort", "sex"], ["n"]).first()) == ("T", *[0] * 7)


def test_a_late_test_moves_a_patient_to_another_cohort(spark):
    definitions = default_definitions(spark, Settings(extra_cohorts_local=True))
    tests = spark.createDataFrame(
        [(1, "covidneg", d(2020, 5, 4), d(2020, 5, 10)), (1, "covidpos", d(2020, 5, 3), d(2020, 8, 1)),
         (1, "covidpos", d(2020, 5, 3), d(2020, 9, 1))],
        "patient_num long, test_result string, test_date date, loaded date")
    stays = spark.createDataFrame([(1, d(2020, 5, 5), d(2020, 6, 2)), (2, d(2020, 5, 5), d(2020, 6, 2))],
                                  "patient_num long, admission_date date, loaded date")
    got = {tuple(r) for r in W.cohort_changes(tests, stays, definitions).collect()}
    may, june, august = d(2020, 5, 31), d(2020, 6, 30), d(2020, 8, 31)
    assert got == {(may, "NegNotAdm2020Q2", 1, 1, 0), (june, "NegNotAdm2020Q2", 0, 0, 1), (june, "NegAdm2020Q2", 1, 1, 0),
                   (august, "NegAdm2020Q2", 0, 0, 1), (august, "PosAdm2020Q2", 1, 1, 0)}


def test_overlap_counts_patients_once_a_family(spark):
    members = spark.createDataFrame([("A2020Q1", 1), ("A2020Q2", 1), ("B", 1), ("B", 2)], "cohort string, patient_num long")
    got = {tuple(r) for r in W.cohort_overlap(members).collect()}
    assert got == {("family", "A", "A", 1), ("family", "A", "B", 1), ("family", "B", "B", 2), ("cohort", "A2020Q1", "A2020Q1", 1),
                   ("cohort", "A2020Q1", "A2020Q2", 1), ("cohort", "A2020Q2", "A2020Q2", 1), ("cohort", "A2020Q1", "B", 1),
                   ("cohort", "A2020Q2", "B", 1), ("cohort", "B", "B", 2)}


def test_laws_on_the_smallest_tables(spark, small):
    study = Study(spark, small, STANDARD)
    last = {}
    for r in jobs.cohort_snapshots(spark, small, study).orderBy("snapshot_date").collect():
        assert r.members == last.get(r.cohort, 0) + r.joined - r.departed
        last[r.cohort] = r.members
    assert {c: n for c, n in last.items() if n} == dict(study.members.groupBy("cohort").count().collect())
    checked = jobs.release_check(spark, small, study).collect()
    assert len(checked) == 7
    assert all(r.extra_rows == r.wrong_cells == r.exposed_cells == 0 for r in checked)
