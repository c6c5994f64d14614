"""Registry and network releases, comparisons of releases, and people with several numbers; rows are made up for the tests."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from cohortspark.operators import cohorts as C
from cohortspark.operators import network as G
from cohortspark.operators.quality import merged_people
from cohortspark.plans import jobs
from cohortspark.plans.jobs import STANDARD

d = dt.date
CELLS = "table_name string, cohort string, row_key string, measure string, n long"


def test_cells_name_each_count(spark):
    table = spark.createDataFrame([("c", d(2020, 1, 2), None, 12, -99)], "cohort string, day date, race string, pts_a int, pts_b long")
    got = {tuple(r) for r in G.release_cells("T", table, ["cohort", "day", "race"], ["pts_a", "pts_b"]).collect()}
    assert got == {("T", "c", "2020-01-02|", "pts_a", 12), ("T", "c", "2020-01-02|", "pts_b", -99)}


def test_network_bounds(spark):
    cells = [("T", "c", "k", "m", 20), ("T", "c", "k", "m", -99), ("T", "c", "k", "m", 11), ("U", "c", "k", "m", -99), ("U", "c", "x", "m", 10)]
    got = {tuple(r) for r in G.combine_sites(spark.createDataFrame(cells, CELLS), 4, ["T"]).collect()}
    assert got == {("T", "c", "k", "m", 3, 1, 31, 49), ("U", "c", "k", "m", 1, 1, 0, 9), ("U", "c", "x", "m", 1, 0, 10, 10)}


def test_pooled_labs_equal_those_of_all_values(spark):
    sites = [[float(x % 7) for x in range(10, 25)], [100.0 + x for x in range(12)], [3.0] * 10]
    rows = [("c", "l", 0, len(v), statistics.mean(v), statistics.stdev(v)) for v in sites] + [("c", "l", 1, 12, 5.25, 1.5)]
    labs = spark.createDataFrame(rows, "cohort string, loinc string, days_since_admission int, pts_all long, mean_value_all double, stdev_value_all double")
    got = {r.days_since_admission: tuple(r)[3:] for r in G.pool_labs(labs).collect()}
    every = [x for v in sites for x in v]
    assert got[0] == (3, len(every), pytest.approx(statistics.mean(every), abs=1e-5), pytest.approx(statistics.stdev(every), abs=1e-5))
    assert got[1] == (1, 12, 5.25, 1.5)


def test_differences_between_releases(spark):
    cells = lambda *counts: spark.createDataFrame([("T", "c", str(i), "m", n) for i, n in enumerate(counts)], CELLS)
    old, new = cells(10, 12, 50, -99, 30, 30), cells(19, 12, 60, 15, 29, -99)
    got = {tuple(r)[2:] for r in G.small_differences(old, new).collect()}
    assert got == {("0", "m", 10, 19, 9), ("4", "m", 30, 29, -1)}
    assert {tuple(r)[2:] for r in G.small_differences(new, old).collect()} == {("0", "m", 19, 10, -9), ("4", "m", 29, 30, 1)}


def test_each_registry_is_a_cohort(spark):
    entries = spark.createDataFrame(
        [(1, "A", d(2016, 5, 1)), (1, "A", d(2018, 5, 1)), (1, "A", d(2018, 5, 1)), (1, "a", d(2017, 1, 1)), (2, "A", None), (3, "B", d(2021, 12, 1))],
        "patient_num long, registry string, entry_date date")
    assert {tuple(r)[:3] for r in C.cohort_registries(entries, STANDARD).collect()} == {("A", 1, d(2018, 5, 1)), ("a", 1, d(2017, 1, 1))}
    assert sorted(r.cohort for r in C.registry_definitions(entries, STANDARD).collect()) == ["A", "B", "a"]


def test_people_linked_by_a_chain_of_visits(spark):
    chain = [(e, p) for e in range(30) for p in (e + 100, e + 101)]
    visits = spark.createDataFrame(chain + [(500, 1), (500, 2), (500, 2), (501, 2), (600, 3), (None, 3), (None, 4)], "encounter_num long, patient_num long")
    members = spark.createDataFrame([("x", 100), ("x", 130), ("x", 1), ("y", 2), ("x", 3)], "cohort string, patient_num long")
    got = {r.patient_num: tuple(r)[1:] for r in merged_people(visits, members).collect()}
    assert got == {p: (100, 31, 30, 1) for p in range(100, 131)} | {1: (1, 2, 2, 0), 2: (1, 2, 2, 0)}
    assert merged_people(visits.limit(0), members).count() == 0


def test_registry_releases_on_the_smallest_tables(spark, small):
    got = jobs.registry_releases(spark, small).collect()
    names = {r.registry for r in spark.read.parquet(f"{small}/registry_entries.parquet").select("registry").distinct().collect()}
    assert len(got) == 7 * len(names)
    assert {r.cohort for r in got} == names
    assert all(r.shared_rows <= r.local_rows for r in got)
    saved = spark.table("registries_shared_site1_agesex")
    assert saved.where((F.col("pts_all") < 10) & (F.col("pts_all") != -99)).count() == 0
    assert spark.catalog.tableExists("registries_local_site1_localpatientsummary")
