"""Each job against its independent DuckDB statement, on the smallest table set and on the odd tables.

Jobs that accept a study share one per table set, so the shared stages are built once.
"""

import inspect
import os

import pytest
from compare import diff, duck, rows_of_spark, rows_of_sql

from cohortspark.plans import jobs
from cohortspark.plans.oracle import ORACLE_SQL
from cohortspark.plans.jobs import STANDARD
from cohortspark.plans.study import Study

NAMES = sorted(ORACLE_SQL)
ODD_NAMES = ["test_events", "admissions", "standard_cohorts", "all_observations", "local_patient_summary",
             "daily_counts", "lab_stats", "diag_proc_med", "race_by_local_code", "local_patient_clinical_course"]


@pytest.fixture(scope="module")
def studies(spark):
    cache = {}

    def get(location):
        if location not in cache:
            cache[location] = Study(spark, location, STANDARD)
        return cache[location]

    return get


def run(spark, studies, name, location):
    fn = getattr(jobs, name)
    if "study" in inspect.signature(fn).parameters:
        return fn(spark, location, study=studies(location))
    return fn(spark, location)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, studies, small, name):
    df = run(spark, studies, name, small)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(small), ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_sql_on_odd_rows(spark, studies, odd, name):
    df = run(spark, studies, name, odd)
    got = rows_of_spark(df)
    want = rows_of_sql(duck(odd), ORACLE_SQL[name], df.columns)
    assert got == want, diff(got, want)


def test_matches_sql_at_larger_scale(spark, studies):
    location = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    for name in ("standard_cohorts", "all_observations", "daily_counts", "lab_stats", "local_patient_summary"):
        df = run(spark, studies, name, location)
        got = rows_of_spark(df)
        want = rows_of_sql(duck(location), ORACLE_SQL[name], df.columns)
        assert got == want, (name, diff(got, want))
