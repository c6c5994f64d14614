"""Conditions after infection: hand-worked cases and brute-force versions, on rows made up for the tests."""

import math
from collections import defaultdict

import numpy as np
import pytest

from cohortspark.operators import conditions as N

WINDOWS = "cohort string, patient_num long, concept_type string, concept_code string, first_offset int"


def test_even_chance_is_the_exact_two_sided_tail():
    for a in range(12):
        for b in range(12):
            n, gap = a + b, abs(a - b)
            exact = sum(math.comb(n, k) for k in range(n + 1) if abs(2 * k - n) >= gap) / 2**n
            assert N.even_chance(a, b) == pytest.approx(exact, rel=1e-12)
    assert N.even_chance(10**7, 10**7 + 1) == pytest.approx(1, abs=1e-3)
    assert 0 <= N.even_chance(0, 10**7) < 1e-300


def test_new_conditions_by_pair(spark):
    pairs = spark.createDataFrame([(1, 11), (2, 12), (3, 13), (4, None)], "case_patient_num long, control_patient_num long")
    rows = [("PosAdm2020Q1", 1, "DIAG-ICD10", "A01", 30), ("PosAdm2020Q2", 1, "DIAG-ICD10", "A01", 40), ("NegAdm2020Q1", 11, "DIAG-ICD10", "A01", 99),
            ("PosAdm2020Q1", 2, "DIAG-ICD10", "A01", 31), ("PosAdm2020Q1", 3, "DIAG-ICD10", "A01", 29), ("NegAdm2020Q1", 13, "DIAG-ICD10", "A01", 30),
            ("PosAdm2020Q1", 3, "DIAG-ICD9", "250", 30), ("PosAdm2020Q1", 4, "DIAG-ICD10", "B02", 50), ("PosNotAdm2020Q1", 2, "DIAG-ICD10", "C03", 50),
            ("PosAdm2020Q1", 2, "MED-CLASS", "SIANES", 50)]
    got = {tuple(r) for r in N.new_conditions(pairs, spark.createDataFrame(rows, WINDOWS)).collect()}
    assert got == {("DIAG-ICD10", "A01", 1, 1, 1, 1.0, 1.0), ("DIAG-ICD9", "250", 0, 1, 0, None, 1.0)}


def test_sequences_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    cohorts = ["PosAdm2020Q1", "PosAdm2020Q2", "NegAdm2020Q1", "Registry"]
    rows = [(cohorts[2 if p % 3 == 0 else int(rng.integers(2))] if p != 7 else "Registry", p, "DIAG-ICD10", f"A0{rng.integers(5)}", int(rng.integers(-3, 6)))
            for p in range(20) for _ in range(8)]
    first, positive = {}, {}
    for cohort, p, _, code, day in rows:
        if cohort != "Registry":
            first[p, code] = min(day, first.get((p, code), day))
            positive[p] = cohort.startswith("Pos")
    expected = defaultdict(list)
    for (p, a), x in first.items():
        for (q, b), y in first.items():
            if p == q and 0 <= x < y:
                expected[a, b].append((positive[p], y - x))
    got = {(r.first_code, r.next_code): (r.pts_positive, r.pts_negative, pytest.approx(r.mean_days))
           for r in N.condition_sequences(spark.createDataFrame(rows, WINDOWS)).collect()}
    assert got == {k: (sum(p for p, _ in v), sum(not p for p, _ in v), sum(d for _, d in v) / len(v)) for k, v in expected.items()}


def test_severity_model_reaches_the_minimum(spark):
    rng = np.random.default_rng(3)
    x = (rng.random((60, 4)) < [1.0, 0.5, 0.3, 0.1]).astype(float)
    x = np.column_stack([x, 1 - x[:, 1]])  # the last two columns of a group always add up to one
    y = (rng.random(60) < 0.3 + 0.4 * x[:, 1]).astype(int)
    outcomes = spark.createDataFrame([(i, int(v)) for i, v in enumerate(y)], "patient_num long, severe int")
    features = spark.createDataFrame([(i, f"f{j}") for i, j in np.argwhere(x).tolist()] + [(0, None), (999, "other")], "patient_num long, feature string")
    got = {r.feature: (r.patients, r.odds_ratio) for r in N.severity_model(outcomes, features.union(features)).collect()}

    design, b = np.column_stack([np.ones(60), x]), np.zeros(6)
    ridge = np.diag([0] + [0.01] * 5)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-design @ b))
        b -= np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) / 60 + ridge, design.T @ (p - y) / 60 + ridge @ b)
    expected = {"intercept": (60, math.exp(b[0]))} | {f"f{j}": (int(x[:, j].sum()), math.exp(b[j + 1])) for j in range(5)}
    assert got == {k: (n, pytest.approx(v, rel=1e-4)) for k, (n, v) in expected.items()}
    assert N.severity_model(outcomes.selectExpr("patient_num", "1 as severe"), features).count() == 0
    assert N.severity_model(outcomes.limit(0), features).count() == 0
