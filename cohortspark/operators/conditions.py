"""Conditions before and after infection: new ones against matched controls, typical courses, and what makes cases severe.

All steps start from the concept windows of the members: per member and concept, the windows in which it was recorded and
its first day since the index date.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cohortspark.operators.cohorts import family_of

DIAGNOSES = ("DIAG-ICD9", "DIAG-ICD10")
POSITIVE_FAMILIES = ("PosAdm", "PosNotAdm", "U071Adm", "U071NotAdm")
NEGATIVE_FAMILIES = ("NegAdm", "NegNotAdm")


def even_chance(a: int, b: int) -> float:
    """Probability that a + b throws of a fair coin split at least as unevenly as a and b."""
    low, n = min(a, b), a + b
    if a == b:
        return 1.0
    # The tail is its largest term times a sum that falls at least geometrically.
    largest = math.exp(math.lgamma(n + 1) - math.lgamma(low + 1) - math.lgamma(n - low + 1) - n * math.log(2))
    total = term = 1.0
    for k in range(low, 0, -1):
        term *= k / (n - k + 1)
        total += term
        if term < 1e-17 * total:
            break
    return min(1.0, 2 * largest * total)


@F.pandas_udf(DoubleType())
def _even_chance(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([even_chance(int(x), int(y)) for x, y in zip(a, b, strict=True)], dtype="float64")


def new_conditions(pairs: DataFrame, windows: DataFrame, since: int = 30) -> DataFrame:
    """Per diagnosis, the matched pairs in which it is new for both, only the case or only the control.

    ``pairs`` holds case_patient_num and control_patient_num; cases without a control don't count. A condition is new for a
    person when its first day in one of their cohorts (PosAdm for cases, NegAdm for controls) is ``since`` or later.
    The odds ratio and the p-value are those of McNemar's exact test.
    """
    matched = pairs.where("control_patient_num is not null")
    side = lambda family, column: F.struct(F.lit(family).alias("family"), F.col(column).alias("patient_num"))
    people = matched.select(F.col("case_patient_num").alias("pair"), F.explode(F.array(
        side("PosAdm", "case_patient_num"), side("NegAdm", "control_patient_num"))).alias("x")).select("pair", "x.*")
    new = windows.where(F.col("concept_type").isin(*DIAGNOSES) & (F.col("first_offset") >= since)).select(
        family_of("cohort").alias("family"), "patient_num", "concept_type", "concept_code")
    concept = ["concept_type", "concept_code"]
    found = people.join(new, ["family", "patient_num"]).groupBy("pair", *concept).agg(
        F.bool_or(F.col("family") == "PosAdm").alias("case"), F.bool_or(F.col("family") == "NegAdm").alias("control"))
    counts = found.groupBy(*concept).agg(
        F.count_if(F.expr("case and control")).alias("both"), F.count_if(F.expr("case and not control")).alias("case_only"),
        F.count_if(F.expr("control and not case")).alias("control_only"))
    return counts.select("*", F.try_divide("case_only", "control_only").alias("odds_ratio"),
                         _even_chance("case_only", "control_only").alias("p_value"))


def condition_sequences(windows: DataFrame) -> DataFrame:
    """Ordered pairs of new ICD-10 conditions with the positive and negative patients in whom one follows the other.

    A patient in several cohorts counts once, with the first day of each code in any of them. Conditions that begin on the
    same day make no pair. A patient's codes have three characters, so their list is short, and pairs are counted where
    they arise before they are shuffled.
    """
    family = family_of("cohort")
    first = (
        windows.where((F.col("concept_type") == "DIAG-ICD10") & family.isin(*POSITIVE_FAMILIES, *NEGATIVE_FAMILIES))
        .groupBy("patient_num", "concept_code")
        .agg(F.min("first_offset").alias("day"), F.bool_or(family.isin(*POSITIVE_FAMILIES)).alias("positive"))
        .where("day >= 0")
    )
    courses = first.groupBy("patient_num").agg(
        F.bool_or("positive").alias("positive"), F.collect_list(F.struct("concept_code", "day")).alias("codes"))
    pairs = courses.select("positive", "codes", F.explode("codes").alias("a")).select(
        "positive", "a", F.explode(F.filter("codes", lambda b: b.day > F.col("a.day"))).alias("b"))
    return pairs.groupBy(F.col("a.concept_code").alias("first_code"), F.col("b.concept_code").alias("next_code")).agg(
        F.count_if("positive").alias("pts_positive"), F.count_if(~F.col("positive")).alias("pts_negative"),
        F.avg(F.col("b.day") - F.col("a.day")).alias("mean_days"))


def severity_model(outcomes: DataFrame, features: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Odds ratios of a logistic regression of ``severe`` on every feature that a patient has.

    ``outcomes`` holds patient_num and severe (0 or 1), ``features`` patient_num and the name of a feature. The mean loss plus
    ``penalty`` times the sum of all squared coefficients, the intercept apart, is minimised; that makes the solution unique
    although no feature serves as a baseline. Returns no rows if all or no patients are severe.
    """
    spark = outcomes.sparkSession
    features = features.where("feature is not null").join(outcomes.select("patient_num"), "patient_num", "left_semi").distinct()
    counts = features.groupBy("feature").agg(F.count("*").alias("patients"))
    total, severe = outcomes.agg(F.count("*"), F.count_if(F.col("severe") == 1)).first()
    if severe in (0, total):
        return spark.createDataFrame([], "feature string, patients long, odds_ratio double")
    lists = features.groupBy("patient_num").agg(F.collect_list("feature").alias("names"))
    rows = outcomes.join(lists, "patient_num", "left").select(
        F.col("severe").cast("double").alias("label"), F.coalesce("names", F.array().cast("array<string>")).alias("names"))
    # One entry for each feature: age bands, sexes and three-character codes.
    vectors = CountVectorizer(inputCol="names", outputCol="features", binary=True, vocabSize=max(1, counts.count())).fit(rows)
    model = LogisticRegression(regParam=2 * penalty, standardization=False, tol=1e-13, maxIter=10_000).fit(vectors.transform(rows))
    odds = [(name, math.exp(b)) for name, b in zip(vectors.vocabulary, model.coefficients.toArray().tolist(), strict=True)]
    intercept = spark.createDataFrame([("intercept", total, math.exp(model.intercept))], "feature string, patients long, odds_ratio double")
    return counts.join(spark.createDataFrame(odds, "feature string, odds_ratio double"), "feature").unionByName(intercept)
