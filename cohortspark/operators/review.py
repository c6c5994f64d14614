"""Reviews before a release: do the maps fit the data, do cohorts settle, do the shared tables keep their secrets."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.functions.patterns import match_patterns
from cohortspark.operators import cohorts as C
from cohortspark.operators.events import first_tests
from cohortspark.settings import MASKED

#: Column in which the codes of a label are sought, by the label's ending or beginning; all others are fact codes.
_BY_ENDING = {"_inout_cd": "inout_cd", "_location_cd": "location_cd"}
_BY_BEGINNING = {"sex_patient:": "sex_cd", "race_patient:": "race_cd"}


def map_coverage(code_map: DataFrame, med_map: DataFrame, proc_map: DataFrame, facts: DataFrame,
                 visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Per map and label: its codes, those found in the data, and the rows and patients that they find.

    Codes are compared exactly; only those of the procedure map are patterns, in which ``%`` stands for any text and
    ``_`` for one character. Each table is first reduced to its distinct codes, which are few, and matched there.
    """
    label = F.col("label")
    column = F.lit("concept_cd")
    for end, name in _BY_ENDING.items():
        column = F.when(label.endswith(end), F.lit(name)).otherwise(column)
    for start, name in _BY_BEGINNING.items():
        column = F.when(label.startswith(start), F.lit(name)).otherwise(column)
    entries = (
        code_map.select(F.lit("code").alias("map_name"), F.col("code").alias("label"), "local_code")
        .unionByName(med_map.select(F.lit("med").alias("map_name"), F.col("med_class").alias("label"),
                                    F.col("local_med_code").alias("local_code")))
        .withColumn("source", column)
        .unionByName(proc_map.select(F.lit("proc").alias("map_name"), F.col("proc_group").alias("label"),
                                     F.col("local_proc_code").alias("local_code"), F.lit("concept_cd").alias("source")))
        .distinct()
    )
    exact, patterns = entries.filter("map_name != 'proc'"), entries.filter("map_name = 'proc'")

    used, counted = [], []
    for table, names in ((facts, ("concept_cd",)), (visits, ("inout_cd", "location_cd")), (patients, ("sex_cd", "race_cd"))):
        for name in names:
            values = table.select(F.col(name).alias("value")).distinct()
            found = values.join(exact.filter(F.col("source") == name), F.col("value") == F.col("local_code"))
            if name == "concept_cd":
                found = found.unionByName(match_patterns(values, patterns.withColumn("pattern", F.col("local_code"))).drop("pattern"))
            used.append(found.select("map_name", "label", "local_code"))
            rows = table.select("patient_num", F.col(name).alias("value")).join(
                found.select("map_name", "label", "value").distinct(), "value")
            counted.append(rows.groupBy("map_name", "label", "patient_num").agg(F.count("*").alias("n")))
    key = ["map_name", "label"]
    found_codes = _union(used).distinct().groupBy(*key).agg(F.count("*").alias("used_codes"))
    found_rows = _union(counted).groupBy(*key).agg(F.sum("n").alias("source_rows"), F.count("*").alias("patients"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return (
        entries.groupBy(*key).agg(F.count("*").alias("mapped_codes")).join(found_codes, key, "left")
        .join(found_rows, key, "left").select(*key, "mapped_codes", zero("used_codes"), zero("source_rows"), zero("patients"))
    )


def _union(parts: Iterable[DataFrame]) -> DataFrame:
    out, *more = parts
    for part in more:
        out = out.unionByName(part)
    return out


def lab_value_outliers(scaled: DataFrame, ranges: DataFrame) -> DataFrame:
    """Daily lab values outside their plausible range, per standard lab and local unit.

    ``scaled`` holds the members' scaled lab facts. All members of one patient see the same facts of a day, so the
    patient's value is taken once. A missing bound is open.
    """
    value = F.round(F.sum("scaled") / F.count("scaled"), 5).cast("decimal(18,5)").alias("value")
    key = ["patient_num", "std_loinc", "unit", "calendar_date"]
    daily = scaled.groupBy("cohort", "admission_date", *key).agg(value).groupBy(*key).agg(F.first("value").alias("value"))
    return daily.join(ranges, "std_loinc", "left").groupBy(
        "std_loinc", F.col("unit").alias("local_lab_units"), "low_value", "high_value").agg(
        F.count("*").alias("num_values"),
        F.count_if(F.col("value") < F.col("low_value")).alias("num_below"),
        F.count_if(F.col("value") > F.col("high_value")).alias("num_above"))


def cohort_overlap(members: DataFrame) -> DataFrame:
    """Patients that each pair of cohorts, and of cohort families, has in common.

    Patients are first counted by the set of names that they belong to; only these few sets are spread into pairs.
    """
    names = F.array(
        F.struct(F.lit("cohort").alias("level"), F.col("cohort").alias("name")),
        F.struct(F.lit("family").alias("level"), F.regexp_replace("cohort", "[0-9]{4}Q[0-9]$", "").alias("name")))
    sets = (
        members.select("patient_num", F.explode(names).alias("x")).groupBy("patient_num", "x.level")
        .agg(F.sort_array(F.collect_set("x.name")).alias("names"))
        .groupBy("level", "names").agg(F.count("*").alias("patients"))
    )
    first = sets.select("level", "names", "patients", F.explode("names").alias("name_a"))
    pairs = first.select("level", "name_a", F.explode("names").alias("name_b"), "patients").filter("name_a <= name_b")
    # The names of all cohorts are a short list; every two of a level are reported, also those without common patients.
    listed = members.select(F.explode(names).alias("x")).select("x.*").distinct()
    every = listed.select("level", F.col("name").alias("name_a")).join(
        listed.select("level", F.col("name").alias("name_b")), "level").filter("name_a <= name_b")
    return every.withColumn("patients", F.lit(0)).unionByName(pairs).groupBy("level", "name_a", "name_b").agg(
        F.sum("patients").alias("patients"))


def cohort_changes(tests: DataFrame, stays: DataFrame, definitions: DataFrame, settings=None) -> DataFrame:
    """How each cohort grew and changed with every month of data loads.

    ``tests`` and ``stays`` carry ``loaded``, the day of the load that brought them. A patient's cohorts can only change
    in months that bring evidence about them, so each patient is judged anew in those months alone, by the same rules
    as always: patient and month together stand in for the patient number. A cohort's size is the running total.
    """
    month = F.last_day("loaded").alias("month")
    tests = tests.select("patient_num", "test_result", "test_date", month).distinct()
    stays = stays.join(tests.select("patient_num").distinct(), "patient_num", "left_semi").groupBy(
        "patient_num", "admission_date").agg(F.min(F.last_day("loaded")).alias("month"))
    months = tests.select("patient_num", "month").unionByName(stays.select("patient_num", "month")).distinct().withColumn(
        "next", F.lead("month").over(Window.partitionBy("patient_num").orderBy("month")))

    def by_month(events: DataFrame, *columns: str) -> DataFrame:
        known = events.withColumnRenamed("month", "since").join(months, "patient_num").filter("since <= month")
        return known.select(F.struct("patient_num", "month", "next").alias("patient_num"), *columns).distinct()

    members = C.standard_cohorts(first_tests(by_month(tests, "test_result", "test_date")),
                                 by_month(stays, "admission_date"), definitions, settings)
    held = members.select("cohort", "patient_num.*").distinct()
    steps = held.select("cohort", "patient_num", "month", F.lit(1).alias("step")).unionByName(
        held.filter("next is not null").select("cohort", "patient_num", F.col("next").alias("month"), F.lit(-1).alias("step")))
    changes = steps.groupBy("cohort", "patient_num", "month").agg(F.sum("step").alias("step")).filter("step != 0")
    monthly = changes.groupBy(F.col("month").alias("snapshot_date"), "cohort").agg(
        F.count_if(F.col("step") > 0).alias("joined"), F.count_if(F.col("step") < 0).alias("departed"))
    so_far = Window.partitionBy("cohort").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("snapshot_date", "cohort", F.sum(F.col("joined") - F.col("departed")).over(so_far).alias("members"),
                          "joined", "departed")


def matched_controls(cases: DataFrame, controls: DataFrame) -> DataFrame:
    """Give each case a control of the same quarter, age band and sex; both sides are taken in order of their index date.

    Both hold patient_num, index_date, age_group and sex, one row per patient. Places are numbered within each day and
    shifted by the days before, so no task sorts a whole group. A case without a control left has none.
    """
    group = ["index_quarter", "age_group", "sex"]

    def numbered(people: DataFrame) -> DataFrame:
        quarter = F.concat(F.year("index_date"), F.lit("Q"), F.quarter("index_date"))
        people = people.withColumn("index_quarter", quarter)
        before = Window.partitionBy(*group).orderBy("index_date").rowsBetween(Window.unboundedPreceding, -1)
        days = people.groupBy(*group, "index_date").agg(F.count("*").alias("n")).withColumn(
            "before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
        nth = F.row_number().over(Window.partitionBy(*group, "index_date").orderBy("patient_num"))
        return people.withColumn("nth", nth).join(days, [*group, "index_date"]).withColumn(
            "place", F.col("before") + F.col("nth"))

    given = numbered(controls).select(*group, "place", F.col("patient_num").alias("control_patient_num"),
                                      F.col("index_date").alias("control_date"))
    return numbered(cases).join(given, [*group, "place"], "left").select(
        F.col("patient_num").alias("case_patient_num"), "control_patient_num", *group,
        F.col("index_date").alias("case_date"), "control_date")


def compare_release(name: str, shared: DataFrame, local: DataFrame, key: list[str], counts: list[str]) -> DataFrame:
    """One row that says how a shared table differs from the exact local one, and how many small counts it exposes.

    ``local`` holds only cohorts that may be shared. A masked count is expected, any other difference is wrong.
    """
    cells = F.struct(*counts)
    sides = shared.select(*key, cells.alias("s"), F.lit(None).cast(local.select(cells.alias("l")).schema["l"].dataType).alias("l"))
    sides = sides.unionByName(
        local.select(*key, F.lit(None).cast(shared.select(cells.alias("s")).schema["s"].dataType).alias("s"), cells.alias("l")))
    rows = sides.groupBy(*key).agg(F.max("s").alias("s"), F.max("l").alias("l"))
    both = F.col("s").isNotNull() & F.col("l").isNotNull()
    number = lambda *conditions: sum((F.coalesce(c.cast("long"), F.lit(0)) for c in conditions), F.lit(0))
    pairs = [(F.col(f"s.{c}"), F.col(f"l.{c}")) for c in counts]
    equal = number(*(both & s.eqNullSafe(l) for s, l in pairs))
    masked = number(*(both & ~s.eqNullSafe(l) & (s == MASKED) for s, l in pairs))
    total = lambda c, alias: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(alias)
    return rows.agg(
        F.count("s").alias("shared_rows"), F.count_if(F.col("l").isNull()).alias("extra_rows"),
        F.count_if(F.col("s").isNull()).alias("dropped_rows"), total(equal, "equal_cells"), total(masked, "masked_cells"),
        total(number(both) * len(counts) - equal - masked, "wrong_cells"),
        total(number(*(s.between(0, 9) for s, _ in pairs)), "exposed_cells"),
    ).select(F.lit(name).alias("table_name"), "*")


def recoverable_counts(age_sex: DataFrame, measures: tuple[str, ...] = ("pts_all", "pts_ever_severe")) -> DataFrame:
    """Masked age-by-sex counts that follow from the visible ones, with the count that a reader works out.

    The counts of all sexes add up to the sex 'all', those of all age groups to the age group 'all', and a missing
    combination counts 0. A cohort has one row per age group and sex, so each is solved as a small table of its own.
    """
    cells = _union(age_sex.select("cohort", "age_group", "sex", F.lit(m).alias("measure"), F.col(m).cast("long").alias("n"))
                   for m in measures)
    return cells.groupBy("cohort", "measure").applyInPandas(
        solve_margins, "cohort string, age_group string, sex string, measure string, true_value long")


def solve_margins(table: pd.DataFrame) -> pd.DataFrame:
    """Fill in masked counts, one at a time, wherever a sum has no other unknown."""
    known = {(a, s): n for a, s, n in zip(table["age_group"], table["sex"], table["n"], strict=True)}
    hidden = {cell for cell, n in known.items() if n == MASKED}
    ages, sexes = {"all", *table["age_group"]}, {"all", *table["sex"]}
    # A sum is its total, then its parts.
    sums = [[(a, "all"), *((a, s) for s in sexes - {"all"})] for a in ages]
    sums += [[("all", s), *((a, s) for a in ages - {"all"})] for s in sexes]
    found = []
    while True:
        open_ = next((x for x in sums if sum(cell in hidden for cell in x) == 1), None)
        if open_ is None:
            break
        cell = next(c for c in open_ if c in hidden)
        total, parts = open_[0], open_[1:]
        rest = sum(known.get(c, 0) for c in parts if c != cell)
        known[cell] = rest if cell == total else known.get(total, 0) - rest
        hidden.remove(cell)
        found.append((table["cohort"].iloc[0], *cell, table["measure"].iloc[0], known[cell]))
    return pd.DataFrame(found, columns=["cohort", "age_group", "sex", "measure", "true_value"])


def survival_curve(summary: DataFrame) -> DataFrame:
    """Share of a cohort still alive after each day with a death, by the product of daily survival (Kaplan-Meier).

    Members leave the count after their last day of follow-up. One row per cohort and day enters the windows.
    """
    died = F.col("dead") == 1
    end = F.when(died, F.col("death_date")).otherwise(F.col("source_data_updated_date"))
    daily = summary.select("cohort", F.datediff(end, "admission_date").alias("days_since_admission"), died.alias("died")).groupBy(
        "cohort", "days_since_admission").agg(F.count("*").alias("n"), F.count_if("died").alias("deaths"))
    by_day = Window.partitionBy("cohort").orderBy("days_since_admission")
    later = by_day.rowsBetween(0, Window.unboundedFollowing)
    risk = daily.withColumn("at_risk", F.sum("n").over(later)).filter("deaths > 0")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    return risk.select("cohort", "days_since_admission", "at_risk", "deaths",
                       F.product(1 - F.col("deaths") / F.col("at_risk")).over(so_far).alias("survival"))
