"""Data-quality checks: the key and NOT NULL constraints of the warehouse, reported rather than enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.graph import components
from cohortspark.session import stored


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """A one-row frame with the number of key values held by more than one row.

    A long key is compared by a 256-bit hash, so whole rows with their notes are not shuffled.
    """
    if len(key) > 3:
        df, key = df.select(F.sha2(F.to_json(F.struct(*key), {"ignoreNullFields": "false"}), 256).alias("key")), ["key"]
    return df.groupBy(*key).count().agg(F.count_if(F.col("count") > 1).cast("long").alias("violations"))


def check_constraints(df: DataFrame, table: str, keys: dict[str, list[str]], not_null: list[str],
                      end_before_start: tuple[str, str] | None = None) -> DataFrame:
    """Rows (table_name, rule, violations) for one table; rules with no violation are listed too.

    ``keys`` maps a rule name to its key columns. NULL counts of all required
    columns are taken in one pass; each key check is one aggregation.
    """
    parts = [duplicate_keys(df, cols).select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                             "violations")
             for rule, cols in keys.items()]
    checks = {f"null_{c}": F.count_if(F.col(c).isNull()) for c in not_null}
    if end_before_start is not None:
        start, end = end_before_start
        checks["end_before_start"] = F.count_if(F.to_date(end) < F.to_date(start))
    if checks:
        wide = df.agg(*[v.cast("long").alias(k) for k, v in checks.items()])
        stack = F.explode(F.array(*[F.struct(F.lit(k).alias("rule"), F.col(k).alias("violations")) for k in checks]))
        parts.append(wide.select(stack.alias("r")).select(F.lit(table).alias("table_name"), "r.rule", "r.violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_violations(facts: DataFrame, visits: DataFrame, patients: DataFrame, concepts: DataFrame) -> DataFrame:
    """The standard checks of the four warehouse tables."""
    return (
        check_constraints(patients, "patient_dimension", {"duplicate_key": ["patient_num"]}, ["patient_num"])
        .unionByName(check_constraints(
            visits, "visit_dimension",
            {"duplicate_key": ["encounter_num", "patient_num"], "duplicate_encounter": ["encounter_num"]},
            ["encounter_num", "patient_num", "start_date"], ("start_date", "end_date")))
        .unionByName(check_constraints(concepts, "concept_dimension", {"duplicate_key": ["concept_path"]},
                                       ["concept_path"]))
        .unionByName(check_constraints(facts, "observation_fact", {"duplicate_row": facts.columns},
                                       ["patient_num", "encounter_num", "concept_cd", "start_date"]))
    )


def late_fact_profile(facts: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per load month: facts loaded, facts loaded more than ``late_after_days`` after they happened, and the
    longest delay in days.

    Facts keep arriving long after the event, so the censor date of a run should
    lie before the months that are still filling up. One partial aggregation.
    """
    delay = F.datediff(F.to_date("import_date"), F.to_date("start_date"))
    return facts.select(F.trunc(F.col("import_date").cast("date"), "month").alias("load_month"),
                        delay.alias("delay")).groupBy("load_month").agg(
        F.count(F.lit(1)).cast("long").alias("facts"),
        F.count_if(F.col("delay") > late_after_days).cast("long").alias("late_facts"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def merged_people(visits: DataFrame, members: DataFrame) -> DataFrame:
    """Patient numbers that belong to one person, since they share visits directly or through a chain of others.

    One row per such number: the person's smallest number, its numbers and visits, and whether two of the numbers are
    members of one cohort. Each shared visit links its numbers to the smallest of them, so links grow with the rows.
    """
    held = visits.select("encounter_num", "patient_num").dropna().distinct()
    shared = held.groupBy("encounter_num").agg(F.min("patient_num").alias("a"), F.max("patient_num").alias("z")).where("a < z")
    links = held.join(shared, "encounter_num").select("a", F.col("patient_num").alias("b"))
    people = stored(components(links).select(F.col("node").alias("patient_num"), F.col("root").alias("person_num")))
    sizes = held.join(people, "patient_num").groupBy("person_num").agg(
        F.count_distinct("patient_num").alias("numbers"), F.count_distinct("encounter_num").alias("encounters"))
    twice = members.select("cohort", "patient_num").distinct().join(people, "patient_num").groupBy("person_num", "cohort").count().where(
        "count > 1").select("person_num", F.lit(1).alias("twice")).distinct()
    return people.join(sizes, "person_num").join(twice, "person_num", "left").select(
        "patient_num", "person_num", "numbers", "encounters", F.coalesce("twice", F.lit(0)).alias("counted_twice"))
