"""Patient-level tables: the daily panel, stay flags, demographics and the member summary.

The panel has one row per member per day from the index date to the censor
date. Stay flags are not tested row by row against a list of intervals: each
stay that starts on or after the member's index date is expanded into the days
it covers (clipped to the member's range) and de-duplicated, which gives a sparse
table keyed by (cohort, patient_num, calendar_date). The panel then takes its
flags with equi-joins on that key, so no per-patient list is ever gathered into
one task, however many stays a patient has.

A member's flags change on few days. The course is therefore kept as spans, rows
of the panel that hold from ``calendar_date`` to ``last_date``; reports and files
start from these, and single days are only made where a table lists them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import days_between
from cohortspark.settings import NEVER, NOT_COLLECTED, Settings

MEMBER_KEY = ["cohort", "patient_num"]
DAY_KEY = ["cohort", "patient_num", "calendar_date"]
LAST_DAY = "last_date"

AGE_BANDS = [
    ("00to02", 0, 2),
    ("03to05", 3, 5),
    ("06to11", 6, 11),
    ("12to17", 12, 17),
    ("18to20", 18, 20),
    ("21to25", 21, 25),
    ("26to49", 26, 49),
    ("50to69", 50, 69),
    ("70to79", 70, 79),
    ("80plus", 80, None),
]


def date_spine(members: DataFrame, max_days: int | None = None) -> DataFrame:
    """Every day of each cohort from its first index date to its censor date."""
    bounds = members.groupBy("cohort").agg(
        F.min("admission_date").alias("first_day"), F.max("source_data_updated_date").alias("censor"))
    spine = bounds.filter(F.col("first_day") <= F.col("censor")).select(
        "cohort", "first_day", F.explode(F.sequence("first_day", "censor")).alias("calendar_date"))
    spine = spine.select("cohort", "calendar_date",
                         days_between(F.col("calendar_date"), F.col("first_day")).alias("days_since_first"))
    if max_days is not None:
        spine = spine.filter(F.col("days_since_first") < max_days)
    return spine


def member_days(members: DataFrame) -> DataFrame:
    """One row per member per day from the index date to the censor date."""
    return members.filter(F.col("admission_date") <= F.col("source_data_updated_date")).select(
        *MEMBER_KEY, "admission_date", "source_data_updated_date",
        F.explode(F.sequence("admission_date", "source_data_updated_date")).alias("calendar_date"))


def stay_days(members: DataFrame, stays: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Distinct member days covered by a stay that starts on or after the member's index date.

    Each stay is clipped to the member's [index, censor] range before it is
    expanded, so open stays (ending 2199-01-01) never produce days past censoring.
    """
    j = members.select(*MEMBER_KEY, "admission_date", "source_data_updated_date").join(
        stays.select("patient_num", F.col(start_col).alias("s"), F.col(end_col).alias("e")), "patient_num")
    j = j.filter(F.col("s") >= F.col("admission_date"))
    lo = F.col("s")
    hi = F.least(F.col("e"), F.col("source_data_updated_date"))
    return j.filter(lo <= hi).select(*MEMBER_KEY, F.explode(F.sequence(lo, hi)).alias("calendar_date")).distinct()


def patient_days(members: DataFrame, sev: DataFrame, dead: DataFrame, settings: Settings | None = None) -> DataFrame:
    """The daily panel with severe and dead flags that turn on at their day and stay on.

    Severe and death days are attached per member before the days are generated,
    so the panel itself is never joined or shuffled on the member key.
    """
    return _flagged(_dated(members, sev, dead).withColumn(
        "calendar_date", F.explode(F.sequence("admission_date", "source_data_updated_date"))), settings)


def patient_spans(members: DataFrame, sev: DataFrame, dead: DataFrame, hosp_days: DataFrame, icu_days: DataFrame,
                  settings: Settings | None = None) -> DataFrame:
    """The rows of the daily panel on which a flag can change, each with ``last_date``, the day before the next such row.

    These are a member's index, severe and death days, and the first day of each run of days in hospital or in the ICU
    and the day after it.
    """
    dated = _dated(members, sev, dead)
    # Each day adds 1 and takes it back on the day after, so that only the ends of a run are left.
    steps = F.explode(F.create_map(F.col("calendar_date"), F.lit(1), F.date_add("calendar_date", 1), F.lit(-1))).alias("day", "step")
    ends = hosp_days.withColumn("kind", F.lit("hospital")).unionByName(icu_days.withColumn("kind", F.lit("icu"))).select(
        *MEMBER_KEY, "kind", steps).groupBy(*MEMBER_KEY, "kind", "day").agg(F.sum("step").alias("step")).filter("step != 0")
    turns = dated.select(*MEMBER_KEY, F.explode(F.array("admission_date", "severe_date", "death_date")).alias("day")).unionByName(
        ends.select(*MEMBER_KEY, "day")).filter("day is not null").distinct()
    following = F.lead("day").over(Window.partitionBy(*MEMBER_KEY).orderBy("day"))
    spans = dated.join(turns.withColumn("next", following), MEMBER_KEY).filter(
        F.col("day").between(F.col("admission_date"), F.col("source_data_updated_date")))
    last = F.least(F.date_sub("next", 1), "source_data_updated_date")  # the least of those that are known
    return _flagged(spans.withColumnRenamed("day", "calendar_date").withColumn(LAST_DAY, last), settings)


def span_days(spans: DataFrame) -> DataFrame:
    """One row for each day of each span, in the order of the spans."""
    day = F.explode(F.sequence("calendar_date", LAST_DAY)).alias("_day")
    changed = {"calendar_date": F.col("_day"),
               "days_since_admission": F.col("days_since_admission") + days_between(F.col("_day"), F.col("calendar_date"))}
    return spans.select("*", day).select(*(changed.get(c, F.col(c)).alias(c) for c in spans.columns if c != LAST_DAY))


def _dated(members: DataFrame, sev: DataFrame, dead: DataFrame) -> DataFrame:
    """Members that have days in the panel, with their severe and death days."""
    return (members.join(sev.select(*MEMBER_KEY, "severe_date"), MEMBER_KEY, "left")
            .join(dead.select(*MEMBER_KEY, "death_date"), MEMBER_KEY, "left")
            .filter(F.col("admission_date") <= F.col("source_data_updated_date")))


def _last_day(panel: DataFrame) -> list[str]:
    """The column that rows have if they are spans."""
    return [LAST_DAY] if LAST_DAY in panel.columns else []


def _flagged(base: DataFrame, settings: Settings | None) -> DataFrame:
    """Panel columns for days, or spans, of dated members."""
    settings = settings or Settings()
    d = F.col("calendar_date")
    dead_flag = (
        F.when(F.col("death_date").isNotNull() & (d >= F.col("death_date")), 1).otherwise(0)
        if settings.death_data_available
        else F.lit(NOT_COLLECTED)
    )
    return base.select(
        *MEMBER_KEY,
        days_between(d, F.col("admission_date")).alias("days_since_admission"),
        "calendar_date",
        F.when(F.col("severe_date").isNotNull() & (d >= F.col("severe_date")), 1).otherwise(0).cast("int").alias("severe"),
        dead_flag.cast("int").alias("dead"),
        *_last_day(base),
    )


def hospital_days(panel: DataFrame, hosp_days: DataFrame) -> DataFrame:
    """The panel plus ``in_hospital`` from the covered-day table of admissions."""
    h = hosp_days.select(*DAY_KEY).withColumn("in_hospital", F.lit(1))
    return panel.join(h, DAY_KEY, "left").select(
        *MEMBER_KEY, "days_since_admission", "calendar_date",
        F.coalesce("in_hospital", F.lit(0)).cast("int").alias("in_hospital"), "severe", "dead", *_last_day(panel))


def icu_hospital_days(hosp_days: DataFrame, icu_days: DataFrame) -> DataFrame:
    """Member days that are both in hospital and in an ICU stay."""
    return hosp_days.select(*DAY_KEY).join(icu_days.select(*DAY_KEY), DAY_KEY, "left_semi")


def clinical_course(panel_with_hospital: DataFrame, icu_in_hosp_days: DataFrame,
                    settings: Settings | None = None) -> DataFrame:
    """LocalPatientClinicalCourse: the panel plus ``in_icu`` (-999 when the site has no ICU data)."""
    settings = settings or Settings()
    cols, last = [*MEMBER_KEY, "days_since_admission", "calendar_date", "in_hospital", "severe"], _last_day(panel_with_hospital)
    if not settings.icu_data_available:
        return panel_with_hospital.select(*cols, F.lit(NOT_COLLECTED).cast("int").alias("in_icu"), "dead", *last)
    i = icu_in_hosp_days.select(*DAY_KEY).withColumn("icu_flag", F.lit(1))
    return panel_with_hospital.join(i, DAY_KEY, "left").select(
        *cols, F.coalesce("icu_flag", F.lit(0)).cast("int").alias("in_icu"), "dead", *last)


def first_icu(members: DataFrame, icu_in_hosp_days: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Per member: the first panel day in the ICU and the ever-ICU flag."""
    settings = settings or Settings()
    first = icu_in_hosp_days.groupBy(*MEMBER_KEY).agg(F.min("calendar_date").alias("first_day"))
    out = members.select(*MEMBER_KEY).join(first, MEMBER_KEY, "left")
    icu = F.when(F.col("first_day").isNotNull(), 1).otherwise(0)
    if not settings.icu_data_available:
        icu = F.lit(NOT_COLLECTED)
    return out.select(*MEMBER_KEY, F.coalesce("first_day", F.lit(NEVER)).alias("icu_date"),
                      icu.cast("int").alias("icu"))


def age_bands(members: DataFrame, patients: DataFrame) -> DataFrame:
    """Per member: the stored age and its band; NULL or negative age gives 'other' and -999."""
    age = F.col("age_in_years_num")
    band = F.lit("other")
    for name, lo, hi in reversed(AGE_BANDS):
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        band = F.when(cond, F.lit(name)).otherwise(band)
    p = patients.select("patient_num", "age_in_years_num")
    return members.select(*MEMBER_KEY).join(p, "patient_num", "left").select(
        *MEMBER_KEY,
        F.when(age.isNull() | (age < 0), F.lit("other")).otherwise(band).alias("age_group"),
        F.when(age.isNull() | (age < 0), F.lit(NOT_COLLECTED)).otherwise(age).cast("int").alias("age"),
    )


def resolve_sex(patients: DataFrame, facts: DataFrame, maps, population: DataFrame) -> DataFrame:
    """Per patient: male, female or other, from the patient row corrected by sex facts.

    If the facts show exactly one sex and the patient row says other, that sex
    wins; one fact sex that conflicts with the row gives other; facts showing
    both sexes are ignored.
    """
    pop = population.select("patient_num").distinct()
    dim_map = maps.labels_with_prefix("sex_patient:").select(
        F.col("local_code").alias("sex_cd"), F.col("label").alias("dim_sex"))
    dim = patients.select("patient_num", "sex_cd").join(pop, "patient_num", "left_semi").join(
        dim_map, "sex_cd", "left").groupBy("patient_num").agg(
        F.max(F.when(F.col("dim_sex") == "male", 1).otherwise(0)).alias("dm"),
        F.max(F.when(F.col("dim_sex") == "female", 1).otherwise(0)).alias("df"))
    fact_map = maps.labels_with_prefix("sex_fact:").select(
        F.col("local_code").alias("concept_cd"), F.col("label").alias("fact_sex"))
    fx = facts.select("patient_num", "concept_cd").join(fact_map, "concept_cd").join(pop, "patient_num", "left_semi").groupBy(
        "patient_num").agg(
        F.max(F.when(F.col("fact_sex") == "male", 1).otherwise(0)).alias("fm"),
        F.max(F.when(F.col("fact_sex") == "female", 1).otherwise(0)).alias("ff"))
    j = pop.join(dim, "patient_num", "left").join(fx, "patient_num", "left")
    dim_sex = (F.when((F.col("dm") == 1) & (F.col("df") != 1), "male")
               .when((F.col("df") == 1) & (F.col("dm") != 1), "female").otherwise("other"))
    fact_sex = (F.when((F.col("fm") == 1) & (F.col("ff") != 1), "male")
                .when((F.col("ff") == 1) & (F.col("fm") != 1), "female"))
    sex = (F.when(fact_sex.isNull(), dim_sex)
           .when(dim_sex == "other", fact_sex)
           .when(dim_sex == fact_sex, dim_sex)
           .otherwise("other"))
    return j.select("patient_num", sex.alias("sex"))


def discharge_status(members: DataFrame, stays: DataFrame) -> DataFrame:
    """Per member: the latest discharge among stays starting on or after the index date.

    After the censor date (open stays included): still in hospital, no date.
    """
    j = members.select(*MEMBER_KEY, "admission_date").join(
        stays.select("patient_num", "admission_date", "discharge_date").withColumnRenamed(
            "admission_date", "stay_start"), "patient_num")
    last = j.filter(F.col("stay_start") >= F.col("admission_date")).groupBy(*MEMBER_KEY).agg(
        F.max("discharge_date").alias("last_discharge"))
    out = members.select(*MEMBER_KEY, "source_data_updated_date").join(last, MEMBER_KEY, "left")
    still = F.col("last_discharge") > F.col("source_data_updated_date")
    return out.select(
        *MEMBER_KEY,
        F.when(F.col("last_discharge").isNull() | still, F.lit(NEVER)).otherwise(F.col("last_discharge"))
        .alias("last_discharge_date"),
        F.when(still, 1).otherwise(0).cast("int").alias("still_in_hospital"),
    )


def patient_summary(members: DataFrame, discharge: DataFrame, sev: DataFrame, icu: DataFrame,
                    dead: DataFrame, ages: DataFrame, sex: DataFrame, settings: Settings | None = None) -> DataFrame:
    """LocalPatientSummary columns (without the site id) for every member."""
    settings = settings or Settings()
    j = (
        members.join(discharge, MEMBER_KEY, "left")
        .join(sev, MEMBER_KEY, "left")
        .join(icu, MEMBER_KEY, "left")
        .join(dead.select(*MEMBER_KEY, F.col("death_date").alias("dd")), MEMBER_KEY, "left")
        .join(ages, MEMBER_KEY, "left")
        .join(sex, "patient_num", "left")
    )
    dead_flag = F.when(F.col("dd").isNotNull(), 1).otherwise(0)
    if not settings.death_data_available:
        dead_flag = F.lit(NOT_COLLECTED)
    return j.select(
        "cohort", "patient_num", "admission_date", "source_data_updated_date",
        days_between(F.col("source_data_updated_date"), F.col("admission_date")).alias("days_since_admission"),
        F.coalesce("last_discharge_date", F.lit(NEVER)).alias("last_discharge_date"),
        F.coalesce("still_in_hospital", F.lit(0)).cast("int").alias("still_in_hospital"),
        F.coalesce("severe_date", F.lit(NEVER)).alias("severe_date"),
        F.coalesce("severe", F.lit(0)).cast("int").alias("severe"),
        F.coalesce("icu_date", F.lit(NEVER)).alias("icu_date"),
        F.coalesce("icu", F.lit(0)).cast("int").alias("icu"),
        F.coalesce("dd", F.lit(NEVER)).alias("death_date"),
        dead_flag.cast("int").alias("dead"),
        F.coalesce("age_group", F.lit("other")).alias("age_group"),
        F.coalesce("age", F.lit(NOT_COLLECTED)).cast("int").alias("age"),
        F.coalesce("sex", F.lit("other")).alias("sex"),
    )


def patient_observations(obs: DataFrame) -> DataFrame:
    """LocalPatientObservations columns (without the site id)."""
    return obs.select("cohort", "patient_num", "days_since_admission", "concept_type", "concept_code", "value")


def patient_race(members: DataFrame, patients: DataFrame, facts: DataFrame, maps,
                 settings: Settings | None = None) -> DataFrame:
    """Distinct (member, local race code, standard race) from the patient row and from facts of any date."""
    settings = settings or Settings()
    pop = members.select("patient_num").distinct()
    dim_map = maps.labels_with_prefix("race_patient:").select(
        F.col("local_code").alias("race_local_code"), F.col("label").alias("race_std"))
    dim = patients.select("patient_num", F.col("race_cd").alias("race_local_code")).join(
        dim_map, "race_local_code")
    fact_map = maps.labels_with_prefix("race_fact:").select(
        F.col("local_code").alias("race_local_code"), F.col("label").alias("race_std"))
    fx = facts.select("patient_num", F.col("concept_cd").alias("race_local_code")).join(fact_map, "race_local_code")
    both = dim.unionByName(fx).join(pop, "patient_num", "left_semi").distinct()
    out = members.select(*MEMBER_KEY).join(both, "patient_num").select(
        *MEMBER_KEY, "race_local_code", "race_std")
    if not settings.race_data_available:
        return out.limit(0)
    return out
