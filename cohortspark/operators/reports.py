"""Exact aggregate reports over members, the daily panel and the observations.

Every report is a hash aggregation with partial (map-side) aggregation, keyed
by cohort plus the report's own key, so the shuffled data is at most one row per
report cell per task. Running totals are window sums over the cohort date
spine, which has one row per cohort day, not per member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import exact_mean, round_half_up
from cohortspark.schemas import LOG_TYPE, VALUE_TYPE
from cohortspark.settings import NOT_COLLECTED, Settings

MEMBER_KEY = ["cohort", "patient_num"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def cohort_catalog(definitions: DataFrame, shared: bool = False) -> DataFrame:
    """Cohort bounds and censor dates; shared cohorts only, without the flags, when ``shared``."""
    cols = ["cohort", "include_in_phase1", "include_in_phase2", "source_data_updated_date",
            "earliest_adm_date", "latest_adm_date"]
    if not shared:
        return definitions.select(*cols)
    return definitions.filter(F.col("include_in_phase1") == 1).select(
        "cohort", F.lit(None).cast("int").alias("include_in_phase1"), F.lit(None).cast("int").alias("include_in_phase2"),
        *cols[3:])


def cumulative_icu(spine: DataFrame, summary: DataFrame) -> DataFrame:
    """Members whose first ICU day is on or before each cohort date, overall and among the ever severe."""
    firsts = summary.filter(F.col("icu") == 1).groupBy("cohort", F.col("icu_date").alias("calendar_date")).agg(
        F.count(F.lit(1)).alias("n_icu"), _count_if(F.col("severe") == 1).alias("n_severe_icu"))
    # Members whose first ICU day precedes the spine still count from its first day.
    j = spine.select("cohort", "calendar_date").join(firsts, ["cohort", "calendar_date"], "full")
    w = Window.partitionBy("cohort").orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    run = j.select(
        "cohort", "calendar_date",
        F.sum(F.coalesce("n_icu", F.lit(0))).over(w).cast("long").alias("cumulative_pts_icu"),
        F.sum(F.coalesce("n_severe_icu", F.lit(0))).over(w).cast("long").alias("cumulative_pts_severe_icu"),
    )
    return run.join(spine.select("cohort", "calendar_date"), ["cohort", "calendar_date"], "left_semi")


def _running_counts(spans: DataFrame, first, days: F.Column, counts: dict) -> DataFrame:
    """Per cohort and position ``at``, how many spans that reach over it meet each condition.

    A span of so many ``days`` counts from ``first`` on and is taken off after its end; running totals give the rest, so
    the work follows the number of spans, not of days. Positions that no span reaches have no row.
    """
    ends = F.explode(F.create_map(first, F.lit(1), first + days, F.lit(-1))).alias("at", "step")
    changes = spans.select("*", ends).groupBy("cohort", "at").agg(
        F.sum("step").alias("_rows"), *(F.sum(F.when(cond, F.col("step")).otherwise(0)).alias(name) for name, cond in counts.items()))
    order = Window.partitionBy("cohort").orderBy("at")
    total = lambda name: F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias(name)
    held = changes.select("cohort", "at", F.lead("at").over(order).alias("_next"), *map(total, ("_rows", *counts))).filter("_rows > 0")
    return held.select("cohort", F.explode(F.sequence(F.col("at"), F.col("_next") - 1)).alias("at"), *counts)


def daily_counts(spine: DataFrame, spans: DataFrame, cum_icu: DataFrame, settings: Settings | None = None) -> DataFrame:
    """DailyCounts: per cohort and date, cumulative and same-day member counts, from the spans of the members' course."""
    settings = settings or Settings()
    sev, dead = F.col("severe") == 1, F.col("dead") == 1
    hosp, icu = F.col("in_hospital") == 1, F.col("in_icu") == 1
    day = _running_counts(spans, F.unix_date("calendar_date"), _length(), {
        "cumulative_pts_all": F.lit(True),
        "cumulative_pts_dead": dead,
        "cumulative_pts_severe": sev,
        "cumulative_pts_severe_dead": sev & dead,
        "pts_in_hosp_on_this_date": hosp,
        "pts_in_icu_on_this_date": icu,
        "pts_severe_in_hosp_on_date": sev & hosp,
        "pts_severe_in_icu_on_date": sev & icu,
    }).withColumn("calendar_date", F.date_from_unix_date("at")).drop("at")
    j = spine.select("cohort", "calendar_date").join(day, ["cohort", "calendar_date"], "left").join(
        cum_icu, ["cohort", "calendar_date"], "left")

    def c(name, collected=True):
        v = F.coalesce(F.col(name), F.lit(0)).cast("long")
        return (v if collected else F.lit(NOT_COLLECTED).cast("long")).alias(name)

    icu_ok, dead_ok = settings.icu_data_available, settings.death_data_available
    return j.select(
        "cohort", "calendar_date",
        c("cumulative_pts_all"), c("cumulative_pts_icu", icu_ok), c("cumulative_pts_dead", dead_ok),
        c("cumulative_pts_severe"), c("cumulative_pts_severe_icu", icu_ok),
        c("cumulative_pts_severe_dead", dead_ok), c("pts_in_hosp_on_this_date"),
        c("pts_in_icu_on_this_date", icu_ok), c("pts_severe_in_hosp_on_date"),
        c("pts_severe_in_icu_on_date", icu_ok),
    )


def _length() -> F.Column:
    return F.datediff("last_date", "calendar_date") + 1


def clinical_course_counts(spans: DataFrame, sev: DataFrame, settings: Settings | None = None) -> DataFrame:
    """ClinicalCourse: per cohort and offset, members in hospital, in ICU, dead and severe, from the spans of their course."""
    settings = settings or Settings()
    j = spans.join(sev.select(*MEMBER_KEY, F.col("severe").alias("ever")), MEMBER_KEY, "left")
    ever = F.col("ever") == 1
    hosp, icu, dead = F.col("in_hospital") == 1, F.col("in_icu") == 1, F.col("dead") == 1
    out = _running_counts(j, F.col("days_since_admission"), _length(), {
        "pts_all_in_hosp": hosp,
        "pts_all_in_icu": icu,
        "pts_all_dead": dead,
        "pts_severe_by_this_day": F.col("severe") == 1,
        "pts_ever_severe_in_hosp": ever & hosp,
        "pts_ever_severe_in_icu": ever & icu,
        "pts_ever_severe_dead": ever & dead,
    }).withColumnRenamed("at", "days_since_admission")
    na = F.lit(NOT_COLLECTED).cast("long")
    if not settings.icu_data_available:
        out = out.withColumn("pts_all_in_icu", na).withColumn("pts_ever_severe_in_icu", na)
    if not settings.death_data_available:
        out = out.withColumn("pts_all_dead", na).withColumn("pts_ever_severe_dead", na)
    return out


def age_sex(summary: DataFrame) -> DataFrame:
    """AgeSex: members, ever-severe members and mean known age by age band and sex, with margins.

    The four grouping sets all keep ``cohort``, so nothing is summed across cohorts.
    """
    s = summary.select("cohort", "age_group", "sex", "age", "severe")
    g = s.groupingSets(
        [["cohort", "age_group", "sex"], ["cohort", "age_group"], ["cohort", "sex"], ["cohort"]],
        "cohort", "age_group", "sex",
    ).agg(
        F.count(F.lit(1)).cast("long").alias("pts_all"),
        _count_if(F.col("severe") == 1).alias("pts_ever_severe"),
        F.avg(F.when(F.col("age") != NOT_COLLECTED, F.col("age"))).alias("mean"),
        F.grouping("age_group").alias("ga"),
        F.grouping("sex").alias("gs"),
    )
    return g.select(
        "cohort",
        F.when(F.col("ga") == 1, F.lit("all")).otherwise(F.col("age_group")).alias("age_group"),
        F.coalesce(round_half_up(F.col("mean"), 10), F.lit(NOT_COLLECTED).cast(LOG_TYPE)).alias("mean_age"),
        F.when(F.col("gs") == 1, F.lit("all")).otherwise(F.col("sex")).alias("sex"),
        "pts_all",
        "pts_ever_severe",
    )


STRATA = {"all": None, "ever_severe": 1, "never_severe": 0}


def lab_stats(obs: DataFrame) -> DataFrame:
    """Labs: per cohort, lab and offset >= 0, counts and value statistics for three strata.

    Means are exact decimal means; deviations are sample deviations (0 for one
    member). An empty stratum has count 0 and -999 for its four statistics.
    """
    labs = obs.filter((F.col("concept_type") == "LAB-LOINC") & (F.col("days_since_admission") >= 0))
    aggs = []
    for name, flag in STRATA.items():
        cond = "true" if flag is None else f"severe = {flag}"
        v = f"case when {cond} then value end"
        lv = f"case when {cond} then logvalue end"
        aggs += [
            F.expr(f"count({v})").alias(f"n_{name}"),
            exact_mean(v, 5).alias(f"mv_{name}"),
            F.expr(f"stddev_samp(cast({v} as double))").alias(f"sv_{name}"),
            exact_mean(lv, 10).alias(f"ml_{name}"),
            F.expr(f"stddev_samp(cast({lv} as double))").alias(f"sl_{name}"),
        ]
    g = labs.groupBy("cohort", F.col("concept_code").alias("loinc"), "days_since_admission").agg(*aggs)
    cols = ["cohort", "loinc", "days_since_admission"]
    for name in STRATA:
        n = F.col(f"n_{name}")
        empty = n == 0

        def stat(c, dtype, scale, dev=False):
            val = round_half_up(F.col(c), scale) if dev else F.col(c)
            if dev:
                val = F.when(n == 1, F.lit(0).cast(dtype)).otherwise(val)
            return F.when(empty, F.lit(NOT_COLLECTED).cast(dtype)).otherwise(val.cast(dtype))

        cols += [
            n.cast("long").alias(f"pts_{name}"),
            stat(f"mv_{name}", VALUE_TYPE, 5).alias(f"mean_value_{name}"),
            stat(f"sv_{name}", VALUE_TYPE, 5, dev=True).alias(f"stdev_value_{name}"),
            stat(f"ml_{name}", LOG_TYPE, 10).alias(f"mean_log_value_{name}"),
            stat(f"sl_{name}", LOG_TYPE, 10, dev=True).alias(f"stdev_log_value_{name}"),
        ]
    return g.select(*cols)


# Reporting windows of concept prevalence: (column suffix, lowest offset, highest offset).
WINDOWS = [
    ("before_adm", -365, -15),
    ("dayN14toN1", -14, -1),
    ("since_adm", 0, None),
    ("day0to29", 0, 29),
    ("day30to89", 30, 89),
    ("day30plus", 30, None),
    ("day90plus", 90, None),
]
FIRST_WINDOWS = [("1st_day0to29", 0, 29), ("1st_day30plus", 30, None), ("1st_day90plus", 90, None)]
_WINDOW_FLAGS = {
    "before_adm": "in_before_adm",
    "dayN14toN1": "in_dayn14ton1",
    "since_adm": "in_since_adm",
    "day0to29": "in_day0to29",
    "day30to89": "in_day30to89",
    "day30plus": "in_day30plus",
    "day90plus": "in_day90plus",
}


def _in(col, lo, hi):
    return (col >= lo) if hi is None else col.between(lo, hi)


def concept_windows(obs: DataFrame) -> DataFrame:
    """Per member and concept: presence in each reporting window, the first offset and the severe flag.

    Labs and registry rows are left out; ICD codes are cut to their first 3 characters.
    """
    o = obs.filter(~F.col("concept_type").isin("LAB-LOINC", "COVID-MISC"))
    code = F.when(F.col("concept_type").isin("DIAG-ICD9", "DIAG-ICD10"),
                  F.substring("concept_code", 1, 3)).otherwise(F.col("concept_code"))
    o = o.select("cohort", "patient_num", "concept_type", code.alias("concept_code"),
                 "days_since_admission", "severe")
    d = F.col("days_since_admission")
    aggs = [F.max(F.when(_in(d, lo, hi), 1).otherwise(0)).cast("int").alias(_WINDOW_FLAGS[name])
            for name, lo, hi in WINDOWS]
    g = o.groupBy("cohort", "patient_num", "concept_type", "concept_code").agg(
        *aggs, F.min(d).cast("int").alias("first_offset"), F.max("severe").cast("int").alias("severe"))
    order = ["in_before_adm", "in_dayn14ton1", "in_since_adm", "in_day0to29", "in_day30to89",
             "in_day30plus", "in_day90plus"]
    return g.select("cohort", "patient_num", "concept_type", "concept_code", *order, "first_offset", "severe")


def diag_proc_med(windows: DataFrame) -> DataFrame:
    """DiagProcMed: per cohort and concept, members per window and by first occurrence, all and ever severe."""
    ever = F.col("severe") == 1
    first = F.col("first_offset")
    aggs = []
    for stratum, cond in (("all", F.lit(True)), ("ever_severe", ever)):
        for name, _, _ in WINDOWS:
            aggs.append(_count_if(cond & (F.col(_WINDOW_FLAGS[name]) == 1)).alias(f"pts_{stratum}_{name}"))
        for name, lo, hi in FIRST_WINDOWS:
            aggs.append(_count_if(cond & _in(first, lo, hi)).alias(f"pts_{stratum}_{name}"))
    g = windows.groupBy("cohort", "concept_type", "concept_code").agg(*aggs)
    return g.select("cohort", "concept_type", "concept_code", *DIAG_PROC_MED_COUNTS)


DIAG_PROC_MED_COUNTS = [
    f"pts_{s}_{w}"
    for s in ("all", "ever_severe")
    for w in ("before_adm", "since_adm", "dayN14toN1", "day0to29", "day30to89", "day30plus", "day90plus",
              "1st_day0to29", "1st_day30plus", "1st_day90plus")
]


def race_by_local_code(race: DataFrame, sev: DataFrame) -> DataFrame:
    """RaceByLocalCode: distinct members and ever-severe members per cohort and local race code."""
    j = race.join(sev.select(*MEMBER_KEY, "severe"), MEMBER_KEY, "left")
    return j.groupBy("cohort", "race_local_code", "race_std").agg(
        F.count_distinct("patient_num").cast("long").alias("pts_all"),
        F.count_distinct(F.when(F.col("severe") == 1, F.col("patient_num"))).cast("long").alias("pts_ever_severe"),
    )


def race_by_standard_code(race: DataFrame, sev: DataFrame, distinct_patients: bool = False) -> DataFrame:
    """RaceByStandardCode: race rows and ever-severe race rows per cohort and standard race.

    A member with two local codes for one race counts twice, unless
    ``distinct_patients`` asks for distinct members.
    """
    j = race.join(sev.select(*MEMBER_KEY, "severe"), MEMBER_KEY, "left")
    if distinct_patients:
        return j.groupBy("cohort", "race_std").agg(
            F.count_distinct("patient_num").cast("long").alias("pts_all"),
            F.count_distinct(F.when(F.col("severe") == 1, F.col("patient_num"))).cast("long").alias("pts_ever_severe"))
    return j.groupBy("cohort", "race_std").agg(
        F.count(F.lit(1)).cast("long").alias("pts_all"), _count_if(F.col("severe") == 1).alias("pts_ever_severe"))
