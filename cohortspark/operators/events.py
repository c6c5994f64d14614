"""Event extraction: COVID tests, hospital and ICU stays, deaths and first test days.

Every operator here reads the large fact or visit table once, filters it as early
as possible (by a join with the mapped codes, whatever their number) and reduces it to distinct day-level events. Stays are closed day intervals
``[start, end]``; a stay with no end is open and ends on 2199-01-01.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import day, open_end
from cohortspark.settings import NEVER, Settings
from cohortspark.sources.maps import TEST_LABELS, U071_LABEL, Maps


def coded_evidence(facts: DataFrame, maps: Maps) -> DataFrame:
    """Facts with a code of the code map: tests, stays, sex and race. One scan serves all steps that look for these."""
    codes = maps.code.select(F.col("local_code").alias("concept_cd")).distinct()
    return facts.select("patient_num", "encounter_num", "concept_cd", "start_date", "end_date").join(codes, "concept_cd", "left_semi")


def test_events(facts: DataFrame, maps: Maps) -> DataFrame:
    """Distinct (patient_num, test_result, test_date) for facts coded as COVID tests.

    A fact is a test when its code equals a local code labelled covidpos, covidneg
    or covidU071; the label is the result. No date limit.
    """
    return test_evidence(facts, maps).distinct()


def test_evidence(facts: DataFrame, maps: Maps, *more: str) -> DataFrame:
    """The test events of all facts, repeated ones included, with further columns of the fact."""
    tests_map = maps.labelled(*TEST_LABELS).select(F.col("local_code").alias("concept_cd"),
                                                   F.col("code").alias("test_result"))
    hits = facts.select("patient_num", "concept_cd", "start_date", *more)
    return hits.join(tests_map, "concept_cd").select("patient_num", "test_result", day("start_date").alias("test_date"), *more)


def test_events_by_value(facts: DataFrame, maps: Maps) -> DataFrame:
    """Test events where positive and negative results are read from the fact's text value.

    covidpos and covidneg match when the code followed by the lower-cased text
    value equals the local code; covidU071 still matches on the code alone.
    """
    by_value = maps.labelled("covidpos", "covidneg").select(
        F.col("local_code").alias("match_key"), F.col("code").alias("test_result"))
    # Only a code that begins a mapped one can match.
    begins = by_value.select(F.explode(F.sequence(F.lit(0), F.length("match_key"))).alias("n"), "match_key").select(
        F.expr("substring(match_key, 1, n)").alias("concept_cd")).distinct()
    valued = (
        facts.filter(F.col("tval_char").isNotNull()).join(begins, "concept_cd", "left_semi")
        .select("patient_num", "start_date",
                F.concat(F.col("concept_cd"), F.lower(F.col("tval_char"))).alias("match_key"))
        .join(by_value, "match_key")
        .select("patient_num", "test_result", day("start_date").alias("test_date"))
    )
    u071_map = maps.labelled(U071_LABEL).select(F.col("local_code").alias("concept_cd"),
                                                F.col("code").alias("test_result"))
    coded = (
        facts.select("patient_num", "concept_cd", "start_date")
        .join(u071_map, "concept_cd")
        .select("patient_num", "test_result", day("start_date").alias("test_date"))
    )
    return valued.unionByName(coded).distinct()


def first_tests(tests: DataFrame) -> DataFrame:
    """One row per tested patient: first positive, first negative and first U07.1 day."""

    def first(label: str):
        return F.min(F.when(F.col("test_result") == label, F.col("test_date")))

    return tests.groupBy("patient_num").agg(
        first("covidpos").alias("first_pos_date"),
        first("covidneg").alias("first_neg_date"),
        first(U071_LABEL).alias("first_u071_date"),
    )


def _population_filter(df: DataFrame, population: DataFrame | None) -> DataFrame:
    if population is None:
        return df
    return df.join(population.select("patient_num").distinct(), "patient_num", "left_semi")


def stays_from_codes(visits: DataFrame, facts: DataFrame, maps: Maps, kind: str,
                     population: DataFrame | None, since: dt.date,
                     start_col: str = "admission_date", end_col: str = "discharge_date") -> DataFrame:
    """Stays of one kind (``inpatient`` or ``icu``) from three kinds of evidence.

    Visits whose ``inout_cd`` or ``location_cd`` is a local code of the kind, and
    facts with a concept code of the kind joined to their visit. Visits start on or
    after ``since``. Fact evidence takes the fact start and the fact end, else the
    visit end. Missing ends are open; stays ending before they start are dropped;
    overlapping stays are kept. One row per distinct (patient, start, end).
    """
    return (
        stay_evidence(visits, facts, maps, kind, population, since)
        .distinct()
        .select("patient_num", F.col("s").alias(start_col), F.col("e").alias(end_col))
    )


def stay_evidence(visits: DataFrame, facts: DataFrame, maps: Maps, kind: str, population: DataFrame | None,
                  since: dt.date, with_load: bool = False) -> DataFrame:
    """Days ``s`` to ``e`` of each visit or fact that shows a stay; overlapping and repeated ones are all listed.

    ``with_load`` adds ``loaded``, the day from which the evidence is in the warehouse: a fact counts once both it and
    its visit have been loaded.
    """
    inout = maps.labelled(f"{kind}_inout_cd").select(F.col("local_code").alias("inout_cd"))
    location = maps.labelled(f"{kind}_location_cd").select(F.col("local_code").alias("location_cd"))
    load = ["import_date"] if with_load else []
    concept = maps.labelled(f"{kind}_concept_cd").select(F.col("local_code").alias("concept_cd"))

    v = _population_filter(
        visits.filter(F.col("start_date") >= F.lit(dt.datetime.combine(since, dt.time())))
        .select("patient_num", "encounter_num", "start_date", "end_date", "inout_cd", "location_cd", *load),
        population,
    )
    # Each code is listed once, so a visit meets at most one row of either list.
    by_visit = v.join(inout.distinct().withColumn("by_inout", F.lit(True)), "inout_cd", "left").join(
        location.distinct().withColumn("by_location", F.lit(True)), "location_cd", "left")
    visit_stays = by_visit.filter("by_inout or by_location").select(
        "patient_num", day("start_date").alias("s"), open_end("end_date").alias("e"),
        *(day(c).alias("loaded") for c in load))

    f = _population_filter(
        facts.select("patient_num", "encounter_num", "concept_cd", "start_date", "end_date", *load)
        .join(concept, "concept_cd", "left_semi"),
        population,
    )
    fact_stays = f.alias("f").join(
        v.select("patient_num", "encounter_num", F.col("end_date").alias("visit_end"),
                 *(F.col(c).alias("visit_load") for c in load)),
        ["patient_num", "encounter_num"],
    ).select(
        "patient_num",
        day("start_date").alias("s"),
        open_end(F.coalesce(F.col("end_date"), F.col("visit_end"))).alias("e"),
        *(day(F.greatest(c, "visit_load")).alias("loaded") for c in load),
    )
    return visit_stays.unionByName(fact_stays).filter(F.col("e") >= F.col("s"))


def admissions(visits: DataFrame, facts: DataFrame, maps: Maps, population: DataFrame | None,
               since: dt.date) -> DataFrame:
    """Inpatient stays (patient_num, admission_date, discharge_date)."""
    return stays_from_codes(visits, facts, maps, "inpatient", population, since)


def icu_stays(visits: DataFrame, facts: DataFrame, maps: Maps, population: DataFrame | None,
              since: dt.date, settings: Settings | None = None) -> DataFrame:
    """ICU stays (patient_num, icu_start_date, icu_end_date); empty when the site has no ICU data."""
    stays = stays_from_codes(visits, facts, maps, "icu", population, since, "icu_start_date", "icu_end_date")
    if settings is not None and not settings.icu_data_available:
        return stays.limit(0)
    return stays


def icu_stays_by_location(facts: DataFrame, visits: DataFrame, maps: Maps, population: DataFrame | None,
                          since: dt.date, units: DataFrame | None = None) -> DataFrame:
    """ICU evidence from the location recorded on each fact, bounded by its visit.

    ``units`` lists the ICU units in ``local_code``, by default those of the code map.
    Start is the fact day. End is the fact end day when it is after the visit
    end day, else the visit end day; open when the visit has no end.
    """
    units = (maps.labelled("icu_location_cd") if units is None else units).select(F.col("local_code").alias("location_cd"))
    f = facts.select("patient_num", "encounter_num", "start_date", "end_date", "location_cd")
    f = _population_filter(f.join(units, "location_cd", "left_semi"),
                           population)
    v = visits.filter(F.col("start_date") >= F.lit(dt.datetime.combine(since, dt.time()))).select(
        "patient_num", "encounter_num", F.col("end_date").alias("visit_end"))
    fact_end, visit_end = day("end_date"), day("visit_end")
    end = (
        F.when(F.col("visit_end").isNull(), F.lit(dt.date(2199, 1, 1)))
        .when(fact_end > visit_end, fact_end)
        .otherwise(visit_end)
    )
    return (
        f.join(v, ["patient_num", "encounter_num"])
        .select("patient_num", day("start_date").alias("icu_start_date"), end.alias("icu_end_date"))
        .filter(F.col("icu_end_date") >= F.col("icu_start_date"))
        .distinct()
    )


def stays_from_feed(feed: DataFrame, visits: DataFrame, maps: Maps, population: DataFrame | None,
                    since: dt.date, until: dt.date, kind: str = "admission") -> DataFrame:
    """Stays taken from a separate admission or ICU feed, checked against visits.

    ``kind='admission'``: rows with ``admitted = 'Y'`` matching an inpatient visit,
    admitted from ``since`` to ``until``, with a discharge not before the admission
    (open admissions drop out). ``kind='icu'``: rows matching any visit, starting
    from ``since`` to ``until``; a missing end is open.
    """
    keys = ["patient_num", "encounter_num"]
    if kind == "admission":
        inpatient = maps.labelled("inpatient_inout_cd").select(F.col("local_code").alias("inout_cd"))
        v = visits.join(inpatient, "inout_cd", "left_semi")
        rows = feed.filter(F.col("admitted") == "Y").select(
            *keys, day("hosp_admsn_time").alias("s"), day("hosp_disch_time").alias("e"))
        rows = rows.filter(F.col("e").isNotNull())
        names = ("admission_date", "discharge_date")
    elif kind == "icu":
        v = visits
        rows = feed.select(*keys, day("icu_start_date").alias("s"), open_end("icu_end_date").alias("e"))
        names = ("icu_start_date", "icu_end_date")
    else:
        raise ValueError(f"unknown feed kind {kind!r}")
    rows = rows.filter(F.col("s").between(F.lit(since), F.lit(until)) & (F.col("e") >= F.col("s")))
    rows = rows.join(v.select(*keys).distinct(), keys, "left_semi")
    return _population_filter(rows, population).select(
        "patient_num", F.col("s").alias(names[0]), F.col("e").alias(names[1])).distinct()


def deaths(patients: DataFrame, population: DataFrame | None, settings: Settings | None = None) -> DataFrame:
    """Patients recorded as dead, with the day of death or 1900-01-01 when unknown.

    Dead means a death date, or a vital status in ``settings.dead_codes`` (exact
    match). Empty when the site has no death data.
    """
    settings = settings or Settings()
    dead = patients.filter(
        F.col("death_date").isNotNull() | F.col("vital_status_cd").isin(list(settings.dead_codes))
    ).select("patient_num", F.coalesce(day("death_date"), F.lit(NEVER)).alias("death_date"))
    dead = _population_filter(dead, population)
    if not settings.death_data_available:
        return dead.limit(0)
    return dead
