"""A daily hospital census kept up to date while admission and ICU feeds arrive.

Both feeds are read as one stream. The state holds each patient's stays and ICU episodes; when a row changes them, the
stream appends what changes in the daily numbers, as steps up or down on a day. The census is the running total of all
steps, so a late discharge corrects earlier days, repeated rows add nothing, and a restarted run goes on after its last
committed batch.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.window import Window

from cohortspark.schemas import ADMISSION_FEED, ICU_FEED
from cohortspark.streaming.ingest import stream_table

#: Last day of a stay that has not ended, and how it is written until a discharge is known.
OPEN, UNKNOWN = 2**31 - 1, -(2**31)
STEPS = "day int, in_hospital int, in_icu int, admitted int"
_STATE = "encounters array<bigint>, firsts array<int>, lasts array<int>, icu_firsts array<int>, icu_lasts array<int>"


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of days without overlaps; those that end before they begin are left out."""
    out: list[tuple[int, int]] = []
    for first, last in sorted((f, OPEN if l == UNKNOWN else l) for f, l in spans):
        if last < first:
            continue
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def patient_steps(stays: dict[int, tuple[int, int]], episodes: set[tuple[int, int]]) -> Counter:
    """What one patient adds to the census: steps in and out of hospital and ICU, and days of admission."""
    hospital, icu = _joined(list(stays.values())), _joined(list(episodes))
    both = [(max(a, c), min(b, d)) for a, b in hospital for c, d in icu if max(a, c) <= min(b, d)]
    steps: Counter = Counter()
    for name, spans in (("in_hospital", hospital), ("in_icu", both)):
        for first, last in spans:
            steps[first, name] += 1
            if last != OPEN:
                steps[last + 1, name] -= 1
    for day in {f for f, l in stays.values() if l == UNKNOWN or l >= f}:
        steps[day, "admitted"] = 1
    return steps


def follow_patient(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in a patient's new rows and give the changes to what the patient added before."""
    encounters, firsts, lasts, icu_firsts, icu_lasts = state.get if state.exists else ([], [], [], [], [])
    stays = dict(zip(encounters, zip(firsts, lasts, strict=True), strict=True))
    episodes = set(zip(icu_firsts, icu_lasts, strict=True))
    before = patient_steps(stays, episodes)
    for batch in batches:
        for icu, encounter, first, last in zip(*(batch[c].tolist() for c in ("icu", "encounter_num", "first", "last")), strict=True):
            if icu:
                episodes.add((first, last))
            else:
                known = stays.get(encounter, (first, last))
                stays[encounter] = min(first, known[0]), max(last, known[1])
    state.update((list(stays), [f for f, _ in stays.values()], [l for _, l in stays.values()],
                  [f for f, _ in episodes], [l for _, l in episodes]))
    steps = patient_steps(stays, episodes)
    steps.subtract(before)
    changed = {cell: n for cell, n in steps.items() if n}
    days = sorted({day for day, _ in changed})
    yield pd.DataFrame({"day": days, **{c: [changed.get((d, c), 0) for d in days] for c in ("in_hospital", "in_icu", "admitted")}}, dtype="int32")


def follow_feeds(spark: SparkSession, admissions: str, icu: str, store: str, files_at_once: int | None = None) -> DataFrame:
    """Take in all feed files that are new since the last call and return all steps so far.

    ``store`` keeps the steps and the stream's progress. Only admission rows marked ``Y`` count; rows without a patient
    or a first day are left out. A patient's rows of one encounter are one stay, from the earliest admission to the latest discharge.
    """
    day = lambda c: F.unix_date(F.to_date(c))
    last = lambda c: F.coalesce(day(c), F.lit(UNKNOWN)).alias("last")
    stays = stream_table(spark, admissions, ADMISSION_FEED, files_at_once).where("admitted = 'Y'").select(
        "patient_num", F.lit(False).alias("icu"), F.coalesce("encounter_num", F.lit(-1)).alias("encounter_num"),
        day("hosp_admsn_time").alias("first"), last("hosp_disch_time"))
    episodes = stream_table(spark, icu, ICU_FEED, files_at_once).select(
        "patient_num", F.lit(True).alias("icu"), F.lit(-1).cast("long").alias("encounter_num"),
        day("icu_start_date").alias("first"), last("icu_end_date"))
    rows = stays.unionByName(episodes).where("patient_num is not null and first is not null")
    steps = rows.groupBy("patient_num").applyInPandasWithState(follow_patient, STEPS, _STATE, "append", GroupStateTimeout.NoTimeout)
    path = os.path.join(store, "steps")
    query = steps.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", os.path.join(store, "_progress")).trigger(availableNow=True).start(path)
    query.awaitTermination()
    return spark.read.schema(STEPS).parquet(path)


def census(steps: DataFrame, until: dt.date) -> DataFrame:
    """Patients in hospital, in intensive care and admitted on each day, from the first stay to ``until``.

    Steps are added up per day first, so the running totals see one row for each day.
    """
    daily = steps.groupBy("day").agg(*(F.sum(c).alias(c) for c in ("in_hospital", "in_icu", "admitted")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    begin = daily.select("day", F.sum("in_hospital").over(so_far).alias("n")).where("n > 0").agg(F.min("day").alias("begin"))
    end = F.unix_date(F.lit(until))
    days = begin.where(F.col("begin") <= end).select(F.explode(F.sequence("begin", end)).alias("day"))
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c)
    return days.join(daily, "day", "left").select(
        F.date_from_unix_date("day").alias("calendar_date"), total("in_hospital"), total("in_icu"),
        F.coalesce("admitted", F.lit(0)).cast("long").alias("admitted"))
