"""Outcomes per member: severity and death day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.settings import NEVER, Settings

MEMBER_KEY = ["cohort", "patient_num"]


def severity(members: DataFrame, obs: DataFrame, settings: Settings | None = None) -> DataFrame:
    """Per member: severe (1/0) and the first severe day within the severity window.

    Severe evidence on offsets 0..30: any SEVERE-LAB or SEVERE-DIAG row, a
    MED-CLASS row of a severe class, or a PROC-GROUP row of a severe group. ICU
    stays and death do not count.
    """
    settings = settings or Settings()
    lo, hi = settings.severity_window
    evidence = (
        F.col("concept_type").isin("SEVERE-LAB", "SEVERE-DIAG")
        | ((F.col("concept_type") == "MED-CLASS") & F.col("concept_code").isin(list(settings.severe_med_classes)))
        | ((F.col("concept_type") == "PROC-GROUP") & F.col("concept_code").isin(list(settings.severe_proc_groups)))
    )
    first = (
        obs.filter(evidence & F.col("days_since_admission").between(lo, hi))
        .groupBy(*MEMBER_KEY)
        .agg(F.min("calendar_date").alias("severe_date"))
    )
    return members.select(*MEMBER_KEY).join(first, MEMBER_KEY, "left").select(
        *MEMBER_KEY,
        F.when(F.col("severe_date").isNotNull(), 1).otherwise(0).cast("int").alias("severe"),
        "severe_date",
    )


def death_dates(members: DataFrame, deaths: DataFrame, sev: DataFrame, obs: DataFrame | None = None,
                adjust: bool = False) -> DataFrame:
    """Per dead member, the death day used by the outputs.

    The later of the recorded day (1900-01-01 when unknown) and the severe date
    when severe, else the index date. With ``adjust`` the day moves forward to the
    member's last observation day. Members whose day falls after their censor date
    are not dead and are left out.
    """
    m = members.join(deaths.select("patient_num", F.col("death_date").alias("recorded")), "patient_num")
    m = m.join(sev, MEMBER_KEY, "left")
    floor = F.when(F.col("severe") == 1, F.col("severe_date")).otherwise(F.col("admission_date"))
    d = m.select(*MEMBER_KEY, "source_data_updated_date",
                 F.greatest(F.coalesce("recorded", F.lit(NEVER)), floor).alias("death_date"))
    if adjust and obs is not None:
        last = obs.groupBy(*MEMBER_KEY).agg(F.max("calendar_date").alias("last_obs"))
        d = d.join(last, MEMBER_KEY, "left").withColumn(
            "death_date",
            F.when(F.col("last_obs") > F.col("death_date"), F.col("last_obs")).otherwise(F.col("death_date")),
        )
    return d.filter(F.col("death_date") <= F.col("source_data_updated_date")).select(*MEMBER_KEY, "death_date")
