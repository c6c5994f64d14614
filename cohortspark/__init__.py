"""cohortspark: clinical cohort studies on Spark.

From a hospital warehouse (patients, visits, coded facts and a concept
hierarchy) and the site's code maps, build COVID-19 cohorts around an index
event, align diagnoses, medications, procedures and labs to each patient's day
zero, derive severity, ICU and death outcomes, and produce patient-level tables
and disclosure-controlled aggregate reports.
"""

from cohortspark.settings import Settings

__all__ = ["Settings"]
