"""Disclosure control and de-identification of the released tables.

The order is part of the meaning: select cohorts, blur, mask, suppress, drop.
Every step is a projection or a filter on one table (no shuffle), except the
cohort selection (a broadcast semi-join to the small definitions table) and the
study-id mapping. Sentinels (-999) are never blurred or masked. This is
statistical disclosure control, not differential privacy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.hashing import hidden, keyed_normal, keyed_order, keyed_uniform_int
from cohortspark.settings import MASKED, NOT_COLLECTED, validate_siteid

LAB_STRATA = ("all", "ever_severe", "never_severe")
LAB_STATS = ("mean_value", "stdev_value", "mean_log_value", "stdev_log_value")


def keep_shared_cohorts(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Keep rows whose cohort is flagged for the shared release."""
    shared = definitions.filter(F.col("include_in_phase1") == 1).select("cohort")
    return df.join(F.broadcast(shared), "cohort", "left_semi")


def keep_local_cohorts(df: DataFrame, definitions: DataFrame) -> DataFrame:
    """Remove rows whose cohort is flagged out of the local release (undefined cohorts are kept)."""
    dropped = definitions.filter(F.col("include_in_phase2") == 0).select("cohort")
    return df.join(F.broadcast(dropped), "cohort", "left_anti")


def _require_secret(secret: str | None) -> str:
    if not secret:
        raise ValueError("a secret is required for keyed noise and study ids")
    return secret


def _key_string(key: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])


def blur_uniform(df: DataFrame, table: str, key: list[str], counts: list[str], b: int,
                 secret: str | None) -> DataFrame:
    """Add an independent uniform integer in -b..b to each count cell; -999 is kept. Off when b is 0.

    The noise depends on the cell's place and true count: it repeats while nothing changes, and two refreshes
    don't reveal a change by their difference.
    """
    if b == 0:
        return df
    secret = hidden(df.sparkSession, _require_secret(secret))
    k = _key_string(key)
    return df.withColumns({
        c: F.when(F.col(c) == NOT_COLLECTED, F.col(c)).otherwise(
            F.col(c) + keyed_uniform_int(secret, [table, k, c, F.col(c)], -b, b)).cast("long")
        for c in counts
    })


def blur_gaussian(df: DataFrame, table: str, key: list[str], counts: list[str], b: int,
                  secret: str | None, deviation: float = 2.8) -> DataFrame:
    """Round each count to the nearest 5, then add rounded normal noise clipped to -b..b. Off when b is 0."""
    if b == 0:
        return df
    secret = hidden(df.sparkSession, _require_secret(secret))
    k = _key_string(key)
    out = {}
    for c in counts:
        noise = F.round(keyed_normal(secret, [table, k, c, F.col(c)]) * F.lit(deviation))
        noise = F.least(F.greatest(noise, F.lit(-b)), F.lit(b))
        rounded = F.round(F.col(c) / F.lit(5.0)) * 5
        out[c] = F.when(F.col(c) == NOT_COLLECTED, F.col(c)).otherwise(rounded + noise).cast("long")
    return df.withColumns(out)


def blur(df: DataFrame, table: str, key: list[str], counts: list[str], b: int, secret: str | None,
         method: str = "uniform") -> DataFrame:
    if method == "gaussian":
        return blur_gaussian(df, table, key, counts, b, secret)
    return blur_uniform(df, table, key, counts, b, secret)


def mask_small_counts(df: DataFrame, counts: list[str], k: int) -> DataFrame:
    """A count below k (zero included) becomes -99; -999 is kept. Off when k is 0."""
    if k == 0:
        return df
    return df.withColumns({
        c: F.when(F.col(c) == NOT_COLLECTED, F.col(c)).when(F.col(c) < k, F.lit(MASKED)).otherwise(F.col(c))
        .cast("long")
        for c in counts
    })


def mask_lab_strata(labs: DataFrame, k: int) -> DataFrame:
    """Mask small lab strata with their statistics; a small severity stratum masks both severity strata."""
    if k == 0:
        return labs
    small_all = F.col("pts_all") < k
    small_sev = (F.col("pts_ever_severe") < k) | (F.col("pts_never_severe") < k)
    out = {}
    for stratum, cond in (("all", small_all), ("ever_severe", small_sev), ("never_severe", small_sev)):
        out[f"pts_{stratum}"] = F.when(cond, F.lit(MASKED)).otherwise(F.col(f"pts_{stratum}")).cast("long")
        for stat in LAB_STATS:
            c = f"{stat}_{stratum}"
            dtype = labs.schema[c].dataType
            out[c] = F.when(cond, F.lit(MASKED).cast(dtype)).otherwise(F.col(c))
    return labs.withColumns(out)


def suppress_age_sex(df: DataFrame) -> DataFrame:
    """Hide inner age-by-sex cells (counts and mean age -999); margins and the total stay."""
    inner = (F.col("age_group") != "all") & (F.col("sex") != "all")
    dtype = df.schema["mean_age"].dataType
    return df.withColumns({
        "pts_all": F.when(inner, F.lit(NOT_COLLECTED)).otherwise(F.col("pts_all")).cast("long"),
        "pts_ever_severe": F.when(inner, F.lit(NOT_COLLECTED)).otherwise(F.col("pts_ever_severe")).cast("long"),
        "mean_age": F.when(inner, F.lit(NOT_COLLECTED).cast(dtype)).otherwise(F.col("mean_age")),
    })


def mask_mean_age(df: DataFrame, k: int) -> DataFrame:
    """Optionally hide the mean age of cells whose member count is masked."""
    dtype = df.schema["mean_age"].dataType
    return df.withColumn("mean_age", F.when(F.col("pts_all") == MASKED, F.lit(MASKED).cast(dtype))
                         .otherwise(F.col("mean_age")))


def drop_small_rows(df: DataFrame, guards: list[str], k: int) -> DataFrame:
    """Drop a row when every guard column is below k (masked -99 and -999 count as below)."""
    if k == 0 or not guards:
        return df
    keep = F.greatest(*[F.col(g) for g in guards]) >= k if len(guards) > 1 else F.col(guards[0]) >= k
    return df.filter(keep)


def drop_empty_days(panel: DataFrame) -> DataFrame:
    """Drop panel days on which all four flags are 0; a -999 flag keeps the row."""
    flags = ["in_hospital", "severe", "in_icu", "dead"]
    all_zero = None
    for f in flags:
        c = F.col(f) == 0
        all_zero = c if all_zero is None else (all_zero & c)
    return panel.filter(~all_zero)


def study_ids(summary: DataFrame, secret: str | None = None, enabled: bool = False,
              buckets: int = 4096) -> DataFrame:
    """LocalPatientMapping: (patient_num, study_num) for the distinct released patients.

    When enabled, study numbers are a secret keyed permutation of 1..N: patients
    are ordered by a keyed SHA-256 of their number. Dense numbering runs in
    parallel: rows are numbered within hash buckets (each a window partition of
    about N / buckets rows) and each bucket adds the running size of the buckets
    before it, taken from a table of at most ``buckets`` rows.
    """
    patients = summary.select("patient_num").distinct()
    if not enabled:
        return patients.select("patient_num", F.col("patient_num").alias("study_num"))
    secret = hidden(summary.sparkSession, _require_secret(secret))
    digest = keyed_order(secret, F.col("patient_num"))
    width = 1
    while 16**width < buckets:
        width += 1
    keyed = patients.select("patient_num", digest.alias("h")).withColumn(
        "bucket", F.conv(F.substring("h", 1, width), 16, 10).cast("long"))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).select("bucket", F.coalesce("offset", F.lit(0)).cast("long").alias("offset"))
    rn = F.row_number().over(Window.partitionBy("bucket").orderBy("h", "patient_num"))
    numbered = keyed.select("patient_num", "bucket", rn.alias("rn"))
    return numbered.join(F.broadcast(offsets), "bucket").select(
        "patient_num", (F.col("offset") + F.col("rn")).cast("long").alias("study_num"))


def pseudonymize(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace patient_num with the study number; no other column changes."""
    cols = df.columns
    m = mapping.select("patient_num", F.col("study_num").alias("_study"))
    j = df.join(m, "patient_num")
    return j.select(*[F.col("_study").alias("patient_num") if c == "patient_num" else F.col(c) for c in cols])


def stamp_site(df: DataFrame, siteid: str) -> DataFrame:
    """Put the validated site id as the first column."""
    validate_siteid(siteid)
    return df.select(F.lit(siteid).alias("siteid"), *[F.col(c) for c in df.columns if c != "siteid"])
