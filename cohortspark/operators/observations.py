"""Index-aligned observations: facts of each member placed on the member's day axis.

All builders return the long observation table
``(cohort, patient_num, concept_type, concept_code, calendar_date,
days_since_admission, value, logvalue)`` with at most one row per member,
concept and day. Non-numeric rows carry -999 in both value columns.

Facts are selected by code first (a join with all mapped codes), then joined to the members on ``patient_num`` with the member's date range as a
residual condition, so the join is an equi-join that Spark can hash-partition by
patient and adaptive execution can split when one patient is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.functions.columns import days_between, exact_mean, round_half_up, unit_key
from cohortspark.functions.patterns import literal_prefix, match_patterns
from cohortspark.schemas import LOG_TYPE, OBSERVATION_COLUMNS, VALUE_TYPE
from cohortspark.settings import NOT_COLLECTED, Settings
from cohortspark.sources.maps import Maps

# Scaled lab values are exact to 15 decimals, whatever the size of the factor.
SCALED_TYPE = "decimal(37,15)"


def _no_value():
    return F.lit(NOT_COLLECTED)


def _shape(df: DataFrame, concept_type, concept_code, value=None, logvalue=None) -> DataFrame:
    ct = F.lit(concept_type) if isinstance(concept_type, str) else concept_type
    return df.select(
        "cohort",
        "patient_num",
        ct.alias("concept_type"),
        concept_code.alias("concept_code"),
        F.col("calendar_date"),
        days_between(F.col("calendar_date"), F.col("admission_date")).alias("days_since_admission"),
        (value if value is not None else _no_value()).cast(VALUE_TYPE).alias("value"),
        (logvalue if logvalue is not None else _no_value()).cast(LOG_TYPE).alias("logvalue"),
    )


def _in_range(members: DataFrame, events: DataFrame, lookback: int | None, censor: bool = True) -> DataFrame:
    """Join day-level events to members of the same patient within the member's range.

    The range is ``index - lookback`` to the censor date; ``lookback=None`` means
    no limit on either side.
    """
    j = members.join(events, "patient_num")
    if lookback is not None:
        j = j.filter(F.col("calendar_date") >= F.date_sub(F.col("admission_date"), lookback))
    if censor:
        j = j.filter(F.col("calendar_date") <= F.col("source_data_updated_date"))
    return j


def obs_tests(members: DataFrame, tests: DataFrame) -> DataFrame:
    """COVID-TEST: every test event of a member, coded by result; no look-back, no censoring."""
    # Test events are distinct per (patient, result, day), so each member gets each row once.
    ev = tests.select("patient_num", F.col("test_result"), F.col("test_date").alias("calendar_date"))
    return _shape(_in_range(members, ev, None, censor=False), "COVID-TEST", F.col("test_result"))


def obs_registry(members: DataFrame, registry: DataFrame) -> DataFrame:
    """COVID-MISC: each distinct registry date of a member, code 'misc'; no date limit."""
    ev = registry.select("patient_num", F.col("misc_date").alias("calendar_date")).distinct()
    return _shape(_in_range(members, ev, None, censor=False), "COVID-MISC", F.lit("misc"))


def relevant_facts(facts: DataFrame, maps: Maps | None, settings: Settings) -> DataFrame:
    """Facts that some observation kind can use, selected in one scan of the fact table.

    Diagnoses are told by their prefix, all else by joins with the mapped codes, whose number does not matter. Procedure
    patterns select by their first characters, as many as the shortest of them has before its wildcard.
    """
    wanted = F.lit(False)
    for prefix in filter(None, (settings.icd9_prefix, settings.icd10_prefix)):
        wanted |= F.col("concept_cd").startswith(prefix)
    if maps is None:
        return facts.filter(wanted)
    procedures = maps.proc.select(F.col("local_proc_code").alias("concept_cd"), literal_prefix("local_proc_code").alias("start"))
    pattern = F.col("start") != F.col("concept_cd")
    codes = maps.lab.select(F.col("local_lab_code").alias("concept_cd")).unionAll(
        maps.med.select("local_med_code")).unionAll(procedures.filter(~pattern).select("concept_cd"))
    length = procedures.filter(pattern).agg(F.min(F.length("start"))).first()[0] or 0
    starts = procedures.filter(pattern).select(F.substring("start", 1, length).alias("_start")).distinct()
    marked = facts.join(codes.distinct().withColumn("_mapped", F.lit(True)), "concept_cd", "left").join(
        starts.withColumn("_begins", F.lit(True)), F.substring("concept_cd", 1, length) == F.col("_start"), "left")
    return marked.filter(wanted | F.col("_mapped") | F.col("_begins")).select(*facts.columns)


def member_facts(members: DataFrame, facts: DataFrame, maps: Maps | None,
                 settings: Settings | None = None) -> DataFrame:
    """Relevant facts joined to the members of the same patient, from the widest look-back to censor.

    Every observation kind derives from this one join; a study writes it once.
    """
    settings = settings or Settings()
    f = relevant_facts(facts, maps, settings).select(
        "patient_num", "concept_cd", F.to_date("start_date").alias("calendar_date"), "nval_num",
        unit_key("units_cd").alias("unit"))
    return _in_range(members, f, max(settings.lookback_days, settings.lab_lookback_days))


def _since(mf: DataFrame, lookback: int) -> DataFrame:
    return mf.filter(F.col("calendar_date") >= F.date_sub(F.col("admission_date"), lookback))


def diagnoses_from(mf: DataFrame, prefix: str, concept_type: str, settings: Settings | None = None) -> DataFrame:
    """Diagnoses with a code prefix (plain ``startswith``), from index-365 days to censor, prefix removed."""
    settings = settings or Settings()
    if not prefix:
        return _shape(mf.limit(0), concept_type, F.lit(None).cast("string"))
    hits = _since(mf.filter(F.col("concept_cd").startswith(prefix)), settings.lookback_days)
    return _shape(hits, concept_type, _diagnosis_code(prefix, settings)).distinct()


def _diagnosis_code(prefix: str, settings: Settings):
    """The diagnosis code of a fact: the text after the prefix, or after the first colon when so configured."""
    if settings.diagnosis_code_after_first_colon:
        return F.expr("substring(concept_cd, instr(concept_cd, ':') + 1)")
    return F.expr(f"substring(concept_cd, {len(prefix) + 1})")


def medications_from(mf: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """MED-CLASS: codes that map exactly to a medication class (a code in two classes gives both)."""
    settings = settings or Settings()
    med = maps.med.select(F.col("local_med_code").alias("concept_cd"), "med_class").distinct()
    hits = _since(mf.join(med, "concept_cd"), settings.lookback_days)
    return _shape(hits, "MED-CLASS", F.col("med_class")).distinct()


def labs_from(mf: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """LAB-LOINC: per member, standard lab and day, the mean scaled value from index-60 to censor.

    Facts match a lab map row on code and unit (NULL and empty units match
    DEFAULT); only non-null values >= 0 count, repeated facts included.
    ``value`` is the mean rounded to 5 places; ``logvalue`` is ln(mean + 0.5),
    taken before rounding, rounded to 10 places.
    """
    daily = scaled_labs(mf, maps, settings).groupBy(
        "cohort", "patient_num", "admission_date", "std_loinc", "calendar_date").agg(
        (F.sum("scaled") / F.count("scaled")).alias("mean"))
    return _shape(
        daily,
        "LAB-LOINC",
        F.col("std_loinc"),
        F.round(F.col("mean"), 5).cast(VALUE_TYPE),
        round_half_up(F.log(F.col("mean").cast("double") + F.lit((settings or Settings()).log_shift)), 10),
    )


def scaled_labs(mf: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """Mapped lab facts of members in the lab look-back, with the value in the standard unit as ``scaled``."""
    settings = settings or Settings()
    lab = maps.lab.select(
        F.col("local_lab_code").alias("concept_cd"), F.col("local_lab_units").alias("unit"),
        "std_loinc", "scale_factor").distinct()
    hits = mf.filter(F.col("nval_num").isNotNull() & (F.col("nval_num") >= 0)).join(
        lab, ["concept_cd", "unit"])
    # The factor is read in its shortest decimal form and applied in two parts, whole and fraction, each of which
    # multiplies exactly. So the mean rounds half away from zero on its true value.
    factor = F.col("scale_factor").cast("decimal(32,16)")
    whole = F.floor(factor).cast("decimal(16,0)")
    part = (factor - F.floor(factor)).cast("decimal(16,16)")
    scaled = (F.col("nval_num") * whole).cast(SCALED_TYPE) + (F.col("nval_num") * part).cast(SCALED_TYPE)
    return _since(hits, settings.lab_lookback_days).withColumn("scaled", scaled.cast(SCALED_TYPE))


def procedures_from(mf: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """PROC-GROUP: codes matching a procedure map entry (wildcards allowed), from index-365 to censor."""
    settings = settings or Settings()
    resolved = resolve_procedure_codes(mf.select("concept_cd").distinct(), maps.proc)
    hits = _since(mf.join(resolved, "concept_cd"), settings.lookback_days)
    return _shape(hits, "PROC-GROUP", F.col("proc_group")).distinct()


def code_presence(mf: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """Diagnosis, medication and procedure days of members, de-duplicated once for all three kinds.

    Equal to the union of ``diagnoses_from`` (both ICD versions),
    ``medications_from`` and ``procedures_from``; one shuffle instead of four.
    """
    settings = settings or Settings()
    parts = []
    for prefix, ctype in ((settings.icd9_prefix, "DIAG-ICD9"), (settings.icd10_prefix, "DIAG-ICD10")):
        if prefix:
            hits = _since(mf.filter(F.col("concept_cd").startswith(prefix)), settings.lookback_days)
            parts.append(_shape(hits, ctype, _diagnosis_code(prefix, settings)))
    med = maps.med.select(F.col("local_med_code").alias("concept_cd"), "med_class").distinct()
    meds = _since(mf.join(med, "concept_cd"), settings.lookback_days)
    parts.append(_shape(meds, "MED-CLASS", F.col("med_class")))
    resolved = resolve_procedure_codes(mf.select("concept_cd").distinct(), maps.proc)
    procs = _since(mf.join(resolved, "concept_cd"), settings.lookback_days)
    parts.append(_shape(procs, "PROC-GROUP", F.col("proc_group")))
    return union_observations(*parts).distinct()


def obs_diagnoses(members: DataFrame, facts: DataFrame, prefix: str, concept_type: str,
                  settings: Settings | None = None) -> DataFrame:
    """Diagnoses with a code prefix, from index-365 days to the censor date; an empty prefix gives no rows."""
    settings = settings or Settings()
    only = settings.with_(icd9_prefix=prefix, icd10_prefix="")
    return diagnoses_from(member_facts(members, facts, None, only), prefix, concept_type, settings)


def obs_icd9(members: DataFrame, facts: DataFrame, settings: Settings | None = None) -> DataFrame:
    """DIAG-ICD9 observations of members."""
    settings = settings or Settings()
    return obs_diagnoses(members, facts, settings.icd9_prefix, "DIAG-ICD9", settings)


def obs_icd10(members: DataFrame, facts: DataFrame, settings: Settings | None = None) -> DataFrame:
    """DIAG-ICD10 observations of members."""
    settings = settings or Settings()
    return obs_diagnoses(members, facts, settings.icd10_prefix, "DIAG-ICD10", settings)


def obs_medications(members: DataFrame, facts: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """MED-CLASS observations of members."""
    return medications_from(member_facts(members, facts, maps, settings), maps, settings)


def obs_labs(members: DataFrame, facts: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """LAB-LOINC observations of members."""
    return labs_from(member_facts(members, facts, maps, settings), maps, settings)


def resolve_procedure_codes(codes: DataFrame, proc_map: DataFrame) -> DataFrame:
    """Match distinct fact codes to procedure map entries that may hold wildcards.

    The codes that occur are few next to the facts; the map stays a table of its own, whatever its size.
    """
    entries = proc_map.select("proc_group", F.col("local_proc_code").alias("pattern"))
    return match_patterns(codes.select(F.col("concept_cd").alias("value")), entries).select(
        F.col("value").alias("concept_cd"), "proc_group").distinct()


def obs_procedures(members: DataFrame, facts: DataFrame, maps: Maps, settings: Settings | None = None) -> DataFrame:
    """PROC-GROUP observations of members."""
    return procedures_from(member_facts(members, facts, maps, settings), maps, settings)


def obs_severe_labs(labs: DataFrame, settings: Settings | None = None) -> DataFrame:
    """SEVERE-LAB / BloodGas: days with PaCO2 or PaO2; means of those rows' value and log value."""
    settings = settings or Settings()
    gas = labs.filter(F.col("concept_code").isin(list(settings.blood_gas_loincs)))
    daily = gas.groupBy("cohort", "patient_num", "calendar_date", "days_since_admission").agg(
        exact_mean("value", 5).alias("value"), exact_mean("logvalue", 10).alias("logvalue"))
    return daily.select(
        "cohort", "patient_num", F.lit("SEVERE-LAB").alias("concept_type"), F.lit("BloodGas").alias("concept_code"),
        "calendar_date", "days_since_admission", "value", "logvalue")


# Severe diagnoses: (concept type, code as stored after the prefix, label).
SEVERE_DIAGNOSIS_RULES = [
    ("DIAG-ICD9", "518.82", "ARDS"),
    ("DIAG-ICD9", "51882", "ARDS"),
    ("DIAG-ICD10", "J80", "ARDS"),
    ("DIAG-ICD9", "997.31", "VAP"),
    ("DIAG-ICD9", "99731", "VAP"),
    ("DIAG-ICD10", "J95.851", "VAP"),
    ("DIAG-ICD10", "J95851", "VAP"),
]


def obs_severe_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """SEVERE-DIAG: ARDS and VAP days from the ICD-9 and ICD-10 observations (exact codes)."""
    rules = diagnoses.sparkSession.createDataFrame(
        SEVERE_DIAGNOSIS_RULES, "concept_type string, concept_code string, label string")
    hits = diagnoses.join(F.broadcast(rules), ["concept_type", "concept_code"])
    return hits.select(
        "cohort", "patient_num", F.lit("SEVERE-DIAG").alias("concept_type"), F.col("label").alias("concept_code"),
        "calendar_date", "days_since_admission",
        _no_value().cast(VALUE_TYPE).alias("value"), _no_value().cast(LOG_TYPE).alias("logvalue"),
    ).distinct()


def union_observations(*parts: DataFrame) -> DataFrame:
    out = parts[0].select(*OBSERVATION_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*OBSERVATION_COLUMNS))
    return out


def tag_severe(obs: DataFrame, severity: DataFrame) -> DataFrame:
    """Copy each member's ever-severe flag (1 or 0) onto all of its observations."""
    flags = severity.select("cohort", "patient_num", "severe")
    return obs.join(flags, ["cohort", "patient_num"], "left").withColumn(
        "severe", F.coalesce(F.col("severe"), F.lit(0)).cast("int"))
