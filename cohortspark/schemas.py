"""Declared schemas of the warehouse, the maps and the supplied side inputs.

Inputs are read with these types, never inferred: ids are bigint, event times are
timestamps without time zone, numeric values decimal(18,5).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


VALUE_TYPE = DecimalType(18, 5)
LOG_TYPE = DecimalType(18, 10)

OBSERVATION_FACT = _schema(
    ("encounter_num", LongType(), False),
    ("patient_num", LongType(), False),
    ("concept_cd", StringType(), False),
    ("provider_id", StringType(), False),
    ("start_date", TimestampNTZType(), False),
    ("modifier_cd", StringType(), False),
    ("instance_num", LongType(), False),
    ("valtype_cd", StringType(), True),
    ("tval_char", StringType(), True),
    ("nval_num", VALUE_TYPE, True),
    ("units_cd", StringType(), True),
    ("end_date", TimestampNTZType(), True),
    ("location_cd", StringType(), True),
    ("import_date", TimestampNTZType(), False),
    ("sourcesystem_cd", StringType(), False),
)

VISIT_DIMENSION = _schema(
    ("encounter_num", LongType(), False),
    ("patient_num", LongType(), False),
    ("active_status_cd", StringType(), True),
    ("start_date", TimestampNTZType(), False),
    ("end_date", TimestampNTZType(), True),
    ("inout_cd", StringType(), True),
    ("location_cd", StringType(), True),
    ("length_of_stay", IntegerType(), True),
    ("import_date", TimestampNTZType(), True),
)

PATIENT_DIMENSION = _schema(
    ("patient_num", LongType(), False),
    ("vital_status_cd", StringType(), True),
    ("birth_date", TimestampNTZType(), True),
    ("death_date", TimestampNTZType(), True),
    ("sex_cd", StringType(), True),
    ("age_in_years_num", IntegerType(), True),
    ("race_cd", StringType(), True),
    ("update_date", TimestampNTZType(), True),
)

CONCEPT_DIMENSION = _schema(
    ("concept_path", StringType(), False),
    ("concept_cd", StringType(), True),
    ("name_char", StringType(), True),
    ("update_date", TimestampNTZType(), True),
    ("sourcesystem_cd", StringType(), True),
)

CODE_MAP = _schema(("code", StringType(), False), ("local_code", StringType(), False))

LAB_MAP = _schema(
    ("std_loinc", StringType(), False),
    ("std_lab_units", StringType(), False),
    ("std_lab_name", StringType(), False),
    ("scale_factor", DoubleType(), False),
    ("local_lab_code", StringType(), False),
    ("local_lab_units", StringType(), False),
    ("local_lab_name", StringType(), True),
)

LAB_RANGES = _schema(
    ("std_loinc", StringType(), False),
    ("low_value", VALUE_TYPE, True),
    ("high_value", VALUE_TYPE, True),
)

MED_MAP = _schema(
    ("med_class", StringType(), False),
    ("code_type", StringType(), False),
    ("local_med_code", StringType(), False),
)

PROC_MAP = _schema(
    ("proc_group", StringType(), False),
    ("code_type", StringType(), False),
    ("local_proc_code", StringType(), False),
)

COHORT_DEFINITIONS = _schema(
    ("cohort", StringType(), False),
    ("include_in_phase1", IntegerType(), False),
    ("include_in_phase2", IntegerType(), False),
    ("source_data_updated_date", DateType(), True),
    ("earliest_adm_date", DateType(), True),
    ("latest_adm_date", DateType(), True),
)

MISC_REGISTRY = _schema(("patient_num", LongType(), False), ("misc_date", DateType(), False))

REGISTRY_ENTRIES = _schema(
    ("patient_num", LongType(), False),
    ("registry", StringType(), False),
    ("entry_date", DateType(), True),
)

ADMISSION_FEED = _schema(
    ("patient_num", LongType(), False),
    ("encounter_num", LongType(), False),
    ("hosp_admsn_time", TimestampNTZType(), False),
    ("hosp_disch_time", TimestampNTZType(), True),
    ("admitted", StringType(), False),
)

ICU_FEED = _schema(
    ("patient_num", LongType(), False),
    ("encounter_num", LongType(), False),
    ("icu_start_date", TimestampNTZType(), False),
    ("icu_end_date", TimestampNTZType(), True),
)

TABLES: dict[str, StructType] = {
    "observation_fact": OBSERVATION_FACT,
    "visit_dimension": VISIT_DIMENSION,
    "patient_dimension": PATIENT_DIMENSION,
    "concept_dimension": CONCEPT_DIMENSION,
    "code_map": CODE_MAP,
    "lab_map": LAB_MAP,
    "lab_ranges": LAB_RANGES,
    "med_map": MED_MAP,
    "proc_map": PROC_MAP,
    "cohort_definitions": COHORT_DEFINITIONS,
    "misc_registry": MISC_REGISTRY,
    "registry_entries": REGISTRY_ENTRIES,
    "admission_feed": ADMISSION_FEED,
    "icu_feed": ICU_FEED,
}

# The long observation table shared by every observation builder.
OBSERVATION_COLUMNS = (
    "cohort",
    "patient_num",
    "concept_type",
    "concept_code",
    "calendar_date",
    "days_since_admission",
    "value",
    "logvalue",
)

MEMBER_COLUMNS = ("cohort", "patient_num", "admission_date", "source_data_updated_date")
