"""Independent SQL statements of what the jobs return, for comparison in tests.

Each statement is written for DuckDB over the source tables registered as views
under their own names, with the default settings (censor date 2021-11-30, study
start 2019-01-01). The SQL states each result the direct way (for example,
hospital days by ``EXISTS`` over stays rather than by expanding stays into days),
so it checks the Spark plans rather than repeating them.
"""

from __future__ import annotations

CENSOR = "DATE '2021-11-30'"
START = "DATE '2019-01-01'"
OPEN = "DATE '2199-01-01'"
NEVER = "DATE '1900-01-01'"


def _exact_mean(expr: str, scale: int) -> str:
    """Exact mean of a decimal expression, rounded half away from zero (DuckDB)."""
    unit = "0." + "0" * (scale - 1) + "1"
    s = f"CAST(sum(({expr}) * {10**scale}) AS HUGEINT)"
    n = f"count({expr})"
    q = f"((2 * abs({s}) + {n}) // (2 * {n}))"
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(CASE WHEN {s} < 0 THEN -{q} ELSE {q} END AS DECIMAL(20,0)) "
            f"* {unit} AS DECIMAL(18,{scale})) END")


def _stays(name: str, kind: str, start: str, end: str, population: bool = True, since: str = START) -> str:
    pop = "AND patient_num IN (SELECT patient_num FROM pop)" if population else ""
    return f"""
{name}_vis AS (SELECT * FROM visit_dimension WHERE start_date >= CAST({since} AS TIMESTAMP) {pop}),
{name} AS (
  SELECT DISTINCT patient_num, s AS {start}, e AS {end} FROM (
    SELECT patient_num, CAST(start_date AS DATE) AS s, coalesce(CAST(end_date AS DATE), {OPEN}) AS e
      FROM {name}_vis WHERE inout_cd IN (SELECT local_code FROM code_map_c WHERE code = '{kind}_inout_cd')
    UNION ALL
    SELECT patient_num, CAST(start_date AS DATE), coalesce(CAST(end_date AS DATE), {OPEN})
      FROM {name}_vis WHERE location_cd IN (SELECT local_code FROM code_map_c WHERE code = '{kind}_location_cd')
    UNION ALL
    SELECT f.patient_num, CAST(f.start_date AS DATE), coalesce(CAST(coalesce(f.end_date, v.end_date) AS DATE), {OPEN})
      FROM observation_fact f JOIN {name}_vis v ON f.patient_num = v.patient_num AND f.encounter_num = v.encounter_num
      WHERE f.concept_cd IN (SELECT local_code FROM code_map_c WHERE code = '{kind}_concept_cd')
  ) x WHERE e >= s)"""


BASE_CTES = f"""
code_map_c AS (
  SELECT DISTINCT code, local_code FROM (
    SELECT code, local_code FROM code_map
    UNION ALL SELECT code, replace(local_code, 'U07.1', 'U071') FROM code_map
      WHERE code = 'covidU071' AND contains(local_code, 'U07.1')
    UNION ALL SELECT code, replace(local_code, 'U071', 'U07.1') FROM code_map
      WHERE code = 'covidU071' AND contains(local_code, 'U071'))),
tests AS (
  SELECT DISTINCT f.patient_num, m.code AS test_result, CAST(f.start_date AS DATE) AS test_date
  FROM observation_fact f JOIN code_map_c m ON f.concept_cd = m.local_code
  WHERE m.code IN ('covidpos', 'covidneg', 'covidU071')),
firsts AS (
  SELECT patient_num,
    min(CASE WHEN test_result = 'covidpos' THEN test_date END) AS first_pos_date,
    min(CASE WHEN test_result = 'covidneg' THEN test_date END) AS first_neg_date,
    min(CASE WHEN test_result = 'covidU071' THEN test_date END) AS first_u071_date
  FROM tests GROUP BY patient_num),
pop AS (SELECT DISTINCT patient_num FROM tests),
{_stays("admissions", "inpatient", "admission_date", "discharge_date")},
{_stays("icu", "icu", "icu_start_date", "icu_end_date")},
defs AS (
  SELECT cohort, include_in_phase1, include_in_phase2, earliest_adm_date, latest_adm_date,
    coalesce(source_data_updated_date, {CENSOR}) AS censor,
    CASE WHEN starts_with(cohort, 'PosNotAdm') THEN 'PosNotAdm' WHEN starts_with(cohort, 'U071NotAdm') THEN 'U071NotAdm'
         WHEN starts_with(cohort, 'NegNotAdm') THEN 'NegNotAdm' WHEN starts_with(cohort, 'PosAdm') THEN 'PosAdm'
         WHEN starts_with(cohort, 'U071Adm') THEN 'U071Adm' WHEN starts_with(cohort, 'NegAdm') THEN 'NegAdm'
         ELSE cohort END AS family
  FROM cohort_definitions),
anchors AS (
  SELECT patient_num, 'PosAdm' AS family, first_pos_date AS anchor FROM firsts WHERE first_pos_date IS NOT NULL
  UNION ALL
  SELECT patient_num, CASE WHEN first_u071_date IS NOT NULL THEN 'U071Adm' ELSE 'NegAdm' END,
         coalesce(first_u071_date, first_neg_date)
  FROM firsts WHERE first_pos_date IS NULL AND coalesce(first_u071_date, first_neg_date) IS NOT NULL),
adm_candidates AS (
  SELECT a.patient_num, a.family, min(s.admission_date) AS index_date
  FROM anchors a JOIN admissions s ON s.patient_num = a.patient_num
   AND s.admission_date BETWEEN a.anchor - 7 AND a.anchor + 14
  GROUP BY a.patient_num, a.family),
admitted AS (
  SELECT d.cohort, c.patient_num, c.index_date AS admission_date, d.censor AS source_data_updated_date, c.family
  FROM adm_candidates c JOIN defs d ON c.family = d.family
   AND (d.earliest_adm_date IS NULL OR d.earliest_adm_date <= c.index_date)
   AND (d.latest_adm_date IS NULL OR c.index_date <= d.latest_adm_date) AND d.censor >= c.index_date),
not_adm_candidates AS (
  SELECT patient_num,
    CASE WHEN first_pos_date IS NOT NULL THEN 'PosNotAdm' WHEN first_u071_date IS NOT NULL THEN 'U071NotAdm'
         ELSE 'NegNotAdm' END AS family,
    coalesce(first_pos_date, first_u071_date, first_neg_date) AS index_date
  FROM firsts WHERE patient_num NOT IN (SELECT patient_num FROM admitted)),
not_admitted AS (
  SELECT d.cohort, c.patient_num, c.index_date AS admission_date, d.censor AS source_data_updated_date
  FROM not_adm_candidates c JOIN defs d ON c.family = d.family
   AND (d.earliest_adm_date IS NULL OR d.earliest_adm_date <= c.index_date)
   AND (d.latest_adm_date IS NULL OR c.index_date <= d.latest_adm_date) AND d.censor >= c.index_date),
members AS (
  SELECT cohort, patient_num, admission_date, source_data_updated_date FROM admitted
  UNION ALL SELECT * FROM not_admitted)"""

_NV = "CAST(-999 AS DECIMAL(18,5)) AS value, CAST(-999 AS DECIMAL(18,10)) AS logvalue"


def _diag(name: str, prefix: str, ctype: str) -> str:
    return f"""
{name} AS (
  SELECT DISTINCT m.cohort, m.patient_num, '{ctype}' AS concept_type, substr(f.concept_cd, {len(prefix) + 1}) AS concept_code,
    CAST(f.start_date AS DATE) AS calendar_date,
    CAST(CAST(f.start_date AS DATE) - m.admission_date AS INTEGER) AS days_since_admission, {_NV}
  FROM members m JOIN observation_fact f ON f.patient_num = m.patient_num
  WHERE starts_with(f.concept_cd, '{prefix}')
    AND CAST(f.start_date AS DATE) BETWEEN m.admission_date - 365 AND m.source_data_updated_date)"""


OBSERVATION_CTES = f"""
obs_tests AS (
  SELECT DISTINCT m.cohort, m.patient_num, 'COVID-TEST' AS concept_type, t.test_result AS concept_code,
    t.test_date AS calendar_date, CAST(t.test_date - m.admission_date AS INTEGER) AS days_since_admission, {_NV}
  FROM members m JOIN tests t ON t.patient_num = m.patient_num),
obs_registry AS (
  SELECT DISTINCT m.cohort, m.patient_num, 'COVID-MISC' AS concept_type, 'misc' AS concept_code,
    r.misc_date AS calendar_date, CAST(r.misc_date - m.admission_date AS INTEGER) AS days_since_admission, {_NV}
  FROM members m JOIN misc_registry r ON r.patient_num = m.patient_num),
{_diag("obs_icd9", "DIAG|ICD9:", "DIAG-ICD9")},
{_diag("obs_icd10", "DIAG|ICD10:", "DIAG-ICD10")},
obs_meds AS (
  SELECT DISTINCT m.cohort, m.patient_num, 'MED-CLASS' AS concept_type, mm.med_class AS concept_code,
    CAST(f.start_date AS DATE) AS calendar_date,
    CAST(CAST(f.start_date AS DATE) - m.admission_date AS INTEGER) AS days_since_admission, {_NV}
  FROM members m JOIN observation_fact f ON f.patient_num = m.patient_num
  JOIN (SELECT DISTINCT med_class, local_med_code FROM med_map) mm ON f.concept_cd = mm.local_med_code
  WHERE CAST(f.start_date AS DATE) BETWEEN m.admission_date - 365 AND m.source_data_updated_date),
lab_rows AS (SELECT DISTINCT std_loinc, local_lab_code, local_lab_units, scale_factor FROM lab_map),
obs_labs AS (
  SELECT cohort, patient_num, 'LAB-LOINC' AS concept_type, std_loinc AS concept_code, calendar_date,
    CAST(calendar_date - admission_date AS INTEGER) AS days_since_admission,
    CAST(CAST((2 * sum(units) + count(*) * 10000000000) // (2 * count(*) * 10000000000) AS DECIMAL(20,0))
      * 0.00001 AS DECIMAL(18,5)) AS value,
    CAST(round(ln(CAST(sum(units) AS DOUBLE) / (count(*) * 1e15) + 0.5), 10) AS DECIMAL(18,10)) AS logvalue
  FROM (
    SELECT m.cohort, m.patient_num, m.admission_date, l.std_loinc, CAST(f.start_date AS DATE) AS calendar_date,
      CAST(f.nval_num * 100000 AS HUGEINT)
        * CAST(CAST(l.scale_factor AS DECIMAL(16,10)) * 10000000000 AS HUGEINT) AS units
    FROM observation_fact f
    JOIN lab_rows l ON f.concept_cd = l.local_lab_code
     AND (CASE WHEN f.units_cd IS NULL OR f.units_cd = '' THEN 'DEFAULT' ELSE f.units_cd END) = l.local_lab_units
    JOIN members m ON m.patient_num = f.patient_num
    WHERE f.nval_num IS NOT NULL AND f.nval_num >= 0
      AND CAST(f.start_date AS DATE) BETWEEN m.admission_date - 60 AND m.source_data_updated_date) x
  GROUP BY cohort, patient_num, admission_date, std_loinc, calendar_date),
obs_procs AS (
  SELECT DISTINCT m.cohort, m.patient_num, 'PROC-GROUP' AS concept_type, p.proc_group AS concept_code,
    CAST(f.start_date AS DATE) AS calendar_date,
    CAST(CAST(f.start_date AS DATE) - m.admission_date AS INTEGER) AS days_since_admission, {_NV}
  FROM members m JOIN observation_fact f ON f.patient_num = m.patient_num
  JOIN (SELECT DISTINCT proc_group, local_proc_code FROM proc_map) p ON f.concept_cd LIKE p.local_proc_code
  WHERE CAST(f.start_date AS DATE) BETWEEN m.admission_date - 365 AND m.source_data_updated_date),
obs_severe_labs AS (
  SELECT cohort, patient_num, 'SEVERE-LAB' AS concept_type, 'BloodGas' AS concept_code, calendar_date,
    days_since_admission, {_exact_mean("value", 5)} AS value, {_exact_mean("logvalue", 10)} AS logvalue
  FROM obs_labs WHERE concept_code IN ('2019-8', '2703-7')
  GROUP BY cohort, patient_num, calendar_date, days_since_admission),
severe_rules AS (
  SELECT * FROM (VALUES ('DIAG-ICD9', '518.82', 'ARDS'), ('DIAG-ICD9', '51882', 'ARDS'), ('DIAG-ICD10', 'J80', 'ARDS'),
    ('DIAG-ICD9', '997.31', 'VAP'), ('DIAG-ICD9', '99731', 'VAP'), ('DIAG-ICD10', 'J95.851', 'VAP'),
    ('DIAG-ICD10', 'J95851', 'VAP')) t(concept_type, concept_code, label)),
obs_severe_diag AS (
  SELECT DISTINCT o.cohort, o.patient_num, 'SEVERE-DIAG' AS concept_type, r.label AS concept_code, o.calendar_date,
    o.days_since_admission, {_NV}
  FROM (SELECT * FROM obs_icd9 UNION ALL SELECT * FROM obs_icd10) o
  JOIN severe_rules r ON o.concept_type = r.concept_type AND o.concept_code = r.concept_code),
obs_all AS (
  SELECT * FROM obs_tests UNION ALL SELECT * FROM obs_registry UNION ALL SELECT * FROM obs_icd9
  UNION ALL SELECT * FROM obs_icd10 UNION ALL SELECT * FROM obs_meds UNION ALL SELECT * FROM obs_labs
  UNION ALL SELECT * FROM obs_procs UNION ALL SELECT * FROM obs_severe_labs UNION ALL SELECT * FROM obs_severe_diag),
severity AS (
  SELECT m.cohort, m.patient_num, CAST(CASE WHEN s.sd IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS severe,
    s.sd AS severe_date
  FROM members m LEFT JOIN (
    SELECT cohort, patient_num, min(calendar_date) AS sd FROM obs_all
    WHERE days_since_admission BETWEEN 0 AND 30 AND (concept_type IN ('SEVERE-LAB', 'SEVERE-DIAG')
      OR (concept_type = 'MED-CLASS' AND concept_code IN ('SIANES', 'SICARDIAC'))
      OR (concept_type = 'PROC-GROUP' AND concept_code IN ('SupplementalOxygenSevere', 'ECMO')))
    GROUP BY cohort, patient_num) s ON s.cohort = m.cohort AND s.patient_num = m.patient_num),
observations AS (
  SELECT o.*, s.severe FROM obs_all o JOIN severity s ON s.cohort = o.cohort AND s.patient_num = o.patient_num)"""


def _death_dates(adjust: bool) -> str:
    adj = ""
    if adjust:
        adj = """,
death_raw AS (
  SELECT d.cohort, d.patient_num, d.source_data_updated_date,
    CASE WHEN l.last_obs > d.death_date THEN l.last_obs ELSE d.death_date END AS death_date
  FROM death_raw0 d LEFT JOIN (SELECT cohort, patient_num, max(calendar_date) AS last_obs FROM obs_all GROUP BY 1, 2) l
    ON l.cohort = d.cohort AND l.patient_num = d.patient_num)"""
    raw = "death_raw0" if adjust else "death_raw"
    return f"""
deaths AS (
  SELECT patient_num, coalesce(CAST(death_date AS DATE), {NEVER}) AS death_date FROM patient_dimension
  WHERE (death_date IS NOT NULL OR vital_status_cd = 'Y') AND patient_num IN (SELECT patient_num FROM pop)),
{raw} AS (
  SELECT m.cohort, m.patient_num, m.source_data_updated_date,
    greatest(d.death_date, CASE WHEN s.severe = 1 THEN s.severe_date ELSE m.admission_date END) AS death_date
  FROM members m JOIN deaths d ON d.patient_num = m.patient_num
  JOIN severity s ON s.cohort = m.cohort AND s.patient_num = m.patient_num){adj},
death_dates AS (
  SELECT cohort, patient_num, death_date FROM death_raw WHERE death_date <= source_data_updated_date)"""


PATIENT_CTES = f"""{_death_dates(False)},
panel AS (
  SELECT m.cohort, m.patient_num, m.admission_date, m.source_data_updated_date, d.calendar_date,
    CAST(d.calendar_date - m.admission_date AS INTEGER) AS days_since_admission
  FROM members m, LATERAL (
    SELECT CAST(unnest(generate_series(CAST(m.admission_date AS TIMESTAMP), CAST(m.source_data_updated_date AS TIMESTAMP),
      INTERVAL 1 DAY)) AS DATE) AS calendar_date) d
  WHERE m.admission_date <= m.source_data_updated_date),
course AS (
  SELECT p.cohort, p.patient_num, p.days_since_admission, p.calendar_date,
    CAST(CASE WHEN EXISTS (SELECT 1 FROM admissions a WHERE a.patient_num = p.patient_num
      AND a.admission_date >= p.admission_date AND p.calendar_date BETWEEN a.admission_date AND a.discharge_date)
      THEN 1 ELSE 0 END AS INTEGER) AS in_hospital,
    CAST(CASE WHEN s.severe_date IS NOT NULL AND p.calendar_date >= s.severe_date THEN 1 ELSE 0 END AS INTEGER) AS severe,
    CAST(CASE WHEN EXISTS (SELECT 1 FROM admissions a WHERE a.patient_num = p.patient_num
      AND a.admission_date >= p.admission_date AND p.calendar_date BETWEEN a.admission_date AND a.discharge_date)
      AND EXISTS (SELECT 1 FROM icu i WHERE i.patient_num = p.patient_num
      AND i.icu_start_date >= p.admission_date AND p.calendar_date BETWEEN i.icu_start_date AND i.icu_end_date)
      THEN 1 ELSE 0 END AS INTEGER) AS in_icu,
    CAST(CASE WHEN dd.death_date IS NOT NULL AND p.calendar_date >= dd.death_date THEN 1 ELSE 0 END AS INTEGER) AS dead
  FROM panel p JOIN severity s ON s.cohort = p.cohort AND s.patient_num = p.patient_num
  LEFT JOIN death_dates dd ON dd.cohort = p.cohort AND dd.patient_num = p.patient_num),
first_icu AS (
  SELECT m.cohort, m.patient_num, coalesce(f.d, {NEVER}) AS icu_date,
    CAST(CASE WHEN f.d IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS icu
  FROM members m LEFT JOIN (SELECT cohort, patient_num, min(calendar_date) AS d FROM course WHERE in_icu = 1 GROUP BY 1, 2) f
    ON f.cohort = m.cohort AND f.patient_num = m.patient_num),
age_bands AS (
  SELECT m.cohort, m.patient_num,
    CASE WHEN a IS NULL OR a < 0 THEN 'other' WHEN a <= 2 THEN '00to02' WHEN a <= 5 THEN '03to05'
         WHEN a <= 11 THEN '06to11' WHEN a <= 17 THEN '12to17' WHEN a <= 20 THEN '18to20' WHEN a <= 25 THEN '21to25'
         WHEN a <= 49 THEN '26to49' WHEN a <= 69 THEN '50to69' WHEN a <= 79 THEN '70to79' ELSE '80plus' END AS age_group,
    CAST(CASE WHEN a IS NULL OR a < 0 THEN -999 ELSE a END AS INTEGER) AS age
  FROM members m LEFT JOIN (SELECT patient_num, age_in_years_num AS a FROM patient_dimension) p
    ON p.patient_num = m.patient_num),
member_pats AS (SELECT DISTINCT patient_num FROM members),
sex_dim AS (
  SELECT mp.patient_num,
    max(CASE WHEN c.code = 'sex_patient:male' THEN 1 ELSE 0 END) AS dm,
    max(CASE WHEN c.code = 'sex_patient:female' THEN 1 ELSE 0 END) AS df
  FROM member_pats mp LEFT JOIN patient_dimension p ON p.patient_num = mp.patient_num
  LEFT JOIN code_map_c c ON c.local_code = p.sex_cd AND c.code IN ('sex_patient:male', 'sex_patient:female')
  GROUP BY mp.patient_num),
sex_fact AS (
  SELECT f.patient_num,
    max(CASE WHEN c.code = 'sex_fact:male' THEN 1 ELSE 0 END) AS fm,
    max(CASE WHEN c.code = 'sex_fact:female' THEN 1 ELSE 0 END) AS ff
  FROM observation_fact f JOIN code_map_c c ON c.local_code = f.concept_cd
   AND c.code IN ('sex_fact:male', 'sex_fact:female')
  WHERE f.patient_num IN (SELECT patient_num FROM member_pats) GROUP BY f.patient_num),
sex AS (
  SELECT d.patient_num,
    CASE WHEN fs IS NULL THEN ds WHEN ds = 'other' THEN fs WHEN ds = fs THEN ds ELSE 'other' END AS sex
  FROM (
    SELECT d.patient_num,
      CASE WHEN dm = 1 AND df = 0 THEN 'male' WHEN df = 1 AND dm = 0 THEN 'female' ELSE 'other' END AS ds,
      CASE WHEN fm = 1 AND ff = 0 THEN 'male' WHEN ff = 1 AND fm = 0 THEN 'female' END AS fs
    FROM sex_dim d LEFT JOIN sex_fact f ON f.patient_num = d.patient_num) d),
discharge AS (
  SELECT m.cohort, m.patient_num,
    CASE WHEN x.last IS NULL OR x.last > m.source_data_updated_date THEN {NEVER} ELSE x.last END AS last_discharge_date,
    CAST(CASE WHEN x.last > m.source_data_updated_date THEN 1 ELSE 0 END AS INTEGER) AS still_in_hospital
  FROM members m LEFT JOIN (
    SELECT m.cohort, m.patient_num, max(a.discharge_date) AS last FROM members m
    JOIN admissions a ON a.patient_num = m.patient_num AND a.admission_date >= m.admission_date
    GROUP BY m.cohort, m.patient_num) x ON x.cohort = m.cohort AND x.patient_num = m.patient_num),
summary AS (
  SELECT m.cohort, m.patient_num, m.admission_date, m.source_data_updated_date,
    CAST(m.source_data_updated_date - m.admission_date AS INTEGER) AS days_since_admission,
    ds.last_discharge_date, ds.still_in_hospital, coalesce(s.severe_date, {NEVER}) AS severe_date, s.severe,
    fi.icu_date, fi.icu, coalesce(dd.death_date, {NEVER}) AS death_date,
    CAST(CASE WHEN dd.death_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS dead,
    ab.age_group, ab.age, coalesce(sx.sex, 'other') AS sex
  FROM members m
  JOIN discharge ds ON ds.cohort = m.cohort AND ds.patient_num = m.patient_num
  JOIN severity s ON s.cohort = m.cohort AND s.patient_num = m.patient_num
  JOIN first_icu fi ON fi.cohort = m.cohort AND fi.patient_num = m.patient_num
  LEFT JOIN death_dates dd ON dd.cohort = m.cohort AND dd.patient_num = m.patient_num
  JOIN age_bands ab ON ab.cohort = m.cohort AND ab.patient_num = m.patient_num
  LEFT JOIN sex sx ON sx.patient_num = m.patient_num),
race AS (
  SELECT DISTINCT m.cohort, m.patient_num, r.race_local_code, r.race_std FROM members m JOIN (
    SELECT p.patient_num, p.race_cd AS race_local_code, substr(c.code, 14) AS race_std
    FROM patient_dimension p JOIN code_map_c c ON c.local_code = p.race_cd AND starts_with(c.code, 'race_patient:')
    UNION
    SELECT f.patient_num, f.concept_cd, substr(c.code, 11)
    FROM observation_fact f JOIN code_map_c c ON c.local_code = f.concept_cd AND starts_with(c.code, 'race_fact:')
  ) r ON r.patient_num = m.patient_num),
spine AS (
  SELECT b.cohort, CAST(d AS DATE) AS calendar_date, CAST(CAST(d AS DATE) - b.first_day AS INTEGER) AS days_since_first
  FROM (SELECT cohort, min(admission_date) AS first_day, max(source_data_updated_date) AS censor FROM members
        GROUP BY cohort) b,
  LATERAL (SELECT unnest(generate_series(CAST(b.first_day AS TIMESTAMP), CAST(b.censor AS TIMESTAMP), INTERVAL 1 DAY)) AS d) g
  WHERE b.first_day <= b.censor)"""

AGGREGATE_CTES = """
cumulative_icu AS (
  SELECT sp.cohort, sp.calendar_date,
    CAST((SELECT count(*) FROM summary s WHERE s.cohort = sp.cohort AND s.icu = 1 AND s.icu_date <= sp.calendar_date) AS BIGINT)
      AS cumulative_pts_icu,
    CAST((SELECT count(*) FROM summary s WHERE s.cohort = sp.cohort AND s.icu = 1 AND s.severe = 1
      AND s.icu_date <= sp.calendar_date) AS BIGINT) AS cumulative_pts_severe_icu
  FROM spine sp),
daily_counts AS (
  SELECT sp.cohort, sp.calendar_date,
    CAST(coalesce(x.n_all, 0) AS BIGINT) AS cumulative_pts_all, ci.cumulative_pts_icu,
    CAST(coalesce(x.n_dead, 0) AS BIGINT) AS cumulative_pts_dead, CAST(coalesce(x.n_sev, 0) AS BIGINT) AS cumulative_pts_severe,
    ci.cumulative_pts_severe_icu, CAST(coalesce(x.n_sev_dead, 0) AS BIGINT) AS cumulative_pts_severe_dead,
    CAST(coalesce(x.n_hosp, 0) AS BIGINT) AS pts_in_hosp_on_this_date, CAST(coalesce(x.n_icu, 0) AS BIGINT) AS pts_in_icu_on_this_date,
    CAST(coalesce(x.n_sev_hosp, 0) AS BIGINT) AS pts_severe_in_hosp_on_date,
    CAST(coalesce(x.n_sev_icu, 0) AS BIGINT) AS pts_severe_in_icu_on_date
  FROM spine sp JOIN cumulative_icu ci ON ci.cohort = sp.cohort AND ci.calendar_date = sp.calendar_date
  LEFT JOIN (
    SELECT cohort, calendar_date, count(*) AS n_all, sum(dead) AS n_dead, sum(severe) AS n_sev,
      sum(severe * dead) AS n_sev_dead, sum(in_hospital) AS n_hosp, sum(in_icu) AS n_icu,
      sum(severe * in_hospital) AS n_sev_hosp, sum(severe * in_icu) AS n_sev_icu
    FROM course GROUP BY cohort, calendar_date) x ON x.cohort = sp.cohort AND x.calendar_date = sp.calendar_date),
clinical_course AS (
  SELECT c.cohort, c.days_since_admission,
    CAST(sum(c.in_hospital) AS BIGINT) AS pts_all_in_hosp, CAST(sum(c.in_icu) AS BIGINT) AS pts_all_in_icu,
    CAST(sum(c.dead) AS BIGINT) AS pts_all_dead, CAST(sum(c.severe) AS BIGINT) AS pts_severe_by_this_day,
    CAST(sum(s.severe * c.in_hospital) AS BIGINT) AS pts_ever_severe_in_hosp,
    CAST(sum(s.severe * c.in_icu) AS BIGINT) AS pts_ever_severe_in_icu,
    CAST(sum(s.severe * c.dead) AS BIGINT) AS pts_ever_severe_dead
  FROM course c JOIN severity s ON s.cohort = c.cohort AND s.patient_num = c.patient_num
  GROUP BY c.cohort, c.days_since_admission),
age_sex AS (
  SELECT cohort, CASE WHEN grouping(age_group) = 1 THEN 'all' ELSE age_group END AS age_group,
    coalesce(CAST(round(avg(CASE WHEN age <> -999 THEN age END), 10) AS DECIMAL(18,10)), CAST(-999 AS DECIMAL(18,10)))
      AS mean_age,
    CASE WHEN grouping(sex) = 1 THEN 'all' ELSE sex END AS sex,
    CAST(count(*) AS BIGINT) AS pts_all, CAST(sum(severe) AS BIGINT) AS pts_ever_severe
  FROM summary GROUP BY GROUPING SETS ((cohort, age_group, sex), (cohort, age_group), (cohort, sex), (cohort))),
concept_windows AS (
  SELECT cohort, patient_num, concept_type, concept_code,
    CAST(max(CASE WHEN d BETWEEN -365 AND -15 THEN 1 ELSE 0 END) AS INTEGER) AS in_before_adm,
    CAST(max(CASE WHEN d BETWEEN -14 AND -1 THEN 1 ELSE 0 END) AS INTEGER) AS in_dayn14ton1,
    CAST(max(CASE WHEN d >= 0 THEN 1 ELSE 0 END) AS INTEGER) AS in_since_adm,
    CAST(max(CASE WHEN d BETWEEN 0 AND 29 THEN 1 ELSE 0 END) AS INTEGER) AS in_day0to29,
    CAST(max(CASE WHEN d BETWEEN 30 AND 89 THEN 1 ELSE 0 END) AS INTEGER) AS in_day30to89,
    CAST(max(CASE WHEN d >= 30 THEN 1 ELSE 0 END) AS INTEGER) AS in_day30plus,
    CAST(max(CASE WHEN d >= 90 THEN 1 ELSE 0 END) AS INTEGER) AS in_day90plus,
    CAST(min(d) AS INTEGER) AS first_offset, CAST(max(severe) AS INTEGER) AS severe
  FROM (
    SELECT cohort, patient_num, concept_type,
      CASE WHEN concept_type IN ('DIAG-ICD9', 'DIAG-ICD10') THEN substr(concept_code, 1, 3) ELSE concept_code END
        AS concept_code, days_since_admission AS d, severe
    FROM observations WHERE concept_type NOT IN ('LAB-LOINC', 'COVID-MISC')) o
  GROUP BY cohort, patient_num, concept_type, concept_code),
diag_proc_med AS (
  SELECT cohort, concept_type, concept_code,
    CAST(sum(in_before_adm) AS BIGINT) AS pts_all_before_adm, CAST(sum(in_since_adm) AS BIGINT) AS pts_all_since_adm,
    CAST(sum(in_dayn14ton1) AS BIGINT) AS pts_all_dayN14toN1, CAST(sum(in_day0to29) AS BIGINT) AS pts_all_day0to29,
    CAST(sum(in_day30to89) AS BIGINT) AS pts_all_day30to89, CAST(sum(in_day30plus) AS BIGINT) AS pts_all_day30plus,
    CAST(sum(in_day90plus) AS BIGINT) AS pts_all_day90plus,
    CAST(count_if(first_offset BETWEEN 0 AND 29) AS BIGINT) AS pts_all_1st_day0to29,
    CAST(count_if(first_offset >= 30) AS BIGINT) AS pts_all_1st_day30plus,
    CAST(count_if(first_offset >= 90) AS BIGINT) AS pts_all_1st_day90plus,
    CAST(sum(severe * in_before_adm) AS BIGINT) AS pts_ever_severe_before_adm,
    CAST(sum(severe * in_since_adm) AS BIGINT) AS pts_ever_severe_since_adm,
    CAST(sum(severe * in_dayn14ton1) AS BIGINT) AS pts_ever_severe_dayN14toN1,
    CAST(sum(severe * in_day0to29) AS BIGINT) AS pts_ever_severe_day0to29,
    CAST(sum(severe * in_day30to89) AS BIGINT) AS pts_ever_severe_day30to89,
    CAST(sum(severe * in_day30plus) AS BIGINT) AS pts_ever_severe_day30plus,
    CAST(sum(severe * in_day90plus) AS BIGINT) AS pts_ever_severe_day90plus,
    CAST(count_if(severe = 1 AND first_offset BETWEEN 0 AND 29) AS BIGINT) AS pts_ever_severe_1st_day0to29,
    CAST(count_if(severe = 1 AND first_offset >= 30) AS BIGINT) AS pts_ever_severe_1st_day30plus,
    CAST(count_if(severe = 1 AND first_offset >= 90) AS BIGINT) AS pts_ever_severe_1st_day90plus
  FROM concept_windows GROUP BY cohort, concept_type, concept_code),
race_by_local_code AS (
  SELECT r.cohort, r.race_local_code, r.race_std, CAST(count(DISTINCT r.patient_num) AS BIGINT) AS pts_all,
    CAST(count(DISTINCT CASE WHEN s.severe = 1 THEN r.patient_num END) AS BIGINT) AS pts_ever_severe
  FROM race r JOIN severity s ON s.cohort = r.cohort AND s.patient_num = r.patient_num
  GROUP BY r.cohort, r.race_local_code, r.race_std),
race_by_standard_code AS (
  SELECT r.cohort, r.race_std, CAST(count(*) AS BIGINT) AS pts_all, CAST(sum(s.severe) AS BIGINT) AS pts_ever_severe
  FROM race r JOIN severity s ON s.cohort = r.cohort AND s.patient_num = r.patient_num
  GROUP BY r.cohort, r.race_std)"""


def _lab_stats_cte() -> str:
    parts = []
    for name, cond in (("all", "TRUE"), ("ever_severe", "severe = 1"), ("never_severe", "severe = 0")):
        v = f"CASE WHEN {cond} THEN value END"
        lv = f"CASE WHEN {cond} THEN logvalue END"
        n = f"count({v})"
        parts.append(f"""
    CAST({n} AS BIGINT) AS pts_{name},
    CASE WHEN {n} = 0 THEN CAST(-999 AS DECIMAL(18,5)) ELSE {_exact_mean(v, 5)} END AS mean_value_{name},
    CASE WHEN {n} = 0 THEN CAST(-999 AS DECIMAL(18,5)) WHEN {n} = 1 THEN CAST(0 AS DECIMAL(18,5))
      ELSE CAST(round(stddev_samp(CAST({v} AS DOUBLE)), 5) AS DECIMAL(18,5)) END AS stdev_value_{name},
    CASE WHEN {n} = 0 THEN CAST(-999 AS DECIMAL(18,10)) ELSE {_exact_mean(lv, 10)} END AS mean_log_value_{name},
    CASE WHEN {n} = 0 THEN CAST(-999 AS DECIMAL(18,10)) WHEN {n} = 1 THEN CAST(0 AS DECIMAL(18,10))
      ELSE CAST(round(stddev_samp(CAST({lv} AS DOUBLE)), 10) AS DECIMAL(18,10)) END AS stdev_log_value_{name}""")
    return f"""
lab_stats AS (
  SELECT cohort, concept_code AS loinc, days_since_admission,{",".join(parts)}
  FROM observations WHERE concept_type = 'LAB-LOINC' AND days_since_admission >= 0
  GROUP BY cohort, concept_code, days_since_admission)"""


LAB_STATS_CTE = _lab_stats_cte()

STUDY_CTES = BASE_CTES + "," + OBSERVATION_CTES + "," + PATIENT_CTES + "," + AGGREGATE_CTES + "," + LAB_STATS_CTE


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}"


TEST_EVENTS_SQL = _with(BASE_CTES, "SELECT * FROM tests")
FIRST_TESTS_SQL = _with(BASE_CTES, "SELECT * FROM firsts")
ADMISSIONS_SQL = _with(BASE_CTES, "SELECT * FROM admissions")
ICU_STAYS_SQL = _with(BASE_CTES, "SELECT * FROM icu")
COHORT_POSITIVE_ADMITTED_SQL = _with(
    BASE_CTES, "SELECT cohort, patient_num, admission_date, source_data_updated_date FROM admitted WHERE family = 'PosAdm'")
COHORT_FALLBACK_ADMITTED_SQL = _with(
    BASE_CTES,
    "SELECT cohort, patient_num, admission_date, source_data_updated_date FROM admitted WHERE family <> 'PosAdm'")
COHORT_NOT_ADMITTED_SQL = _with(BASE_CTES, "SELECT * FROM not_admitted")
STANDARD_COHORTS_SQL = _with(BASE_CTES, "SELECT * FROM members")
PATIENT_ROSTER_SQL = _with(
    BASE_CTES, "SELECT patient_num, min(admission_date) AS first_admission_date FROM members GROUP BY patient_num")
OBS_TESTS_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_tests")
OBS_ICD9_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_icd9")
OBS_ICD10_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_icd10")
OBS_MEDICATIONS_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_meds")
OBS_LABS_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_labs")
OBS_PROCEDURES_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_procs")
OBS_SEVERE_LABS_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_severe_labs")
OBS_SEVERE_DIAGNOSES_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM obs_severe_diag")
ALL_OBSERVATIONS_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM observations")
SEVERITY_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES, "SELECT * FROM severity")
DEATHS_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES + "," + _death_dates(False), "SELECT * FROM deaths")
DEATH_DATES_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES + "," + _death_dates(False), "SELECT * FROM death_dates")
ADJUSTED_DEATH_DATES_SQL = _with(BASE_CTES + "," + OBSERVATION_CTES + "," + _death_dates(True),
                                 "SELECT * FROM death_dates")
DATE_SPINE_SQL = _with(STUDY_CTES, "SELECT * FROM spine")
PATIENT_DAYS_SQL = _with(
    STUDY_CTES, "SELECT cohort, patient_num, days_since_admission, calendar_date, severe, dead FROM course")
HOSPITAL_DAYS_SQL = _with(
    STUDY_CTES,
    "SELECT cohort, patient_num, days_since_admission, calendar_date, in_hospital, severe, dead FROM course")
LOCAL_PATIENT_CLINICAL_COURSE_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM course")
AGE_BANDS_SQL = _with(STUDY_CTES, "SELECT * FROM age_bands")
RESOLVED_SEX_SQL = _with(STUDY_CTES, "SELECT * FROM sex")
DISCHARGE_STATUS_SQL = _with(STUDY_CTES, "SELECT * FROM discharge")
FIRST_ICU_SQL = _with(STUDY_CTES, "SELECT * FROM first_icu")
LOCAL_PATIENT_SUMMARY_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM summary")
LOCAL_PATIENT_OBSERVATIONS_SQL = _with(
    STUDY_CTES, "SELECT 'SITE1' AS siteid, cohort, patient_num, days_since_admission, concept_type, concept_code, value "
                "FROM observations")
LOCAL_PATIENT_RACE_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM race")
CUMULATIVE_ICU_SQL = _with(STUDY_CTES, "SELECT * FROM cumulative_icu")
DAILY_COUNTS_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM daily_counts")
CLINICAL_COURSE_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM clinical_course")
AGE_SEX_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM age_sex")
LAB_STATS_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM lab_stats")
CONCEPT_WINDOWS_SQL = _with(STUDY_CTES, "SELECT * FROM concept_windows")
DIAG_PROC_MED_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM diag_proc_med")
RACE_BY_LOCAL_CODE_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM race_by_local_code")
RACE_BY_STANDARD_CODE_SQL = _with(STUDY_CTES, "SELECT 'SITE1' AS siteid, * FROM race_by_standard_code")
COHORT_CATALOG_SQL = f"""SELECT cohort, include_in_phase1, include_in_phase2,
  coalesce(source_data_updated_date, {CENSOR}) AS source_data_updated_date, earliest_adm_date, latest_adm_date
FROM cohort_definitions"""

_MASK = "CASE WHEN {c} = -999 THEN {c} WHEN {c} < 10 THEN -99 ELSE {c} END AS {c}"
MASK_SMALL_COUNTS_SQL = _with(STUDY_CTES, "SELECT cohort, days_since_admission, " + ", ".join(
    _MASK.format(c=c) for c in ("pts_all_in_hosp", "pts_all_in_icu", "pts_all_dead", "pts_severe_by_this_day",
                                "pts_ever_severe_in_hosp", "pts_ever_severe_in_icu", "pts_ever_severe_dead"))
    + " FROM clinical_course")
SUPPRESS_AGE_SEX_SQL = _with(STUDY_CTES, """SELECT cohort, age_group, sex,
  CASE WHEN age_group <> 'all' AND sex <> 'all' THEN CAST(-999 AS DECIMAL(18,10)) ELSE mean_age END AS mean_age,
  CASE WHEN age_group <> 'all' AND sex <> 'all' THEN -999 ELSE pts_all END AS pts_all,
  CASE WHEN age_group <> 'all' AND sex <> 'all' THEN -999 ELSE pts_ever_severe END AS pts_ever_severe
FROM age_sex""")
KEEP_SHARED_COHORTS_SQL = _with(STUDY_CTES, """SELECT cohort, CAST(count(*) AS BIGINT) AS rows FROM daily_counts
WHERE cohort IN (SELECT cohort FROM cohort_definitions WHERE include_in_phase1 = 1) GROUP BY cohort""")
KEEP_LOCAL_COHORTS_SQL = _with(STUDY_CTES, """SELECT cohort, CAST(count(*) AS BIGINT) AS members FROM summary
WHERE cohort NOT IN (SELECT cohort FROM cohort_definitions WHERE include_in_phase2 = 0) GROUP BY cohort""")
DROP_EMPTY_DAYS_SQL = _with(STUDY_CTES, """SELECT 'SITE1' AS siteid, * FROM course
WHERE NOT (in_hospital = 0 AND severe = 0 AND in_icu = 0 AND dead = 0)""")
STUDY_IDS_SQL = _with(STUDY_CTES, """SELECT 'SITE1' AS siteid, patient_num, patient_num AS study_num FROM (
  SELECT DISTINCT patient_num FROM summary
  WHERE cohort NOT IN (SELECT cohort FROM cohort_definitions WHERE include_in_phase2 = 0))""")
TEST_EVENTS_BY_VALUE_SQL = _with(BASE_CTES, """SELECT DISTINCT f.patient_num, c.code AS test_result,
  CAST(f.start_date AS DATE) AS test_date
FROM observation_fact f JOIN code_map_c c ON c.code IN ('covidpos', 'covidneg')
  AND f.tval_char IS NOT NULL AND f.concept_cd || lower(f.tval_char) = c.local_code
UNION
SELECT DISTINCT f.patient_num, c.code, CAST(f.start_date AS DATE)
FROM observation_fact f JOIN code_map_c c ON c.code = 'covidU071' AND f.concept_cd = c.local_code""")
COHORT_REGISTRY_SQL = f"""SELECT 'MISC' AS cohort, patient_num, min(misc_date) AS admission_date,
  {CENSOR} AS source_data_updated_date
FROM misc_registry WHERE misc_date BETWEEN DATE '2017-01-01' AND {CENSOR} GROUP BY patient_num"""
COHORT_ALL_ENCOUNTERS_SQL = f"""SELECT 'AllNotAdm' AS cohort, patient_num, min(CAST(start_date AS DATE)) AS admission_date,
  {CENSOR} AS source_data_updated_date
FROM visit_dimension WHERE CAST(start_date AS DATE) BETWEEN {START} AND {CENSOR} GROUP BY patient_num"""
WAREHOUSE_CONFORMANCE_SQL = """
SELECT 'observation_fact' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT patient_num) AS BIGINT) AS patients FROM observation_fact
UNION ALL SELECT 'visit_dimension', count(*), count(DISTINCT patient_num) FROM visit_dimension
UNION ALL SELECT 'patient_dimension', count(*), count(DISTINCT patient_num) FROM patient_dimension
UNION ALL SELECT 'concept_dimension', count(*), CAST(NULL AS BIGINT) FROM concept_dimension"""
LAB_UNIT_PROFILE_SQL = f"""
SELECT concept_cd AS local_lab_code,
  CASE WHEN units_cd IS NULL OR units_cd = '' THEN 'DEFAULT' ELSE units_cd END AS local_lab_units,
  CAST(count(*) AS BIGINT) AS num_facts, avg(CAST(nval_num AS DOUBLE)) AS mean_value,
  stddev_samp(CAST(nval_num AS DOUBLE)) AS stdev_value
FROM observation_fact
WHERE concept_cd IN (SELECT local_lab_code FROM lab_map) AND start_date >= CAST({START} AS TIMESTAMP)
GROUP BY 1, 2"""
COVID_CODES_UNDER_PATH_SQL = r"""
SELECT DISTINCT code, local_code FROM (
  SELECT code, local_code FROM code_map
  UNION ALL SELECT 'covidpos', concept_cd FROM concept_dimension
    WHERE concept_cd IS NOT NULL AND starts_with(concept_path, '\Lab\SARS-CoV-2\Positive\')
  UNION ALL SELECT 'covidneg', concept_cd FROM concept_dimension
    WHERE concept_cd IS NOT NULL AND starts_with(concept_path, '\Lab\SARS-CoV-2\Negative\'))"""
LAB_NAMES_FROM_CONCEPTS_SQL = """
SELECT DISTINCT l.std_loinc, l.local_lab_code, l.local_lab_units, coalesce(n.name, l.local_lab_name) AS local_lab_name
FROM (SELECT DISTINCT * FROM lab_map) l LEFT JOIN (
  SELECT concept_cd, min(name_char) AS name FROM concept_dimension
  WHERE concept_cd IS NOT NULL AND name_char IS NOT NULL GROUP BY concept_cd) n ON n.concept_cd = l.local_lab_code"""

ICU_STAYS_BY_LOCATION_SQL = _with(BASE_CTES, f"""
SELECT DISTINCT patient_num, icu_start_date, icu_end_date FROM (
  SELECT f.patient_num, CAST(f.start_date AS DATE) AS icu_start_date,
    CASE WHEN v.end_date IS NULL THEN {OPEN}
         WHEN CAST(f.end_date AS DATE) > CAST(v.end_date AS DATE) THEN CAST(f.end_date AS DATE)
         ELSE CAST(v.end_date AS DATE) END AS icu_end_date
  FROM observation_fact f JOIN visit_dimension v ON v.patient_num = f.patient_num AND v.encounter_num = f.encounter_num
  WHERE f.location_cd IN (SELECT local_code FROM code_map_c WHERE code = 'icu_location_cd')
    AND v.start_date >= CAST({START} AS TIMESTAMP) AND f.patient_num IN (SELECT patient_num FROM pop)) x
WHERE icu_end_date >= icu_start_date""")
ADMISSIONS_FROM_FEED_SQL = _with(BASE_CTES, f"""
SELECT DISTINCT a.patient_num, CAST(a.hosp_admsn_time AS DATE) AS admission_date,
  CAST(a.hosp_disch_time AS DATE) AS discharge_date
FROM admission_feed a
WHERE a.admitted = 'Y' AND a.hosp_disch_time IS NOT NULL
  AND CAST(a.hosp_admsn_time AS DATE) BETWEEN {START} AND {CENSOR}
  AND CAST(a.hosp_disch_time AS DATE) >= CAST(a.hosp_admsn_time AS DATE)
  AND a.patient_num IN (SELECT patient_num FROM pop)
  AND EXISTS (SELECT 1 FROM visit_dimension v WHERE v.patient_num = a.patient_num AND v.encounter_num = a.encounter_num
    AND v.inout_cd IN (SELECT local_code FROM code_map_c WHERE code = 'inpatient_inout_cd'))""")
ICU_STAYS_FROM_FEED_SQL = _with(BASE_CTES, f"""
SELECT DISTINCT patient_num, icu_start_date, icu_end_date FROM (
  SELECT i.patient_num, CAST(i.icu_start_date AS DATE) AS icu_start_date,
    coalesce(CAST(i.icu_end_date AS DATE), {OPEN}) AS icu_end_date
  FROM icu_feed i
  WHERE CAST(i.icu_start_date AS DATE) BETWEEN {START} AND {CENSOR}
    AND i.patient_num IN (SELECT patient_num FROM pop)
    AND EXISTS (SELECT 1 FROM visit_dimension v WHERE v.patient_num = i.patient_num
      AND v.encounter_num = i.encounter_num)) x
WHERE icu_end_date >= icu_start_date""")
_ALL_STAYS_2016 = _stays("all_adm16", "inpatient", "admission_date", "discharge_date", population=False,
                         since="DATE '2016-01-01'")
_ALL_STAYS_2019 = _stays("all_adm19", "inpatient", "admission_date", "discharge_date", population=False)
COHORT_OTHER_ADMITTED_SQL = _with(BASE_CTES + "," + _ALL_STAYS_2016, f"""
SELECT 'OtherAdm' AS cohort, patient_num, min(admission_date) AS admission_date, {CENSOR} AS source_data_updated_date
FROM all_adm16 WHERE patient_num NOT IN (SELECT patient_num FROM members)
  AND admission_date BETWEEN DATE '2017-01-01' AND {CENSOR}
GROUP BY patient_num""")
COHORT_OTHER_NOT_ADMITTED_SQL = _with(BASE_CTES + "," + _ALL_STAYS_2016, f"""
SELECT 'OtherNotAdm' AS cohort, patient_num, min(CAST(start_date AS DATE)) AS admission_date,
  {CENSOR} AS source_data_updated_date
FROM visit_dimension
WHERE patient_num NOT IN (SELECT patient_num FROM members)
  AND patient_num NOT IN (SELECT patient_num FROM all_adm16 WHERE admission_date BETWEEN DATE '2017-01-01' AND {CENSOR})
  AND CAST(start_date AS DATE) BETWEEN DATE '2017-01-01' AND {CENSOR}
GROUP BY patient_num""")
COHORT_ALL_ADMITTED_SQL = _with(BASE_CTES + "," + _ALL_STAYS_2019, f"""
SELECT 'AllAdm' AS cohort, s.patient_num, min(s.admission_date) AS admission_date, {CENSOR} AS source_data_updated_date
FROM all_adm19 s JOIN patient_dimension p ON p.patient_num = s.patient_num
WHERE p.age_in_years_num BETWEEN 0 AND 25 AND s.admission_date BETWEEN {START} AND {CENSOR}
GROUP BY s.patient_num""")
CONFORMED_MAPS_SQL = _with(BASE_CTES, """
SELECT DISTINCT * FROM (
  SELECT 'code' AS map_name, code AS label, local_code, CAST(NULL AS VARCHAR) AS local_unit FROM code_map_c
  UNION ALL SELECT 'lab', std_loinc, local_lab_code, local_lab_units FROM lab_map
  UNION ALL SELECT 'med', med_class, local_med_code, NULL FROM med_map
  UNION ALL SELECT 'proc', proc_group, local_proc_code, NULL FROM proc_map)""")
CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'patient_dimension' AS table_name, 'duplicate_key' AS rule,
  CAST((SELECT count(*) FROM (SELECT patient_num FROM patient_dimension GROUP BY 1 HAVING count(*) > 1)) AS BIGINT)
  AS violations
UNION ALL SELECT 'patient_dimension', 'null_patient_num', count_if(patient_num IS NULL) FROM patient_dimension
UNION ALL SELECT 'visit_dimension', 'duplicate_key',
  (SELECT count(*) FROM (SELECT 1 FROM visit_dimension GROUP BY encounter_num, patient_num HAVING count(*) > 1))
UNION ALL SELECT 'visit_dimension', 'duplicate_encounter',
  (SELECT count(*) FROM (SELECT 1 FROM visit_dimension GROUP BY encounter_num HAVING count(*) > 1))
UNION ALL SELECT 'visit_dimension', 'null_encounter_num', count_if(encounter_num IS NULL) FROM visit_dimension
UNION ALL SELECT 'visit_dimension', 'null_patient_num', count_if(patient_num IS NULL) FROM visit_dimension
UNION ALL SELECT 'visit_dimension', 'null_start_date', count_if(start_date IS NULL) FROM visit_dimension
UNION ALL SELECT 'visit_dimension', 'end_before_start',
  count_if(CAST(end_date AS DATE) < CAST(start_date AS DATE)) FROM visit_dimension
UNION ALL SELECT 'concept_dimension', 'duplicate_key',
  (SELECT count(*) FROM (SELECT 1 FROM concept_dimension GROUP BY concept_path HAVING count(*) > 1))
UNION ALL SELECT 'concept_dimension', 'null_concept_path', count_if(concept_path IS NULL) FROM concept_dimension
UNION ALL SELECT 'observation_fact', 'duplicate_row',
  (SELECT count(*) FROM (SELECT encounter_num, patient_num, concept_cd, provider_id, start_date, modifier_cd, instance_num, valtype_cd, tval_char, nval_num, units_cd, end_date, location_cd, import_date, sourcesystem_cd, count(*) AS n FROM observation_fact
    GROUP BY encounter_num, patient_num, concept_cd, provider_id, start_date, modifier_cd, instance_num, valtype_cd, tval_char, nval_num, units_cd, end_date, location_cd, import_date, sourcesystem_cd HAVING count(*) > 1))
UNION ALL SELECT 'observation_fact', 'null_patient_num', count_if(patient_num IS NULL) FROM observation_fact
UNION ALL SELECT 'observation_fact', 'null_encounter_num', count_if(encounter_num IS NULL) FROM observation_fact
UNION ALL SELECT 'observation_fact', 'null_concept_cd', count_if(concept_cd IS NULL) FROM observation_fact
UNION ALL SELECT 'observation_fact', 'null_start_date', count_if(start_date IS NULL) FROM observation_fact"""
_LAB_REPORT_CTES = f"""
lab_m AS (SELECT DISTINCT std_loinc, std_lab_units, std_lab_name, scale_factor, local_lab_code,
  CASE WHEN local_lab_units IS NULL OR local_lab_units = '' THEN 'DEFAULT' ELSE local_lab_units END AS local_lab_units,
  local_lab_name FROM lab_map),
profile AS ({LAB_UNIT_PROFILE_SQL}),
report AS (
  SELECT m.std_loinc, m.std_lab_units, m.std_lab_name, m.scale_factor, m.local_lab_code, m.local_lab_units,
    m.local_lab_name, p.num_facts, p.mean_value, p.stdev_value,
    CASE WHEN p.num_facts IS NOT NULL THEN 'matched'
         WHEN m.local_lab_code NOT IN (SELECT local_lab_code FROM profile) THEN 'code not in data'
         ELSE 'unit not in data' END AS notes
  FROM lab_m m LEFT JOIN profile p ON p.local_lab_code = m.local_lab_code AND p.local_lab_units = m.local_lab_units
  UNION ALL
  SELECT s.std_loinc, s.std_lab_units, s.std_lab_name, NULL, p.local_lab_code, p.local_lab_units, NULL,
    p.num_facts, p.mean_value, p.stdev_value, 'unit in data but unmapped'
  FROM profile p JOIN (SELECT DISTINCT local_lab_code, std_loinc, std_lab_units, std_lab_name FROM lab_m) s
    ON s.local_lab_code = p.local_lab_code
  WHERE NOT EXISTS (SELECT 1 FROM lab_m m WHERE m.local_lab_code = p.local_lab_code
    AND m.local_lab_units = p.local_lab_units)),
lab_report AS (
  SELECT std_loinc, std_lab_units, std_lab_name, coalesce(scale_factor, 0.0) AS scale_factor, local_lab_code,
    coalesce(local_lab_units, '((null))') AS local_lab_units, coalesce(local_lab_name, '((missing))') AS local_lab_name,
    CAST(coalesce(num_facts, 0) AS BIGINT) AS num_facts, coalesce(mean_value, -999.0) AS mean_value,
    coalesce(stdev_value, -999.0) AS stdev_value, notes
  FROM report)"""
LAB_MAP_REPORT_SQL = _with(_LAB_REPORT_CTES, "SELECT * FROM lab_report")
LAB_CODES_SQL = _with(_LAB_REPORT_CTES, """
SELECT 'SITE1' AS siteid, std_loinc, std_lab_units, std_lab_name, scale_factor,
  replace(local_lab_code, ',', ';') AS local_lab_code, replace(local_lab_units, ',', ';') AS local_lab_units,
  replace(local_lab_name, ',', ';') AS local_lab_name, replace(notes, ',', ';') AS notes
FROM lab_report""")
MASK_LAB_STRATA_SQL = _with(STUDY_CTES, """
SELECT cohort, loinc, days_since_admission,
  CASE WHEN pts_all < 10 THEN -99 ELSE pts_all END AS pts_all,
  CASE WHEN pts_all < 10 THEN -99 ELSE mean_value_all END AS mean_value_all,
  CASE WHEN pts_all < 10 THEN -99 ELSE stdev_value_all END AS stdev_value_all,
  CASE WHEN pts_all < 10 THEN -99 ELSE mean_log_value_all END AS mean_log_value_all,
  CASE WHEN pts_all < 10 THEN -99 ELSE stdev_log_value_all END AS stdev_log_value_all,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE pts_ever_severe END AS pts_ever_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE mean_value_ever_severe END
    AS mean_value_ever_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE stdev_value_ever_severe END
    AS stdev_value_ever_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE mean_log_value_ever_severe END
    AS mean_log_value_ever_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE stdev_log_value_ever_severe END
    AS stdev_log_value_ever_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE pts_never_severe END AS pts_never_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE mean_value_never_severe END
    AS mean_value_never_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE stdev_value_never_severe END
    AS stdev_value_never_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE mean_log_value_never_severe END
    AS mean_log_value_never_severe,
  CASE WHEN least(pts_ever_severe, pts_never_severe) < 10 THEN -99 ELSE stdev_log_value_never_severe END
    AS stdev_log_value_never_severe
FROM lab_stats""")
SHARED_AGE_SEX_SQL = _with(STUDY_CTES, """
SELECT 'SITE1' AS siteid, cohort, age_group, mean_age, sex,
  CASE WHEN pts_all < 10 THEN -99 ELSE pts_all END AS pts_all,
  CASE WHEN pts_ever_severe < 10 THEN -99 ELSE pts_ever_severe END AS pts_ever_severe
FROM age_sex WHERE cohort IN (SELECT cohort FROM cohort_definitions WHERE include_in_phase1 = 1)""")
DROP_SMALL_ROWS_SQL = _with(STUDY_CTES, """
SELECT cohort, concept_type, concept_code,
  CASE WHEN pts_all_before_adm < 10 THEN -99 ELSE pts_all_before_adm END AS pts_all_before_adm,
  CASE WHEN pts_all_since_adm < 10 THEN -99 ELSE pts_all_since_adm END AS pts_all_since_adm,
  CASE WHEN pts_all_dayN14toN1 < 10 THEN -99 ELSE pts_all_dayN14toN1 END AS pts_all_dayN14toN1
FROM diag_proc_med WHERE greatest(pts_all_before_adm, pts_all_since_adm, pts_all_dayN14toN1) >= 10""")

_SHARED = "cohort IN (SELECT cohort FROM cohort_definitions WHERE include_in_phase1 = 1)"
_LOCAL = "cohort NOT IN (SELECT cohort FROM cohort_definitions WHERE include_in_phase2 = 0)"
_DPM_COUNTS = ['pts_all_before_adm', 'pts_all_since_adm', 'pts_all_dayN14toN1', 'pts_all_day0to29', 'pts_all_day30to89', 'pts_all_day30plus', 'pts_all_day90plus', 'pts_all_1st_day0to29', 'pts_all_1st_day30plus', 'pts_all_1st_day90plus', 'pts_ever_severe_before_adm', 'pts_ever_severe_since_adm', 'pts_ever_severe_dayN14toN1', 'pts_ever_severe_day0to29', 'pts_ever_severe_day30to89', 'pts_ever_severe_day30plus', 'pts_ever_severe_day90plus', 'pts_ever_severe_1st_day0to29', 'pts_ever_severe_1st_day30plus', 'pts_ever_severe_1st_day90plus']


def _masked(cols):
    return ", ".join(f"CASE WHEN {c} < 10 THEN -99 ELSE {c} END AS {c}" for c in cols)


SHARED_DIAG_PROC_MED_SQL = _with(STUDY_CTES, f"""
SELECT 'SITE1' AS siteid, cohort, concept_type, concept_code, {_masked(_DPM_COUNTS)}
FROM diag_proc_med WHERE {_SHARED} AND greatest(pts_all_before_adm, pts_all_since_adm, pts_all_dayN14toN1) >= 10""")
SHARED_LABS_SQL = "WITH " + STUDY_CTES.strip() + ", masked AS (" + MASK_LAB_STRATA_SQL[
    len("WITH " + STUDY_CTES.strip()):].strip() + f""")
SELECT 'SITE1' AS siteid, * FROM masked WHERE {_SHARED} AND pts_all >= 10"""
SHARED_RELEASE_SQL = "WITH " + STUDY_CTES.strip() + "," + _LAB_REPORT_CTES + f"""
SELECT 'DailyCounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM daily_counts
  WHERE {_SHARED} AND cumulative_pts_all >= 10
UNION ALL SELECT 'ClinicalCourse', count(*) FROM clinical_course
  WHERE {_SHARED} AND greatest(pts_all_in_hosp, pts_all_dead, pts_severe_by_this_day) >= 10
UNION ALL SELECT 'AgeSex', count(*) FROM age_sex WHERE {_SHARED}
UNION ALL SELECT 'Labs', count(*) FROM lab_stats WHERE {_SHARED} AND pts_all >= 10
UNION ALL SELECT 'DiagProcMed', count(*) FROM diag_proc_med
  WHERE {_SHARED} AND greatest(pts_all_before_adm, pts_all_since_adm, pts_all_dayN14toN1) >= 10
UNION ALL SELECT 'RaceByLocalCode', count(*) FROM race_by_local_code WHERE {_SHARED}
UNION ALL SELECT 'RaceByStandardCode', count(*) FROM race_by_standard_code WHERE {_SHARED}
UNION ALL SELECT 'LabCodes', count(*) FROM lab_report"""
LOCAL_RELEASE_SQL = _with(STUDY_CTES, f"""
SELECT 'LocalDailyCounts' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM daily_counts
UNION ALL SELECT 'LocalClinicalCourse', count(*) FROM clinical_course
UNION ALL SELECT 'LocalAgeSex', count(*) FROM age_sex
UNION ALL SELECT 'LocalLabs', count(*) FROM lab_stats
UNION ALL SELECT 'LocalDiagProcMed', count(*) FROM diag_proc_med
UNION ALL SELECT 'LocalRaceByLocalCode', count(*) FROM race_by_local_code
UNION ALL SELECT 'LocalRaceByStandardCode', count(*) FROM race_by_standard_code
UNION ALL SELECT 'LocalPatientClinicalCourse', count(*) FROM course
  WHERE {_LOCAL} AND NOT (in_hospital = 0 AND severe = 0 AND in_icu = 0 AND dead = 0)
UNION ALL SELECT 'LocalPatientSummary', count(*) FROM summary WHERE {_LOCAL}
UNION ALL SELECT 'LocalPatientObservations', count(*) FROM observations WHERE {_LOCAL}
UNION ALL SELECT 'LocalPatientRace', count(*) FROM race WHERE {_LOCAL}
UNION ALL SELECT 'LocalPatientMapping', count(DISTINCT patient_num) FROM summary WHERE {_LOCAL}""")

LATE_FACT_PROFILE_SQL = """
SELECT CAST(date_trunc('month', CAST(import_date AS DATE)) AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS facts,
  CAST(count_if(CAST(import_date AS DATE) - CAST(start_date AS DATE) > 30) AS BIGINT) AS late_facts,
  CAST(max(CAST(import_date AS DATE) - CAST(start_date AS DATE)) AS INTEGER) AS max_delay_days
FROM observation_fact GROUP BY 1"""


SITE_MAPS_SQL = """
WITH bare AS (
  SELECT 'lab' AS map_name, std_loinc AS label, 'SITE|LOINC:' AS prefix, local_lab_code AS c, local_lab_units AS local_unit FROM lab_map
  UNION ALL SELECT 'med', med_class, 'SITE|' || code_type || ':', local_med_code, NULL FROM med_map
  UNION ALL SELECT 'proc', proc_group, 'SITE|' || code_type || ':', local_proc_code, NULL FROM proc_map)
SELECT DISTINCT map_name, label,
  prefix || CASE WHEN contains(c, ':') THEN substr(c, strpos(c, ':') + 1) ELSE c END AS local_code, local_unit FROM bare
UNION SELECT 'code', code, local_code, NULL FROM code_map WHERE code <> 'covidU071'
UNION SELECT 'code', 'covidU071', 'SITE|ICD10:' || x, NULL FROM (VALUES ('U07.1'), ('U071')) t(x)
UNION SELECT 'code', 'icu_fact_location_cd', local_code, NULL FROM code_map WHERE code = 'icu_location_cd'"""

MAP_COVERAGE_SQL = """
WITH entries AS (
  SELECT DISTINCT 'code' AS map_name, code AS label, local_code AS c FROM code_map
  UNION SELECT 'med', med_class, local_med_code FROM med_map
  UNION SELECT 'proc', proc_group, local_proc_code FROM proc_map),
data AS (
  SELECT 'f' AS src, row_number() OVER () AS id, patient_num, concept_cd AS v FROM observation_fact
  UNION ALL SELECT 'io', row_number() OVER (), patient_num, inout_cd FROM visit_dimension
  UNION ALL SELECT 'loc', row_number() OVER (), patient_num, location_cd FROM visit_dimension
  UNION ALL SELECT 'sex', row_number() OVER (), patient_num, sex_cd FROM patient_dimension
  UNION ALL SELECT 'race', row_number() OVER (), patient_num, race_cd FROM patient_dimension),
vals AS (SELECT DISTINCT src, v FROM data WHERE v IS NOT NULL),
hits AS (
  SELECT e.map_name, e.label, e.c, vals.src, vals.v FROM entries e JOIN vals ON
    vals.src = CASE WHEN map_name <> 'code' THEN 'f' WHEN label LIKE 'sex!_patient:%' ESCAPE '!' THEN 'sex'
      WHEN label LIKE 'race!_patient:%' ESCAPE '!' THEN 'race' WHEN label LIKE '%!_inout!_cd' ESCAPE '!' THEN 'io'
      WHEN label LIKE '%!_location!_cd' ESCAPE '!' THEN 'loc' ELSE 'f' END
    AND CASE WHEN map_name = 'proc' THEN vals.v LIKE e.c ELSE vals.v = e.c END)
SELECT map_name, label, count(DISTINCT c) AS mapped_codes,
  (SELECT count(DISTINCT h.c) FROM hits h WHERE h.map_name = e.map_name AND h.label = e.label) AS used_codes,
  (SELECT count(DISTINCT d.id) FROM hits h JOIN data d ON d.src = h.src AND d.v = h.v
    WHERE h.map_name = e.map_name AND h.label = e.label) AS source_rows,
  (SELECT count(DISTINCT d.patient_num) FROM hits h JOIN data d ON d.src = h.src AND d.v = h.v
    WHERE h.map_name = e.map_name AND h.label = e.label) AS patients
FROM entries e GROUP BY map_name, label"""

LAB_VALUE_OUTLIERS_SQL = _with(BASE_CTES, """
SELECT std_loinc, unit AS local_lab_units, low_value, high_value, count(*) AS num_values,
  count(*) FILTER (value < low_value) AS num_below, count(*) FILTER (value > high_value) AS num_above
FROM (
  SELECT f.patient_num, l.std_loinc, l.local_lab_units AS unit, CAST(f.start_date AS DATE) AS day,
    round(sum(f.nval_num * CAST(l.scale_factor AS DECIMAL(12,6))) / count(*), 5) AS value
  FROM observation_fact f
  JOIN (SELECT DISTINCT std_loinc, scale_factor, local_lab_code, local_lab_units FROM lab_map) l
    ON l.local_lab_code = f.concept_cd AND l.local_lab_units = coalesce(nullif(f.units_cd, ''), 'DEFAULT')
  WHERE f.nval_num >= 0 AND EXISTS (SELECT 1 FROM members m WHERE m.patient_num = f.patient_num
    AND CAST(f.start_date AS DATE) BETWEEN m.admission_date - 60 AND m.source_data_updated_date)
  GROUP BY ALL) v LEFT JOIN lab_ranges USING (std_loinc)
GROUP BY ALL""")

MATCHED_CONTROLS_SQL = _with(STUDY_CTES, """
SELECT c.patient_num AS case_patient_num, k.patient_num AS control_patient_num, c.index_quarter, c.age_group, c.sex,
  c.day AS case_date, k.day AS control_date
FROM (SELECT *, row_number() OVER (PARTITION BY side, index_quarter, age_group, sex ORDER BY day, patient_num) AS n FROM (
  SELECT CASE WHEN cohort LIKE 'PosAdm%' THEN 1 ELSE 2 END AS side, patient_num, min(admission_date) AS day,
    year(min(admission_date)) || 'Q' || quarter(min(admission_date)) AS index_quarter, min(age_group) AS age_group, min(sex) AS sex
  FROM summary WHERE cohort LIKE 'PosAdm%' OR cohort LIKE 'NegAdm%' GROUP BY 1, 2)) c
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY index_quarter, age_group, sex ORDER BY day, patient_num) AS n FROM (
  SELECT patient_num, min(admission_date) AS day, year(min(admission_date)) || 'Q' || quarter(min(admission_date)) AS index_quarter,
    min(age_group) AS age_group, min(sex) AS sex
  FROM summary WHERE cohort LIKE 'NegAdm%' GROUP BY 1)) k USING (index_quarter, age_group, sex, n)
WHERE c.side = 1""")

SURVIVAL_CURVE_SQL = _with(STUDY_CTES, """
SELECT d.cohort, d.t AS days_since_admission, d.at_risk, d.deaths,
  (SELECT product(1 - e.deaths / e.at_risk) FROM risk e WHERE e.cohort = d.cohort AND e.t <= d.t) AS survival
FROM risk d""").replace("SELECT d.cohort, d.t AS", """, times AS (
  SELECT cohort, dead, CASE WHEN dead = 1 THEN death_date ELSE source_data_updated_date END - admission_date AS t FROM summary),
risk AS (SELECT x.cohort, x.t, count(*) AS deaths,
  (SELECT count(*) FROM times y WHERE y.cohort = x.cohort AND y.t >= x.t) AS at_risk
  FROM times x WHERE dead = 1 GROUP BY x.cohort, x.t)
SELECT d.cohort, d.t AS""")

ORACLE_SQL: dict[str, str] = {
    "warehouse_conformance": WAREHOUSE_CONFORMANCE_SQL,
    "test_events": TEST_EVENTS_SQL,
    "test_events_by_value": TEST_EVENTS_BY_VALUE_SQL,
    "first_tests": FIRST_TESTS_SQL,
    "admissions": ADMISSIONS_SQL,
    "icu_stays": ICU_STAYS_SQL,
    "deaths": DEATHS_SQL,
    "cohort_positive_admitted": COHORT_POSITIVE_ADMITTED_SQL,
    "cohort_fallback_admitted": COHORT_FALLBACK_ADMITTED_SQL,
    "cohort_not_admitted": COHORT_NOT_ADMITTED_SQL,
    "standard_cohorts": STANDARD_COHORTS_SQL,
    "cohort_registry": COHORT_REGISTRY_SQL,
    "cohort_all_encounters": COHORT_ALL_ENCOUNTERS_SQL,
    "patient_roster": PATIENT_ROSTER_SQL,
    "cohort_catalog": COHORT_CATALOG_SQL,
    "obs_tests": OBS_TESTS_SQL,
    "obs_icd9": OBS_ICD9_SQL,
    "obs_icd10": OBS_ICD10_SQL,
    "obs_medications": OBS_MEDICATIONS_SQL,
    "obs_labs": OBS_LABS_SQL,
    "obs_procedures": OBS_PROCEDURES_SQL,
    "obs_severe_labs": OBS_SEVERE_LABS_SQL,
    "obs_severe_diagnoses": OBS_SEVERE_DIAGNOSES_SQL,
    "all_observations": ALL_OBSERVATIONS_SQL,
    "severity": SEVERITY_SQL,
    "death_dates": DEATH_DATES_SQL,
    "adjusted_death_dates": ADJUSTED_DEATH_DATES_SQL,
    "date_spine": DATE_SPINE_SQL,
    "patient_days": PATIENT_DAYS_SQL,
    "hospital_days": HOSPITAL_DAYS_SQL,
    "local_patient_clinical_course": LOCAL_PATIENT_CLINICAL_COURSE_SQL,
    "age_bands": AGE_BANDS_SQL,
    "resolved_sex": RESOLVED_SEX_SQL,
    "discharge_status": DISCHARGE_STATUS_SQL,
    "first_icu": FIRST_ICU_SQL,
    "local_patient_summary": LOCAL_PATIENT_SUMMARY_SQL,
    "local_patient_observations": LOCAL_PATIENT_OBSERVATIONS_SQL,
    "local_patient_race": LOCAL_PATIENT_RACE_SQL,
    "cumulative_icu": CUMULATIVE_ICU_SQL,
    "daily_counts": DAILY_COUNTS_SQL,
    "clinical_course": CLINICAL_COURSE_SQL,
    "age_sex": AGE_SEX_SQL,
    "lab_stats": LAB_STATS_SQL,
    "concept_windows": CONCEPT_WINDOWS_SQL,
    "diag_proc_med": DIAG_PROC_MED_SQL,
    "race_by_local_code": RACE_BY_LOCAL_CODE_SQL,
    "race_by_standard_code": RACE_BY_STANDARD_CODE_SQL,
    "mask_small_counts": MASK_SMALL_COUNTS_SQL,
    "suppress_age_sex": SUPPRESS_AGE_SEX_SQL,
    "keep_shared_cohorts": KEEP_SHARED_COHORTS_SQL,
    "keep_local_cohorts": KEEP_LOCAL_COHORTS_SQL,
    "drop_empty_days": DROP_EMPTY_DAYS_SQL,
    "study_ids": STUDY_IDS_SQL,
    "lab_unit_profile": LAB_UNIT_PROFILE_SQL,
    "covid_codes_under_path": COVID_CODES_UNDER_PATH_SQL,
    "lab_names_from_concepts": LAB_NAMES_FROM_CONCEPTS_SQL,
    "icu_stays_by_location": ICU_STAYS_BY_LOCATION_SQL,
    "admissions_from_feed": ADMISSIONS_FROM_FEED_SQL,
    "icu_stays_from_feed": ICU_STAYS_FROM_FEED_SQL,
    "cohort_other_admitted": COHORT_OTHER_ADMITTED_SQL,
    "cohort_other_not_admitted": COHORT_OTHER_NOT_ADMITTED_SQL,
    "cohort_all_admitted": COHORT_ALL_ADMITTED_SQL,
    "conformed_maps": CONFORMED_MAPS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "lab_map_report": LAB_MAP_REPORT_SQL,
    "lab_codes": LAB_CODES_SQL,
    "mask_lab_strata": MASK_LAB_STRATA_SQL,
    "shared_age_sex": SHARED_AGE_SEX_SQL,
    "drop_small_rows": DROP_SMALL_ROWS_SQL,
    "shared_diag_proc_med": SHARED_DIAG_PROC_MED_SQL,
    "shared_labs": SHARED_LABS_SQL,
    "shared_release": SHARED_RELEASE_SQL,
    "local_release": LOCAL_RELEASE_SQL,
    "late_fact_profile": LATE_FACT_PROFILE_SQL,
    "site_maps": SITE_MAPS_SQL,
    "map_coverage": MAP_COVERAGE_SQL,
    "lab_value_outliers": LAB_VALUE_OUTLIERS_SQL,
    "matched_controls": MATCHED_CONTROLS_SQL,
    "survival_curve": SURVIVAL_CURVE_SQL,
}


def oracle_queries() -> dict[str, str]:
    return dict(ORACLE_SQL)
