"""Study settings: every switch, code prefix, window and threshold of a site run.

A site run is configured by one frozen dataclass. Each value becomes a literal in
the Spark plan, so Catalyst can fold constants and prune dead branches (for
example, the ICU columns when a site has no ICU data).
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, replace

# Sentinels used by the released tables.
NOT_COLLECTED = -999  # no value, not collected, empty stratum, suppressed cell
MASKED = -99  # masked small count
NEVER = dt.date(1900, 1, 1)  # event did not happen / died on an unknown day
OPEN_END = dt.date(2199, 1, 1)  # stay still open
DEFAULT_UNIT = "DEFAULT"  # lab unit that is NULL or empty

# Cohort families built by the standard run, in precedence order.
ADMITTED_FAMILIES = ("PosAdm", "U071Adm", "NegAdm")
NOT_ADMITTED_FAMILIES = ("PosNotAdm", "U071NotAdm", "NegNotAdm")
STANDARD_FAMILIES = ADMITTED_FAMILIES + NOT_ADMITTED_FAMILIES

_SITEID = re.compile(r"[A-Za-z][A-Za-z0-9]{0,19}")


def validate_siteid(siteid: str) -> str:
    """Return the site id if it is a letter followed by up to 19 letters or digits."""
    if not isinstance(siteid, str) or not _SITEID.fullmatch(siteid):
        raise ValueError(
            f"invalid site id {siteid!r}: expected a letter followed by up to 19 letters or digits"
        )
    return siteid


@dataclass(frozen=True)
class Settings:
    """All parameters of one site run. Defaults reproduce the standard study."""

    siteid: str = "SITE1"
    race_data_available: bool = True
    icu_data_available: bool = True
    death_data_available: bool = True
    adjust_death_date: bool = False
    icd9_prefix: str = "DIAG|ICD9:"
    icd10_prefix: str = "DIAG|ICD10:"
    # Censor date used when a cohort definition has none; None is the day of the run.
    censor_date: dt.date | None = None
    # Visits (and feed stays) before this day are not read as admission evidence.
    eval_start_date: dt.date = dt.date(2019, 1, 1)
    # Band around the anchor test day in which an admission indexes a patient.
    admission_window: tuple[int, int] = (-7, 14)
    lookback_days: int = 365
    lab_lookback_days: int = 60
    severity_window: tuple[int, int] = (0, 30)
    log_shift: float = 0.5
    dead_codes: tuple[str, ...] = ("Y",)
    # Read positive and negative results from the fact's text value (code + lower-case result).
    tests_from_text_values: bool = False
    # Cut diagnosis codes after the first colon instead of removing the configured prefix.
    diagnosis_code_after_first_colon: bool = False
    # Count distinct patients (not race rows) in RaceByStandardCode.
    race_distinct_patients: bool = False
    # Disclosure control.
    blur: int = 0
    blur_method: str = "uniform"  # or "gaussian"
    mask_threshold: int = 10
    drop_small_rows: bool = True
    suppress_age_sex: bool = False
    mask_mean_age: bool = False
    replace_patient_num: bool = False
    secret: str | None = None
    # Take the standard quarterly cohorts instead of a table of definitions. The families besides PosAdm are added if
    # either release wants them.
    default_cohorts: bool = False
    extra_cohorts_shared: bool = False
    extra_cohorts_local: bool = False
    # Optional cap on the date spine (1000 keeps offsets 0..999).
    max_days: int | None = None
    # Standard severity rules: concept types and codes that make a member severe.
    severe_med_classes: tuple[str, ...] = ("SIANES", "SICARDIAC")
    severe_proc_groups: tuple[str, ...] = ("SupplementalOxygenSevere", "ECMO")
    blood_gas_loincs: tuple[str, ...] = ("2019-8", "2703-7")

    def __post_init__(self):
        validate_siteid(self.siteid)
        if self.censor_date is None:
            object.__setattr__(self, "censor_date", dt.date.today())
        if self.blur < 0 or self.mask_threshold < 0:
            raise ValueError("blur and mask_threshold must be non-negative")
        if self.blur_method not in ("uniform", "gaussian"):
            raise ValueError("blur_method must be 'uniform' or 'gaussian'")

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)
