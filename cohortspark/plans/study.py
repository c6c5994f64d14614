"""A study: one warehouse snapshot, its maps, cohorts, observations and outcomes.

Each stage is built once, on first use, as a lazy DataFrame. With a stage
folder, stages that many outputs share (stays, members, observations,
outcomes) are written once as Parquet and read back: this cuts the lineage of
the twenty outputs, lets a stopped run resume from finished stages, and keeps a
lost executor from recomputing the whole study.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import os
import sys
import types
import uuid
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortspark.operators import cohorts as C
from cohortspark.operators import disclosure as D
from cohortspark.operators import events as E
from cohortspark.operators import observations as O
from cohortspark.operators import outcomes as V
from cohortspark.operators import patients as P
from cohortspark.operators import reports as A
from cohortspark.schemas import OBSERVATION_COLUMNS
from cohortspark.session import apply_required_conf, together, work_dir
from cohortspark.settings import Settings
from cohortspark.sources.maps import Maps, read_definitions, read_mappings
from cohortspark.sources.warehouse import read_table, union_tables

EXTENSIONS = ("other", "misc", "registries", "alladm")


class Study:
    """Lazily built stages of one site run.

    ``extensions`` adds cohorts after the standard ones, in order: ``"other"``
    (OtherAdm then OtherNotAdm, every remaining patient), ``"misc"`` (the
    registry cohort, replacing all others), ``"registries"`` (a cohort for each registry in
    ``registry_entries``, replacing all others and their definitions) and ``"alladm"`` (first admissions of
    young patients, overlapping the others). ``cohort_steps`` are a site's own
    cohort definitions, run in order after those: each takes the study and the
    members so far and returns all members (for example the members so far plus a
    new cohort of patients not yet assigned). ``stays_from`` picks the source of
    hospital and ICU stays: visit and fact codes, or the separate feeds;
    ``icu_from_location`` takes ICU stays from the unit recorded on each fact, and ``icu_units``, a list of units in
    ``local_code``, adds such stays to those from codes. ``tables`` holds tables that stand in for those of ``location``,
    by name: a site's own maps, definitions without dates, or several fact tables as a list.
    """

    def __init__(self, spark: SparkSession, location: str, settings: Settings | None = None,
                 extensions: tuple[str, ...] = (), stays_from: str = "codes",
                 stage_dir: str | None = None, resume: bool = False,
                 cohort_steps: tuple[Callable[["Study", DataFrame], DataFrame], ...] = (),
                 icu_from_location: bool = False, icu_units: DataFrame | None = None,
                 tables: dict[str, DataFrame | list[DataFrame]] | None = None):
        for ext in extensions:
            if ext not in EXTENSIONS:
                raise ValueError(f"unknown cohort extension {ext!r}")
        if stays_from not in ("codes", "feed"):
            raise ValueError("stays_from must be 'codes' or 'feed'")
        apply_required_conf(spark)
        self.spark = spark
        self.location = location
        self.settings = settings or Settings()
        self.extensions = tuple(extensions)
        self.stays_from = stays_from
        self.stage_dir = stage_dir or os.path.join(work_dir(spark), "stages", uuid.uuid4().hex)
        self.resume = resume
        self.cohort_steps = tuple(cohort_steps)
        self.icu_from_location = icu_from_location
        self.icu_units = icu_units
        self.tables = {name: union_tables(given if isinstance(given, list) else [given], name) for name, given in (tables or {}).items()}

    # ------------------------------------------------------------------ staging
    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write a shared stage once as Parquet and read it back.

        Every output that uses the stage then starts from a short plan over the
        written files (lineage cut, column pruning and filter pushdown on the
        re-read), a lost executor does not recompute the study, and a rerun with
        ``resume`` skips stages that finished with the same input files and options. Without an explicit stage folder a
        fresh one is taken under the session's shared work folder.
        """
        path = os.path.join(self.stage_dir, self.fingerprint if self.resume else "", name)
        done = os.path.join(path, "_SUCCESS")
        if not (self.resume and _exists(self.spark, done)):
            df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def manifest(self) -> dict[str, str]:
        """What the stages depend on: the library's code, the input files as they are now, all options, and the site's own
        cohort steps with everything that they refer to."""
        given = [*self.tables.values(), *([] if self.icu_units is None else [self.icu_units])]
        paths = [self.location, *sorted({path for df in given for path in df.inputFiles()})]
        files = (
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
            .agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")),
                 F.max("modificationTime"), F.sum("length")).first()
        )
        return {
            "library": library_version(), "location": self.location, "files": repr(tuple(files)), "settings": repr(self.settings),
            "options": repr((self.extensions, self.stays_from, self.icu_from_location)),
            "tables": repr([(name, df.semanticHash()) for name, df in sorted(self.tables.items())] + [df.semanticHash() for df in given]),
            "cohort_steps": describe(self.cohort_steps),
        }

    @cached_property
    def fingerprint(self) -> str:
        """Names the manifest, so that only stages of equal runs are reused."""
        return hashlib.sha256(repr(sorted(self.manifest.items())).encode()).hexdigest()[:24]

    # ------------------------------------------------------------------ inputs
    def table(self, name: str) -> DataFrame:
        """The table given for this name, else the one of the location."""
        return self.tables[name] if name in self.tables else read_table(self.spark, self.location, name)

    @cached_property
    def facts(self) -> DataFrame:
        return self.table("observation_fact")

    @cached_property
    def visits(self) -> DataFrame:
        return self.table("visit_dimension")

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patient_dimension")

    @cached_property
    def maps(self) -> Maps:
        """The conformed maps, written once since most steps join them."""
        read = read_mappings(self.spark, self.location, self.settings, *(self.tables.get(f"{name}_map") for name in ("code", "lab", "med", "proc")))
        return Maps(*together(lambda name: self.stage(f"{name}_map", getattr(read, name)), ("code", "lab", "med", "proc")))

    @cached_property
    def definitions(self) -> DataFrame:
        if "registries" in self.extensions:
            return self.stage("definitions", C.registry_definitions(self.table("registry_entries"), self.settings))
        return read_definitions(self.spark, self.location, self.settings, self.tables.get("cohort_definitions"))

    @cached_property
    def registry(self) -> DataFrame:
        return self.table("misc_registry")

    # ------------------------------------------------------------------ events
    @cached_property
    def evidence(self) -> DataFrame:
        """Facts that show tests, stays, sex or race, selected in one scan."""
        return self.stage("evidence", E.coded_evidence(self.facts, self.maps))

    @cached_property
    def tests(self) -> DataFrame:
        if self.settings.tests_from_text_values:
            return self.stage("tests", E.test_events_by_value(self.facts, self.maps))
        return self.stage("tests", E.test_events(self.evidence, self.maps))

    @cached_property
    def firsts(self) -> DataFrame:
        return E.first_tests(self.tests)

    @property
    def _extended(self) -> bool:
        return bool(set(self.extensions) & {"other", "alladm", "misc", "registries"})

    @cached_property
    def population(self) -> DataFrame | None:
        """Patients whose stays and deaths are extracted: the tested, or everyone for extended runs."""
        if self._extended:
            return None
        return self.tests.select("patient_num").distinct()

    @property
    def since(self) -> dt.date:
        if {"other", "registries"} & set(self.extensions):
            return min(self.settings.eval_start_date, dt.date(2016, 1, 1))
        return self.settings.eval_start_date

    @cached_property
    def admissions(self) -> DataFrame:
        if self.stays_from == "feed":
            feed = self.table("admission_feed")
            stays = E.stays_from_feed(feed, self.visits, self.maps, self.population, self.since,
                                      self.settings.censor_date, "admission")
        else:
            stays = E.admissions(self.visits, self.evidence, self.maps, self.population, self.since)
        return self.stage("admissions", stays)

    @cached_property
    def icu_stays(self) -> DataFrame:
        if self.stays_from == "feed":
            feed = self.table("icu_feed")
            stays = E.stays_from_feed(feed, self.visits, self.maps, self.population, self.since,
                                      self.settings.censor_date, "icu")
            if not self.settings.icu_data_available:
                stays = stays.limit(0)
        elif self.icu_from_location:
            stays = E.icu_stays_by_location(self.facts, self.visits, self.maps, self.population, self.since)
            if not self.settings.icu_data_available:
                stays = stays.limit(0)
        else:
            stays = E.icu_stays(self.visits, self.evidence, self.maps, self.population, self.since, self.settings)
            if self.icu_units is not None and self.settings.icu_data_available:
                by_unit = E.icu_stays_by_location(self.facts, self.visits, self.maps, self.population, self.since, self.icu_units)
                stays = stays.unionByName(by_unit).distinct()
        return self.stage("icu_stays", stays)

    @cached_property
    def deaths(self) -> DataFrame:
        return E.deaths(self.patients, self.population, self.settings)

    # ------------------------------------------------------------------ cohorts
    @cached_property
    def standard_members(self) -> DataFrame:
        return C.standard_cohorts(self.firsts, self.admissions, self.definitions, self.settings)

    @cached_property
    def members(self) -> DataFrame:
        if "misc" in self.extensions:
            members = C.cohort_registry(self.registry, self.definitions, None, self.settings)
        elif "registries" in self.extensions:
            members = C.cohort_registries(self.table("registry_entries"), self.settings)
        else:
            members = self.standard_members
        if "other" in self.extensions:
            # Each step excludes the patients assigned before it, so the order matters.
            staged = self.stage("members_standard", members)
            other_adm = self.stage("members_other_adm", C.cohort_other_admitted(
                self.admissions, staged, self.definitions, self.settings))
            so_far = C.union_members(staged, other_adm)
            other_not = C.cohort_other_not_admitted(self.visits, so_far, self.definitions, self.settings)
            members = C.union_members(so_far, other_not)
        if "alladm" in self.extensions:
            young = C.cohort_all_admitted(self.admissions, self.patients, self.definitions, self.settings)
            members = C.union_members(members, young)
        for step in self.cohort_steps:
            # A site's own cohort: the step sees the study and the members so far and returns all members.
            members = C.union_members(step(self, members))
        return self.stage("members", members)

    # ------------------------------------------------------------------ observations
    @cached_property
    def obs_tests(self) -> DataFrame:
        return O.obs_tests(self.members, self.tests)

    @cached_property
    def obs_registry(self) -> DataFrame:
        if "registries" in self.extensions:
            # Members have the dates of their own registry, not of others that they are in.
            entries = self.table("registry_entries").select(
                F.col("registry").alias("cohort"), "patient_num", F.col("entry_date").alias("misc_date"))
            own = entries.select("cohort", "patient_num", F.col("misc_date").alias("calendar_date"))
            return O.obs_registry(self.members, entries).join(own, own.columns, "left_semi").select(*OBSERVATION_COLUMNS)
        return O.obs_registry(self.members, self.registry)

    @cached_property
    def member_facts(self) -> DataFrame:
        """Relevant facts of member patients in their widest window, written once: all kinds derive from that copy."""
        return self.stage("member_facts", O.member_facts(self.members, self.facts, self.maps, self.settings))

    @cached_property
    def obs_icd9(self) -> DataFrame:
        return O.diagnoses_from(self.member_facts, self.settings.icd9_prefix, "DIAG-ICD9", self.settings)

    @cached_property
    def obs_icd10(self) -> DataFrame:
        return O.diagnoses_from(self.member_facts, self.settings.icd10_prefix, "DIAG-ICD10", self.settings)

    @cached_property
    def obs_medications(self) -> DataFrame:
        return O.medications_from(self.member_facts, self.maps, self.settings)

    @cached_property
    def obs_labs(self) -> DataFrame:
        return O.labs_from(self.member_facts, self.maps, self.settings)

    @cached_property
    def obs_procedures(self) -> DataFrame:
        return O.procedures_from(self.member_facts, self.maps, self.settings)

    @cached_property
    def obs_severe_labs(self) -> DataFrame:
        return O.obs_severe_labs(self.obs_labs, self.settings)

    @cached_property
    def obs_severe_diagnoses(self) -> DataFrame:
        return O.obs_severe_diagnoses(self.obs_icd9.unionByName(self.obs_icd10))

    @cached_property
    def observations_untagged(self) -> DataFrame:
        """All observation kinds of all members, before the severe flag.

        Diagnosis, medication and procedure days share one de-duplication, and
        the severe kinds derive from them and from the lab days in the same job.
        """
        presence = O.code_presence(self.member_facts, self.maps, self.settings)
        labs = self.obs_labs
        severe_diag = O.obs_severe_diagnoses(
            presence.filter(F.col("concept_type").isin("DIAG-ICD9", "DIAG-ICD10")))
        return self.stage("observations", O.union_observations(
            self.obs_tests, self.obs_registry, presence, labs, O.obs_severe_labs(labs, self.settings),
            severe_diag))

    # ------------------------------------------------------------------ outcomes
    @cached_property
    def severity(self) -> DataFrame:
        return self.stage("severity", V.severity(self.members, self.observations_untagged, self.settings))

    @cached_property
    def observations(self) -> DataFrame:
        """The long observation table tagged with each member's ever-severe flag."""
        return O.tag_severe(self.observations_untagged, self.severity)

    @cached_property
    def death_dates(self) -> DataFrame:
        return self.stage("death_dates", V.death_dates(
            self.members, self.deaths, self.severity, self.observations_untagged,
            adjust=self.settings.adjust_death_date))

    # ------------------------------------------------------------------ patient tables
    @cached_property
    def hosp_days(self) -> DataFrame:
        return self.stage("hosp_days", P.stay_days(self.members, self.admissions, "admission_date",
                                                   "discharge_date"))

    @cached_property
    def icu_in_hosp_days(self) -> DataFrame:
        icu = P.stay_days(self.members, self.icu_stays, "icu_start_date", "icu_end_date")
        return self.stage("icu_days", P.icu_hospital_days(self.hosp_days, icu))

    @cached_property
    def panel(self) -> DataFrame:
        return P.patient_days(self.members, self.severity, self.death_dates, self.settings)

    @cached_property
    def hospital_panel(self) -> DataFrame:
        return self.course.drop("in_icu")

    @cached_property
    def course_spans(self) -> DataFrame:
        """The members' clinical course as spans of days with the same flags."""
        spans = P.patient_spans(self.members, self.severity, self.death_dates, self.hosp_days, self.icu_in_hosp_days, self.settings)
        return self.stage("course_spans", P.clinical_course(P.hospital_days(spans, self.hosp_days), self.icu_in_hosp_days, self.settings))

    @cached_property
    def course(self) -> DataFrame:
        """LocalPatientClinicalCourse columns (without the site id), before empty days are dropped."""
        return P.span_days(self.course_spans)

    @cached_property
    def first_icu(self) -> DataFrame:
        return P.first_icu(self.members, self.icu_in_hosp_days, self.settings)

    @cached_property
    def age_bands(self) -> DataFrame:
        return P.age_bands(self.members, self.patients)

    @cached_property
    def sex(self) -> DataFrame:
        return P.resolve_sex(self.patients, self.evidence, self.maps, self.members)

    @cached_property
    def discharge(self) -> DataFrame:
        return P.discharge_status(self.members, self.admissions)

    @cached_property
    def summary(self) -> DataFrame:
        return self.stage("summary", P.patient_summary(
            self.members, self.discharge, self.severity, self.first_icu, self.death_dates,
            self.age_bands, self.sex, self.settings))

    @cached_property
    def study_ids(self) -> DataFrame:
        """The study number of each patient in the local release."""
        released = D.keep_local_cohorts(self.summary, self.definitions)
        return self.stage("study_ids", D.study_ids(released, self.settings.secret, self.settings.replace_patient_num))

    @cached_property
    def race(self) -> DataFrame:
        return self.stage("race", P.patient_race(self.members, self.patients, self.evidence, self.maps,
                                                 self.settings))

    @cached_property
    def spine(self) -> DataFrame:
        return P.date_spine(self.members, self.settings.max_days)

    # ------------------------------------------------------------------ aggregates
    @cached_property
    def cumulative_icu(self) -> DataFrame:
        return A.cumulative_icu(self.spine, self.summary)

    @cached_property
    def daily_counts(self) -> DataFrame:
        return A.daily_counts(self.spine, self.course_spans, self.cumulative_icu, self.settings)

    @cached_property
    def clinical_course_counts(self) -> DataFrame:
        return A.clinical_course_counts(self.course_spans, self.severity, self.settings)

    @cached_property
    def age_sex(self) -> DataFrame:
        return A.age_sex(self.summary)

    @cached_property
    def lab_stats(self) -> DataFrame:
        return A.lab_stats(self.observations)

    @cached_property
    def concept_windows(self) -> DataFrame:
        return A.concept_windows(self.observations)

    @cached_property
    def diag_proc_med(self) -> DataFrame:
        return A.diag_proc_med(self.concept_windows)

    @cached_property
    def race_by_local_code(self) -> DataFrame:
        return A.race_by_local_code(self.race, self.severity)

    @cached_property
    def race_by_standard_code(self) -> DataFrame:
        return A.race_by_standard_code(self.race, self.severity, self.settings.race_distinct_patients)


def library_version() -> str:
    """A digest of the library's source files."""
    root = Path(__file__).parent.parent
    digest = hashlib.sha256()
    for path in sorted(root.rglob("*.py")):
        digest.update(str(path.relative_to(root)).encode() + b"\0" + path.read_bytes())
    return digest.hexdigest()[:24]


def describe(value: object, home: str | None = None, seen: tuple[int, ...] = ()) -> str:
    """Text that changes whenever a value, or for a function anything that it refers to, changes.

    A function is described by its code, defaults, closure and the globals that it names. Those of its own module
    (``home``) are followed in turn, those of other modules stand for themselves with the module's source. What has no
    lasting description gives its address, so that stages are rather built again than wrongly reused.
    """
    if id(value) in seen:
        return "above"
    if isinstance(value, (types.FunctionType, type)):
        home = home or value.__module__
        if value.__module__ != home:
            return repr((value.__qualname__, _source(value.__module__)))
    inner = lambda *x: repr([describe(v, home, (*seen, id(value))) for v in x])
    if isinstance(value, types.CodeType):
        return repr((value.co_code.hex(), value.co_names, value.co_varnames, inner(*value.co_consts)))
    if isinstance(value, types.FunctionType):
        named = [(n, inner(value.__globals__[n])) for n in sorted(_names(value.__code__)) if n in value.__globals__]
        closure = [c.cell_contents for c in value.__closure__ or ()]
        return repr((inner(value.__code__, value.__defaults__, value.__kwdefaults__, *closure), named))
    if isinstance(value, type):
        return repr((value.__qualname__, [(k, inner(v)) for k, v in sorted(vars(value).items()) if not k.startswith("__") or callable(v)]))
    if isinstance(value, types.ModuleType):
        return _source(value.__name__)
    if isinstance(value, functools.partial):
        return inner("partial", value.func, value.args, value.keywords)
    if isinstance(value, types.MethodType):
        return inner(value.__func__, value.__self__)
    if isinstance(value, DataFrame):
        return f"table {value.semanticHash()}"
    if isinstance(value, dict):
        return inner("dict", *(x for item in value.items() for x in item))
    if isinstance(value, (list, tuple)):
        return inner(*value)
    if isinstance(value, (set, frozenset)):
        return repr(sorted(inner(v) for v in value))
    if hasattr(value, "__dict__") and type(value).__repr__ is object.__repr__:
        return inner(type(value), vars(value))
    return repr(value)


@functools.cache
def _source(module: str) -> str:
    """A module's name with a digest of its source, if it has any."""
    path = getattr(sys.modules.get(module), "__file__", None)
    return f"{module} {hashlib.sha256(Path(path).read_bytes()).hexdigest() if path and os.path.isfile(path) else ''}"


def _names(code: types.CodeType) -> set[str]:
    """All names that a function and those within it look up."""
    return set(code.co_names).union(*(_names(c) for c in code.co_consts if isinstance(c, types.CodeType)))


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a file exists, asked through the session's file sources (any file system scheme)."""
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except AnalysisException:
        return False
