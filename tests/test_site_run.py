"""The whole site run: both releases saved and written as CSV, rerun from persisted stages."""

import datetime as dt
import functools
import gzip
import os

from pyspark.sql import functions as F

from cohortspark.operators import disclosure as D
from cohortspark.operators import patients as P
from cohortspark.plans import jobs
from cohortspark.plans import release as R
from cohortspark.plans.study import Study, describe
from cohortspark.settings import Settings
from cohortspark.sinks.files import save_tables, write_csv_parts
from cohortspark.sources.maps import with_prefix, without_prefix


def test_site_run_is_idempotent_and_resumable(spark, small):
    first = {(r.release, r.table_name): r.row_count for r in jobs.site_release_run(spark, small).collect()}
    assert len(first) == 20
    assert {t for _, t in first} == set(R.SHARED_NAMES) | set(R.LOCAL_NAMES)
    again = {(r.release, r.table_name): r.row_count for r in jobs.site_release_run(spark, small).collect()}
    assert again == first  # resumed from the finished stages, outputs replaced rather than appended
    local = {t: n for (rel, t), n in first.items() if rel == "local"}
    assert local["LocalPatientMapping"] <= local["LocalPatientSummary"]


def test_exported_csv_has_header_and_one_line_per_row(spark, small):
    files = {r.table_name: r for r in jobs.export_release_csv(spark, small).collect()}
    counts = {r.table_name: r.row_count for r in jobs.local_release(spark, small).collect()}
    counts.update({r.table_name: r.row_count for r in jobs.shared_release(spark, small).collect()})
    for name, r in files.items():
        assert r.line_count == counts[name] + 1, name
        assert r.header.startswith("siteid,")
    root = spark.conf.get("spark.checkpoint.dir")
    assert os.path.isdir(os.path.join(root, "export"))


def test_changed_input_gives_new_stages(spark, small, tmp_path):
    tables = tmp_path / "site"
    tables.mkdir()
    for name in os.listdir(small):
        if name != "observation_fact.parquet":
            os.symlink(os.path.join(small, name), tables / name)
    facts = spark.read.parquet(os.path.join(small, "observation_fact.parquet"))
    run = lambda: Study(spark, str(tables), stage_dir=str(tmp_path / "stages"), resume=True)
    facts.write.parquet(str(tables / "observation_fact.parquet"))
    first = run()
    assert first.tests.count() > 0
    assert run().fingerprint == first.fingerprint
    assert run().members.count() == first.members.count()
    facts.limit(0).write.mode("overwrite").parquet(str(tables / "observation_fact.parquet"))
    assert run().tests.count() == 0


def test_fact_store_from_a_folder_of_parts(spark, small, tmp_path):
    facts = spark.read.parquet(os.path.join(small, "observation_fact.parquet"))
    facts.repartition(3).write.parquet(str(tmp_path / "observation_fact.parquet"))
    parts = jobs.fact_stream_ingest(spark, str(tmp_path)).agg(F.sum("stored_facts")).first()[0]
    assert parts == jobs.fact_stream_ingest(spark, small).agg(F.sum("stored_facts")).first()[0] == facts.distinct().count()


def test_a_changed_cohort_step_is_told_apart():
    def made(text, **names):
        known = {"F": F, "__name__": "site_steps", **names}
        exec(text, known)
        return known["step"]

    def bound(days):
        return lambda study, members: members.where(F.col("days") < days)

    first = made("def step(study, members): return members.groupBy('patient_num').agg(F.min('day'))")
    texts = [describe((f,)) for f in (
        first, made("def step(study, members): return members.groupBy('patient_num').agg(F.max('day'))"),
        made("def step(study, members): return members.where(F.col('n') < LIMIT)", LIMIT=3),
        made("def step(study, members): return members.where(F.col('n') < LIMIT)", LIMIT=4),
        made("def helper(x): return x + 1\ndef step(study, members): return helper(members)"),
        made("def helper(x): return x + 2\ndef step(study, members): return helper(members)"),
        bound(3), bound(4), functools.partial(first, days=3), functools.partial(first, days=4))]
    assert len(set(texts)) == len(texts)
    again = made("def step(study, members): return members.groupBy('patient_num').agg(F.min('day'))")
    assert describe((again,)) == texts[0] and describe((bound(3),)) == texts[6]


def test_site_tables_give_the_same_study(spark, small):
    """Facts in two tables that overlap, and maps made from standard lists, change nothing."""
    plain = Study(spark, small, jobs.STANDARD)
    lab = without_prefix(spark.read.parquet(os.path.join(small, "lab_map.parquet")), "local_lab_code")
    facts = plain.facts
    split = Study(spark, small, jobs.STANDARD, tables={
        "observation_fact": [facts.where("patient_num % 3 > 0").distinct(), facts.where("patient_num % 3 < 2").distinct()],
        "lab_map": with_prefix(lab, "local_lab_code", "LAB:")})
    counts = lambda s: sorted(map(tuple, s.observations_untagged.groupBy("cohort", "concept_type").count().collect()))
    assert counts(split) == counts(plain)
    scans = plain.evidence._jdf.queryExecution().optimizedPlan().toString() + plain.admissions._jdf.queryExecution().optimizedPlan().toString()
    assert "observation_fact" not in scans


def test_without_a_censor_date_the_run_day_counts(spark, small):
    assert Settings().censor_date == dt.date.today()
    assert Settings(censor_date=dt.date(2021, 1, 1)).with_(blur=1).censor_date == dt.date(2021, 1, 1)
    open_ = spark.read.parquet(os.path.join(small, "cohort_definitions.parquet")).withColumn("source_data_updated_date", F.lit(None).cast("date"))
    study = Study(spark, small, tables={"cohort_definitions": open_})
    assert {r[0] for r in study.members.select("source_data_updated_date").distinct().collect()} == {dt.date.today()}


def test_sites_keep_their_own_tables_and_failures_change_none(spark, tmp_path):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    one = save_tables({"T": df}, "kept_one_", str(tmp_path), {"T": ["k"]})
    two = save_tables({"T": df.where("k = 1")}, "kept_two_", str(tmp_path))
    bad = df.select(F.raise_error(F.lit("made to fail")).cast("int").alias("k"), "v")
    try:
        save_tables({"T": df.where("k = 2"), "U": bad}, "kept_one_", str(tmp_path))
        raise AssertionError("no error")
    except Exception as error:
        assert "made to fail" in str(error)
    assert [r.k for r in spark.table(one["T"]).collect()] == [1, 2] and spark.table(two["T"]).count() == 1
    save_tables({"T": df.where("k = 2")}, "kept_one_", str(tmp_path))
    assert [r.k for r in spark.table(one["T"]).collect()] == [2]
    save_tables({"T": df.select("v")}, "kept_one_", str(tmp_path))
    assert spark.table(one["T"]).columns == ["v"]


def test_no_plan_shows_the_secret(spark):
    df = spark.createDataFrame([("a", 20), ("b", 30)], "cohort string, n long")
    for made in (D.blur_uniform(df, "T", ["cohort"], ["n"], 5, "made-up-secret"), D.blur_gaussian(df, "T", ["cohort"], ["n"], 5, "made-up-secret"),
                 D.study_ids(df.select(F.col("n").alias("patient_num")), "made-up-secret", True)):
        made.collect()
        assert "made-up-secret" not in made._jdf.queryExecution().toString()


def test_a_long_course_is_kept_and_sorted_as_spans(spark, tmp_path):
    """Days that all look alike take one row until the table that lists them is written, in order."""
    day = dt.date
    members = spark.createDataFrame([("C", n, day(2020, 1, 1), day(2025, 1, 1)) for n in range(40)],
                                    "cohort string, patient_num bigint, admission_date date, source_data_updated_date date")
    severe = spark.createDataFrame([("C", n, 1, day(2020, 1, 5)) for n in range(40)], "cohort string, patient_num bigint, severe int, severe_date date")
    dead = spark.createDataFrame([("C", 7, day(2021, 1, 1))], "cohort string, patient_num bigint, death_date date")
    stays = spark.createDataFrame([(n, day(2020, 1, 1), day(2020, 1, 3)) for n in range(40)] + [(7, day(2020, 1, 3), day(2020, 1, 9))],
                                  "patient_num bigint, admission_date date, discharge_date date")
    hosp = P.stay_days(members, stays, "admission_date", "discharge_date")
    icu = hosp.where("patient_num = 7 and calendar_date = '2020-01-02'")
    course = lambda panel: P.clinical_course(P.hospital_days(panel, hosp), icu)
    spans = course(P.patient_spans(members, severe, dead, hosp, icu))
    assert spans.count() == 39 * 3 + 6
    days, plain = P.span_days(spans), course(P.patient_days(members, severe, dead))
    assert days.columns == plain.columns and days.count() == 40 * 1828
    assert days.exceptAll(plain).isEmpty() and plain.exceptAll(days).isEmpty()
    key = ["cohort", "patient_num", "days_since_admission"]
    ordered = P.span_days(spans.repartitionByRange(5, *key).sortWithinPartitions(*key))
    assert write_csv_parts(ordered, str(tmp_path / "csv")) == 40 * 1828 + 1
    text = [line for part in sorted((tmp_path / "csv").glob("part-*")) for line in gzip.open(part, "rt").read().splitlines()]
    assert text[0] == ",".join(plain.columns) and len(text) == 40 * 1828 + 1
    numbers = [(int(x[1]), int(x[2])) for x in (line.split(",") for line in text[1:])]
    assert numbers == sorted(numbers)
