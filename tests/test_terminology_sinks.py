"""Terminology expansion, the lab-map report, data-quality counts, sinks and the streaming ingest."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortspark.operators import quality as Q
from cohortspark.operators import terminology as T
from cohortspark.sinks import files as S
from cohortspark.streaming.ingest import ingest_facts, ingest_summary

CONCEPTS = "concept_path string, concept_cd string, name_char string"


def concept_tree(spark):
    # A small invented hierarchy: each root has a child, a grandchild, an unused code and a folder with no code.
    rows = [
        ("\\Medications\\", None, "Medications"),
        ("\\Medications\\ATC:C09AA01\\", "ATC:C09AA01", "enalapril"),
        ("\\Medications\\ATC:C09AA01\\LOCAL:ACEI\\", "LOCAL:ACEI", "local acei"),
        ("\\Medications\\ATC:C09AA01\\LOCAL:ACEI\\LOCAL:ACEI_2\\", "LOCAL:ACEI_2", "grandchild"),
        ("\\Medications\\ATC:C09AA01\\LOCAL:UNUSED\\", "LOCAL:UNUSED", "never used"),
        ("\\Other\\ATC:C09AA01\\LOCAL:ELSEWHERE\\", "LOCAL:ELSEWHERE", "not under the root"),
        ("\\Lab\\SARS-CoV-2\\Positive\\", None, "pos folder"),
        ("\\Lab\\SARS-CoV-2\\Positive\\LAB:P1\\", "LAB:P1", "p1"),
        ("\\Lab\\SARS-CoV-2\\Negative\\LAB:N1\\", "LAB:N1", "n1"),
        ("\\Lab\\SARS_CoV_2\\Positive\\LAB:P2\\", "LAB:P2", "underscores are literal"),
        ("\\Lab\\Chem\\LAB:CREAT\\", "LAB:CREAT", "Creatinine"),
        ("\\Lab\\Chem\\LAB:CREAT\\LAB:CREAT_POC\\", "LAB:CREAT_POC", "creatinine, point of care"),
        ("\\Lab\\Other\\LAB:CREAT\\", "LAB:CREAT", "A creatinine"),
    ]
    return spark.createDataFrame(rows, CONCEPTS)


def test_codes_under_path_adds_only_new_pairs(spark):
    code_map = spark.createDataFrame([("covidpos", "LAB:P1"), ("covidpos", "LAB:P1"), ("icu_inout_cd", "ICU")],
                                     "code string, local_code string")
    got = sorted(tuple(r) for r in T.codes_under_path(concept_tree(spark), code_map).collect())
    assert got == [("covidneg", "LAB:N1"), ("covidpos", "LAB:P1"), ("icu_inout_cd", "ICU")]


def test_expand_med_map_needs_root_and_use(spark):
    med = spark.createDataFrame([("ACEI", "ATC", "ATC:C09AA01"), ("ACEI", "ATC", "ATC:C09AA01")],
                                "med_class string, code_type string, local_med_code string")
    facts = spark.createDataFrame([("LOCAL:ACEI",), ("LOCAL:ACEI_2",), ("LOCAL:ELSEWHERE",)], "concept_cd string")
    got = sorted(tuple(r) for r in T.expand_med_map(med, concept_tree(spark), facts).collect())
    assert got == [("ACEI", "ATC", "ATC:C09AA01"), ("ACEI", "Expand", "LOCAL:ACEI"),
                   ("ACEI", "Expand", "LOCAL:ACEI_2")]


def test_expand_lab_map_and_names(spark):
    lab = spark.createDataFrame([("2160-0", "mg/dL", "creatinine", 1.0, "LAB:CREAT", "mg/dL", None)],
                                "std_loinc string, std_lab_units string, std_lab_name string, scale_factor double, "
                                "local_lab_code string, local_lab_units string, local_lab_name string")
    got = sorted(r.local_lab_code for r in T.expand_lab_map(lab, concept_tree(spark)).collect())
    assert got == ["LAB:CREAT", "LAB:CREAT_POC"]
    (named,) = T.name_labs(lab, concept_tree(spark)).collect()
    assert named.local_lab_name == "A creatinine"  # smallest of the code's two names


def test_lab_map_report_verdicts(spark):
    lab = spark.createDataFrame([
        ("L1", "u", "one", 1.0, "LAB:A", "mg", "a"),
        ("L1", "u", "one", 1.0, "LAB:A", "g", "a"),
        ("L2", "u", "two", 1.0, "LAB:B", "mg", None),
    ], "std_loinc string, std_lab_units string, std_lab_name string, scale_factor double, "
       "local_lab_code string, local_lab_units string, local_lab_name string")
    facts = spark.createDataFrame([
        ("LAB:A", "mg", Decimal("1"), dt.datetime(2020, 1, 1)),
        ("LAB:A", "", Decimal("3"), dt.datetime(2020, 1, 1)),
        ("LAB:A", None, Decimal("5"), dt.datetime(2020, 1, 1)),
        ("LAB:A", "mg", Decimal("9"), dt.datetime(2018, 1, 1)),
    ], "concept_cd string, units_cd string, nval_num decimal(18,5), start_date timestamp_ntz")
    profile = T.lab_unit_profile(facts, lab)
    rows = {(r.local_lab_code, r.local_lab_units): r for r in T.lab_map_report(lab, profile).collect()}
    assert rows[("LAB:A", "mg")].notes == "matched" and rows[("LAB:A", "mg")].num_facts == 1
    assert rows[("LAB:A", "g")].notes == "unit not in data"
    assert rows[("LAB:B", "mg")].notes == "code not in data" and rows[("LAB:B", "mg")].local_lab_name == "((missing))"
    unmapped = rows[("LAB:A", "DEFAULT")]
    assert unmapped.notes == "unit in data but unmapped" and unmapped.num_facts == 2 and unmapped.scale_factor == 0
    assert unmapped.mean_value == 4.0
    codes = T.lab_codes(T.lab_map_report(lab, profile)).collect()
    assert all("," not in (r.local_lab_name or "") for r in codes)


def test_constraint_counts(spark):
    visits = spark.createDataFrame([
        (1, 10, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 1)),
        (2, 10, dt.datetime(2020, 1, 2), dt.datetime(2020, 1, 3)),
        (2, 11, None, None),
    ], "patient_num bigint, encounter_num bigint, start_date timestamp_ntz, end_date timestamp_ntz")
    rows = {r.rule: r.violations for r in Q.check_constraints(
        visits, "visit_dimension", {"duplicate_key": ["encounter_num", "patient_num"],
                                    "duplicate_encounter": ["encounter_num"]},
        ["encounter_num", "patient_num", "start_date"], ("start_date", "end_date")).collect()}
    assert rows == {"duplicate_key": 0, "duplicate_encounter": 1, "null_encounter_num": 0, "null_patient_num": 0,
                    "null_start_date": 1, "end_before_start": 1}


def test_csv_lines_dense_and_ordered(spark):
    df = spark.createDataFrame([(i % 7, 100 - i, dt.date(2020, 1, 1) + dt.timedelta(i), Decimal("1.5"), None)
                                for i in range(100)], "a int, b int, d date, v decimal(18,5), s string")
    lines = S.csv_lines(df.repartition(5), ["a", "b"]).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(101))
    assert lines[0].line == "a,b,d,v,s"
    body = [r.line.split(",") for r in lines[1:]]
    assert [(int(x[0]), int(x[1])) for x in body] == sorted((int(x[0]), int(x[1])) for x in body)
    assert body[0][3] == "1.50000" and body[0][4] == "" and len(body[0][2]) == 10


def test_csv_line_numbers_on_many_rows(spark):
    # Uneven keys, so that two samples give different range bounds.
    df = spark.range(250_000).select((F.col("id") * F.col("id") % 1_000_003).alias("a"), "id").repartition(9)
    lines = S.csv_lines(df, ["a", "id"]).where("line_no > 0")
    last = lines.agg(F.count("*"), F.countDistinct("line_no"), F.max("line_no")).first()
    assert tuple(last) == (250_000,) * 3
    pairs = lines.select("line_no", F.split("line", ",")[0].cast("long").alias("a")).orderBy("line_no").toPandas()
    assert pairs["a"].is_monotonic_increasing


def test_write_csv_and_save_tables_round_trip(spark):
    out = tempfile.mkdtemp(prefix="sink-")
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    n = S.write_csv(df, ["k"], os.path.join(out, "t"))
    text = spark.read.text(os.path.join(out, "t")).collect()
    assert n == 4 and [r.value for r in text] == ["k,v", "1,a", "2,b", "3,c"]
    for _ in range(2):
        saved = S.save_tables({"Demo": df}, "release_", os.path.join(out, "tables"))
    assert saved == {"Demo": "release_demo"} and spark.table("release_demo").count() == 3


def test_one_csv_file_leaves_earlier_steps_in_their_tasks(spark, tmp_path):
    df = spark.range(0, 8, 1, 4).select("id", F.spark_partition_id().alias("task"))
    assert S.write_csv(df, ["id"], str(tmp_path / "one")) == 9
    (part,) = (tmp_path / "one").glob("part-*")
    lines = part.read_text().splitlines()
    assert lines[0] == "id,task" and [line.split(",")[0] for line in lines[1:]] == list("01234567")
    assert len({line.split(",")[1] for line in lines[1:]}) == 4


def write_file(df, path):
    """One Parquet file (not a folder), as the fact tables are delivered."""
    pq.write_table(df.toArrow(), path)


def test_stream_ingest_is_exactly_once_across_restarts(spark):
    src = tempfile.mkdtemp(prefix="facts-")
    store = tempfile.mkdtemp(prefix="store-")
    rows = [(1, 1, "A", "@", dt.datetime(2020, 1, 1), "@", 1, None, None, None, None, None, None,
             dt.datetime(2020, 2, 1), "S")]
    schema = ("encounter_num bigint, patient_num bigint, concept_cd string, provider_id string, "
              "start_date timestamp_ntz, modifier_cd string, instance_num bigint, valtype_cd string, "
              "tval_char string, nval_num decimal(18,5), units_cd string, end_date timestamp_ntz, "
              "location_cd string, import_date timestamp_ntz, sourcesystem_cd string")
    bad = [(1, None, "A", "@", dt.datetime(2020, 1, 1), "@", 1, None, None, None, None, None, None,
            dt.datetime(2020, 2, 1), "S")]
    write_file(spark.createDataFrame(rows * 2 + bad, schema), os.path.join(src, "part1.parquet"))
    s1, q1 = ingest_facts(spark, src, store)
    first = sorted(tuple(r) for r in ingest_summary(spark, s1, q1).collect())
    s2, q2 = ingest_facts(spark, src, store)  # restart with no new input
    assert sorted(tuple(r) for r in ingest_summary(spark, s2, q2).collect()) == first == [("A", 1, 1)]
    late = [(2, 1, "A", "@", dt.datetime(2020, 1, 1), "@", 1, None, None, None, None, None, None,
             dt.datetime(2021, 6, 1), "S")]
    write_file(spark.createDataFrame(rows + late, schema), os.path.join(src, "part2.parquet"))
    s3, q3 = ingest_facts(spark, src, store)
    assert sorted(tuple(r) for r in ingest_summary(spark, s3, q3).collect()) == [("A", 2, 1)]
    assert spark.read.parquet(s3).filter(F.col("encounter_num") == 2).count() == 1
