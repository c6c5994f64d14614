"""Sinks: ordered tables, numbered CSV text lines, CSV files and saved tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from cohortspark.session import together, work_dir


def _text(df: DataFrame, col: str) -> F.Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        s = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    else:
        s = c.cast("string")  # dates as YYYY-MM-DD, without the cost of a format; decimals in plain notation at their scale
    return F.coalesce(s, F.lit(""))


def render_line(df: DataFrame) -> F.Column:
    """Row values comma-joined, unquoted, NULL as empty, dates as YYYY-MM-DD, decimals at their scale."""
    return F.concat_ws(",", *[_text(df, c) for c in df.columns])


def number_rows(df: DataFrame, key: list[str], start: int = 1, parts: int | None = None) -> DataFrame:
    """Dense, unique row numbers in key order without a single-task window.

    Rows are range-partitioned on the key, numbered within each range (a window
    over one range at a time) and shifted by the sizes of the ranges before them,
    taken from a table with one row per range. Range bounds come from samples and
    differ between two evaluations, so the rows are written once with their range
    and all numbers derive from that copy.
    """
    spark = df.sparkSession
    n_parts = parts or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = os.path.join(work_dir(spark), "numbered", uuid.uuid4().hex)
    df.repartitionByRange(n_parts, *key).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*key))
    numbered = ranged.withColumn("_local", local).join(F.broadcast(offsets), "_range")
    return numbered.withColumn("line_no", (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long")) \
        .drop("_range", "_local", "_offset")


def csv_lines(df: DataFrame, key: list[str]) -> DataFrame:
    """(line_no, line): the header at line 0, then the rows in ascending key order."""
    spark = df.sparkSession
    header = spark.createDataFrame([(0, ",".join(df.columns))], "line_no bigint, line string")
    body = number_rows(df.select(*df.columns, render_line(df).alias("_line")), key)
    return header.unionByName(body.select("line_no", F.col("_line").alias("line")))


def write_csv(df: DataFrame, key: list[str], path: str, single_file: bool = True) -> int:
    """Write one sorted CSV text with a header; returns the number of lines.

    Aggregates and reports are single files. Tables that grow with the patients are
    written by ``write_csv_parts``, so no single task has to write one whole.
    """
    if not single_file:
        return write_csv_parts(df.orderBy(*key), path)
    header = _header(df).select(F.lit(0).alias("_rank"), "line", *(F.lit(None).cast(df.schema[k].dataType).alias(k) for k in key))
    lines = header.unionByName(df.select(F.lit(1).alias("_rank"), render_line(df).alias("line"), *key))
    # A shuffle, since to coalesce would also put the steps before into the one task.
    return _write_lines(lines.repartition(1).sortWithinPartitions("_rank", *key).select("line"), path)


def write_csv_parts(ordered: DataFrame, path: str) -> int:
    """Write a sorted table as the gzipped parts of one CSV text; returns the number of lines.

    Part order is line order; the first part is the header.
    """
    return _write_lines(_header(ordered).union(ordered.select(render_line(ordered))), path, compression="gzip")


def _header(df: DataFrame) -> DataFrame:
    """The line of a table's column names."""
    return df.sparkSession.range(0, 1, 1, 1).select(F.lit(",".join(df.columns)).alias("line"))


def _write_lines(lines: DataFrame, path: str, **options: str) -> int:
    written = Observation()
    lines.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").text(path, **options)
    return written.get["n"]


def save_tables(tables: dict[str, DataFrame], prefix: str, location: str | None = None,
                keys: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Replace persistent tables named prefix + lower-case output name; returns name -> table.

    All tables are first written to a new folder below ``location`` (by default the shared work folder) and their rows
    counted; a number other than that of the rows written is an error. Only then are the names pointed at the new files, so
    a run that fails leaves the tables of the run before. Earlier files stay for whoever still reads them. Tables with
    a key in ``keys`` are stored in its order.
    """
    run = os.path.join(location or os.path.join(work_dir(next(iter(tables.values())).sparkSession), "tables"), uuid.uuid4().hex) if tables else ""

    def write(name: str, df: DataFrame) -> None:
        written = Observation()
        ordered = df.orderBy(*keys[name]) if keys and name in keys else df
        ordered.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(os.path.join(run, name))
        found = df.sparkSession.read.schema(df.schema).parquet(os.path.join(run, name)).count()
        if found != written.get["n"]:
            raise RuntimeError(f"{name} holds {found} rows, {written.get['n']} were written")

    together(write, tables, tables.values())
    return {name: _publish(df, f"{prefix}{name.lower()}", os.path.join(run, name)) for name, df in tables.items()}


def _publish(df: DataFrame, table: str, path: str) -> str:
    """Point a table at new files: by its location alone if it has the same columns, else by making it anew."""
    catalog, spark = df.sparkSession.catalog, df.sparkSession
    columns = [(f.name, f.dataType) for f in df.schema]
    if catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema] == columns:
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
        catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        catalog.createTable(table, path, "parquet", df.schema)
    return table
