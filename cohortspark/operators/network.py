"""Shared releases side by side: several sites combined into a network, and one site's releases compared over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortspark.settings import MASKED

CELL = ("table_name", "cohort", "row_key", "measure")


def release_cells(name: str, table: DataFrame, key: list[str], counts: list[str]) -> DataFrame:
    """A released table as one row per count: table_name, cohort, row_key, measure and n.

    ``row_key`` joins the other key values by ``|`` in the order of the key; a missing value is empty.
    """
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key if k != "cohort"]
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("long").alias("n")) for c in counts)))
    return table.select(F.lit(name).alias("table_name"), "cohort", F.concat_ws("|", *parts).alias("row_key"), cells.alias("x")).select(
        "table_name", "cohort", "row_key", "x.*")


def combine_sites(cells: DataFrame, sites: int, dropping: list[str], threshold: int = 10) -> DataFrame:
    """Network totals with bounds, from the cells of all sites' shared tables.

    A masked count is at most ``threshold - 1``, and so is each count of a row that a site dropped from one of the
    tables in ``dropping``. In other tables a missing row means that the site has nobody there.
    """
    most = threshold - 1
    totals = cells.groupBy(*CELL).agg(
        F.count("*").alias("sites"), F.count_if(F.col("n") == MASKED).alias("masked_sites"),
        F.coalesce(F.sum(F.when(F.col("n") >= 0, F.col("n"))), F.lit(0)).cast("long").alias("low_count"))
    absent = F.when(F.col("table_name").isin(dropping), sites - F.col("sites")).otherwise(0)
    return totals.withColumn("high_count", (F.col("low_count") + most * (F.col("masked_sites") + absent)).cast("long"))


def pool_labs(labs: DataFrame) -> DataFrame:
    """Network mean and sample deviation of lab values per cohort, lab and day, from the sites' own statistics alone.

    The squares within each site and those between the sites' means and the network's add up to the squares of all values.
    """
    key = ["cohort", "loinc", "days_since_admission"]
    n, mean, dev = F.col("pts_all"), F.col("mean_value_all").cast("double"), F.col("stdev_value_all").cast("double")
    all_sites = Window.partitionBy(*key)
    centred = labs.select(*key, n.alias("n"), mean.alias("mean"), dev.alias("dev"),
                          (F.sum(n * mean).over(all_sites) / F.sum(n).over(all_sites)).alias("centre"))
    squares = F.sum(F.expr("(n - 1) * dev * dev + n * (mean - centre) * (mean - centre)"))
    return centred.groupBy(*key).agg(
        F.count("*").alias("sites"), F.sum("n").alias("pts_all"), F.round(F.first("centre"), 5).alias("mean_value_all"),
        F.round(F.sqrt(squares / F.greatest(F.sum("n") - 1, F.lit(1))), 5).alias("stdev_value_all"))


def small_differences(previous: DataFrame, new: DataFrame, threshold: int = 10) -> DataFrame:
    """Counts visible in two releases that differ by less than the masking threshold.

    Whoever holds both releases learns from such a count the size of a group that neither would have shown.
    """
    visible = lambda cells, name: cells.where(F.col("n") >= threshold).withColumnRenamed("n", name)
    both = visible(previous, "previous_count").join(visible(new, "new_count"), list(CELL))
    change = F.col("new_count") - F.col("previous_count")
    return both.withColumn("difference", change).where((F.abs("difference") > 0) & (F.abs("difference") < threshold))


def release_extent(name: str, local: DataFrame, shared: DataFrame, counts: list[str], threshold: int = 10) -> DataFrame:
    """Per cohort, the rows of an exact table and of its shared form, and the latter's visible and masked counts."""
    cells = F.array(*(F.col(c).cast("long") for c in counts))
    exact = local.select("cohort", F.lit(1).alias("l"), F.lit(0).alias("s"), F.lit(0).alias("v"), F.lit(0).alias("m"))
    masked = shared.select("cohort", F.lit(0).alias("l"), F.lit(1).alias("s"), F.size(F.filter(cells, lambda n: n >= threshold)).alias("v"),
                           F.size(F.filter(cells, lambda n: n == MASKED)).alias("m"))
    return exact.unionByName(masked).groupBy("cohort", F.lit(name).alias("table_name")).agg(
        F.sum("l").alias("local_rows"), F.sum("s").alias("shared_rows"), F.sum("v").alias("visible_cells"), F.sum("m").alias("masked_cells"))
