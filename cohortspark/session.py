"""Session setup and the shared work folder for persisted stages and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
#: Jobs that one session runs side by side.
JOBS_AT_ONCE = 6

# Settings a site run relies on: adaptive execution sizes shuffles and splits
# skewed joins at run time, a fixed time zone makes day cuts deterministic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unions of identically partitioned inputs that later feed a join can trip an
    # internal partitioning check when a shuffle is reused; keep unions unpartitioned.
    "spark.sql.unionOutputPartitioning": "false",
}

# Runtime SQL settings every study needs, applied to whatever session it is given.
REQUIRED_SQL_CONF = {
    "spark.sql.unionOutputPartitioning": "false",
}


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the study plans rely on (idempotent)."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def build_session(master: str | None = None, app_name: str = "cohortspark", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def together(job: Callable[..., T], *columns: Iterable) -> list[T]:
    """Run a job for each item at once, a few at a time: small jobs that don't need each other then share the cluster."""
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return list(pool.map(job, *columns))


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, persisted stages and written outputs.

    This is the folder the cluster names in ``spark.checkpoint.dir``. Only when
    the setting is absent and the session runs in local mode (tests, a laptop)
    is a fresh temporary folder created and recorded in the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: a cluster run needs a shared folder for its stages"
            )
        path = tempfile.mkdtemp(prefix="cohortspark-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write a table once below the shared work folder and read it back: its lineage is cut and its size known."""
    path = os.path.join(work_dir(df.sparkSession), "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
