"""Reading the landed tables and choosing where jobs write.

Tables are Parquet files named ``<table>.parquet`` in one folder. Jobs that
write results put them in a fresh folder under the cluster's shared checkpoint
location (``spark.checkpoint.dir``), never on a machine-local path of a
cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "instruments",
    "weekly_bars",
    "hourly_bars",
    "bar_pages",
    "trade_ticks",
    "model_votes",
    "strategy_configs",
)


def use_utc(spark: SparkSession) -> None:
    """Weeks, hours and calendar years are UTC; make timestamps display as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Only a local-mode session without one gets its own temporary folder, since
    there every task runs on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="barwise-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach before running this job"
    )


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; the run owns everything under it."""
    return f"{shared_root(spark)}/barwise-runs/{job}/{uuid.uuid4().hex}"
