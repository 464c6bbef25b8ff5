"""Session helpers: reading tables and locating the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import TABLES

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


# Tables whose rows get per-row work (validation, regular expressions, fan-out joins).
ROW_WORK_TABLES = ("ledger_rows", "bank_transactions", "chat_messages", "model_responses")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table arrives as many files and is already parallel; a table
    stored as one or two row groups would otherwise run its per-row work in
    one or two tasks. Rebalancing cuts the rows into parts of a bounded size,
    so a task's share does not grow with the table. Column pruning passes below
    the exchange, so only the columns a query reads are moved.
    """
    if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism:
        return df.hint("rebalance")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a folder, with its declared schema when known."""
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    df = reader.parquet(path)
    return spread(df) if name in ROW_WORK_TABLES else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage: a machine-local folder
    would leave each executor with its own part of a written table, so its
    absence is an error there. In local mode there is one machine, and a fresh
    temporary folder serves when nothing is set.
    """
    conf_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not conf_dir:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a shared folder when Spark runs on {master}")
        conf_dir = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set(CHECKPOINT_DIR_KEY, conf_dir)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/ledgerlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that what follows doesn't compute it again."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
