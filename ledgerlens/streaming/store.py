"""Batch-versioned Parquet stores behind ``foreachBatch`` sinks.

Every micro-batch writes under ``<root>/batch=<id>`` with overwrite, so a
batch replayed after a restart replaces its own earlier attempt and nothing
is doubled. Readers take, per key, the rows of the latest batch that wrote
that key. Old batches can be compacted away; nothing here deletes data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batches of a store with a ``batch`` column; empty before the first batch."""
    full = StructType(list(schema.fields) + [StructField("batch", LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the latest batch (for update-mode changelogs)."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return batches.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos", "batch")


def latest_groups(rows: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Rows of each key's latest version (a key re-emitted whole replaces its old rows)."""
    current = versions.groupBy(key).agg(F.max("batch").alias("batch"))
    return rows.join(current, [key, "batch"], "left_semi").drop("batch")
