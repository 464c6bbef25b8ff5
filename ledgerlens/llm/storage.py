"""Tables that a job writes to the cluster's shared folder and reads again.

Writing cuts the lineage: when an executor is lost, later steps read the files
instead of running everything before them once more.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back."""
    path = f"{run_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(names: list[str]) -> list[str]:
    """Column names as Spark reads them in expressions, so that a dot in a name is part of it."""
    return [f"`{name.replace('`', '``')}`" for name in names]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
