"""Idempotent upserts of new ledger batches into the stored monthly summary.

The store keeps exact (unrounded) income and expense sums per customer,
month and batch, one folder per batch id. Applying a batch overwrites only
that batch's folder, so re-applying it after a stop leaves the store as
after one application, and no other rows are rewritten. The monthly summary
is read by summing a customer-month's contributions and rounding once, so
rounded values are never added together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import r1, sum_if
from ledgerlens.operators.summaries import is_expense, is_income
from ledgerlens.schema import MONEY


def batch_contribution(ledger: DataFrame) -> DataFrame:
    """Exact income and expense sums per customer-month of one batch of L rows."""
    return (
        ledger.where(F.col("year_month").isNotNull())
        .groupBy("customer_id", "year_month")
        .agg(
            sum_if(is_income(), F.col("transaction_amount")).alias("income_exact"),
            sum_if(is_expense(), F.col("transaction_amount")).alias("expense_exact"),
        )
    )


def apply_batch(ledger_batch: DataFrame, store_path: str, batch_id: str) -> None:
    """Upsert one batch: write its contributions under its own id (overwriting a retry)."""
    batch_contribution(ledger_batch).write.mode("overwrite").parquet(
        os.path.join(store_path, f"batch={batch_id}")
    )


def read_monthly_summary(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored monthly summary: contributions summed per customer-month, rounded once."""
    parts = spark.read.parquet(store_path)
    m = parts.groupBy("customer_id", "year_month").agg(
        r1(F.sum("income_exact")).alias("income"), r1(F.sum("expense_exact")).alias("expense")
    )
    return m.select(
        "customer_id",
        "year_month",
        "income",
        "expense",
        (F.col("income") - F.col("expense")).cast(MONEY).alias("savings_surplus_deficit"),
    )


def touched_rows(spark: SparkSession, store_path: str, ledger_batch: DataFrame) -> DataFrame:
    """Rows of the stored summary that a batch touches (for auditing an upsert)."""
    keys = batch_contribution(ledger_batch).select("customer_id", "year_month")
    return read_monthly_summary(spark, store_path).join(keys, ["customer_id", "year_month"], "left_semi")
