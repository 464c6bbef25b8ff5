"""Plan shape: no Cartesian products or nested-loop joins, no Python in the core jobs,
and no customer whose merchants meet in one task."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from ledgerlens.plans import jobs
from tests.conftest import SMALL

CORE = [
    "customer_summary",
    "monthly_summary",
    "category_summary",
    "monthly_breakup",
    "merchant_category_stats",
    "rank_merchants_by_category",
    "rank_merchants_by_month",
    "analysis_months",
    "insight_feed",
    "spends_analysis_report",
    "message_transaction_search",
    "extract_topic",
    "relevant_insights",
    "transaction_search_job",
    "distinct_values",
]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_no_pairs_and_no_python(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, SMALL))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


READ_BY_SEVERAL_BRANCHES = [
    "merchant_category_stats",
    "rank_merchants_by_category",
    "anomaly_insights",
    "budget_overview_report",
    "render_reports",
    "answer_fact_check",
]


@pytest.mark.parametrize("name", READ_BY_SEVERAL_BRANCHES)
def test_branches_do_not_type_the_ledger_again(spark, name):
    files = getattr(jobs, name)(spark, SMALL).inputFiles()
    assert files and not [f for f in files if "ledger_rows" in f or "bank_transactions" in f]


def hot_rollup(spark, merchants=6000):
    """One customer with far more merchants than all others, many of them with equal spend."""
    spend = F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 997 - 20).cast("decimal(18,2)")
    hot = spark.range(merchants).select(
        F.lit("hot").alias("customer_id"), F.lit("2025-01").alias("year_month"), F.lit("Expense").alias("transaction_type"),
        F.lit("Travel").alias("transaction_category"), F.concat(F.lit("m"), "id").alias("merchant_name"), spend.alias("amount"),
        F.lit(1).cast("long").alias("rows"),
    )
    few = hot.limit(5).withColumn("customer_id", F.lit("small"))
    return hot.unionByName(few).unionByName(few.withColumn("merchant_name", F.lit(None).cast("string")).limit(1))
