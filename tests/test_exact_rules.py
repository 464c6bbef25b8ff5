"""Cases that once gave wrong rows: ties, texts after JSON, dates without separators, empty months."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.insights import anomaly_insights
from ledgerlens.operators.summaries import ledger_rollup
from ledgerlens.plans import jobs
from tests.conftest import ODD, SMALL
from tests.compare import assert_same_rows
from ledgerlens.operators import insights


def _ledger(spark, amounts):
    day = datetime.date(2025, 3, 1)
    rows = [("1", day, "2025-03", "Expense", Decimal(a), "AED", f"m{k}", "Travel", None) for k, a in enumerate(amounts)]
    names = jobs.unified_ledger(spark, SMALL).schema
    values = {f.name: None if f.nullable else "ledger_rows" for f in names}
    keys = ["customer_id", "transaction_date", "year_month", "transaction_type", "transaction_amount",
            "transaction_currency", "merchant_name", "transaction_category", "transaction_mode"]
    return spark.createDataFrame([tuple((values | dict(zip(keys, r)))[f.name] for f in names) for r in rows], names)


@pytest.mark.parametrize(
    "amounts, found",
    [(["9000000000000000.00"] * 400, 0), (["0.10"] * 12, 0), (["33.33"] * 7, 0), (["1.00"] * 4 + ["900.00"], 0), (["1.00"] * 11 + ["900.00"], 1)],
)
def test_anomalies_are_decided_exactly(spark, amounts, found):
    ledger = _ledger(spark, amounts)
    assert anomaly_insights(ledger, ledger_rollup(ledger)).count() == found


def test_anomalies_weigh_only_the_latest_month(spark):
    latest = _ledger(spark, ["1.00"] * 11 + ["900.00"])
    ledger = latest.unionByName(latest.withColumn("year_month", F.lit("2025-02")))
    found = anomaly_insights(ledger, ledger_rollup(ledger))
    weighed = spark.read.parquet(*found.inputFiles())
    assert found.count() == 1 and weighed.groupBy("year_month").count().collect() == [("2025-03", 12)]


@pytest.mark.parametrize("name", ["ANALYSIS_MONTHS", "ANOMALY_INSIGHTS"])
def test_insights_on_odd_tables(spark, duck_odd, name):
    assert_same_rows(getattr(jobs, name.lower())(spark, ODD), duck_odd, getattr(insights, f"{name}_SQL"))


def test_empty_filter_list_keeps_all(spark):
    assert jobs.apply_filters(spark, SMALL, []).count() == jobs.unified_ledger(spark, SMALL).count()


def test_reports_hold_every_merchant_and_transaction(spark):
    report = jobs.render_reports(spark, SMALL)
    ledger = jobs.unified_ledger(spark, SMALL)
    lines = report.where("section = 7").select(F.explode(F.split(F.element_at(F.split("report", r"\n\n"), -1), "\n")))
    assert lines.count() - 2 * report.where("section = 7").count() == ledger.count()
    merchants = report.where("section = 4").select(F.explode(F.split(F.element_at(F.split("report", r"\n\n"), -1), "\n")))
    assert merchants.count() - 2 * report.where("section = 4").count() == jobs.rank_merchants_by_category(spark, SMALL).count()
