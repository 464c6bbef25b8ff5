"""Filters and ad-hoc analyses against reference SQL and exact recounts."""

import pytest

from ledgerlens.operators import adhoc
from ledgerlens.plans import jobs
from ledgerlens.sources.ledger import UNIFIED_LEDGER_SQL
from tests.conftest import ODD, SF


def test_distinct_estimates_within_five_percent(spark, duck):
    got = {r.field: r.distinct_estimate for r in jobs.distinct_values_approx(spark, SF).collect()}
    for field in adhoc.APPROX_FIELDS:
        exact = duck.execute(
            f"SELECT count(DISTINCT {field}) FROM ({UNIFIED_LEDGER_SQL})"
        ).fetchone()[0]
        assert abs(got[field] - exact) <= 0.05 * exact, field


def test_heavy_hitters_match_exact_counts(spark, duck):
    got = {r.merchant_name: r.transactions_estimate for r in jobs.most_frequent_merchants_approx(spark, SF).collect()}
    exact = dict(
        duck.execute(
            f"SELECT merchant_name, count(*) FROM ({UNIFIED_LEDGER_SQL}) "
            "WHERE merchant_name IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    ranked = sorted(exact.values(), reverse=True)
    c50 = ranked[49]
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.01 * exact[name]
        assert exact[name] >= 0.98 * c50
    for name, c in exact.items():
        if c >= 1.02 * c50:
            assert name in got


def test_rows_to_json_round_trip(spark):
    from pyspark.sql import functions as F

    from ledgerlens.schema import LEDGER

    ledger = jobs.unified_ledger(spark, ODD)
    back = jobs.rows_to_json(spark, ODD).select(F.from_json("json", LEDGER).alias("r")).select("r.*")
    assert back.exceptAll(ledger).count() == 0 and ledger.exceptAll(back).count() == 0


def test_distinct_estimate_of_empty_field_is_zero(spark):
    ledger = jobs.unified_ledger(spark, ODD).where("source = 'file'")
    got = {r.field: r.distinct_estimate for r in adhoc.distinct_values_approx(ledger).collect()}
    assert got["merchant_logo"] == 0.0 and got["merchant_city"] == 0.0
