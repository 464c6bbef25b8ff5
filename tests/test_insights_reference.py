"""Insight detectors, feed, narratives and digest against their reference SQL."""

import pytest

from ledgerlens.operators import insights
from ledgerlens.plans import jobs
from tests.compare import assert_same_rows
from tests.conftest import ODD, SF

CASES = [
    ("analysis_months", insights.ANALYSIS_MONTHS_SQL),
    ("trend_insights", insights.TREND_INSIGHTS_SQL),
    ("savings_insights", insights.SAVINGS_INSIGHTS_SQL),
    ("anomaly_insights", insights.ANOMALY_INSIGHTS_SQL),
    ("recurring_insights", insights.RECURRING_INSIGHTS_SQL),
    ("budget_overrun_insights", insights.BUDGET_OVERRUN_INSIGHTS_SQL),
    ("top_category_insights", insights.TOP_CATEGORY_INSIGHTS_SQL),
    ("insight_feed", insights.INSIGHT_FEED_SQL),
    ("insight_feed_all_types", insights.INSIGHT_FEED_ALL_TYPES_SQL),
    ("insight_narratives", insights.INSIGHT_NARRATIVES_SQL),
    ("insight_digest", insights.INSIGHT_DIGEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, duck, name, sql):
    n = assert_same_rows(getattr(jobs, name)(spark, SF), duck, sql)
    assert n > 0


@pytest.mark.parametrize("name,sql", CASES[-3:], ids=[c[0] for c in CASES[-3:]])
def test_matches_reference_on_odd_rows(spark, duck_odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, ODD), duck_odd, sql)


def test_savings_are_trends(spark):
    trend = jobs.trend_insights(spark, SF).select("customer_id", "category", "change_pct")
    savings = jobs.savings_insights(spark, SF).select("customer_id", "category", "change_pct")
    assert savings.count() > 0
    assert savings.subtract(trend).count() == 0
