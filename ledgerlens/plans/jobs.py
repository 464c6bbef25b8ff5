"""Runnable jobs: each reads the tables in ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler calls. Each builds the unified ledger
(or the message tables) from the source tables with declared schemas and
hands it to the DataFrame functions in :mod:`ledgerlens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    adhoc,
    answers,
    conversations,
    filters,
    insights,
    merchants,
    messages,
    payloads,
    profiles,
    summaries,
)
from ledgerlens.session import read_table, run_dir, stored
from ledgerlens.sources import ledger as ledger_source


def _rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.ledger_rollup(ledger_source.load_ledger(spark, tables_dir))


def customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.customer_summary(_rollup(spark, tables_dir))


def monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_summary(_rollup(spark, tables_dir))


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.category_summary(_rollup(spark, tables_dir))


def monthly_breakup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.monthly_breakup(_rollup(spark, tables_dir))


def _stored_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup, written once, as several branches read it."""
    return stored(_rollup(spark, tables_dir), "rollup")


def merchant_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.merchant_category_stats(_stored_rollup(spark, tables_dir))


def rank_merchants_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.rank_merchants_by_category(_stored_rollup(spark, tables_dir))


def rank_merchants_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.rank_merchants_by_month(_rollup(spark, tables_dir))


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.top_merchants(merchants.rank_merchants_by_category(_stored_rollup(spark, tables_dir)))


def unified_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L without writing it: the typed, validated union of both ledger sources."""
    return ledger_source.load_ledger(spark, tables_dir)


def ledger_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_source.ledger_rejects(read_table(spark, tables_dir, "ledger_rows"))


def _stored_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of L that analyses read, written once: typing a row costs more than reading it back."""
    ledger = ledger_source.load_ledger(spark, tables_dir)
    return stored(ledger.select(*summaries.ROLLUP_KEYS, "transaction_date", "transaction_amount"), "ledger")


def _ledger_and_rollup(spark: SparkSession, tables_dir: str):
    """The columns of L that analyses read, and its rollup, both written, as several branches read them."""
    ledger = _stored_ledger(spark, tables_dir)
    return ledger, stored(summaries.ledger_rollup(ledger), "rollup")


def _stored_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rollup without merchants, written once, as several branches read it."""
    ledger = ledger_source.load_ledger(spark, tables_dir)
    return stored(summaries.ledger_rollup(ledger, summaries.CATEGORY_KEYS), "categories")


def analysis_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.analysis_months(_rollup(spark, tables_dir))


def trend_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.trend_insights(_stored_categories(spark, tables_dir))


def savings_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.savings_insights(_stored_categories(spark, tables_dir))


def anomaly_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.anomaly_insights(*_ledger_and_rollup(spark, tables_dir))


def recurring_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.recurring_insights(_stored_rollup(spark, tables_dir))


def budget_overrun_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.budget_overrun_insights(_rollup(spark, tables_dir))


def top_category_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.top_category_insights(_stored_categories(spark, tables_dir))


def insight_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _stored_ledger(spark, tables_dir)
    return insights.insight_feed(ledger, summaries.unreduced(ledger))


def insight_feed_all_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    cfg = insights.InsightConfig(expenses_only=False)
    ledger = _stored_ledger(spark, tables_dir)
    return insights.insight_feed(ledger, summaries.unreduced(ledger), cfg)


def insight_narratives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.insight_narratives(insight_feed(spark, tables_dir))


def insight_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = _stored_ledger(spark, tables_dir)
    rows = summaries.unreduced(ledger)
    narratives = insights.insight_narratives(insights.insight_feed(ledger, rows))
    return insights.insight_digest(rows, narratives)


# Default parameters of the parameterised jobs.
DEFAULT_CUSTOMER = "10000001"
DEFAULT_TERM = "food"
DEFAULT_SPEC = [
    {"field": "category", "operator": "contains", "value": "food"},
    {"field": "amount", "operator": "greater_than", "value": "50"},
]
DEFAULT_SQL = (
    "SELECT transaction_category, SUM(transaction_amount) AS total, COUNT(*) AS transactions "
    "FROM raw_transactions GROUP BY transaction_category"
)


def customer_transactions(spark: SparkSession, tables_dir: str, customer_id: str = DEFAULT_CUSTOMER) -> DataFrame:
    return filters.customer_transactions(unified_ledger(spark, tables_dir), customer_id)


def filter_text(spark: SparkSession, tables_dir: str, field="category", op="contains", value=DEFAULT_TERM) -> DataFrame:
    return filters.filter_text(unified_ledger(spark, tables_dir), field, op, value)


def filter_date(spark: SparkSession, tables_dir: str, op="range", value=("2025-01-01", "2025-03-31")) -> DataFrame:
    return filters.filter_date(unified_ledger(spark, tables_dir), op, value)


def filter_amount(spark: SparkSession, tables_dir: str, op="range", value=("100", "500")) -> DataFrame:
    return filters.filter_amount(unified_ledger(spark, tables_dir), op, value)


def apply_filters(spark: SparkSession, tables_dir: str, spec=None, logic="AND") -> DataFrame:
    return filters.apply_filters(unified_ledger(spark, tables_dir), DEFAULT_SPEC if spec is None else spec, logic)


def list_transactions(
    spark: SparkSession, tables_dir: str, customer_id=DEFAULT_CUSTOMER, term=DEFAULT_TERM, on_date=None
) -> DataFrame:
    return filters.list_transactions(unified_ledger(spark, tables_dir), customer_id, term, on_date)


def customer_sql(spark: SparkSession, tables_dir: str, customer_id=DEFAULT_CUSTOMER, sql=DEFAULT_SQL) -> DataFrame:
    return filters.customer_sql(spark, unified_ledger(spark, tables_dir), customer_id, sql)


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.rows_to_json(unified_ledger(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.distinct_values(unified_ledger(spark, tables_dir))


def distinct_values_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.distinct_values_approx(unified_ledger(spark, tables_dir))


def most_frequent_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.most_frequent_merchants(unified_ledger(spark, tables_dir))


def most_frequent_merchants_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.most_frequent_merchants_approx(unified_ledger(spark, tables_dir))


def spend_by_period(spark: SparkSession, tables_dir: str, grain="month", category=None) -> DataFrame:
    return adhoc.spend_by_period(unified_ledger(spark, tables_dir), grain, category)


def spend_by_merchant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.spend_by_merchant(unified_ledger(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = monthly_summary(spark, tables_dir)
    return adhoc.chart_series(monthly, "customer_id", "year_month", "expense")


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.period_growth(spend_by_period(spark, tables_dir, "month"))


def spending_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adhoc.spending_rank(category_summary(spark, tables_dir))


def _chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_messages")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.user_requests(_chat(spark, tables_dir))


def enrich_with_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.enrich_with_profile(
        _requests(spark, tables_dir), read_table(spark, tables_dir, "customer_profiles")
    )


def split_known_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.split_known_customers(_requests(spark, tables_dir), unified_ledger(spark, tables_dir))


def clean_profile_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.clean_profile_notes(read_table(spark, tables_dir, "profile_updates"))


def profile_memory_merge(spark: SparkSession, tables_dir: str, snapshot: str | None = None) -> DataFrame:
    """Merge proposed notes into the profiles, write the new snapshot and return it as written."""
    stored = read_table(spark, tables_dir, "customer_profiles")
    merged = profiles.profile_memory_merge(stored, read_table(spark, tables_dir, "profile_updates"))
    snapshot = snapshot or run_dir(spark, "profile_memory_merge")
    profiles.write_profile_snapshot(merged, snapshot)
    return spark.read.schema(merged.schema).parquet(snapshot)


def recent_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversations.recent_exchanges(_chat(spark, tables_dir))


def conversation_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversations.conversation_context(_chat(spark, tables_dir))


def profile_refresh_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conversations.profile_refresh_candidates(_chat(spark, tables_dir))


def extract_json_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.extract_json_payloads(read_table(spark, tables_dir, "model_responses"))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.normalize_dates(read_table(spark, tables_dir, "model_responses"))


def decode_json_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_json_columns(read_table(spark, tables_dir, "destinations"))


def detect_intent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.detect_intent(_requests(spark, tables_dir), unified_ledger(spark, tables_dir))


def extract_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.extract_keywords(_requests(spark, tables_dir))


def extract_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.extract_topic(_requests(spark, tables_dir), unified_ledger(spark, tables_dir))


def message_transaction_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.message_transaction_search(
        _requests(spark, tables_dir), unified_ledger(spark, tables_dir)
    )


def _served_insights(ledger: DataFrame, rollup: DataFrame) -> DataFrame:
    return messages.trimmed_insights(insights.with_narratives(insights.insight_feed(ledger, rollup)))


def relevant_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    served = _served_insights(*_ledger_and_rollup(spark, tables_dir))
    return messages.relevant_insights(_requests(spark, tables_dir), served)


def message_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger, rollup = _ledger_and_rollup(spark, tables_dir)
    requests = _requests(spark, tables_dir)
    served = _served_insights(ledger, rollup)
    askers = messages.first_askers(requests).select(F.col("_asker").alias("message_id"))
    asking = requests.join(askers, "message_id", "left_semi")
    return messages.message_context(
        requests,
        messages.detect_intent(requests, ledger),
        merchants.rank_merchants_by_category(rollup),
        merchants.rank_merchants_by_month(rollup),
        messages.relevant_insights(asking, served),
        summaries.customer_summary(rollup),
        served,
    )


def suggested_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = read_table(spark, tables_dir, "model_responses")
    checked = payloads.extract_json_payloads(responses)
    return messages.suggested_actions(
        conversations.exchanges(_chat(spark, tables_dir)),
        messages.latest_valid_choices(responses, checked),
    )


def answer_fact_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every amount stated in a logged answer, and where among the customer's own figures it was found."""
    texts = read_table(spark, tables_dir, "message_texts")
    stated = stored(answers.stated_amounts(texts, _chat(spark, tables_dir)), "stated_amounts")
    return answers.answer_fact_check(stated, unified_ledger(spark, tables_dir))


def spends_analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.operators import reports

    return reports.spends_analysis_report(_stored_categories(spark, tables_dir))


def budget_overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.operators import reports

    return reports.budget_overview_report(_stored_categories(spark, tables_dir))


def render_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.operators import reports

    ledger, rollup = _ledger_and_rollup(spark, tables_dir)
    return reports.render_reports(
        reports.spends_analysis_report(rollup),
        reports.budget_overview_report(rollup),
        merchants.rank_merchants_by_category(rollup),
        merchants.rank_merchants_by_month(rollup),
        conversations.recent_exchanges(_chat(spark, tables_dir)),
        ledger,
    )


def transaction_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlens.plans.search import transaction_search_job as search

    return search(
        _requests(spark, tables_dir),
        read_table(spark, tables_dir, "model_responses"),
        unified_ledger(spark, tables_dir),
    )


def ledger_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write L and the quarantine under ``out_dir`` (a new run folder by default); return L."""
    from ledgerlens.plans.batch import ingest

    return ingest(spark, tables_dir, out_dir or run_dir(spark, "ledger_ingest"))


def summary_batch_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the nightly pipeline into ``out_dir`` (a new run folder by default); return status rows."""
    from ledgerlens.plans.batch import summary_batch_job as run

    return run(spark, tables_dir, out_dir or run_dir(spark, "summary_batch_job"))


def summaries_reload(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline (unless ``out_dir`` already holds its output) and reload the insights."""
    from ledgerlens.plans.batch import summaries_reload as reload
    from ledgerlens.plans.batch import summary_batch_job as run

    if out_dir is None:
        out_dir = run_dir(spark, "summary_batch_job")
        run(spark, tables_dir, out_dir).count()
    return reload(spark, out_dir)


def monthly_summary_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Store the file rows' monthly summary, upsert the database rows as a new batch, read back.

    The result equals the monthly summary of all of L.
    """
    from ledgerlens.plans import merge

    store = store or run_dir(spark, "monthly_summary_merge")
    ledger = unified_ledger(spark, tables_dir)
    merge.apply_batch(ledger.where(F.col("source") == "file"), store, "initial")
    merge.apply_batch(ledger.where(F.col("source") == "database"), store, "database-1")
    return merge.read_monthly_summary(spark, store)


def merchant_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchants.merchant_name_variants(unified_ledger(spark, tables_dir))
