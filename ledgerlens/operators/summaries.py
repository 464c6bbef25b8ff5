"""Customer, monthly and category summaries.

Everything here derives from :func:`ledger_rollup`: the ledger reduced once
to ``(customer, month, type, category, merchant) -> exact sum, row count``.
The reduction runs as a partial plus final aggregate, spread over all its keys,
so a customer holding a large share of all rows never meets in one task. Figures
that need a whole customer, such as the active months, are taken from rows that
are reduced once more, to categories and months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import avg_r1, pct_r1, r1, sum_if
from ledgerlens.functions.sqltext import avg_r1_sql, pct_r1_sql, r1_sql
from ledgerlens.schema import MONEY
from ledgerlens.sources.ledger import LEDGER_SQL

INCOME = "Income"
EXPENSE = "Expense"

ROLLUP_KEYS = [
    "customer_id",
    "year_month",
    "transaction_type",
    "transaction_category",
    "merchant_name",
]
CATEGORY_KEYS = ROLLUP_KEYS[:-1]


def by_customer():
    """Window over all rollup rows of the row's customer."""
    return Window.partitionBy("customer_id")


def ledger_rollup(ledger: DataFrame, keys: list[str] = ROLLUP_KEYS) -> DataFrame:
    """L reduced to exact sums and row counts; ``CATEGORY_KEYS`` suffice where no merchant is asked for."""
    return ledger.groupBy(*keys).agg(
        F.sum("transaction_amount").alias("amount"),
        F.count(F.lit(1)).alias("rows"),
    )


def unreduced(ledger: DataFrame) -> DataFrame:
    """L in the rollup's columns, for analyses that reduce it to other keys themselves."""
    amount = F.col("transaction_amount").cast("decimal(28,2)").alias("amount")
    return ledger.select(*ROLLUP_KEYS, amount, F.lit(1).cast("long").alias("rows"))


def category_rollup(rollup: DataFrame) -> DataFrame:
    """The rollup without merchants: a few rows for each month of a customer."""
    return rollup.groupBy(*CATEGORY_KEYS).agg(
        F.sum("amount").alias("amount"), F.sum("rows").alias("rows")
    )


def is_income() -> Column:
    return F.col("transaction_type") == INCOME


def is_expense() -> Column:
    return F.col("transaction_type") == EXPENSE


def month_list() -> Column:
    """Sorted active months of the row's customer (a window value)."""
    return F.array_sort(F.collect_set("year_month").over(by_customer()))


def customer_totals(rollup: DataFrame) -> DataFrame:
    """Exact income and expense sums per customer (unrounded)."""
    return rollup.groupBy("customer_id").agg(
        sum_if(is_income(), F.col("amount")).alias("income"),
        sum_if(is_expense(), F.col("amount")).alias("expense"),
    )


def customer_summary(rollup: DataFrame) -> DataFrame:
    """Per customer: total income, total expense, savings, and the shares of income.

    Totals are rounded first; savings and both percentages come from the
    rounded totals. Percentages are null when income is zero.
    """
    t = customer_totals(rollup).select(
        "customer_id",
        r1(F.col("income")).alias("total_income"),
        r1(F.col("expense")).alias("total_expense"),
    )
    savings = (F.col("total_income") - F.col("total_expense")).cast(MONEY)
    return t.select(
        "customer_id",
        "total_income",
        "total_expense",
        savings.alias("savings_surplus_deficit"),
        pct_r1(F.col("total_expense"), F.col("total_income")).alias("total_expense_pct_of_income"),
        pct_r1(savings, F.col("total_income")).alias("savings_pct_of_income"),
    )


def monthly_summary(rollup: DataFrame) -> DataFrame:
    """Per customer and active month: rounded income, expense and their difference."""
    m = (
        rollup.where(F.col("year_month").isNotNull())
        .groupBy("customer_id", "year_month")
        .agg(
            r1(sum_if(is_income(), F.col("amount"))).alias("income"),
            r1(sum_if(is_expense(), F.col("amount"))).alias("expense"),
        )
    )
    return m.select(
        "customer_id",
        "year_month",
        "income",
        "expense",
        (F.col("income") - F.col("expense")).cast(MONEY).alias("savings_surplus_deficit"),
    )


def active_months(rollup: DataFrame) -> DataFrame:
    """The months in which each customer has any row, of any type (null months excluded)."""
    return (
        rollup.where(F.col("year_month").isNotNull())
        .groupBy("customer_id", "year_month")
        .agg(F.lit(True).alias("_active"))
        .drop("_active")
    )


def _category_months(rollup: DataFrame) -> DataFrame:
    """Expense per customer, category and month, with customer-level window values."""
    return (
        category_rollup(rollup)
        .withColumns(
            {
                "_income": F.sum(F.when(is_income(), F.col("amount"))).over(by_customer()),
                "_months": month_list(),
            }
        )
        .where(is_expense() & F.col("transaction_category").isNotNull())
    )


def _category_rows(rollup: DataFrame) -> DataFrame:
    return (
        _category_months(rollup)
        .groupBy("customer_id", "transaction_category")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum("rows").alias("transactions"),
            F.coalesce(F.first("_income"), F.lit(0)).alias("income"),
            F.first("_months").alias("months"),
            F.map_from_entries(
                F.collect_list(
                    F.when(
                        F.col("year_month").isNotNull(),
                        F.struct("year_month", F.col("amount").alias("spend")),
                    )
                )
            ).alias("by_month"),
        )
    )


def category_summary(rollup: DataFrame) -> DataFrame:
    """Per customer and expense category: total, share of income, monthly average, row count.

    The share and the average are computed from the rounded total; the share
    uses the rounded income, and the average divides by the customer's active
    months of any type.
    """
    cats = _category_rows(rollup).withColumn("total", r1(F.col("amount")))
    return cats.select(
        "customer_id",
        "transaction_category",
        "total",
        pct_r1(F.col("total"), r1(F.col("income"))).alias("pct_of_income"),
        avg_r1(F.col("total"), F.size("months")).alias("monthly_avg"),
        F.col("transactions").cast("bigint").alias("transactions"),
    )


def monthly_breakup(rollup: DataFrame) -> DataFrame:
    """Per customer, expense category and active month: the rounded spend, zero-filled.

    Each category row carries the customer's active months and its own
    month sums, so the zero-filled grid (categories x active months per
    customer) is generated in place, without a join.
    """
    cats = _category_rows(rollup)
    return cats.select(
        "customer_id",
        "transaction_category",
        F.explode("months").alias("year_month"),
        "by_month",
    ).select(
        "customer_id",
        "transaction_category",
        "year_month",
        r1(F.coalesce(F.element_at("by_month", F.col("year_month")), F.lit(0))).alias("amount"),
    )


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.

_TOTALS_SQL = """
, totals AS (
  SELECT customer_id,
         coalesce(sum(CASE WHEN transaction_type = 'Income' THEN transaction_amount END), 0) AS inc,
         coalesce(sum(CASE WHEN transaction_type = 'Expense' THEN transaction_amount END), 0) AS exp
  FROM L GROUP BY customer_id
), months AS (
  SELECT customer_id, count(DISTINCT year_month) AS n_months FROM L GROUP BY customer_id
)
"""

CUSTOMER_SUMMARY_SQL = LEDGER_SQL + _TOTALS_SQL + f"""
, r AS (SELECT customer_id, {r1_sql('inc')} AS ti, {r1_sql('exp')} AS te FROM totals)
SELECT customer_id, ti AS total_income, te AS total_expense,
       CAST(ti - te AS DECIMAL(18,2)) AS savings_surplus_deficit,
       {pct_r1_sql('te', 'ti')} AS total_expense_pct_of_income,
       {pct_r1_sql('ti - te', 'ti')} AS savings_pct_of_income
FROM r
"""

MONTHLY_SUMMARY_SQL = LEDGER_SQL + f"""
, m AS (
  SELECT customer_id, year_month,
    {r1_sql("coalesce(sum(CASE WHEN transaction_type = 'Income' THEN transaction_amount END), 0)")} AS income,
    {r1_sql("coalesce(sum(CASE WHEN transaction_type = 'Expense' THEN transaction_amount END), 0)")} AS expense
  FROM L WHERE year_month IS NOT NULL GROUP BY customer_id, year_month
)
SELECT customer_id, year_month, income, expense,
       CAST(income - expense AS DECIMAL(18,2)) AS savings_surplus_deficit
FROM m
"""

CATEGORY_SUMMARY_SQL = LEDGER_SQL + _TOTALS_SQL + f"""
, cats AS (
  SELECT customer_id, transaction_category, {r1_sql('sum(transaction_amount)')} AS total,
         count(*) AS transactions
  FROM L WHERE transaction_type = 'Expense' AND transaction_category IS NOT NULL
  GROUP BY customer_id, transaction_category
)
SELECT c.customer_id, c.transaction_category, c.total,
       {pct_r1_sql('c.total', r1_sql('t.inc'))} AS pct_of_income,
       {avg_r1_sql('c.total', 'm.n_months')} AS monthly_avg,
       c.transactions
FROM cats c JOIN totals t USING (customer_id) JOIN months m USING (customer_id)
"""

MONTHLY_BREAKUP_SQL = LEDGER_SQL + f"""
, cats AS (
  SELECT DISTINCT customer_id, transaction_category FROM L
  WHERE transaction_type = 'Expense' AND transaction_category IS NOT NULL
), am AS (SELECT DISTINCT customer_id, year_month FROM L WHERE year_month IS NOT NULL),
spent AS (
  SELECT customer_id, transaction_category, year_month, sum(transaction_amount) AS amt
  FROM L WHERE transaction_type = 'Expense' AND transaction_category IS NOT NULL
  GROUP BY ALL
)
SELECT c.customer_id, c.transaction_category, am.year_month,
       {r1_sql('coalesce(s.amt, 0)')} AS amount
FROM cats c JOIN am USING (customer_id)
LEFT JOIN spent s ON s.customer_id = c.customer_id
  AND s.transaction_category = c.transaction_category AND s.year_month = am.year_month
"""
