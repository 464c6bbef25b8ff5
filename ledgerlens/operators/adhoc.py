"""Ad-hoc analyses: distinct values, frequent merchants, spend by period or merchant,
chart series, growth and spending ranks.

Whole-table questions run as one scan with partial aggregation; "first n"
answers use window group limits or ordered takes, never a full sort to the
driver. Approximate variants use mergeable sketches so they scale with
cluster size rather than with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import r1
from ledgerlens.functions.sqltext import r1_sql
from ledgerlens.operators.summaries import (
    CATEGORY_SUMMARY_SQL,
    MONTHLY_SUMMARY_SQL,
    is_expense,
)
from ledgerlens.sources.ledger import LEDGER_SQL

# Descriptive fields listed with their distinct values.
DISTINCT_FIELDS = [
    "transaction_category",
    "transaction_type",
    "merchant_city",
    "transaction_currency",
    "is_online",
]

# High-cardinality fields whose distinct values are only estimated.
APPROX_FIELDS = [
    "customer_id",
    "merchant_name",
    "merchant_city",
    "transaction_category",
    "transaction_currency",
    "merchant_logo",
]


def _long_values(ledger: DataFrame, fields: list[str]) -> DataFrame:
    """(field, value) rows for the given fields, values as text, nulls dropped."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(name).cast("string").alias("value"))
                for name in fields
            ]
        )
    )
    return ledger.select(pairs.alias("p")).select("p.field", "p.value").where(
        F.col("value").isNotNull()
    )


def distinct_values(ledger: DataFrame, fields=None, limit: int = 20) -> DataFrame:
    """Per field: the first ``limit`` distinct values in code point order and how many more exist."""
    fields = fields or DISTINCT_FIELDS
    values = _long_values(ledger, fields).distinct()
    w = Window.partitionBy("field").orderBy("value")
    first = (
        values.withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= limit)
        .groupBy("field")
        .agg(F.array_sort(F.collect_list("value")).alias("sample"))
    )
    counts = values.groupBy("field").agg(F.count(F.lit(1)).alias("_n"))
    names = ledger.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    out = names.join(first, "field", "left").join(counts, "field", "left")
    return out.select(
        "field",
        F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample"),
        F.greatest(F.coalesce(F.col("_n"), F.lit(0)) - limit, F.lit(0)).cast("bigint").alias(
            "remaining"
        ),
    )


def distinct_values_approx(ledger: DataFrame, fields=None, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per field, from mergeable HyperLogLog sketches.

    ``lg_config_k`` = 14 gives a relative standard error near 0.8%. The
    per-task sketches are a few kilobytes each and merge in the final
    aggregate, so the cost is one pass over the columns read.
    """
    fields = fields or APPROX_FIELDS
    row = ledger.agg(
        *[
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(f).cast("string"), lg_config_k)).alias(f)
            for f in fields
        ]
    )
    stacked = F.explode(
        F.array(
            *[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("e")) for f in fields]
        )
    )
    return row.select(stacked.alias("s")).select(
        F.col("s.field").alias("field"), F.col("s.e").alias("distinct_estimate")
    )


def _merchant_counts(ledger: DataFrame) -> DataFrame:
    return (
        ledger.where(F.col("merchant_name").isNotNull())
        .groupBy("merchant_name")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def most_frequent_merchants(ledger: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` merchant names with the most rows, ties by name, numbered 1..n."""
    top = _merchant_counts(ledger).orderBy(
        F.col("transactions").desc(), F.col("merchant_name").asc()
    ).limit(k)
    w = Window.orderBy(F.col("transactions").desc(), F.col("merchant_name").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def most_frequent_merchants_approx(
    ledger: DataFrame, k: int = 50, candidates: int = 200, tracked: int = 10000
) -> DataFrame:
    """Heavy-hitter merchants: a frequent-items sketch proposes, an exact recount confirms.

    One pass builds a mergeable frequent-items sketch and keeps its top
    ``candidates`` names; a second pass counts only those names exactly
    (a semi-join against a table of at most ``candidates`` rows, so the
    broadcast has a fixed bound). Estimates are therefore exact for every
    reported merchant, and a true top-``k`` merchant is missed only if the
    sketch ranks it below ``candidates`` others.
    """
    names = ledger.where(F.col("merchant_name").isNotNull()).agg(
        F.expr(f"approx_top_k(merchant_name, {candidates}, {tracked})").alias("top")
    )
    cands = names.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("merchant_name")
    )
    counted = _merchant_counts(ledger.join(F.broadcast(cands), "merchant_name", "left_semi"))
    top = counted.orderBy(F.col("transactions").desc(), F.col("merchant_name").asc()).limit(k)
    return top.select("merchant_name", F.col("transactions").cast("double").alias("transactions_estimate"))


PERIOD_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def spend_by_period(ledger: DataFrame, grain: str = "month", category: str | None = None) -> DataFrame:
    """Each customer's expense per day, month or year, optionally for one category."""
    if grain not in PERIOD_FORMATS:
        raise ValueError(f"grain must be one of {sorted(PERIOD_FORMATS)}")
    rows = ledger.where(is_expense() & F.col("transaction_date").isNotNull())
    if category is not None:
        rows = rows.where(F.lower(F.col("transaction_category")) == F.lit(category.lower()))
    period = F.date_format("transaction_date", PERIOD_FORMATS[grain])
    return rows.groupBy("customer_id", period.alias("period")).agg(
        r1(F.sum("transaction_amount")).alias("total"),
        F.count(F.lit(1)).alias("transactions"),
    )


def spend_by_merchant(ledger: DataFrame) -> DataFrame:
    """Each customer's expense per merchant and logo (nulls form their own groups)."""
    return (
        ledger.where(is_expense())
        .groupBy("customer_id", "merchant_name", "merchant_logo")
        .agg(r1(F.sum("transaction_amount")).alias("total"))
    )


TIME_AXES = ("year_month", "period", "month", "date", "transaction_date", "day", "year")


def chart_series(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Aligned x and y arrays per key, sorted by x; 'line' for a time axis, else 'bar'."""
    x_type = df.schema[x].dataType.typeName()
    is_time = x in TIME_AXES or x_type in ("date", "timestamp", "timestamp_ntz")
    pts = F.array_sort(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))
    g = df.groupBy(key).agg(pts.alias("_pts"))
    return g.select(
        key,
        F.lit("line" if is_time else "bar").alias("chart_type"),
        F.transform("_pts", lambda p: p["x"].cast("string")).alias("x"),
        F.transform("_pts", lambda p: p["y"]).alias("y"),
    )


def period_growth(spend: DataFrame) -> DataFrame:
    """Growth of each period's total against the customer's previous period row."""
    w = Window.partitionBy("customer_id").orderBy("period")
    prev = F.lag("total").over(w)
    nxt = F.lead("total").over(w)
    out = spend.select("customer_id", "period", "total", prev.alias("prev_total"), nxt.alias("next_total"))
    growth = (F.col("total") - F.col("prev_total")) * 100 / F.col("prev_total")
    return out.withColumn(
        "growth_pct",
        F.when(F.col("prev_total") != 0, growth.cast("double")),
    )


def spending_rank(categories: DataFrame) -> DataFrame:
    """Categories ranked by total per customer: shared ranks and unique positions."""
    shared = Window.partitionBy("customer_id").orderBy(F.col("total").desc())
    unique = Window.partitionBy("customer_id").orderBy(
        F.col("total").desc(), F.col("transaction_category").asc()
    )
    return categories.select(
        "customer_id",
        "transaction_category",
        "total",
        F.rank().over(shared).cast("int").alias("spending_rank"),
        F.row_number().over(unique).cast("int").alias("spending_row"),
    )


# Reference SQL (DuckDB dialect) for the default parameters of the jobs in
# :mod:`ledgerlens.plans.jobs`, used by the tests.
_FIELD_ROWS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST({f} AS VARCHAR) AS value FROM L" for f in DISTINCT_FIELDS
)
_FIELD_NAMES = " UNION ALL ".join(f"SELECT '{f}' AS field" for f in DISTINCT_FIELDS)

DISTINCT_VALUES_SQL = LEDGER_SQL + f"""
, v AS (SELECT DISTINCT field, value FROM ({_FIELD_ROWS}) WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY value) AS rn FROM v),
f AS ({_FIELD_NAMES})
SELECT f.field,
       coalesce(list(r.value ORDER BY r.value) FILTER (WHERE r.rn <= 20), []) AS sample,
       CAST(greatest(count(r.value) - 20, 0) AS BIGINT) AS remaining
FROM f LEFT JOIN r USING (field) GROUP BY f.field
"""

MOST_FREQUENT_MERCHANTS_SQL = LEDGER_SQL + """
, c AS (SELECT merchant_name, count(*) AS transactions FROM L WHERE merchant_name IS NOT NULL GROUP BY ALL)
SELECT merchant_name, transactions,
       CAST(row_number() OVER (ORDER BY transactions DESC, merchant_name) AS INTEGER) AS rank
FROM c QUALIFY rank <= 50
"""

_SPEND_MONTH = f"""
, sp AS (
  SELECT customer_id, strftime(transaction_date, '%Y-%m') AS period,
         {r1_sql('sum(transaction_amount)')} AS total, count(*) AS transactions
  FROM L WHERE transaction_type = 'Expense' AND transaction_date IS NOT NULL GROUP BY ALL
)
"""

SPEND_BY_PERIOD_SQL = LEDGER_SQL + _SPEND_MONTH + "SELECT * FROM sp"

SPEND_BY_MERCHANT_SQL = LEDGER_SQL + f"""
SELECT customer_id, merchant_name, merchant_logo, {r1_sql('sum(transaction_amount)')} AS total
FROM L WHERE transaction_type = 'Expense' GROUP BY ALL
"""

PERIOD_GROWTH_SQL = LEDGER_SQL + _SPEND_MONTH + """
, g AS (
  SELECT customer_id, period, total,
         lag(total) OVER (PARTITION BY customer_id ORDER BY period) AS prev_total,
         lead(total) OVER (PARTITION BY customer_id ORDER BY period) AS next_total
  FROM sp
)
SELECT *, CASE WHEN prev_total <> 0 THEN CAST((total - prev_total) * 100 AS DOUBLE) / CAST(prev_total AS DOUBLE) END AS growth_pct
FROM g
"""

CHART_SERIES_SQL = f"""
SELECT customer_id, 'line' AS chart_type, list(year_month ORDER BY year_month) AS x,
       list(expense ORDER BY year_month) AS y
FROM ({MONTHLY_SUMMARY_SQL}) GROUP BY customer_id
"""

SPENDING_RANK_SQL = f"""
SELECT customer_id, transaction_category, total,
       CAST(rank() OVER (PARTITION BY customer_id ORDER BY total DESC) AS INTEGER) AS spending_rank,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY total DESC, transaction_category) AS INTEGER)
         AS spending_row
FROM ({CATEGORY_SUMMARY_SQL})
"""
