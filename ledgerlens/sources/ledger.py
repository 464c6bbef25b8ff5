"""Ledger sources: the text ledger file and the ledger database table.

Both are normalised into one typed ledger (called L throughout), one row per
kept source row. File rows whose date or amount cannot be typed are not
guessed at; they go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from ledgerlens.schema import LEDGER, LEDGER_ROWS, MONEY
from ledgerlens.session import read_table

# A day-first date: day and month of one or two digits, a four-digit year. White space may surround it.
DATE_PATTERN = r"^\s*([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\s*$"
# An optionally negative decimal with at most two decimals. White space may surround it.
AMOUNT_PATTERN = r"^\s*-?[0-9]+(\.[0-9]{1,2})?\s*$"


def has_customer(c: Column) -> Column:
    """True when a customer id is neither null nor blank."""
    return c.isNotNull() & c.rlike(r"\S")


def typed_date(text: Column) -> Column:
    """The day-first date in ``text``, or null when it is not a real date."""
    # A cast reads year-month-day much faster than a date format reads day-month-year.
    year_first = F.regexp_replace(text, DATE_PATTERN, "$3-$2-$1")
    return F.when(text.rlike(DATE_PATTERN), year_first.try_cast("date"))


def typed_amount(text: Column) -> Column:
    """The decimal amount in ``text``, or null when it is not a valid amount."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def _with_checks(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "_date": typed_date(F.col("transaction_date")),
            "_amount": typed_amount(F.col("transaction_amount")),
        }
    )


def file_ledger(raw: DataFrame) -> DataFrame:
    """Typed rows of the ledger file that pass validation, in L's schema."""
    checked = _with_checks(raw.where(has_customer(F.col("customer_id"))))
    kept = checked.where(F.col("_date").isNotNull() & F.col("_amount").isNotNull())
    return kept.select(
        "customer_id",
        F.col("_date").alias("transaction_date"),
        F.date_format("_date", "yyyy-MM").alias("year_month"),
        "transaction_type",
        F.col("_amount").alias("transaction_amount"),
        "transaction_currency",
        "merchant_name",
        "transaction_category",
        "transaction_mode",
        F.lit(None).cast(StringType()).alias("transaction_id"),
        F.lit(None).cast(BooleanType()).alias("is_online"),
        F.lit(None).cast(StringType()).alias("merchant_city"),
        F.lit(None).cast(StringType()).alias("merchant_logo"),
        F.lit("file").alias("source"),
    )


def ledger_rejects(raw: DataFrame) -> DataFrame:
    """File rows with a customer whose date or amount cannot be typed.

    The eight source columns keep their raw text; ``reason`` says which field
    failed: ``bad_date``, ``bad_amount`` or ``bad_date_amount``.
    """
    checked = _with_checks(raw.where(has_customer(F.col("customer_id"))))
    bad_date = F.col("_date").isNull()
    bad_amount = F.col("_amount").isNull()
    reason = (
        F.when(bad_date & bad_amount, "bad_date_amount")
        .when(bad_date, "bad_date")
        .when(bad_amount, "bad_amount")
    )
    return checked.where(bad_date | bad_amount).select(
        *[f.name for f in LEDGER_ROWS.fields], reason.alias("reason")
    )


def database_ledger(bank: DataFrame) -> DataFrame:
    """Rows of the ledger database table in L's schema.

    The month is always derived from the date; the stored month column is not
    trusted.
    """
    kept = bank.where(has_customer(F.col("customer_id")))
    return kept.select(
        "customer_id",
        "transaction_date",
        F.date_format("transaction_date", "yyyy-MM").alias("year_month"),
        "transaction_type",
        F.col("transaction_amount").cast(MONEY).alias("transaction_amount"),
        "transaction_currency",
        "merchant_name",
        F.col("merchant_category").alias("transaction_category"),
        F.lit(None).cast(StringType()).alias("transaction_mode"),
        "transaction_id",
        "is_online",
        "merchant_city",
        "merchant_logo",
        F.lit("database").alias("source"),
    )


def unified_ledger(raw: DataFrame, bank: DataFrame | None) -> DataFrame:
    """L: the validated file rows and the database rows, one schema."""
    ledger = file_ledger(raw)
    if bank is not None:
        ledger = ledger.unionByName(database_ledger(bank))
    return ledger.select(*[f.name for f in LEDGER.fields])


def load_ledger(spark: SparkSession, tables_dir: str, with_database: bool = True) -> DataFrame:
    """L built from ``ledger_rows`` and ``bank_transactions`` in a folder of tables."""
    raw = read_table(spark, tables_dir, "ledger_rows")
    bank = read_table(spark, tables_dir, "bank_transactions") if with_database else None
    return unified_ledger(raw, bank)


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write L as Parquet partitioned by month, clustered by customer in each file.

    Rows are gathered by month, and a large month is cut into parts of a bounded
    size, so neither a task's memory nor the number of small files grows with the
    ledger. Each task sorts by month then customer: it holds one open file at a
    time, and row-group statistics on ``customer_id`` let per-customer reads skip
    most of a file. Overwrite semantics make a
    rerun after a stop replace the earlier attempt whole; the commit protocol
    publishes files only when the job succeeds.
    """
    (
        ledger.hint("rebalance", "year_month")
        .sortWithinPartitions("year_month", "customer_id")
        .write.mode("overwrite")
        .partitionBy("year_month")
        .parquet(path)
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a written L back, with its declared schema."""
    return spark.read.schema(LEDGER).parquet(path).select(*[f.name for f in LEDGER.fields])


# Reference SQL (DuckDB dialect) for L over the tables ``ledger_rows`` and
# ``bank_transactions``; other reference queries start with this CTE.
LEDGER_SQL = r"""
WITH _raw AS (
  SELECT *,
         regexp_replace(transaction_date, '^\s+|\s+$', '', 'g') AS _d,
         regexp_replace(transaction_amount, '^\s+|\s+$', '', 'g') AS _a
  FROM ledger_rows
  WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> ''
), _typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(_d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
              THEN CAST(try_strptime(_d, '%d-%m-%Y') AS DATE) END AS _date,
         CASE WHEN regexp_full_match(_a, '-?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(_a AS DECIMAL(18,2)) END AS _amount
  FROM _raw
), L AS (
  SELECT customer_id, _date AS transaction_date, strftime(_date, '%Y-%m') AS year_month,
         transaction_type, _amount AS transaction_amount, transaction_currency, merchant_name,
         transaction_category, transaction_mode, CAST(NULL AS VARCHAR) AS transaction_id,
         CAST(NULL AS BOOLEAN) AS is_online, CAST(NULL AS VARCHAR) AS merchant_city,
         CAST(NULL AS VARCHAR) AS merchant_logo, 'file' AS source
  FROM _typed WHERE _date IS NOT NULL AND _amount IS NOT NULL
  UNION ALL
  SELECT customer_id, transaction_date, strftime(transaction_date, '%Y-%m'), transaction_type,
         CAST(transaction_amount AS DECIMAL(18,2)), transaction_currency, merchant_name,
         merchant_category, CAST(NULL AS VARCHAR), transaction_id, is_online, merchant_city,
         merchant_logo, 'database'
  FROM bank_transactions
  WHERE customer_id IS NOT NULL AND regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> ''
)
"""

UNIFIED_LEDGER_SQL = LEDGER_SQL + "SELECT * FROM L"

LEDGER_REJECTS_SQL = LEDGER_SQL.split("), L AS (")[0] + r""")
SELECT customer_id, transaction_date, transaction_type, transaction_amount, transaction_currency,
       merchant_name, transaction_category, transaction_mode,
       CASE WHEN _date IS NULL AND _amount IS NULL THEN 'bad_date_amount'
            WHEN _date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM _typed WHERE _date IS NULL OR _amount IS NULL
"""
