"""The ledger as comma-separated files, the form in which customers' exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schema import LEDGER_ROWS
from ledgerlens.session import run_dir
from ledgerlens.sources.ledger import file_ledger, ledger_rejects

#: A doubled quote stands for one; edge spaces and line breaks in quotes belong to the value.
FORMAT = {
    "header": True,
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
COLUMNS = [
    "customer_id",
    "transaction_date",
    "year_month",
    "transaction_type",
    "transaction_amount",
    "transaction_currency",
    "merchant_name",
    "transaction_category",
    "transaction_mode",
]


def read_csv_rows(spark: SparkSession, path: str) -> DataFrame:
    """The files' lines as eight text columns; an empty field is null.

    A line break may stand inside a value, so one task reads a whole file:
    large exports should come as many files.
    """
    return spark.read.schema(LEDGER_ROWS).options(**FORMAT).csv(path)


def read_transactions_csv(spark: SparkSession, path: str, rejects_path: str | None = None) -> DataFrame:
    """Typed ledger rows of the files under ``path``.

    Lines with a customer but without a valid date or amount are written to
    ``rejects_path``, by default a new folder under the shared folder.
    """
    rows = read_csv_rows(spark, path)
    ledger_rejects(rows).write.parquet(rejects_path or f"{run_dir(spark, 'csv_ledger')}/rejects")
    return file_ledger(rows).select(*COLUMNS)
