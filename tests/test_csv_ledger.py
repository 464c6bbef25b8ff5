"""The ledger written as ISO-8859-1 files with blank lines reads back as the same ledger."""

import uuid

from pyspark.sql import functions as F

from ledgerlens.session import read_table
from ledgerlens.sources.csv_ledger import COLUMNS, FORMAT, read_transactions_csv
from ledgerlens.sources.ledger import file_ledger, ledger_rejects
from tests.conftest import ODD


def test_csv_files_give_the_same_ledger(spark, tmp_path):
    rows = read_table(spark, ODD, "ledger_rows")
    options = {k: v for k, v in FORMAT.items() if k != "multiLine"}
    rows.write.options(**options, emptyValue="").csv(str(tmp_path / "ledger"))
    rejects = str(tmp_path / uuid.uuid4().hex)
    got = read_transactions_csv(spark, str(tmp_path / "ledger"), rejects)
    text = [F.when(F.col(f.name) != "", F.regexp_replace(f.name, r"[^\x00-\xff]", "?")).alias(f.name) for f in rows.schema]
    same = rows.select(*text)
    want = file_ledger(same).select(*COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert spark.read.parquet(rejects).count() == ledger_rejects(same).count() > 0


def test_values_survive_quoting(spark, tmp_path):
    # Made-up merchant with every awkward character.
    (tmp_path / "a.csv").write_bytes(
        "customer_id,transaction_date,transaction_type,transaction_amount,transaction_currency,merchant_name,"
        "transaction_category,transaction_mode\n\n,,,,,,,\n"
        '7,1-3-2025,Expense,12.5,AED," Café, ""X""\nB ",Travel,\n'.encode("latin-1")
    )
    (row,) = read_transactions_csv(spark, str(tmp_path / "a.csv"), str(tmp_path / "rejects")).collect()
    assert row["merchant_name"] == ' Café, "X"\nB ' and row["year_month"] == "2025-03"
