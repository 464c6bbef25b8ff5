"""A task's share of a table is bounded, however few files hold the table."""

import glob

import pytest

from ledgerlens.session import spread
from ledgerlens.sources.ledger import read_ledger, write_ledger

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def small_parts(spark):
    before = spark.conf.get(SIZE)
    spark.conf.set(SIZE, "20k")
    yield
    spark.conf.set(SIZE, before)


def test_more_rows_make_more_parts(spark, small_parts, tmp_path):
    spark.range(0, 100_000, 1, 3).selectExpr("uuid() as id").write.parquet(f"{tmp_path}/ids")
    parts = spread(spark.read.parquet(f"{tmp_path}/ids"))
    assert parts.rdd.getNumPartitions() > 4 * spark.sparkContext.defaultParallelism
    assert parts.distinct().count() == 100_000


def test_a_large_month_is_written_in_several_parts(spark, small_parts, tmp_path):
    empty = read_ledger(spark, str(tmp_path)).columns
    month = "if(id % 100 = 0, '2025-01', '2025-02')"
    known = {"customer_id": "uuid()", "year_month": month, "transaction_date": "date'2025-02-01'"}
    rows = spark.range(0, 50_000, 1, 8).selectExpr(*[f"{known.get(c, 'null')} as {c}" for c in empty])
    write_ledger(rows.to(read_ledger(spark, str(tmp_path)).schema), f"{tmp_path}/ledger")
    files = {m: len(glob.glob(f"{tmp_path}/ledger/year_month=2025-{m}/*.parquet")) for m in ("01", "02")}
    assert files["01"] < 8 <= files["02"]
    assert read_ledger(spark, f"{tmp_path}/ledger").groupBy("year_month").count().orderBy("year_month").collect() == [("2025-01", 500), ("2025-02", 49_500)]
