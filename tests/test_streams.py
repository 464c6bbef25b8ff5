"""Streams stopped midway and restarted from their checkpoints equal the batch results."""

import datetime
import glob
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators import summaries
from ledgerlens.schema import CHAT_MESSAGES, LEDGER_ROWS
from ledgerlens.session import read_table
from ledgerlens.sources.ledger import file_ledger
from ledgerlens.streaming import chat_streams, ledger_streams
from tests.conftest import ODD


def deliver_in_two_runs(df, tmp_path, start, chunks=4):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    ranked = df.withColumn("_i", F.monotonically_increasing_id()).withColumn(
        "_c", F.ntile(chunks).over(Window.orderBy("_i"))
    )
    parts = [ranked.where(F.col("_c") == k + 1).drop("_i", "_c") for k in range(chunks)]
    for p in parts[: chunks // 2]:
        p.coalesce(1).write.mode("append").parquet(landing)
    start(landing, out, ckpt)
    for p in parts[chunks // 2 :]:
        p.coalesce(1).write.mode("append").parquet(landing)
    start(landing, out, ckpt)
    start(landing, out, ckpt)
    return out


def bag(df, cols):
    def frozen(r):
        return tuple(tuple(x) if isinstance(x, list) else x for x in r)

    return Counter(frozen(r) for r in df.select(*cols).collect())


def test_ingest_and_monthly_streams(spark, tmp_path):
    raw = read_table(spark, ODD, "ledger_rows")
    out = deliver_in_two_runs(
        raw, tmp_path / "ingest", lambda s, o, c: ledger_streams.ingest_stream(spark, s, o, c)
    )
    want = file_ledger(raw)
    assert bag(ledger_streams.read_ingested(spark, out), want.columns) == bag(want, want.columns)
    out = deliver_in_two_runs(
        raw, tmp_path / "monthly", lambda s, o, c: ledger_streams.monthly_summary_stream(spark, s, o, c)
    )
    want = summaries.monthly_summary(summaries.ledger_rollup(file_ledger(raw)))
    got = ledger_streams.read_monthly_summary(spark, out)
    assert bag(got, want.columns) == bag(want, want.columns)


LEDGER_STREAMS = {
    "ledger": ledger_streams.ingest_stream,
    "": ledger_streams.monthly_summary_stream,
    "feed": ledger_streams.insight_feed_stream,
}


@pytest.mark.parametrize("store", LEDGER_STREAMS)
def test_small_ledger_files_share_a_batch(spark, tmp_path, store):
    rows = [("c", f"{k}-02-2025", "Expense", "3.50", "AED", "Shop", "Food", "Card") for k in range(1, 6)]
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    spark.createDataFrame(rows, LEDGER_ROWS).repartition(5).write.parquet(landing)
    LEDGER_STREAMS[store](spark, landing, out, ckpt)
    assert len(glob.glob(f"{out}/{store}/batch=*")) == 1


def test_small_chat_files_share_a_batch(spark, tmp_path):
    # Made-up chat turns, each in a file of its own.
    turns = [(k, "s", "c", datetime.datetime(2025, 3, 1, 12, k), ("assistant", "user")[k % 2], f"t{k}") for k in range(1, 5)]
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for turn in turns:
        spark.createDataFrame([turn], CHAT_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
    chat_streams.conversation_memory_stream(spark, landing, out, ckpt)
    assert len(glob.glob(f"{out}/memory/batch=*")) == 1
    assert chat_streams.read_conversation_memory(spark, out).count() == 2
