"""Streaming ledger jobs: ingest, monthly summaries and the insight feed.

Sources are folders receiving ledger files. Every job keeps its progress
in a checkpoint folder, runs with ``availableNow`` (process what has
arrived, then stop) or as a continuous query, and can be stopped and
restarted without losing or repeating rows. No watermark is set: a
back-dated row updates its own month however late it arrives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ledgerlens.functions.money import r1, sum_if
from ledgerlens.operators import insights, summaries
from ledgerlens.schema import LEDGER, LEDGER_REJECTS, LEDGER_ROWS, MONEY
from ledgerlens.session import stored
from ledgerlens.sources.ledger import file_ledger, ledger_rejects
from ledgerlens.streaming.store import latest_groups, latest_rows, read_batches, write_batch


def ledger_file_stream(spark: SparkSession, source_dir: str, bytes_per_batch: int = 2**30) -> DataFrame:
    """Arriving ledger files (all text columns), read with the declared schema.

    A micro-batch takes all files that have arrived, up to ``bytes_per_batch``,
    so the number of batches follows the amount of data and not the number of files.
    """
    return (
        spark.readStream.schema(LEDGER_ROWS)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )


def _run(query_writer, available_now: bool) -> StreamingQuery:
    if available_now:
        q = query_writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return query_writer.start()


def ingest_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Validate arriving file rows; append L rows and rejects once per micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(file_ledger(batch), os.path.join(out_dir, "ledger"), batch_id)
        write_batch(ledger_rejects(batch), os.path.join(out_dir, "rejects"), batch_id)

    writer = ledger_file_stream(spark, source_dir).writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the ingest stream has appended to L."""
    return read_batches(spark, os.path.join(out_dir, "ledger"), LEDGER).drop("batch")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "rejects"), LEDGER_REJECTS).drop("batch")


MONTH_STATE = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("year_month", StringType()),
        StructField("income_exact", DecimalType(28, 2)),
        StructField("expense_exact", DecimalType(28, 2)),
    ]
)


def monthly_summary_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running exact income and expense per customer-month, emitted in update mode.

    The aggregation state (checkpointed) holds exact sums, so rounding
    happens on read and back-dated rows update their month however late.
    """
    rows = file_ledger(ledger_file_stream(spark, source_dir)).where(F.col("year_month").isNotNull())
    agg = rows.groupBy("customer_id", "year_month").agg(
        sum_if(summaries.is_income(), F.col("transaction_amount")).alias("income_exact"),
        sum_if(summaries.is_expense(), F.col("transaction_amount")).alias("expense_exact"),
    )
    writer = (
        agg.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: write_batch(b, out_dir, i))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_monthly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current monthly summary from the stream's changelog."""
    cur = latest_rows(read_batches(spark, out_dir, MONTH_STATE), ["customer_id", "year_month"])
    return cur.select(
        "customer_id",
        "year_month",
        r1(F.col("income_exact")).alias("income"),
        r1(F.col("expense_exact")).alias("expense"),
    ).withColumn("savings_surplus_deficit", (F.col("income") - F.col("expense")).cast(MONEY))


_NAMED_TYPES = {"int": IntegerType(), "boolean": BooleanType()}
FEED_SCHEMA = StructType(
    [StructField(n, _NAMED_TYPES.get(t, t) if isinstance(t, str) else t) for n, t in insights.FEED_COLUMNS]
)
VERSION_SCHEMA = StructType([StructField("customer_id", StringType())])


def insight_feed_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    cfg: insights.InsightConfig = insights.DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every customer's insight feed current as ledger files arrive.

    Each micro-batch appends its valid rows to the stream's ledger store,
    then recomputes the feed of only the customers it touched, from all of
    their rows, and writes it with a version marker per customer. A
    customer is thus re-emitted whole and stale insights disappear.
    """
    ledger_root = os.path.join(out_dir, "ledger")
    feed_root = os.path.join(out_dir, "feed")
    versions_root = os.path.join(out_dir, "versions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(file_ledger(batch), ledger_root, batch_id)
        history = read_batches(session, ledger_root, LEDGER)
        touched = history.where(F.col("batch") == batch_id).select("customer_id").distinct()
        rows = history.drop("batch").join(touched, "customer_id", "left_semi")
        rollup = stored(summaries.ledger_rollup(rows), "rollup")
        write_batch(insights.insight_feed(rows, rollup, cfg), feed_root, batch_id)
        write_batch(touched, versions_root, batch_id)

    writer = ledger_file_stream(spark, source_dir).writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def read_insight_feed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current feed: each customer's rows from its latest version."""
    rows = read_batches(spark, os.path.join(out_dir, "feed"), FEED_SCHEMA)
    versions = read_batches(spark, os.path.join(out_dir, "versions"), VERSION_SCHEMA)
    return latest_groups(rows, versions, "customer_id")

