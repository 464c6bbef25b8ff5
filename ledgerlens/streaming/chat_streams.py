"""Streaming chat jobs: each customer's latest exchanges, kept in keyed state.

The state holds every customer's messages by day and session. An arriving
message reads and writes its own day only, and the latest exchanges are found
from the last days backwards, so a batch costs as much as what arrives in it,
however long the history is. No message store is read again.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerlens.schema import CHAT_MESSAGES
from ledgerlens.streaming.ledger_streams import _run
from ledgerlens.streaming.store import read_batches, write_batch

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

MEMORY = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("position", IntegerType()),
        StructField("user_message_id", LongType()),
        StructField("user_text", StringType()),
        StructField("reply_message_id", LongType()),
        StructField("reply_text", StringType()),
    ]
)


class LatestExchanges(StatefulProcessor):
    """A customer's messages as state; emits the last ``n`` exchanges whenever messages arrive.

    A message that arrives late takes its place by time, where it may break or
    repair a pair. One that is delivered again changes nothing. Nothing expires.
    The first row emitted has position 0 and no exchange: it replaces what was
    emitted before, also where no exchange is left.
    """

    def __init__(self, n: int):
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        message = "struct<at:string,message_id:long,role:string,text:string>"
        self.days = handle.getMapState("messages", "day string, session_id string", f"messages array<{message}>")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        arrived: dict[tuple, dict] = defaultdict(dict)
        for row in rows:
            arrived[row.at[:10], row.session_id][row.message_id] = (row.at, row.message_id, row.role, row.text)
        for place, messages in arrived.items():
            stored = self.days.getValue(place)
            messages |= {m[1]: tuple(m) for m in stored[0]} if stored else {}
            self.days.updateValue(place, (sorted(messages.values()),))
        output = Row(*MEMORY.names)
        yield output(key[0], 0, None, None, None, None)
        for position, (_, *exchange) in enumerate(self._latest(), 1):
            yield output(key[0], position, *exchange)

    def _latest(self) -> list[tuple]:
        """(time, id and text of the message, id and text of its reply), the latest first."""
        following: dict[str, tuple] = {}  # of each session, the earliest message met so far
        found: list[tuple] = []
        for _, places in groupby(sorted(self.days.keys(), reverse=True), key=lambda place: place[0]):
            for place in places:
                session = place[1]
                for message in reversed(self.days.getValue(tuple(place))[0]):
                    at, message_id, role, text = message
                    reply = following.get(session)
                    if role == "user" and reply and reply[2] == "assistant":
                        found.append((at, message_id, text, reply[1], reply[3]))
                    following[session] = message
            if len(found) >= self.n:
                break  # all days that follow are earlier
        return sorted(found, reverse=True)[: self.n]


def chat_file_stream(spark: SparkSession, source_dir: str, bytes_per_batch: int = 2**26) -> DataFrame:
    """Arriving chat files, in batches of as many as ``bytes_per_batch`` holds: a task keeps a customer's part of one."""
    return (
        spark.readStream.schema(CHAT_MESSAGES)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(source_dir)
    )


def conversation_memory_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    n: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep each customer's last ``n`` exchanges current as messages arrive.

    Every batch writes the customers it touches, whole. The session's state
    store becomes RocksDB, which keyed map state needs.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    messages = chat_file_stream(spark, source_dir).where("role <> 'system'")
    messages = messages.withColumn("at", F.date_format("ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    latest = messages.groupBy("customer_id").transformWithState(LatestExchanges(n), MEMORY, "Update", "None")

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(out_dir, "memory"), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_conversation_memory(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each customer's exchanges as its latest batch left them."""
    rows = read_batches(spark, os.path.join(out_dir, "memory"), MEMORY)
    current = rows.where("position = 0").groupBy("customer_id").agg(F.max("batch").alias("batch"))
    return rows.where("position > 0").join(current, ["customer_id", "batch"], "left_semi").drop("batch")
