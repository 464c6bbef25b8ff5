"""Amounts stated in the assistant's answers, checked against the customer's own figures.

A model that words an answer can make figures up. Every amount it states is
looked up among the customer's transactions and summaries; one found nowhere
is a figure to review before customers rely on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import r1
from ledgerlens.operators.conversations import unique_messages
from ledgerlens.operators.merchants import MERCHANT_KEYS
from ledgerlens.operators.summaries import (
    ROLLUP_KEYS,
    category_summary,
    customer_summary,
    is_expense,
    ledger_rollup,
    monthly_summary,
)
from ledgerlens.schema import MONEY
from ledgerlens.session import stored

#: An amount in dirhams: up to 16 digits and two decimals, not the tail of a longer or negative number.
STATED = r"(?<![0-9.,\-])([0-9]{1,16}(?:\.[0-9]{1,2})?) AED(?![\p{L}\p{Nd}])"

#: Where an amount can be found, in the order of preference.
PLACES = ("transaction", "summary", "month", "category", "merchant")


def stated_amounts(texts: DataFrame, chat: DataFrame) -> DataFrame:
    """Each amount of each answer in ``texts``, numbered from 1 in text order, with the customer it was told to.

    Null texts state nothing; answers to messages that ``chat`` doesn't hold are left out.
    """
    found = texts.where(F.col("task") == "answer").select(
        "text_id", "message_id", F.posexplode(F.regexp_extract_all("text", F.lit(STATED), 1)).alias("_at", "_amount")
    )
    customers = unique_messages(chat.select("message_id", "customer_id"))
    return found.join(customers, "message_id").select(
        "text_id",
        "message_id",
        "customer_id",
        (F.col("_at") + 1).alias("position"),
        F.col("_amount").cast(MONEY).alias("amount"),
    )


def _known_amounts(ledger: DataFrame) -> DataFrame:
    """``customer_id``, ``amount`` and ``_place``, an index of ``PLACES``, of all figures of the ledger's customers."""
    rollup = stored(ledger_rollup(ledger), "rollup")
    merchants = (
        rollup.where(is_expense() & F.col("transaction_category").isNotNull() & F.col("merchant_name").isNotNull())
        .groupBy(*MERCHANT_KEYS)
        .agg(r1(F.sum("amount")).alias("total_spend"))
    )
    sources = [
        (ledger, ["transaction_amount"]),
        (customer_summary(rollup), ["total_income", "total_expense", "savings_surplus_deficit"]),
        (monthly_summary(rollup), ["income", "expense", "savings_surplus_deficit"]),
        (category_summary(rollup), ["total"]),
        (merchants, ["total_spend"]),
    ]
    known = None
    for place, (rows, columns) in enumerate(sources):
        part = rows.select("customer_id", F.explode(F.array(*columns)).alias("amount"), F.lit(place).alias("_place"))
        known = part if known is None else known.unionAll(part)
    return known


def answer_fact_check(stated: DataFrame, ledger: DataFrame) -> DataFrame:
    """``stated`` amounts with ``found_in``: the first of ``PLACES`` that holds exactly this value, else null.

    Only the ledgers of customers who were told an amount are summed up. Known
    amounts are reduced to one row a value before they meet the stated ones,
    so neither an active customer nor a frequent price multiplies rows.
    """
    theirs = ledger.select(*ROLLUP_KEYS, "transaction_amount").join(stated.select("customer_id").distinct(), "customer_id", "left_semi")
    theirs = stored(theirs, "ledger")  # five sources read it
    known = _known_amounts(theirs).groupBy("customer_id", "amount").agg(F.min("_place").alias("_place"))
    names = F.array(*map(F.lit, PLACES))
    return stated.join(known, ["customer_id", "amount"], "left").select(
        "text_id", "message_id", "customer_id", "position", "amount", F.get(names, F.col("_place")).alias("found_in")
    )
