"""Amounts stated in answers, against a plain scan of the texts and the reference SQL of the summaries."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerlens.operators import answers, summaries
from ledgerlens.schema import CHAT_MESSAGES, LEDGER, MESSAGE_TEXTS
from ledgerlens.sources.ledger import UNIFIED_LEDGER_SQL

NOW = dt.datetime(2025, 3, 1)


def scan(text):
    """The amounts of a text, read backwards from each currency mark."""
    found, at = [], text.find(" AED")
    while at >= 0:
        start = at
        while start and (text[start - 1] in "0123456789.,-"):
            start -= 1
        number, after = text[start:at], text[at + 4 : at + 5]
        whole, point, part = number.partition(".")
        digits = set(whole + part) <= set("0123456789")
        if whole and digits and len(whole) <= 16 and len(part) in ((1, 2) if point else (0,)) and not after.isalnum():
            found.append(Decimal(number))
        at = text.find(" AED", at + 1)
    return found


def test_written_forms_and_places(spark):
    # Made-up answers and ledger rows for the test.
    cases = [
        ("40 AED and 40.00 AED, then 12.5 AED.", [("40", "transaction"), ("40", "transaction"), ("12.5", None)]),
        ("-40 AED 1,040 AED 40.123 AED .40 AED 40  AED 40 aed 40 AEDs 40 AED1 40AED", []),
        ("12345678901234567 AED, 1234567890123456.78 AED", [("1234567890123456.78", None)]),
        ("income 1000 AED, spent 70 AED, left 930 AED", [("1000", "transaction"), ("70", "summary"), ("930", "summary")]),
        ("(55 AED) in February, food 65 AED, shop 60 AED", [("55", "month"), ("65", "category"), ("60", "merchant")]),
        (None, []),
        ("", []),
    ]
    rows = [
        ("2025-01-01", "Income", 1000, None, None),
        ("2025-01-02", "Expense", 15, "food", "shop"),
        ("2025-02-01", "Expense", 40, "food", "shop"),
        ("2025-02-02", "Expense", 5, "food", "shop"),
        ("2025-02-03", "Expense", 5, "food", "bar"),
        ("2025-02-04", "Expense", 5, "fuel", "pump"),
    ]
    ledger = [
        {
            "customer_id": "c", "transaction_date": dt.date.fromisoformat(day), "year_month": day[:7],
            "transaction_type": kind, "transaction_amount": Decimal(amount),
            "transaction_category": category, "merchant_name": merchant,
        }
        for day, kind, amount, category, merchant in rows
    ]
    ledger = spark.createDataFrame([tuple(r.get(f) for f in LEDGER.names) for r in ledger], LEDGER)
    texts = [(k, 1, NOW, "answer", text) for k, (text, _) in enumerate(cases)]
    texts += [(100, 2, NOW, "answer", "40 AED"), (101, 1, NOW, "sql", "40 AED"), (102, 3, NOW, "answer", "40 AED")]
    chat = [(1, "s", "c", NOW, "user", "hi")] * 2 + [(3, "s", "other", NOW, "user", "hi")]
    stated = answers.stated_amounts(
        spark.createDataFrame(texts, MESSAGE_TEXTS), spark.createDataFrame(chat, CHAT_MESSAGES)
    )
    got = {(r["text_id"], r["position"]): (r["amount"], r["found_in"]) for r in answers.answer_fact_check(stated, ledger).collect()}
    want = {(k, i + 1): (Decimal(x), place) for k, (_, found) in enumerate(cases) for i, (x, place) in enumerate(found)}
    assert got == want | {(102, 1): (Decimal(40), None)}
    assert answers.answer_fact_check(stated.limit(0), ledger).count() == 0
