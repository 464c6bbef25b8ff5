"""Declared schemas of the input tables and of the canonical ledger."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The ledger file: every column arrives as text.
LEDGER_ROWS = _struct(
    ("customer_id", StringType()),
    ("transaction_date", StringType()),
    ("transaction_type", StringType()),
    ("transaction_amount", StringType()),
    ("transaction_currency", StringType()),
    ("merchant_name", StringType()),
    ("transaction_category", StringType()),
    ("transaction_mode", StringType()),
)

# The ledger database table with its declared types.
BANK_TRANSACTIONS = _struct(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("merchant_name", StringType()),
    ("transaction_date", DateType()),
    ("transaction_month", StringType()),
    ("transaction_amount", DecimalType(10, 2)),
    ("transaction_type", StringType()),
    ("merchant_category", StringType()),
    ("is_online", BooleanType()),
    ("merchant_city", StringType()),
    ("merchant_logo", StringType()),
    ("transaction_currency", StringType()),
)

# The unified, typed ledger both sources are normalised into.
LEDGER = _struct(
    ("customer_id", StringType()),
    ("transaction_date", DateType()),
    ("year_month", StringType()),
    ("transaction_type", StringType()),
    ("transaction_amount", MONEY),
    ("transaction_currency", StringType()),
    ("merchant_name", StringType()),
    ("transaction_category", StringType()),
    ("transaction_mode", StringType()),
    ("transaction_id", StringType()),
    ("is_online", BooleanType()),
    ("merchant_city", StringType()),
    ("merchant_logo", StringType()),
    ("source", StringType()),
)

LEDGER_REJECTS = _struct(
    *[(f.name, StringType()) for f in LEDGER_ROWS.fields], ("reason", StringType())
)

CUSTOMER_PROFILES = _struct(
    ("customer_id", StringType()),
    ("name", StringType()),
    ("memory_chat", StringType()),
)

PROFILE_UPDATES = _struct(
    ("update_id", LongType()),
    ("customer_id", StringType()),
    ("ts", TimestampNTZType()),
    ("note", StringType()),
)

CHAT_MESSAGES = _struct(
    ("message_id", LongType()),
    ("session_id", StringType()),
    ("customer_id", StringType()),
    ("ts", TimestampNTZType()),
    ("role", StringType()),
    ("text", StringType()),
)

MODEL_RESPONSES = _struct(
    ("response_id", LongType()),
    ("message_id", LongType()),
    ("ts", TimestampNTZType()),
    ("kind", StringType()),
    ("raw", StringType()),
)

MESSAGE_TEXTS = _struct(
    ("text_id", LongType()),
    ("message_id", LongType()),
    ("ts", TimestampNTZType()),
    ("task", StringType()),
    ("text", StringType()),
)

DESTINATIONS = _struct(
    ("destination_id", StringType()),
    ("city", StringType()),
    ("country", StringType()),
    ("description", StringType()),
    ("temperature_details", StringType()),
    ("price_point", StringType()),
    ("destination_tags", StringType()),
)

TABLES = {
    "ledger_rows": LEDGER_ROWS,
    "bank_transactions": BANK_TRANSACTIONS,
    "customer_profiles": CUSTOMER_PROFILES,
    "profile_updates": PROFILE_UPDATES,
    "chat_messages": CHAT_MESSAGES,
    "model_responses": MODEL_RESPONSES,
    "message_texts": MESSAGE_TEXTS,
    "destinations": DESTINATIONS,
}
