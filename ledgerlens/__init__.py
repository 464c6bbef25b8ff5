"""ledgerlens: customer-ledger analytics on Spark.

Cash-flow and category summaries, merchant rankings, budget reports and
rule-based insights for every customer at once, plus transaction search,
chat-log jobs and streaming variants, all written as DataFrame functions on
built-in Spark SQL.
"""

__version__ = "0.1.0"
