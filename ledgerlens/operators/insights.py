"""Rule-based insight detectors, the numbered insight feed, narratives and digest.

All detectors but anomalies work on the rollup. Which of a customer's months are
the latest, comparison or recent ones is found on one row a month, and the
detectors' sums join these few rows. Anomalies need individual amounts: the
ledger is first restricted to each customer's latest month, and only these rows
are aggregated to per-group statistics and joined back to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, StringType

from ledgerlens.functions.money import change_pct_r1
from ledgerlens.functions.sqltext import change_pct_r1_sql
from ledgerlens.operators.summaries import by_customer, category_rollup, is_expense, is_income
from ledgerlens.schema import MONEY
from ledgerlens.session import stored
from ledgerlens.sources.ledger import LEDGER_SQL

DETECTORS = (
    "trend",
    "anomaly",
    "savings",
    "recurring",
    "budget_overrun",
    "category_deepdive",
)


@dataclass(frozen=True)
class InsightConfig:
    """Detector settings: month windows, enabled detectors and the row scope."""

    comparison_months: int = 6
    recurring_months: int = 6
    expenses_only: bool = True
    enabled: tuple = field(default=DETECTORS)
    threshold_pct: float = 20.0


DEFAULT = InsightConfig()


def _in_scope(cfg: InsightConfig) -> Column:
    return is_expense() if cfg.expenses_only else F.lit(True)


def analysis_months(rollup: DataFrame, cfg: InsightConfig = DEFAULT) -> DataFrame:
    """Each active month of each customer flagged latest, comparison or recent.

    The latest month is over rows of any type. Comparison months are up to
    ``comparison_months`` in-scope months before the last in-scope one;
    recent months are the last ``recurring_months`` in-scope months.
    """
    months = rollup.where(F.col("year_month").isNotNull()).groupBy("customer_id", "year_month")
    months = months.agg(F.coalesce(F.bool_or(_in_scope(cfg)), F.lit(False)).alias("in_scope"))
    latest_first = by_customer().orderBy(F.desc("in_scope"), F.desc("year_month"))
    months = months.withColumns(
        {"_place": F.row_number().over(latest_first), "_latest": F.max("year_month").over(by_customer())}
    )
    return months.select(
        "customer_id",
        "year_month",
        "in_scope",
        (F.col("year_month") == F.col("_latest")).alias("is_latest"),
        (F.col("in_scope") & F.col("_place").between(2, cfg.comparison_months + 1)).alias("is_comparison"),
        (F.col("in_scope") & (F.col("_place") <= cfg.recurring_months)).alias("is_recent"),
    )


def _money_text(c: Column) -> Column:
    return F.format_string("%s", c)


def _change_measure(rollup: DataFrame, cfg: InsightConfig) -> DataFrame:
    """Per customer and category: latest-month sum against the comparison-month mean."""
    months = analysis_months(rollup, cfg).where("is_latest or is_comparison").drop("in_scope", "is_recent")
    monthly = (
        rollup.where(_in_scope(cfg) & F.col("transaction_category").isNotNull())
        .groupBy("customer_id", F.col("transaction_category").alias("category"), "year_month")
        .agg(F.sum("amount").alias("amount"))
        .join(months, ["customer_id", "year_month"])
    )
    m = monthly.groupBy("customer_id", "category").agg(
        F.max(F.when(F.col("is_latest"), F.col("year_month"))).alias("period"),
        F.sum(F.when(F.col("is_latest"), F.col("amount"))).alias("_current"),
        F.sum(F.when(F.col("is_comparison"), F.col("amount"))).alias("_base_sum"),
        F.count_if("is_comparison").alias("_base_months"),
    )
    m = m.where(F.col("period").isNotNull() & (F.col("_base_months") >= 1) & (F.col("_base_sum") > 0))
    return m.select(
        "customer_id",
        "category",
        "period",
        F.col("_current").cast(MONEY).alias("current_amount"),
        (F.col("_base_sum").cast(DoubleType()) / F.col("_base_months")).alias("average"),
        change_pct_r1(F.col("_current"), F.col("_base_sum"), F.col("_base_months")).alias(
            "change_pct"
        ),
    )


def trend_insights(rollup: DataFrame, cfg: InsightConfig = DEFAULT) -> DataFrame:
    """Categories whose latest-month spend moved by at least the threshold percentage."""
    m = _change_measure(rollup, cfg).where(F.abs(F.col("change_pct")) >= cfg.threshold_pct)
    direction = F.when(F.col("change_pct") >= 0, "up").otherwise("down")
    message = F.format_string(
        "Your %s spending in %s was %s AED, %s %s%% against your average of the comparison months.",
        F.col("category"),
        F.col("period"),
        _money_text(F.col("current_amount")),
        direction,
        F.format_string("%.1f", F.abs(F.col("change_pct"))),
    )
    return m.select(
        "customer_id",
        "category",
        "period",
        "current_amount",
        "average",
        "change_pct",
        F.concat(F.lit("trend_"), F.col("category"), F.lit("_"), F.col("period")).alias("id"),
        message.alias("message"),
    )


def savings_insights(rollup: DataFrame, cfg: InsightConfig = DEFAULT) -> DataFrame:
    """Categories whose latest-month spend fell by at least the threshold percentage."""
    m = _change_measure(rollup, cfg).where(F.col("change_pct") <= -cfg.threshold_pct)
    message = F.format_string(
        "You spent %s%% less on %s in %s than your recent average.",
        F.format_string("%.1f", F.abs(F.col("change_pct"))),
        F.col("category"),
        F.col("period"),
    )
    return m.select(
        "customer_id",
        "category",
        "period",
        "current_amount",
        "average",
        "change_pct",
        F.concat(F.lit("savings_"), F.col("category"), F.lit("_"), F.col("period")).alias("id"),
        message.alias("message"),
    )


def latest_months(rollup: DataFrame) -> DataFrame:
    """Each customer's latest active month, of any type."""
    return (
        rollup.where(F.col("year_month").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("year_month").alias("period"))
    )


WHOLE = "decimal(38,0)"


def _cents(amount: Column) -> Column:
    return (amount * 100).cast(WHOLE)


def _far_above(cents: Column) -> Column:
    """Whether an amount exceeds its group's mean by more than two sample deviations.

    Doubles decide where the amount is clearly off the limit. Near it whole cents
    do, so equal amounts never count as above their mean.
    With n rows, their sum S and sum of squares Q, the excess is ``n*c - S`` over n
    and the variance ``(n*Q - S*S) / (n * (n-1))``. Only where 38 digits do not
    hold the products do doubles decide.
    """
    n, total, squares = F.col("_n").cast(WHOLE), F.col("_sum"), F.col("_squares")
    excess = F.try_subtract(F.try_multiply(n, cents), total).cast(WHOLE)
    spread = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(total, total)).cast(WHOLE)
    left = F.try_multiply(F.try_multiply(excess, excess), (n - 1).cast(WHOLE))
    right = F.try_multiply(F.try_multiply(n, F.lit(4).cast(WHOLE)), spread)
    amount, limit = cents.cast("double") / 100, F.col("mean") + 2 * F.col("std")
    clear = F.abs(amount - limit) > 1e-6 * (F.abs(amount) + F.abs("mean") + F.col("std"))
    exact = F.coalesce((excess > 0) & (left > right), amount > limit)
    return F.when(clear, amount > limit).otherwise(exact)


def anomaly_insights(
    ledger: DataFrame, rollup: DataFrame, cfg: InsightConfig = DEFAULT
) -> DataFrame:
    """Latest-month rows more than two sample deviations above their category's mean.

    The rows of each customer's latest month are written once. Statistics are
    partial aggregates of them per category; groups of at least three rows are
    joined back to their rows. The joins' small sides are one row per customer
    and one per qualifying group, so adaptive execution can broadcast them, and
    a hot group on the large side is split by the skew-join handling rather than
    landing in one task.
    """
    rows = ledger.where(
        _in_scope(cfg)
        & F.col("transaction_category").isNotNull()
        & F.col("year_month").isNotNull()
    ).select("customer_id", "year_month", "transaction_category", "transaction_date", "merchant_name", "transaction_amount")
    latest = latest_months(rollup).withColumnRenamed("period", "year_month")
    rows = stored(rows.join(latest, ["customer_id", "year_month"]), "latest_rows")
    amount = F.col("transaction_amount").cast(DoubleType())
    cents = _cents(F.col("transaction_amount"))
    stats = rows.groupBy("customer_id", "year_month", "transaction_category").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(amount).alias("mean"),
        F.stddev_samp(amount).alias("std"),
        F.sum(cents).alias("_sum"),
        F.try_sum(F.try_multiply(cents, cents)).alias("_squares"),
        (F.min(cents) == F.max(cents)).alias("_all_equal"),
    )
    groups = stats.where((F.col("_n") >= 3) & F.col("std").isNotNull() & ~F.col("_all_equal"))
    flagged = rows.join(groups, ["customer_id", "year_month", "transaction_category"]).where(
        _far_above(cents)
    )
    date_text = F.date_format("transaction_date", "yyyy-MM-dd")
    message = F.format_string(
        "Unusual %s expense of %s AED at %s on %s.",
        F.col("transaction_category"),
        _money_text(F.col("transaction_amount")),
        F.coalesce(F.col("merchant_name"), F.lit("an unknown merchant")),
        date_text,
    )
    return flagged.select(
        "customer_id",
        F.col("transaction_category").alias("category"),
        F.col("year_month").alias("period"),
        "transaction_date",
        "merchant_name",
        F.col("transaction_amount").alias("amount"),
        "mean",
        "std",
        F.concat(
            F.lit("anomaly_"),
            F.col("transaction_category"),
            F.lit("_"),
            date_text,
            F.lit(" 00:00:00_"),
            F.col("merchant_name"),
        ).alias("id"),
        message.alias("message"),
    )


def recurring_insights(
    rollup: DataFrame, cfg: InsightConfig = DEFAULT, categories: DataFrame | None = None
) -> DataFrame:
    """Merchants paid in two or more of the customer's recent months.

    The months are taken from ``categories``, the rollup without merchants, when it is at hand.
    """
    months = analysis_months(rollup if categories is None else categories, cfg).where("is_recent").select("customer_id", "year_month")
    rows = rollup.where(_in_scope(cfg) & F.col("merchant_name").isNotNull()).join(months, ["customer_id", "year_month"])
    m = rows.groupBy("customer_id", "merchant_name").agg(
        F.array_sort(F.collect_set("year_month")).alias("periods")
    )
    message = F.format_string(
        "You paid %s in %d of your recent months: %s.",
        F.col("merchant_name"),
        F.size("periods"),
        F.array_join("periods", ", "),
    )
    return m.where(F.size("periods") >= 2).select(
        "customer_id",
        "merchant_name",
        "periods",
        F.concat(F.lit("recurring_"), F.col("merchant_name")).alias("id"),
        message.alias("message"),
    )


def budget_overrun_insights(rollup: DataFrame, cfg: InsightConfig = DEFAULT) -> DataFrame:
    """Customers whose latest-month expenses exceed that month's income (all rows)."""
    monthly = rollup.where(F.col("year_month").isNotNull()).groupBy("customer_id", "year_month").agg(
        F.sum(F.when(is_income(), F.col("amount"))).alias("income"),
        F.sum(F.when(is_expense(), F.col("amount"))).alias("expense"),
    )
    latest = monthly.groupBy("customer_id").agg(F.max(F.struct("year_month", "income", "expense")).alias("_latest"))
    m = latest.select(
        "customer_id",
        F.col("_latest.year_month").alias("period"),
        *[F.coalesce(F.col(f"_latest.{c}"), F.lit(0)).cast(MONEY).alias(c) for c in ("income", "expense")],
    )
    message = F.format_string(
        "In %s your expenses of %s AED exceeded your income of %s AED.",
        F.col("period"),
        _money_text(F.col("expense")),
        _money_text(F.col("income")),
    )
    return m.where(F.col("expense") > F.col("income")).select(
        "customer_id",
        "period",
        "income",
        "expense",
        F.concat(F.lit("budgetoverrun_"), F.col("period")).alias("id"),
        message.alias("message"),
    )


def top_category_insights(rollup: DataFrame, cfg: InsightConfig = DEFAULT) -> DataFrame:
    """The largest category of each customer's latest month; ties go to the smaller name."""
    rows = rollup.where(_in_scope(cfg) & F.col("transaction_category").isNotNull())
    m = (
        rows.groupBy("customer_id", F.col("transaction_category").alias("category"), F.col("year_month").alias("period"))
        .agg(F.sum("amount").cast(MONEY).alias("amount"))
        .join(latest_months(rollup), ["customer_id", "period"])
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("amount").desc(), F.col("category").asc())
    top = m.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1)
    message = F.format_string(
        "%s was your largest expense category in %s, at %s AED.",
        F.col("category"),
        F.col("period"),
        _money_text(F.col("amount")),
    )
    return top.select(
        "customer_id",
        "period",
        "category",
        "amount",
        F.lit("category_deepdive").alias("type"),
        F.concat(F.lit("deepdive_"), F.col("period"), F.lit("_"), F.col("category")).alias("id"),
        message.alias("message"),
    )


FEED_COLUMNS = [
    ("customer_id", StringType()),
    ("seq", "int"),
    ("id", StringType()),
    ("type", StringType()),
    ("insight_group", StringType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("period", StringType()),
    ("periods", ArrayType(StringType())),
    ("current_amount", MONEY),
    ("average", DoubleType()),
    ("change_pct", DoubleType()),
    ("amount", MONEY),
    ("mean", DoubleType()),
    ("std", DoubleType()),
    ("income", MONEY),
    ("expense", MONEY),
    ("actionable", "boolean"),
    ("message", StringType()),
]


def _as_feed(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name, dtype in FEED_COLUMNS:
        if name in ("seq", "insight_group", "actionable", "type"):
            continue
        if name == "merchant" and "merchant_name" in present:
            cols.append(F.col("merchant_name").alias("merchant"))
        elif name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    date = (
        F.col("transaction_date")
        if "transaction_date" in present
        else F.lit(None).cast(DateType())
    )
    return df.select(
        *cols,
        F.lit(kind).alias("type"),
        F.lit(DETECTORS.index(kind)).alias("_type_order"),
        date.alias("_date"),
    )


def insight_feed(ledger: DataFrame, rollup: DataFrame, cfg: InsightConfig = DEFAULT) -> DataFrame:
    """All enabled detectors in one feed, numbered per customer in detector order.

    Within a type, insights are ordered by category, merchant, transaction
    date and amount, ascending with nulls first. The rollup without merchants is
    written once: only recurring payments need more.
    """
    categories = stored(category_rollup(rollup), "categories")
    builders = {
        "trend": lambda: trend_insights(categories, cfg),
        "anomaly": lambda: anomaly_insights(ledger, categories, cfg),
        "savings": lambda: savings_insights(categories, cfg),
        "recurring": lambda: recurring_insights(rollup, cfg, categories),
        "budget_overrun": lambda: budget_overrun_insights(categories, cfg),
        "category_deepdive": lambda: top_category_insights(categories, cfg),
    }
    parts = [_as_feed(builders[k](), k) for k in DETECTORS if k in cfg.enabled]
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    return _numbered(stored(feed, "insights")).select(*[name for name, _ in FEED_COLUMNS])


def _numbered(feed: DataFrame) -> DataFrame:
    """Add ``seq``, group and ``actionable``.

    A customer's insights are numbered in many tasks: those of one type,
    category and beginning of the merchant's name stand together in the order,
    so each such stretch is numbered alone, after the number of all before it.
    """
    feed = feed.withColumn("_stretch", F.struct("_type_order", "category", F.substring("merchant", 1, 2).alias("merchant")))
    sizes = feed.groupBy("customer_id", "_stretch").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("customer_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col("customer_id").alias("_customer"), F.col("_stretch").alias("_start_of"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    within = Window.partitionBy("customer_id", "_stretch").orderBy(
        F.asc_nulls_first("merchant"), F.asc_nulls_first("_date"), F.asc_nulls_first("amount")
    )
    feed = feed.withColumn("_place", F.row_number().over(within))
    feed = feed.join(starts, (F.col("customer_id") == F.col("_customer")) & (F.col("_stretch") == F.col("_start_of")))
    return feed.withColumns(
        {
            "seq": (F.col("_before") + F.col("_place")).cast("int"),
            "insight_group": F.when(F.col("_type_order") < 3, "current").otherwise("overall"),
            "actionable": F.col("type") != "recurring",
        }
    )


CALLS_TO_ACTION = {
    # The fixed call-to-action sentences appended to each insight type.
    "budget": " Would you like to use our tool to budget?",
    "deep_dive": " Would you like to deep dive into your expenses?",
}


def with_narratives(feed: DataFrame) -> DataFrame:
    """The feed with each insight's templated ``narrative`` and the ``call_to_action`` that ends it."""
    t = F.col("type")
    cta = (
        F.when(t.isin("trend", "anomaly", "budget_overrun"), CALLS_TO_ACTION["budget"])
        .when(t.isin("savings", "category_deepdive"), CALLS_TO_ACTION["deep_dive"])
        .otherwise("")
    )
    return feed.withColumns({"narrative": F.concat(F.col("message"), cta), "call_to_action": cta})


def insight_narratives(feed: DataFrame) -> DataFrame:
    """Templated narrative plus call to action for each insight (no model call)."""
    return with_narratives(feed).select("customer_id", "seq", "type", "narrative", "call_to_action")


DIGEST_PREFIX = "Summary of insights: "
NO_INSIGHTS = "No major insights for this period."


def insight_digest(ledger: DataFrame, narratives: DataFrame) -> DataFrame:
    """One overall narrative per customer of the ledger, joining its narratives in order."""
    customers = ledger.select("customer_id").distinct()
    joined = narratives.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("int").alias("insight_count"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("seq", "narrative"))),
                lambda x: x["narrative"],
            ),
            "; ",
        ).alias("_text"),
    )
    out = customers.join(joined, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce(F.col("insight_count"), F.lit(0)).cast("int").alias("insight_count"),
        F.when(F.col("_text").isNull(), F.lit(NO_INSIGHTS))
        .otherwise(F.concat(F.lit(DIGEST_PREFIX), F.col("_text")))
        .alias("overall_narrative"),
    )


# Reference SQL (DuckDB dialect) over the source tables, used by the tests.
def _insight_sql(expenses_only: bool = True) -> str:
    scope = "transaction_type = 'Expense'" if expenses_only else "TRUE"
    return LEDGER_SQL + f"""
, mon AS (
  SELECT customer_id, year_month, coalesce(bool_or({scope}), false) AS in_scope
  FROM L WHERE year_month IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, max(year_month) OVER (PARTITION BY customer_id) AS latest,
         CASE WHEN in_scope THEN row_number() OVER (
           PARTITION BY customer_id, in_scope ORDER BY year_month DESC) END AS srank
  FROM mon
), am AS (
  SELECT customer_id, year_month, in_scope, year_month = latest AS is_latest,
         coalesce(in_scope AND srank BETWEEN 2 AND 7, false) AS is_comparison,
         coalesce(in_scope AND srank <= 6, false) AS is_recent
  FROM ranked
), lat AS (
  SELECT customer_id, max(year_month) AS period FROM L WHERE year_month IS NOT NULL GROUP BY ALL
), cm AS (
  SELECT customer_id, transaction_category AS category, year_month, sum(transaction_amount) AS s
  FROM L WHERE {scope} AND transaction_category IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL
), cur AS (
  SELECT cm.customer_id, cm.category, cm.year_month AS period, cm.s AS cur_s
  FROM cm JOIN am USING (customer_id, year_month) WHERE am.is_latest
), base AS (
  SELECT cm.customer_id, cm.category, sum(cm.s) AS bs, count(*) AS k
  FROM cm JOIN am USING (customer_id, year_month) WHERE am.is_comparison GROUP BY ALL
), meas AS (
  SELECT cur.customer_id, cur.category, cur.period, CAST(cur_s AS DECIMAL(18,2)) AS current_amount,
         CAST(bs AS DOUBLE) / k AS average, {change_pct_r1_sql('cur_s', 'bs', 'k')} AS change_pct
  FROM cur JOIN base USING (customer_id, category) WHERE bs > 0
), trend_q AS (
  SELECT *, 'trend_' || category || '_' || period AS id,
         printf('Your %s spending in %s was %s AED, %s %s%% against your average of the comparison months.',
                category, period, CAST(current_amount AS VARCHAR),
                CASE WHEN change_pct >= 0 THEN 'up' ELSE 'down' END, printf('%.1f', abs(change_pct))) AS message
  FROM meas WHERE abs(change_pct) >= 20
), savings_q AS (
  SELECT *, 'savings_' || category || '_' || period AS id,
         printf('You spent %s%% less on %s in %s than your recent average.',
                printf('%.1f', abs(change_pct)), category, period) AS message
  FROM meas WHERE change_pct <= -20
), ar AS (
  SELECT L.* FROM L JOIN lat ON L.customer_id = lat.customer_id AND L.year_month = lat.period
  WHERE {scope} AND L.transaction_category IS NOT NULL
), st AS (
  SELECT customer_id, transaction_category, count(*) AS n,
         avg(CAST(transaction_amount AS DOUBLE)) AS mean,
         stddev_samp(CAST(transaction_amount AS DOUBLE)) AS std,
         sum(CAST(transaction_amount * 100 AS HUGEINT)) AS cents,
         sum(CAST(transaction_amount * 100 AS HUGEINT) * CAST(transaction_amount * 100 AS HUGEINT)) AS squares
  FROM ar GROUP BY ALL
), anomaly_q AS (
  SELECT ar.customer_id, ar.transaction_category AS category, ar.year_month AS period,
         ar.transaction_date, ar.merchant_name, ar.transaction_amount AS amount, st.mean, st.std,
         'anomaly_' || ar.transaction_category || '_' || strftime(ar.transaction_date, '%Y-%m-%d')
           || ' 00:00:00_' || ar.merchant_name AS id,
         printf('Unusual %s expense of %s AED at %s on %s.', ar.transaction_category,
                CAST(ar.transaction_amount AS VARCHAR), coalesce(ar.merchant_name, 'an unknown merchant'),
                strftime(ar.transaction_date, '%Y-%m-%d')) AS message
  FROM ar JOIN st USING (customer_id, transaction_category)
  WHERE st.n >= 3 AND st.n * CAST(ar.transaction_amount * 100 AS HUGEINT) > st.cents
    AND power(CAST(st.n * CAST(ar.transaction_amount * 100 AS HUGEINT) - st.cents AS HUGEINT), 2) * (st.n - 1)
        > 4 * st.n * CAST(st.n * st.squares - st.cents * st.cents AS HUGEINT)
), rec AS (
  SELECT L.customer_id, L.merchant_name, list_sort(list_distinct(list(L.year_month))) AS periods
  FROM L JOIN am USING (customer_id, year_month)
  WHERE am.is_recent AND {scope.replace('transaction_type', 'L.transaction_type')} AND L.merchant_name IS NOT NULL
  GROUP BY ALL
), recurring_q AS (
  SELECT customer_id, merchant_name, periods, 'recurring_' || merchant_name AS id,
         printf('You paid %s in %d of your recent months: %s.', merchant_name, len(periods),
                array_to_string(periods, ', ')) AS message
  FROM rec WHERE len(periods) >= 2
), ov AS (
  SELECT L.customer_id, lat.period,
         CAST(coalesce(sum(CASE WHEN transaction_type = 'Income' THEN transaction_amount END), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(CASE WHEN transaction_type = 'Expense' THEN transaction_amount END), 0) AS DECIMAL(18,2)) AS expense
  FROM L JOIN lat ON L.customer_id = lat.customer_id AND L.year_month = lat.period GROUP BY ALL
), budget_overrun_q AS (
  SELECT customer_id, period, income, expense, 'budgetoverrun_' || period AS id,
         printf('In %s your expenses of %s AED exceeded your income of %s AED.', period,
                CAST(expense AS VARCHAR), CAST(income AS VARCHAR)) AS message
  FROM ov WHERE expense > income
), tc AS (
  SELECT L.customer_id, lat.period, L.transaction_category AS category,
         CAST(sum(transaction_amount) AS DECIMAL(18,2)) AS amount
  FROM L JOIN lat ON L.customer_id = lat.customer_id AND L.year_month = lat.period
  WHERE {scope} AND L.transaction_category IS NOT NULL GROUP BY ALL
), top_category_q AS (
  SELECT customer_id, period, category, amount, 'category_deepdive' AS type,
         'deepdive_' || period || '_' || category AS id,
         printf('%s was your largest expense category in %s, at %s AED.', category, period,
                CAST(amount AS VARCHAR)) AS message
  FROM tc QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY amount DESC, category ASC) = 1
), feed_u AS (
  SELECT customer_id, 0 AS o, 'trend' AS type, id, category, NULL AS merchant, period,
         CAST(NULL AS VARCHAR[]) AS periods, current_amount, average, change_pct,
         CAST(NULL AS DECIMAL(18,2)) AS amount, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS std,
         CAST(NULL AS DECIMAL(18,2)) AS income, CAST(NULL AS DECIMAL(18,2)) AS expense,
         CAST(NULL AS DATE) AS d, message FROM trend_q
  UNION ALL SELECT customer_id, 1, 'anomaly', id, category, merchant_name, period, NULL, NULL, NULL, NULL,
         amount, mean, std, NULL, NULL, transaction_date, message FROM anomaly_q
  UNION ALL SELECT customer_id, 2, 'savings', id, category, NULL, period, NULL, current_amount, average,
         change_pct, NULL, NULL, NULL, NULL, NULL, NULL, message FROM savings_q
  UNION ALL SELECT customer_id, 3, 'recurring', id, NULL, merchant_name, NULL, periods, NULL, NULL, NULL,
         NULL, NULL, NULL, NULL, NULL, NULL, message FROM recurring_q
  UNION ALL SELECT customer_id, 4, 'budget_overrun', id, NULL, NULL, period, NULL, NULL, NULL, NULL,
         NULL, NULL, NULL, income, expense, NULL, message FROM budget_overrun_q
  UNION ALL SELECT customer_id, 5, 'category_deepdive', id, category, NULL, period, NULL, NULL, NULL,
         NULL, amount, NULL, NULL, NULL, NULL, NULL, message FROM top_category_q
), feed_q AS (
  SELECT customer_id,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY o, category NULLS FIRST,
              merchant NULLS FIRST, d NULLS FIRST, amount NULLS FIRST) AS INTEGER) AS seq,
         id, type, CASE WHEN o < 3 THEN 'current' ELSE 'overall' END AS insight_group,
         category, merchant, period, periods, current_amount, average, change_pct, amount, mean, std,
         income, expense, type <> 'recurring' AS actionable, message
  FROM feed_u
), narr_q AS (
  SELECT customer_id, seq, type,
         message || CASE WHEN type IN ('trend', 'anomaly', 'budget_overrun')
                           THEN ' Would you like to use our tool to budget?'
                         WHEN type IN ('savings', 'category_deepdive')
                           THEN ' Would you like to deep dive into your expenses?' ELSE '' END AS narrative,
         CASE WHEN type IN ('trend', 'anomaly', 'budget_overrun')
                THEN ' Would you like to use our tool to budget?'
              WHEN type IN ('savings', 'category_deepdive')
                THEN ' Would you like to deep dive into your expenses?' ELSE '' END AS call_to_action
  FROM feed_q
)
"""


ANALYSIS_MONTHS_SQL = _insight_sql() + "SELECT * FROM am"
TREND_INSIGHTS_SQL = _insight_sql() + "SELECT * FROM trend_q"
SAVINGS_INSIGHTS_SQL = _insight_sql() + "SELECT * FROM savings_q"
ANOMALY_INSIGHTS_SQL = _insight_sql() + "SELECT * FROM anomaly_q"
RECURRING_INSIGHTS_SQL = _insight_sql() + "SELECT * FROM recurring_q"
BUDGET_OVERRUN_INSIGHTS_SQL = _insight_sql() + "SELECT * FROM budget_overrun_q"
TOP_CATEGORY_INSIGHTS_SQL = _insight_sql() + "SELECT * FROM top_category_q"
INSIGHT_FEED_SQL = _insight_sql() + "SELECT * FROM feed_q"
INSIGHT_FEED_ALL_TYPES_SQL = _insight_sql(expenses_only=False) + "SELECT * FROM feed_q"
INSIGHT_NARRATIVES_SQL = _insight_sql() + "SELECT * FROM narr_q"
INSIGHT_DIGEST_SQL = _insight_sql() + """
, dg AS (
  SELECT customer_id, CAST(count(*) AS INTEGER) AS n,
         string_agg(narrative, '; ' ORDER BY seq) AS t
  FROM narr_q GROUP BY ALL
)
SELECT c.customer_id, CAST(coalesce(dg.n, 0) AS INTEGER) AS insight_count,
       CASE WHEN dg.t IS NULL THEN 'No major insights for this period.'
            ELSE 'Summary of insights: ' || dg.t END AS overall_narrative
FROM (SELECT DISTINCT customer_id FROM L) c LEFT JOIN dg USING (customer_id)
"""
