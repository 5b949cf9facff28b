"""History and cost-analysis breakdowns: balances, trees, drilldowns and top payees.

Trees are single grouping-sets aggregations (one Expand, one shuffle) with `ledger_id` in
every set, so there is never a total across ledgers. Numbering runs on aggregated rows,
whose per-ledger count is bounded by the number of labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numbering import number_small_groups
from ledgerspark.functions.rules import money, money_sum
from ledgerspark.operators.selections import third_party_payees

def calendar_order() -> list:
    """Month number ascending with unknown labels last, then label text (code-point order)."""
    return [F.col("month_no").asc_nulls_last(), F.col("pay_month").asc()]


def monthly_balance(ledger: DataFrame) -> DataFrame:
    """Signed sum of all rows per ledger and payment-month label, unknown labels last."""
    sums = ledger.groupBy("ledger_id", "pay_month", "month_no").agg(money_sum(F.col("amount")).alias("balance"))
    return number_small_groups(sums, ["ledger_id"], calendar_order()).select(
        "ledger_id", "pay_month", "month_no", "balance", "position"
    )


def _tree(rows: DataFrame, parent: str, child: str, value: str, levels: tuple[str, str]) -> DataFrame:
    """Totals at parent level and at parent -> child level, per ledger."""
    agg = rows.groupingSets(
        [["ledger_id", parent], ["ledger_id", parent, child]], "ledger_id", parent, child
    ).agg(money_sum(F.col(value)).alias("total"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 1, F.lit(levels[0])).otherwise(F.lit(levels[1]))
    return agg.select("ledger_id", level.alias("level"), parent, child, "total")


def income_tree(inflows: DataFrame) -> DataFrame:
    """Gross inflows by category and by category -> description, whole ledger."""
    return _tree(inflows, "category", "description", "amount", ("category", "description"))


def outflow_tree(outflows: DataFrame) -> DataFrame:
    """Gross outflows by group and by group -> category, whole ledger."""
    return _tree(outflows, "macro_group", "category", "abs_amount", ("group", "category"))


def spend_by_month_group(analysis: DataFrame) -> DataFrame:
    """Cost-analysis spending per ledger, payment-month label and group; unknown labels kept."""
    return analysis.groupBy("ledger_id", "pay_month", "month_no", "macro_group").agg(
        money_sum(F.col("abs_amount")).alias("total")
    )


def spend_drilldown(analysis: DataFrame, group: str, month: str | None = None) -> DataFrame:
    """One group's cost-analysis spending at group, category and title level, per ledger."""
    rows = analysis.filter(F.col("macro_group") == F.lit(group))
    if month is not None:
        rows = rows.filter(F.col("pay_month") == F.lit(month))
    return _drilldown(rows)


def spend_drilldown_all_groups(analysis: DataFrame) -> DataFrame:
    """Every group's drilldown over all months in one aggregation (the group is in every set)."""
    return _drilldown(analysis)


def _drilldown(rows: DataFrame) -> DataFrame:
    agg = rows.groupingSets(
        [["ledger_id", "macro_group"], ["ledger_id", "macro_group", "category"],
         ["ledger_id", "macro_group", "category", "title"]],
        "ledger_id", "macro_group", "category", "title",
    ).agg(money_sum(F.col("abs_amount")).alias("total"), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 3, F.lit("group"))
        .when(F.col("_gid") == 1, F.lit("category"))
        .otherwise(F.lit("title"))
    )
    return agg.select("ledger_id", level.alias("level"), "macro_group", "category", "title", "total")


def expense_groups(analysis: DataFrame) -> DataFrame:
    """Distinct groups with cost-analysis spending per ledger, numbered in code-point order."""
    groups = analysis.select("ledger_id", "macro_group").distinct()
    return number_small_groups(groups, ["ledger_id"], [F.col("macro_group").asc()])


def top_payees(analysis: DataFrame, params: DataFrame, k: int = 10) -> DataFrame:
    """The k payees with the largest third-party spending per ledger, all months.

    Cost-analysis spending is summed per payee before the owner's name is looked up, so a very
    large ledger meets the parameters as a few rows and each payee's name is tested once.
    Equal totals order by payee text; `rank` numbers the kept payees from 1. The filter on
    the row number lets Spark keep only k rows per ledger in each task before the shuffle.
    """
    totals = third_party_payees(
        analysis.groupBy("ledger_id", "payee").agg(money_sum(F.col("abs_amount")).alias("total")), params
    )
    w = Window.partitionBy("ledger_id").orderBy(F.col("total").desc(), F.col("payee").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("ledger_id", "payee", "rank", "total")
    )


def payee_months(analysis: DataFrame, params: DataFrame) -> DataFrame:
    """Third-party spending per ledger, payee and payment-month label."""
    monthly = analysis.groupBy("ledger_id", "payee", "pay_month", "month_no").agg(
        money_sum(F.col("abs_amount")).alias("total")
    )
    return third_party_payees(monthly, params)


def payee_trend(analysis: DataFrame, params: DataFrame) -> DataFrame:
    """Third-party spending per ledger, payee and payment-month label, in calendar order,
    with the payee's running total, to see which payees grow over the year."""
    monthly = payee_months(analysis, params)
    numbered = number_small_groups(monthly, ["ledger_id", "payee"], calendar_order())
    running = Window.partitionBy("ledger_id", "payee").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return numbered.withColumn("cumulative", F.sum("total").over(running).cast("decimal(18,2)")).select(
        "ledger_id", "payee", "pay_month", "month_no", "total", "position", "cumulative"
    )


def recurring_payees(analysis: DataFrame, available: DataFrame, params: DataFrame) -> DataFrame:
    """Subscriptions and fixed costs: third-party payees charged in at least two of a ledger's
    months and in more than half of them, with the median of their monthly charges.

    Months without a charge do not enter the median; it is rounded half up to cents.
    """
    known = analysis.filter(F.col("month_no").isNotNull())
    # A payee has at most twelve months, so the exact median holds a dozen values.
    payees = payee_months(known, params).groupBy("ledger_id", "payee").agg(
        F.count(F.lit(1)).cast("int").alias("charged_months"),
        F.array_sort(F.collect_list("total")).alias("_totals"),
    )
    months = available.groupBy("ledger_id").agg(F.count(F.lit(1)).cast("int").alias("ledger_months"))
    size = F.col("charged_months")
    low = F.element_at("_totals", F.floor((size + 1) / 2).cast("int"))
    high = F.element_at("_totals", F.floor(size / 2).cast("int") + 1)
    return (
        payees.filter(size >= 2)
        .join(months, "ledger_id")
        .filter(size * 2 > F.col("ledger_months"))
        .select("ledger_id", "payee", "charged_months", "ledger_months", money((low + high) / 2).alias("typical_amount"))
    )
