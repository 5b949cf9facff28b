"""Monthly cash flow of every ledger: totals, derived measures, allocation and statements.

All monthly measures come from one aggregation keyed by (ledger_id, month_no) with partial
aggregation before the shuffle, so a very large ledger costs one map-side combine per task.
Rows whose payment month is not a month name are left out of single-month reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.numbering import Chunk, number_within
from ledgerspark.functions.rules import is_card_bill, money, money_sum
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import (
    COSTS_SEGMENT,
    DISCRETIONARY_GROUP,
    ESSENTIALS_GROUP,
    INVESTED_SEGMENT,
    INVESTMENT_GROUP,
    LEFTOVER_SEGMENT,
    TAXES_GROUP,
)

MONTH_KEY = ["ledger_id", "pay_month", "month_no"]
# Spending column of each group that carries a cap.
SPEND_COLUMNS = {
    ESSENTIALS_GROUP: "spend_essentials", DISCRETIONARY_GROUP: "spend_discretionary", TAXES_GROUP: "spend_taxes",
}
STATEMENT_COLUMNS = ["ledger_id", "pay_month", "month_no", "position", "txn_id", "txn_date", "title", "amount", "category"]
# What a statement needs of the ledger.
STATEMENT_ROWS = [c for c in STATEMENT_COLUMNS if c != "position"]


def monthly_totals(ledger: DataFrame, with_groups: bool = False, keys: list[str] = MONTH_KEY) -> DataFrame:
    """Per ledger and known month: spend (|real expenses|), income (real income), net_inv.

    The three cash-flow definitions are evaluated in one pass as conditional sums. With
    `with_groups`, the columns of SPEND_COLUMNS hold the part of `spend` in each capped group.
    `keys` may split the months further.
    """
    amount = F.col("amount")
    not_inv = F.col("macro_group") != INVESTMENT_GROUP
    not_card = ~is_card_bill(F.col("category"))
    spend = F.when((amount < 0) & not_inv & not_card, -amount)
    income = F.when((amount > 0) & not_inv & not_card, amount)
    net_inv = F.when(~not_inv, amount)
    return (
        ledger.filter(F.col("month_no").isNotNull())
        .groupBy(*keys)
        .agg(
            money_sum(income).alias("income"), money_sum(spend).alias("spend"), money_sum(net_inv).alias("net_inv"),
            *([
                money_sum(F.when(F.col("macro_group") == group, spend)).alias(name)
                for group, name in SPEND_COLUMNS.items()
            ] if with_groups else []),
        )
    )


def cash_flow(totals: DataFrame, keys: list[str] = MONTH_KEY) -> DataFrame:
    """Invested amount, total income, free cash, savings and savings rate of each month.

    A net redemption counts as income; free cash may be negative; the savings rate is 0
    when there is no income. `keys` names the columns to carry along, for totals of other
    periods than months.
    """
    net_inv = F.col("net_inv")
    zero = F.lit(0).cast(MONEY)
    invested = money(F.greatest(-net_inv, zero))
    total_income = money(F.col("income") + F.greatest(net_inv, zero))
    step = totals.select(
        *keys, "income", "spend", "net_inv",
        invested.alias("invested"),
        total_income.alias("total_income"),
    )
    step = step.withColumn("free_cash", money(F.col("total_income") - F.col("spend") - F.col("invested")))
    step = step.withColumn("saved", money(F.col("free_cash") + F.col("invested")))
    rate = F.when(
        F.col("total_income") > 0,
        F.col("saved").cast("double") * 100.0 / F.col("total_income").cast("double"),
    ).otherwise(F.lit(0.0))
    return step.withColumn("savings_rate", rate)


def ledger_year_summary(flow: DataFrame) -> DataFrame:
    """Each ledger's whole year as one period, from its monthly cash flow.

    Income, spend and net investment are summed over the known months and then derived as
    in `cash_flow`; `months` counts the months and `deficit_months` those with negative free
    cash. One row per ledger with at least one known month.
    """
    year = flow.groupBy("ledger_id").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.count_if(F.col("free_cash") < 0).cast("int").alias("deficit_months"),
        money_sum(F.col("income")).alias("income"),
        money_sum(F.col("spend")).alias("spend"),
        money_sum(F.col("net_inv")).alias("net_inv"),
    )
    return cash_flow(year, ["ledger_id", "months", "deficit_months"])


def cash_allocation(flow: DataFrame) -> DataFrame:
    """Three rows a month: leftover in the account (clamped at 0), invested, spent; with shares."""
    segments = F.array(
        F.struct(F.lit(LEFTOVER_SEGMENT).alias("segment"), money(F.greatest(F.col("free_cash"), F.lit(0))).alias("value")),
        F.struct(F.lit(INVESTED_SEGMENT).alias("segment"), F.col("invested").alias("value")),
        F.struct(F.lit(COSTS_SEGMENT).alias("segment"), F.col("spend").alias("value")),
    )
    total = F.greatest(F.col("free_cash"), F.lit(0)) + F.col("invested") + F.col("spend")
    share = F.when(F.col("_total") != 0, F.col("value").cast("double") * 100.0 / F.col("_total"))
    return (
        flow.select(*MONTH_KEY, total.cast("double").alias("_total"), F.inline(segments))
        .withColumn("share", share)
        .drop("_total")
    )


def net_invested(totals: DataFrame) -> DataFrame:
    """Net amount put into investments each month; negative in months of net redemption."""
    return totals.select(*MONTH_KEY, money(-F.col("net_inv")).alias("net_invested"))


def spend_by_bank(expenses: DataFrame) -> DataFrame:
    """|Σ amount| of cash-flow spending per ledger, known month and bank label."""
    return (
        expenses.filter(F.col("month_no").isNotNull())
        .groupBy(*MONTH_KEY, "bank")
        .agg(money(F.abs(F.sum("amount"))).alias("spend"))
    )


def statement(rows: DataFrame) -> DataFrame:
    """Rows of known months numbered per ledger-month by date (NULL dates last), then txn_id.

    Numbering splits a month into (day, id-prefix) chunks so a very large ledger-month is
    numbered by many tasks.
    """
    known = rows.filter(F.col("month_no").isNotNull())
    numbered = number_within(
        known,
        ["ledger_id", "month_no"],
        [F.col("txn_date").asc_nulls_last(), F.col("txn_id").asc()],
        [
            Chunk("_day", F.coalesce(F.col("txn_date"), F.lit("9999-12-31").cast("date"))),
            Chunk("_id_prefix", F.coalesce(F.substring("txn_id", 1, 2), F.lit(""))),
        ],
    )
    return numbered.select(*STATEMENT_COLUMNS)
