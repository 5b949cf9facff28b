"""Fixed-income asset balance, debts and net worth of every ledger.

Balances, debts and net worth come from one row per ledger (`ledger_wealth`), for which the ledger
is read once; a ledger with no asset rows keeps its opening balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numbering import number_small_groups
from ledgerspark.functions.rules import money, money_sum
from ledgerspark.operators.dimensions import DEBT_COLUMNS
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import FIXED_INCOME_CATEGORY, LIABILITY_CATEGORIES, YIELD_CATEGORY


def calendar_order() -> list:
    """Month number ascending with unknown labels last, then label text (code-point order)."""
    return [F.col("month_no").asc_nulls_last(), F.col("pay_month").asc()]


def ledger_wealth(rows: DataFrame, params: DataFrame) -> DataFrame:
    """One row per ledger found in `rows` or `params`: opening balance, growth of the fixed-income
    assets, and each debt as configured and as paid this year.

    `rows` are ledger rows, or page states with deleted pages (`archived`), whose amounts don't count.
    One aggregation keeps ledgers without asset rows, so nothing else has to list the ledgers.
    """
    amount, category = F.col("amount"), F.col("category")
    live = ~F.col("archived") if "archived" in rows.columns else F.lit(True)
    growth = F.when(category == YIELD_CATEGORY, F.abs(amount)).when(category == FIXED_INCOME_CATEGORY, -amount)
    sums = rows.groupBy("ledger_id").agg(
        money_sum(F.when(live, growth)).alias("growth"),
        *[
            money_sum(F.when(live & (amount < 0) & (category == LIABILITY_CATEGORIES[name]), -amount)).alias(f"{name}_paid")
            for name in DEBT_COLUMNS
        ],
    )
    known = params.select("ledger_id", F.col("opening_balance").alias("opening"), *DEBT_COLUMNS.values())
    joined = known.join(sums, "ledger_id", "full")
    return joined.select("ledger_id", *[money(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in joined.columns if c != "ledger_id"])


def asset_balance(standing: DataFrame) -> DataFrame:
    """Opening balance plus the year's contributions, yields and redemptions."""
    return standing.select("ledger_id", "opening", "growth", money(F.col("opening") + F.col("growth")).alias("balance"))


def net_worth(standing: DataFrame) -> DataFrame:
    """Asset balance minus the configured house and land debts (not reduced by payments)."""
    return standing.select(
        "ledger_id", money(F.col("opening") + F.col("growth")).alias("balance"), *DEBT_COLUMNS.values()
    ).withColumn("net_worth", money(F.col("balance") - F.col("house_debt") - F.col("land_debt")))


def liability_summary(standing: DataFrame) -> DataFrame:
    """Configured debt, amount paid this ledger year and what remains, per liability."""
    slots = F.array(*[
        F.struct(F.lit(name).alias("liability"), F.col(debt).alias("debt"), F.col(f"{name}_paid").alias("paid"))
        for name, debt in DEBT_COLUMNS.items()
    ])
    return standing.select("ledger_id", F.inline(slots)).withColumn("remaining", money(F.col("debt") - F.col("paid")))


def liability_by_month(payments: DataFrame) -> DataFrame:
    """Amount paid per liability and payment-month label, in calendar order, not cumulative."""
    sums = payments.groupBy("ledger_id", "liability", "pay_month", "month_no").agg(
        money_sum(F.col("abs_amount")).alias("paid")
    )
    return number_small_groups(sums, ["ledger_id", "liability"], calendar_order()).select(
        "ledger_id", "pay_month", "month_no", "liability", "paid", "position"
    )


def asset_running_balance(impact: DataFrame, params: DataFrame) -> DataFrame:
    """Monthly impact, its running total and the resulting balance; months without rows are
    not filled in and unknown labels come last."""
    monthly = impact.groupBy("ledger_id", "pay_month", "month_no").agg(money_sum(F.col("impact")).alias("impact"))
    numbered = number_small_groups(monthly, ["ledger_id"], calendar_order())
    running = Window.partitionBy("ledger_id").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(MONEY)
    return (
        numbered.withColumn("cumulative", money(F.sum("impact").over(running)))
        .join(params.select("ledger_id", "opening_balance"), "ledger_id", "left")
        .withColumn("balance", money(F.coalesce(F.col("opening_balance"), zero) + F.col("cumulative")))
        .select("ledger_id", "pay_month", "month_no", "position", "impact", "cumulative", "balance")
    )
