"""Investment target and spending caps: actuals, variance, segments and a monthly scorecard.

Everything derives from one row per ledger and month (monthly totals with the spending of each
capped group) that meets the ledger's parameters in one equi-join, so the ledger is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import money
from ledgerspark.operators.cashflow import SPEND_COLUMNS, cash_flow
from ledgerspark.operators.dimensions import CAP_COLUMNS
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import CAPPED_GROUPS, OVERRUN_SEGMENT, ROOM_SEGMENT, WITHIN_CAP_SEGMENT

MONTH_KEY = ["ledger_id", "pay_month", "month_no"]


def budget_actuals(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Cap and actual spending for every ledger, available month and capped group.

    `totals` are monthly totals with the spending of each capped group.
    """
    zero = F.lit(0).cast(MONEY)
    groups = F.array(*[
        F.struct(
            F.lit(group).alias("macro_group"),
            F.coalesce(F.col(CAP_COLUMNS[group]), zero).alias("cap"),
            F.col(SPEND_COLUMNS[group]).alias("actual"),
        )
        for group in CAPPED_GROUPS
    ])
    caps = params.select("ledger_id", *CAP_COLUMNS.values())
    return totals.join(caps, "ledger_id", "left").select(*MONTH_KEY, F.inline(groups))


def investment_goal(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Each month's net investment against the ledger's monthly target."""
    zero = F.lit(0).cast(MONEY)
    invested = money(F.greatest(-F.col("net_inv"), zero))
    target = F.coalesce(F.col("investment_target"), zero)
    base = totals.join(params.select("ledger_id", "investment_target"), "ledger_id", "left").select(
        *MONTH_KEY, invested.alias("invested"), target.alias("target")
    )
    pct = F.when(
        F.col("target") > 0, F.col("invested").cast("double") * 100.0 / F.col("target").cast("double")
    ).otherwise(F.lit(0.0))
    return (
        base.withColumn("diff", money(F.col("invested") - F.col("target")))
        .withColumn("pct", pct)
        .withColumn("progress", F.least(F.col("pct") / 100.0, F.lit(1.0)))
        .select(*MONTH_KEY, "invested", "target", "diff", "pct", "progress")
    )


def budget_variance(actuals: DataFrame) -> DataFrame:
    """Room left under the cap, overrun above it, and whether spending stayed within."""
    zero = F.lit(0).cast(MONEY)
    cap, actual = F.col("cap"), F.col("actual")
    return actuals.select(
        *MONTH_KEY, "macro_group", "cap", "actual",
        money(F.greatest(cap - actual, zero)).alias("slack"),
        money(F.greatest(actual - cap, zero)).alias("overrun"),
        (actual <= cap).alias("within"),
    )


def budget_segments(variance: DataFrame) -> DataFrame:
    """Three rows per capped group and month: within the cap, unused room, overrun."""
    segments = F.array(
        F.struct(F.lit(WITHIN_CAP_SEGMENT).alias("segment"), money(F.least(F.col("actual"), F.col("cap"))).alias("value")),
        F.struct(F.lit(ROOM_SEGMENT).alias("segment"), F.col("slack").alias("value")),
        F.struct(F.lit(OVERRUN_SEGMENT).alias("segment"), F.col("overrun").alias("value")),
    )
    return variance.select(*MONTH_KEY, "macro_group", F.inline(segments))


def monthly_scorecard(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Cash flow, investment goal and cap overruns side by side, one row per ledger-month.

    `totals` are monthly totals with the spending of each capped group.
    """
    zero = F.lit(0).cast(MONEY)
    settings = params.select("ledger_id", "investment_target", *CAP_COLUMNS.values())
    overruns = [
        F.greatest(F.col(SPEND_COLUMNS[group]) - F.coalesce(F.col(CAP_COLUMNS[group]), zero), zero)
        for group in CAPPED_GROUPS
    ]
    months = totals.join(settings, "ledger_id", "left").select(
        *MONTH_KEY, "income", "spend", "net_inv",
        F.coalesce(F.col("investment_target"), zero).alias("target"),
        sum((o > 0).cast("int") for o in overruns).alias("overrun_groups"),
        money(sum(overruns)).alias("total_overrun"),
    )
    return cash_flow(months, [*MONTH_KEY, "target", "overrun_groups", "total_overrun"]).select(
        *MONTH_KEY, "income", "spend", "free_cash", "savings_rate", "invested", "target",
        (F.col("invested") >= F.col("target")).alias("goal_met"), "overrun_groups", "total_overrun",
    )
