"""Reports rendered for Brazilian readers, and the dashboard's variance wording.

Formatting runs as built-in expressions over whole report tables (no per-row Python).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.cashflow import SPEND_COLUMNS
from ledgerspark.operators.dimensions import CAP_COLUMNS
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import (
    ABOVE_TARGET,
    BELOW_TARGET,
    CAPPED_GROUPS,
    CURRENCY_PREFIX,
    INVESTMENT_GROUP,
    OVERRUN,
    SURPLUS,
)

MONTH_KEY = ["ledger_id", "pay_month", "month_no"]


def money_text(value: Column, with_currency: bool = False, signed: bool = True) -> Column:
    """'1.234.567,89': '.' groups thousands, ',' precedes two decimals, '-' leads when negative.

    Zero renders as '0,00'. With `with_currency`, 'R$ ' follows the sign. With `signed` off
    the absolute value is rendered.
    """
    digits = F.translate(F.format_number(F.abs(value), 2), ",.", ".,")
    body = F.concat(F.lit(CURRENCY_PREFIX), digits) if with_currency else digits
    if not signed:
        return body
    return F.when(value < 0, F.concat(F.lit("-"), body)).otherwise(body)


def percent_text(value: Column) -> Column:
    """One decimal (exact binary value, half to even), '.' as the point, no grouping, then '%'."""
    return F.concat(F.regexp_replace(F.format_number(value, 1), ",", ""), F.lit("%"))


def date_text(value: Column) -> Column:
    return F.date_format(value, "dd/MM/yyyy")


def localize_report(flow: DataFrame, with_currency: bool = False) -> DataFrame:
    """Cash flow with its money as Brazilian text and the savings rate as a percentage."""
    return flow.select(
        *MONTH_KEY,
        money_text(F.col("income"), with_currency).alias("income_text"),
        money_text(F.col("spend"), with_currency).alias("spend_text"),
        money_text(F.col("free_cash"), with_currency).alias("free_cash_text"),
        money_text(F.col("invested"), with_currency).alias("invested_text"),
        percent_text(F.col("savings_rate")).alias("rate_text"),
    )


def localize_columns(df: DataFrame, money: list[str] = (), dates: list[str] = (), percents: list[str] = (),
                     with_currency: bool = False) -> DataFrame:
    """Render the named columns of any report in place."""
    out = df
    for c in money:
        out = out.withColumn(c, money_text(F.col(c), with_currency))
    for c in dates:
        out = out.withColumn(c, date_text(F.col(c)))
    for c in percents:
        out = out.withColumn(c, percent_text(F.col(c)))
    return out


def variance_labels(totals: DataFrame, params: DataFrame) -> DataFrame:
    """The dashboard's wording of the investment result and of each capped group's result.

    `totals` are monthly totals with the spending of each capped group; a month's four labels
    come from its one row.
    """
    zero = F.lit(0).cast(MONEY)

    def amount(value: Column) -> Column:
        return money_text(value, True, signed=False)

    def label(subject: str, room: Column, above: str, below: str) -> Column:
        text = F.when(room < 0, F.concat(F.lit("-"), amount(room), F.lit(f" ({below})"))).otherwise(
            F.concat(amount(room), F.lit(f" ({above})"))
        )
        return F.struct(F.lit(subject).alias("subject"), text.alias("label"))

    invested = F.greatest(-F.col("net_inv"), zero)
    labels = [label(INVESTMENT_GROUP, invested - F.coalesce("investment_target", zero), ABOVE_TARGET, BELOW_TARGET)] + [
        label(group, F.coalesce(CAP_COLUMNS[group], zero) - F.col(SPEND_COLUMNS[group]), SURPLUS, OVERRUN)
        for group in CAPPED_GROUPS
    ]
    settings = params.select("ledger_id", "investment_target", *CAP_COLUMNS.values())
    return totals.join(settings, "ledger_id", "left").select(*MONTH_KEY, F.inline(F.array(*labels)))
