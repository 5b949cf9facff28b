"""Row selections of the typed ledger `L`, one per accounting definition.

"Expense" has three definitions that must not be merged: cash-flow spending
(`real_expenses`), history outflows (`gross_outflows`) and cost analysis
(`analysis_expenses`). All are narrow filters that Catalyst pushes towards the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import (
    is_card_bill,
    is_card_payee,
    matches_own_name,
    names_investment,
    own_name_pattern,
)
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import (
    CARD_BILL_LABEL,
    DEFAULT_OWNER_NAME,
    FIXED_INCOME_CATEGORY,
    INVESTMENT_GROUP,
    LIABILITY_CATEGORIES,
    MISSING_TEXT,
    YIELD_CATEGORY,
)

# Parts that the rows of one ledger, or of one of its payees, are dealt to.
SPREAD = 16


def _amount():
    return F.col("amount")


def _category():
    return F.col("category")


def _group():
    return F.col("macro_group")


def with_abs_amount(df: DataFrame) -> DataFrame:
    return df.withColumn("abs_amount", F.abs(_amount()).cast(MONEY))


def filter_month(ledger: DataFrame, month: str | None = None) -> DataFrame:
    """Rows whose payment-month label equals `month` exactly; every row when `month` is None."""
    if month is None:
        return ledger
    return ledger.filter(F.col("pay_month") == F.lit(month))


def real_expenses(ledger: DataFrame) -> DataFrame:
    """Cash-flow spending: outflows that are neither investments nor card-bill payments."""
    return ledger.filter((_amount() < 0) & (_group() != INVESTMENT_GROUP) & ~is_card_bill(_category()))


def real_income(ledger: DataFrame) -> DataFrame:
    """Cash-flow income: inflows that are neither investments nor card-bill payments (refunds count)."""
    return ledger.filter((_amount() > 0) & (_group() != INVESTMENT_GROUP) & ~is_card_bill(_category()))


def investment_flows(ledger: DataFrame) -> DataFrame:
    """Rows of investment categories, contributions and redemptions alike, zero included."""
    return ledger.filter(_group() == INVESTMENT_GROUP)


def gross_inflows(ledger: DataFrame) -> DataFrame:
    """History inflows: every inflow except the exact card-bill label; redemptions stay."""
    return ledger.filter((_amount() > 0) & (_category() != CARD_BILL_LABEL))


def gross_outflows(ledger: DataFrame) -> DataFrame:
    """History outflows: every outflow except the exact card-bill label, with `abs_amount`."""
    return with_abs_amount(ledger.filter((_amount() < 0) & (_category() != CARD_BILL_LABEL)))


def analysis_expenses(ledger: DataFrame) -> DataFrame:
    """Cost-analysis outflows: no card bills and no category naming 'investiment'; investments stay."""
    return with_abs_amount(
        ledger.filter((_amount() < 0) & ~is_card_bill(_category()) & ~names_investment(_category()))
    )


def _parts() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))


def _part(*columns: str) -> Column:
    """A row's part, from 0 to SPREAD - 1, by a hash of `columns`."""
    return F.pmod(F.xxhash64(*columns), F.lit(SPREAD)).cast("int")


def _names_a_payee() -> Column:
    """True unless the payee is missing or a card."""
    return (F.col("payee") != MISSING_TEXT) & ~is_card_payee(F.col("payee"))


def _tested_payees(payees: DataFrame, params: DataFrame) -> DataFrame:
    """`payees` with `_own`: whether the payee matches the owner's name. A very large ledger's payees
    are dealt to SPREAD tasks, each of which gets a copy of the ledger's one name."""
    names = params.select(
        "ledger_id", own_name_pattern(F.coalesce(F.col("own_name"), F.lit(DEFAULT_OWNER_NAME))).alias("_own_pattern"),
        _parts().alias("_part"),
    )
    pattern = F.coalesce(F.col("_own_pattern"), F.lit(f"(?iu){DEFAULT_OWNER_NAME}"))
    tested = payees.withColumn("_part", _part("payee")).join(names, ["ledger_id", "_part"], "left")
    return tested.select(*payees.columns, matches_own_name(F.col("payee"), pattern).alias("_own"))


def third_party_payees(totals: DataFrame, params: DataFrame) -> DataFrame:
    """Rows of `totals`, summed per ledger and payee, whose payee is a third party (see `third_party_expenses`)."""
    return _tested_payees(totals.filter(_names_a_payee()), params).filter(~F.col("_own")).drop("_own")


def third_party_expenses(analysis: DataFrame, params: DataFrame) -> DataFrame:
    """Cost-analysis outflows paid to third parties.

    Drops payee 'N/A', card payees ('cartão'/'cartao' in any case) and payees matching the
    owner's name as an unanchored, case-insensitive regular expression.

    Each ledger's distinct payees are tested once. Rows paid to the owner are then taken out by ledger,
    payee and part, so that neither a very large ledger nor a very frequent payee stays with one task.
    `analysis` is read twice: store rows that are costly to make.
    """
    rows = analysis.filter(_names_a_payee())
    own = _tested_payees(rows.select("ledger_id", "payee").distinct(), params).filter("_own")
    spread = rows.withColumn("_part", _part(*rows.columns))
    taken_out = own.select("ledger_id", "payee", _parts().alias("_part"))
    return spread.join(taken_out, ["ledger_id", "payee", "_part"], "left_anti").select(*analysis.columns)


def asset_impact(ledger: DataFrame) -> DataFrame:
    """Fixed-income and yield rows with their effect on the invested asset balance.

    A yield adds |amount| (even a negative one); fixed income adds -amount, so a contribution
    raises the asset and a redemption lowers it.
    """
    rows = ledger.filter(_category().isin(YIELD_CATEGORY, FIXED_INCOME_CATEGORY))
    impact = F.when(_category() == YIELD_CATEGORY, F.abs(_amount())).otherwise(-_amount())
    return rows.withColumn("impact", impact.cast(MONEY))


def liability_payments(ledger: DataFrame) -> DataFrame:
    """Outflows that pay a configured debt: housing pays the house, property pays the land."""
    liability = None
    for name, cat in LIABILITY_CATEGORIES.items():
        liability = (F.when if liability is None else liability.when)(_category() == cat, F.lit(name))
    rows = ledger.filter((_amount() < 0) & _category().isin(*LIABILITY_CATEGORIES.values()))
    return with_abs_amount(rows.withColumn("liability", liability))
