"""Per-ledger parameters with the source's defaults, as one wide row per ledger.

Settings, caps and debts grow with the number of ledgers, so they are joined with plain
equi-joins on ledger_id and left to AQE (which broadcasts them while they are small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.properties import to_money
from ledgerspark.operators.pages import attach_months, classify
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import (
    DEFAULT_OWNER_NAME,
    DISCRETIONARY_GROUP,
    ESSENTIALS_GROUP,
    TAXES_GROUP,
)

PARAM_COLUMNS = [
    "ledger_id", "own_name", "opening_balance", "investment_target",
    "cap_essentials", "cap_discretionary", "cap_taxes", "house_debt", "land_debt",
]

# Wide cap column for each capped group.
CAP_COLUMNS = {
    ESSENTIALS_GROUP: "cap_essentials",
    DISCRETIONARY_GROUP: "cap_discretionary",
    TAXES_GROUP: "cap_taxes",
}
# Wide debt column for each liability.
DEBT_COLUMNS = {"house": "house_debt", "land": "land_debt"}


def _zero_money(c) -> F.Column:
    return F.coalesce(to_money(c), F.lit(0).cast(MONEY))


def load_dimensions(
    ledger_ids: DataFrame,
    settings: DataFrame,
    caps: DataFrame,
    debts: DataFrame,
) -> DataFrame:
    """One row per ledger found in `ledger_ids` or any parameter table, defaults applied.

    own_name is the stored owner name exactly, 'Usuario' when unset; money is rounded half up
    to cents and unset money is 0. Copies in caps and debts collapse (they are equal).
    """
    ids = (
        ledger_ids.select("ledger_id")
        .union(settings.select("ledger_id"))
        .union(caps.select("ledger_id"))
        .union(debts.select("ledger_id"))
        .distinct()
    )
    caps_wide = caps.groupBy("ledger_id").agg(*[
        F.max(F.when(F.col("macro_group") == group, F.col("cap"))).alias(name)
        for group, name in CAP_COLUMNS.items()
    ])
    debts_wide = debts.groupBy("ledger_id").agg(*[
        F.max(F.when(F.col("liability") == liability, F.col("debt"))).alias(name)
        for liability, name in DEBT_COLUMNS.items()
    ])
    s = settings.select("ledger_id", "owner_name", "opening_balance", "investment_target")
    joined = ids.join(s, "ledger_id", "left").join(caps_wide, "ledger_id", "left").join(debts_wide, "ledger_id", "left")
    return joined.select(
        "ledger_id",
        F.coalesce(F.col("owner_name"), F.lit(DEFAULT_OWNER_NAME)).alias("own_name"),
        _zero_money(F.col("opening_balance")).alias("opening_balance"),
        _zero_money(F.col("investment_target")).alias("investment_target"),
        *[_zero_money(F.col(name)).alias(name) for name in CAP_COLUMNS.values()],
        *[_zero_money(F.col(name)).alias(name) for name in DEBT_COLUMNS.values()],
    )


def classify_categories(flat: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every distinct category label with its expense group ('Outros' when unmapped)."""
    return classify(flat.select("category").distinct(), taxonomy).select("category", "macro_group")


def attach_month_order(flat: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every distinct payment-month label with its calendar position (NULL when not a month)."""
    return attach_months(flat.select("pay_month").distinct(), calendar).select("pay_month", "month_no")
