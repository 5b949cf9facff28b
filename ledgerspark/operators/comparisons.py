"""Comparisons across ledgers: a household's years, and a ledger's spending against its peers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import money, money_sum
from ledgerspark.operators.cashflow import cash_flow
from ledgerspark.operators.dimensions import DEBT_COLUMNS
from ledgerspark.schemas import MONEY
from ledgerspark.vocabulary import CAPPED_GROUPS


def owner_history(households: DataFrame, settings: DataFrame, totals: DataFrame, worth: DataFrame) -> DataFrame:
    """Net worth and savings rate of every household and ledger year, over its ledgers of that year.

    The year is one period: contributions in one month offset redemptions in another. Ledgers
    without a household or settings are left out; a ledger without transactions still counts.
    """
    flows = totals.groupBy("ledger_id").agg(*[F.sum(c).alias(c) for c in ("income", "spend", "net_inv")])
    members = households.where(F.col("household_id").isNotNull()).join(
        settings.select("ledger_id", "ledger_year"), "ledger_id"
    )
    years = (
        members.join(flows, "ledger_id", "left")
        .join(worth.select("ledger_id", "net_worth"), "ledger_id", "left")
        .groupBy("household_id", "ledger_year")
        .agg(
            F.count(F.lit(1)).alias("ledgers"),
            *[money_sum(F.col(c)).alias(c) for c in ("income", "spend", "net_inv", "net_worth")],
        )
    )
    return cash_flow(years, ["household_id", "ledger_year", "ledgers", "net_worth"]).select(
        "household_id", "ledger_year", "ledgers", "total_income", "spend", "savings_rate", "net_worth"
    )


def year_end_carryover(households: DataFrame, settings: DataFrame, standing: DataFrame, as_of: dt.date) -> DataFrame:
    """What each household carries from every finished year into the next, item by item: its fixed-income
    balance and what is left of its house and land debts.

    `configured` is what the household's ledgers of the next year were set up with, NULL if there are none,
    and `gap` how far that lies above what was carried. Payments beyond a debt are no credit. `standing` has one row
    per ledger (see `wealth.ledger_wealth`); each counts for its own year and as the year before's next,
    so it is read once.
    """
    members = households.where(F.col("household_id").isNotNull()).join(settings.select("ledger_id", "ledger_year"), "ledger_id")
    debts = list(DEBT_COLUMNS.items())
    left_open = [F.col("opening") + F.col("growth"), *[F.col(debt) - F.col(f"{name}_paid") for name, debt in debts]]
    set_up = [F.col("opening"), *[F.col(debt) for _, debt in debts]]
    items = ["balance", *DEBT_COLUMNS]
    nothing = F.lit(None).cast(MONEY)
    years = F.array(
        F.struct(F.col("ledger_year").alias("year"), *[money(c).alias(f"{i}_left") for i, c in zip(items, left_open)], *[nothing.alias(f"{i}_set") for i in items]),
        F.struct((F.col("ledger_year") - 1).alias("year"), *[nothing.alias(f"{i}_left") for i in items], *[money(c).alias(f"{i}_set") for i, c in zip(items, set_up)]),
    )
    sums = members.join(standing, "ledger_id").select("household_id", F.inline(years)).groupBy("household_id", F.col("year").alias("ledger_year")).agg(
        *[F.sum(f"{i}_{side}").alias(f"{i}_{side}") for i in items for side in ("left", "set")]
    )
    carried = {i: F.col(f"{i}_left") if i == "balance" else F.greatest(F.col(f"{i}_left"), F.lit(0)) for i in items}
    rows = F.array(*[F.struct(F.lit(i).alias("item"), money(carried[i]).alias("carried"), money(F.col(f"{i}_set")).alias("configured")) for i in items])
    finished = sums.where(F.col("balance_left").isNotNull() & (F.col("ledger_year") < as_of.year))
    return finished.select("household_id", "ledger_year", F.inline(rows)).withColumn("gap", money(F.col("configured") - F.col("carried")))


def compare_with_peers(expenses: DataFrame, settings: DataFrame) -> DataFrame:
    """Each ledger's share of spending in the capped groups beside all ledgers of the same year.

    Shares have two decimals, so a year's ledgers fall on at most 10,001 values. Medians and ranks
    come from the counts of those values: however many ledgers a year has, no task gathers them.
    """
    spent = F.abs(F.col("amount"))
    total = expenses.groupBy("ledger_id").agg(
        F.sum(spent).alias("_all"),
        *[F.sum(F.when(F.col("macro_group") == g, spent)).alias(f"_{i}") for i, g in enumerate(CAPPED_GROUPS)],
    )
    slots = F.array(*[
        F.struct(F.lit(g).alias("macro_group"), F.coalesce(F.col(f"_{i}"), F.lit(0).cast(MONEY)).alias("_part"))
        for i, g in enumerate(CAPPED_GROUPS)
    ])
    shares = (
        total.join(settings.select("ledger_id", "ledger_year"), "ledger_id")
        .select("ledger_id", "ledger_year", "_all", F.inline(slots))
        .select(
            "ledger_id", "macro_group", "ledger_year",
            F.round(money(F.col("_part")) * 100 / money(F.col("_all")), 2).cast("decimal(5,2)").alias("share"),
        )
    )
    key = ["ledger_year", "macro_group"]
    values = shares.groupBy(*key, "share").agg(F.count(F.lit(1)).alias("_ledgers"))
    peers = Window.partitionBy(*key)
    smaller = peers.orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.select(
        *key, "share", "_ledgers",
        F.sum("_ledgers").over(peers).alias("peers"),
        F.coalesce(F.sum("_ledgers").over(smaller), F.lit(0)).alias("peers_below"),
    )

    def share_at(rank):
        here = (F.col("peers_below") < rank) & (rank <= F.col("peers_below") + F.col("_ledgers"))
        return F.max(F.when(here, F.col("share"))).over(peers)

    median = (share_at(F.floor((F.col("peers") + 1) / 2)) + share_at(F.floor(F.col("peers") / 2) + 1)) / 2
    standing = ranked.select(*key, "share", "peers", median.cast("decimal(6,3)").alias("peer_median"), "peers_below")
    return shares.join(standing, [*key, "share"]).select(
        "ledger_id", "macro_group", "ledger_year", "share", "peers", "peer_median", "peers_below"
    )
