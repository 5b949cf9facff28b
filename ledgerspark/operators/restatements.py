"""Months whose reported cash-flow figures changed through later entries, edits and deletions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.cashflow import MONTH_KEY, monthly_totals
from ledgerspark.operators.pages import VERSION_ORDER, attach_months, classify, flatten_pages, normalize_amounts
from ledgerspark.schemas import MONEY

FIGURES = ["income", "spend", "net_inv"]


def restated_months(landed: DataFrame, taxonomy: DataFrame, calendar: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Ledger-months whose income, spend or net investment differ from those reported at `cutoff`.

    One pass over the landed pages keeps two versions of each page: its latest by `cutoff` and its
    latest of all. A month that has lost all its rows has zeros now; one that first appears after
    `cutoff` was never reported and is left out.
    """
    flat = normalize_amounts(flatten_pages(landed))
    version = F.struct(*VERSION_ORDER, "archived", "amount", "category", "pay_month")
    versions = flat.groupBy("ledger_id", "page_id").agg(
        F.max(F.when(F.col("snapshot_at") <= F.lit(cutoff), version)).alias("_reported"),
        F.max(version).alias("_current"),
    )
    # Pages that stand as they were reported enter both sums.
    rows = versions.select("ledger_id", F.explode(F.array(
        F.struct(F.lit(True).alias("reported"), F.col("_reported").alias("page")),
        F.struct(F.lit(False).alias("reported"), F.col("_current").alias("page")),
    )).alias("_side")).select("ledger_id", "_side.reported", "_side.page.*").where(~F.col("archived"))
    totals = monthly_totals(classify(attach_months(rows, calendar), taxonomy), keys=[*MONTH_KEY, "reported"])
    sides = totals.groupBy(*MONTH_KEY).agg(
        F.bool_or("reported").alias("_was_reported"),
        *[
            F.coalesce(F.max(F.when(F.col("reported") == side, F.col(f))), F.lit(0)).cast(MONEY).alias(f"{f}_{name}")
            for f in FIGURES for side, name in ((True, "reported"), (False, "current"))
        ],
    )
    changed = F.lit(False)
    for f in FIGURES:
        changed = changed | (F.col(f"{f}_reported") != F.col(f"{f}_current"))
    return sides.where(F.col("_was_reported") & changed).drop("_was_reported")
