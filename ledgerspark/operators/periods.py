"""Which months each ledger reports on: available months, reporting month, goal month.

These run over at most twelve rows per ledger, so per-ledger aggregation is cheap; the
"today" date is always an explicit argument, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def available_months(ledger: DataFrame) -> DataFrame:
    """Distinct (ledger, month) pairs whose label is a month name, with the label."""
    return ledger.filter(F.col("month_no").isNotNull()).select("ledger_id", "pay_month", "month_no").distinct()


def default_month(available: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ledger's reporting month: as_of's month when available, else its first available month."""
    pick = F.min(F.struct(
        (F.col("month_no") != F.lit(as_of.month)).alias("_other"),
        F.col("month_no").alias("month_no"),
        F.col("pay_month").alias("pay_month"),
    )).alias("_pick")
    return available.groupBy("ledger_id").agg(pick).select("ledger_id", "_pick.pay_month", "_pick.month_no")


def evaluation_month(available: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ledger's goal month: the available month just before the reporting month (gaps
    skipped); the first available month when the reporting month is the first."""
    month = F.struct(F.col("month_no").alias("month_no"), F.col("pay_month").alias("pay_month"))
    # Without as_of's month, the reporting month is the first one, and so is the goal month.
    picked = (
        available.groupBy("ledger_id")
        .agg(
            F.bool_or(F.col("month_no") == as_of.month).alias("_current"),
            F.max(F.when(F.col("month_no") < as_of.month, month)).alias("_before"),
            F.min(month).alias("_first"),
        )
        .select("ledger_id", F.coalesce(F.when(F.col("_current"), F.col("_before")), "_first").alias("_pick"))
    )
    return picked.select("ledger_id", "_pick.pay_month", "_pick.month_no")
