"""Entries that were probably mistyped or entered twice, which distort every report until they are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.numbering import Chunk, rows_before
from ledgerspark.operators.suggestions import plain_labels
from ledgerspark.vocabulary import MISSING_TEXT

# Alike entries are compared within stretches of this many days, however many years they cover.
STRETCH_DAYS = 32


def unusual_amounts(ledger: DataFrame, factor: int = 50) -> DataFrame:
    """Rows at least `factor` times as large as the ledger's typical amount in their category and sign.

    The typical amount is the exact median of all such rows, whatever their month. It comes from counts
    of equal amounts, which are ranked in bands of similar size, so no task holds a whole ledger. Rows
    of amount 0 are left out. `ledger` is read several times: store rows that are costly to make.
    """
    alike = ["ledger_id", "category", "_is_outflow"]
    rows = ledger.filter(F.col("amount") != 0).select(
        "ledger_id", "txn_id", "txn_date", "title", "category", "amount",
        (F.col("amount") < 0).alias("_is_outflow"), F.abs(F.col("amount")).alias("_size"),
    )
    sizes = rows.groupBy(*alike, "_size").agg(F.count(F.lit(1)).alias("_rows"))
    band = Chunk("_band", F.floor(F.log2(F.col("_size").cast("double") + 1) * 16))
    all_rows = sizes.groupBy(*alike).agg(F.sum("_rows").alias("_all"))
    ranked = rows_before(sizes, alike, [F.col("_size").asc()], [band], "_rows").join(all_rows, alike)

    def size_at(rank):
        return F.max(F.when((F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_rows")), F.col("_size")))

    median = (size_at(F.floor((F.col("_all") + 1) / 2)) + size_at(F.floor(F.col("_all") / 2) + 1)) / 2
    typical = ranked.groupBy(*alike).agg(median.cast("decimal(19,3)").alias("typical_amount"))
    far_above = sizes.join(typical, alike).filter(F.col("_size") >= F.lit(factor) * F.col("typical_amount"))
    return rows.join(far_above.drop("_rows"), [*alike, "_size"]).select(
        "ledger_id", "txn_id", "txn_date", "title", "category", "amount", "typical_amount"
    )


def repeated_entries(ledger: DataFrame, days: int = 3) -> DataFrame:
    """Rows that repeat the alike row before them by at most `days` days.

    Rows are alike if ledger, amount, installment and payee are equal, the payee without regard to case,
    accents and surrounding white space. Rows without amount, date or payee are left out. A payment that
    recurs for years is compared in stretches of STRETCH_DAYS (or `days`, if more), each of which also
    sees the last days of the one before.
    """
    width = max(STRETCH_DAYS, days)
    day = F.date_diff("txn_date", F.lit("1970-01-01").cast("date"))
    rows = ledger.filter((F.col("amount") != 0) & F.col("txn_date").isNotNull() & (F.col("payee") != MISSING_TEXT)).select(
        "ledger_id", "txn_id", "txn_date", "payee", "amount", "installment",
        plain_labels("payee").alias("_payee"), F.floor(day / width).alias("_own_stretch"), day.alias("_day"),
    )
    next_stretch = F.col("_own_stretch") + 1
    seen_in = F.when(
        F.col("_day") >= next_stretch * width - days, F.array("_own_stretch", next_stretch)
    ).otherwise(F.array("_own_stretch"))
    alike = Window.partitionBy("ledger_id", "amount", "installment", "_payee", "_stretch").orderBy("txn_date", "txn_id")
    return (
        rows.withColumn("_stretch", F.explode(seen_in))
        .withColumn("repeat_of", F.lag("txn_id").over(alike))
        .withColumn("days_apart", F.date_diff("txn_date", F.lag("txn_date").over(alike)))
        .filter((F.col("_stretch") == F.col("_own_stretch")) & (F.col("days_apart") <= days))
        .select("ledger_id", "txn_id", "repeat_of", "days_apart", "txn_date", "payee", "amount")
    )
