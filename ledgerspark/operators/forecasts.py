"""Forecasts of a ledger's monthly spending from the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.rules import money, month_name

# A forecast needs this many earlier months.
LEAST_MONTHS = 3


def forecast_spending(totals: DataFrame) -> DataFrame:
    """Forecast of each month's spending beside the actual figure, and of the month after the last one.

    The forecast is the median of all earlier months of the ledger: a month with a large single purchase
    moves it little, unlike the last month's figure or the mean. `totals` are monthly totals; a ledger has
    at most twelve, so the medians hold a dozen values.
    """
    months = Window.partitionBy("ledger_id").orderBy("month_no")
    own = F.struct("month_no", F.col("spend").alias("actual"))
    following = F.struct((F.col("month_no") + 1).cast("int").alias("month_no"), F.lit(None).cast("decimal(18,2)").alias("actual"))
    is_last = F.lead("month_no").over(months).isNull() & (F.col("month_no") < 12)
    listed = totals.withColumn("_months", F.when(is_last, F.array(own, following)).otherwise(F.array(own)))
    rows = listed.select("ledger_id", F.inline("_months"))
    earlier = F.sort_array(F.collect_list("actual").over(months.rowsBetween(Window.unboundedPreceding, -1)))
    known = rows.withColumn("_earlier", earlier).filter(F.size("_earlier") >= LEAST_MONTHS)
    middle = [F.element_at("_earlier", F.floor(F.size("_earlier") / 2 + half).cast("int")) for half in (0.5, 1)]
    return known.select(
        "ledger_id", month_name(F.col("month_no")).alias("pay_month"), "month_no",
        money((middle[0] + middle[1]) / 2).alias("forecast"), "actual",
    )
