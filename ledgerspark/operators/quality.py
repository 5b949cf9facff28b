"""Data-quality reports: a quarantine list of landed rows and per-ledger fallback counts.

Issues are found in one pass: each row builds an array of its issues, which is exploded,
so there is no union of several scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.rules import INSTALLMENT_LABEL, day_first_date, is_bad_installment
from ledgerspark.functions.properties import prop
from ledgerspark.operators.pages import attach_months
from ledgerspark.vocabulary import MAX_REMAINING_INSTALLMENTS, MISSING_TEXT

ISSUE_KEY = ["ledger_id", "page_id", "snapshot_at", "response_no", "last_edited_time"]


def validate_landed_pages(
    flat: DataFrame, taxonomy: DataFrame, calendar: DataFrame,
    max_remaining: int = MAX_REMAINING_INSTALLMENTS,
) -> DataFrame:
    """One row per distinct landed row and issue it raises; rows without issues are absent.

    `flat` is flatten_pages output plus `number_missing` (Valor absent or number null).
    """
    mapped = taxonomy.select(F.col("category").alias("_c"), F.lit(True).alias("_mapped"))
    rows = attach_months(flat.join(mapped, flat["category"] == mapped["_c"], "left").drop("_c"), calendar)
    # Any two integers make a valid label here, however large.
    k, n = [F.regexp_extract("installment", INSTALLMENT_LABEL, i).try_cast("decimal(38,0)") for i in (1, 2)]
    is_label = F.rlike(F.col("installment"), F.lit(INSTALLMENT_LABEL)) | (F.col("installment") == MISSING_TEXT)

    def issue(name: str, cond, raw):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), raw.cast("string").alias("raw_value")))

    issues = F.array(
        issue("missing_amount", F.col("number_missing"), F.lit(None)),
        issue("bad_date", day_first_date(F.col("date_text")).isNull(), F.col("date_text")),
        issue("unknown_month", F.col("month_no").isNull(), F.col("pay_month")),
        issue("unknown_category", F.col("_mapped").isNull(), F.col("category")),
        issue("bad_installment", ~is_label, F.col("installment")),
        issue("long_installment", F.coalesce(n - k + 1 > max_remaining, F.lit(False)), F.col("installment")),
    )
    found = rows.select(*ISSUE_KEY, F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("_i"))
    return found.select(*ISSUE_KEY, "_i.issue", "_i.raw_value").distinct()


def number_missing(properties: str = "properties") -> F.Column:
    """True when the amount property is absent or its number is null."""
    return prop("Valor", properties).getField("number").isNull()


def ledger_quality_summary(landed: DataFrame, ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per ledger: landed rows, current rows, and current rows that needed a default or fallback."""
    landed_counts = landed.groupBy("ledger_id").agg(F.count(F.lit(1)).alias("landed_rows"))
    mapped = taxonomy.select(F.col("category").alias("_c"), F.lit(True).alias("_mapped"))
    rows = ledger.join(mapped, ledger["category"] == mapped["_c"], "left")
    counts = rows.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("txn_date").isNull()).alias("no_date"),
        F.count_if(F.col("month_no").isNull()).alias("unknown_month"),
        F.count_if(F.col("_mapped").isNull()).alias("unmapped_category"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(is_bad_installment(F.col("installment"))).alias("bad_installment"),
    )
    zero = F.lit(0).cast("long")
    return landed_counts.join(counts, "ledger_id", "left").select(
        "ledger_id", "landed_rows",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ["rows", "no_date", "unknown_month", "unmapped_category", "zero_amount", "bad_installment"]],
    )

