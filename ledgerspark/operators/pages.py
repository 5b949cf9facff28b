"""From landed page versions to one current, typed row per page.

Flattening is a single projection over the declared nested schema. Collapsing versions is
one shuffle keyed by (ledger_id, page_id); a large ledger spreads over many tasks because
its page ids hash apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.properties import (
    first_fragment_text,
    formula_text,
    number_cents,
    prop,
    select_text,
    title_text,
)
from ledgerspark.functions.rules import day_first_date
from ledgerspark.schemas import LEDGER_COLUMNS, MONEY
from ledgerspark.vocabulary import FALLBACK_GROUP

# Columns that identify one landed copy of a page version.
FETCH_COLUMNS = ["ledger_id", "page_id", "snapshot_at", "response_no", "last_edited_time", "archived"]
# Flat page columns, the source's property defaults applied.
FLAT_COLUMNS = [
    "date_text", "bank", "title", "stored_amount", "category", "pay_month",
    "payee", "description", "installment",
]
# Version order of a page: a later edit wins, then a later fetch, then a later response.
VERSION_ORDER = ["last_edited_time", "snapshot_at", "response_no"]


def flatten_pages(landed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per landed row: fetch columns plus flat text columns and the stored amount.

    Columns named in `keep` are carried through unchanged.
    """
    return landed.select(
        *FETCH_COLUMNS,
        *(keep or []),
        formula_text(prop("Data")).alias("date_text"),
        select_text(prop("Banco")).alias("bank"),
        title_text(prop("Transação")).alias("title"),
        number_cents(prop("Valor")).alias("stored_amount"),
        select_text(prop("Tipo de despesa")).alias("category"),
        select_text(prop("Mês de pagamento")).alias("pay_month"),
        first_fragment_text(prop("Favorecido")).alias("payee"),
        first_fragment_text(prop("Descrição")).alias("description"),
        first_fragment_text(prop("Parcela")).alias("installment"),
    )


def normalize_amounts(flat: DataFrame) -> DataFrame:
    """Add `amount`: the stored amount with its sign flipped, so negative is money out."""
    return flat.withColumn("amount", (-F.col("stored_amount")).cast(MONEY))


def parse_dates(flat: DataFrame) -> DataFrame:
    """Each distinct date text with its day-first calendar date (NULL when not a valid date)."""
    return flat.select("date_text").distinct().withColumn("txn_date", day_first_date(F.col("date_text")))


def latest_versions(flat: DataFrame) -> DataFrame:
    """Keep each page's current version: the greatest (last_edited_time, snapshot_at, response_no).

    Copies, re-sends and stale versions collapse here; an archived current version is kept
    (it is the page's deletion) so callers decide whether to drop it. On a full tie a
    deletion wins. The order names no text column, so a report reads and shuffles only the
    properties it uses.
    """
    order = [F.col(c).desc() for c in VERSION_ORDER] + [F.col("archived").desc()]
    w = Window.partitionBy("ledger_id", "page_id").orderBy(*order)
    return flat.withColumn("_version_rank", F.row_number().over(w)).filter("_version_rank = 1").drop("_version_rank")


def type_pages(current: DataFrame, taxonomy: DataFrame, calendar: DataFrame) -> DataFrame:
    """Typed ledger columns for current page versions (keeps version and archived columns)."""
    typed = current.select(
        "*",
        F.col("page_id").alias("txn_id"),
        day_first_date(F.col("date_text")).alias("txn_date"),
        (-F.col("stored_amount")).cast(MONEY).alias("amount"),
    )
    return classify(attach_months(typed, calendar), taxonomy)


def classify(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add `macro_group` by exact category match, 'Outros' when unmapped."""
    t = taxonomy.select(F.col("category").alias("_cat"), F.col("macro_group").alias("_group"))
    joined = df.join(t, df["category"] == t["_cat"], "left")
    return joined.withColumn("macro_group", F.coalesce(F.col("_group"), F.lit(FALLBACK_GROUP))).drop("_cat", "_group")


def attach_months(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add `month_no` by exact payment-month label match, NULL for labels that are not month names."""
    c = calendar.select(F.col("pay_month").alias("_label"), F.col("month_no").alias("_month_no"))
    joined = df.join(c, df["pay_month"] == c["_label"], "left")
    return joined.withColumn("month_no", F.col("_month_no")).drop("_label", "_month_no")


def build_ledger(landed: DataFrame, taxonomy: DataFrame, calendar: DataFrame) -> DataFrame:
    """The typed ledger: one row per live page (its current version is not archived)."""
    current = latest_versions(flatten_pages(landed)).filter(~F.col("archived"))
    return type_pages(current, taxonomy, calendar).select(*LEDGER_COLUMNS)


def build_page_state(landed: DataFrame, taxonomy: DataFrame, calendar: DataFrame) -> DataFrame:
    """Current version of every page, deleted ones included, with version columns and typed fields."""
    current = latest_versions(flatten_pages(landed))
    return type_pages(current, taxonomy, calendar).select(
        *LEDGER_COLUMNS, *VERSION_ORDER, "archived",
    )
