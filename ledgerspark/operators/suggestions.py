"""Category suggestions for transactions whose label is not in the taxonomy."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions.rules import is_card_bill
from ledgerspark.vocabulary import MISSING_TEXT


def plain_label(text: str) -> str:
    """`text` without case, accents and surrounding white space."""
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return "".join(letters).casefold().strip()


@F.pandas_udf(T.StringType())
def plain_labels(labels: pd.Series) -> pd.Series:
    return labels.map(plain_label, na_action="ignore")


def suggest_categories(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """A taxonomy category for every row whose own is not in the taxonomy, card bills left out.

    First by spelling: the taxonomy's category that differs only in case, accents or surrounding
    white space. Otherwise by payee: the category that the ledger's other rows of the same payee
    have most often. Ties go to the first category in code-point order; without a suggestion the
    last three columns are NULL.
    """
    rows = ledger.select("ledger_id", "txn_id", "category", "payee")
    known = taxonomy.select("category")
    unmapped = rows.join(known, "category", "left_anti").where(~is_card_bill(F.col("category")))

    # Python sees every distinct label once, never the rows.
    labels = unmapped.select("category").distinct().withColumn("_plain", plain_labels("category"))
    spellings = known.withColumn("_plain", plain_labels("category")).groupBy("_plain").agg(F.min("category").alias("_spelling"))
    by_spelling = labels.join(spellings, "_plain").select("category", "_spelling")

    by_payee = (
        rows.where(F.col("payee") != MISSING_TEXT)
        .join(known, "category", "left_semi")
        .groupBy("ledger_id", "payee", "category").count()
        .groupBy("ledger_id", "payee")
        .agg(F.min_by("category", F.struct(-F.col("count"), F.col("category"))).alias("_usual"))
    )
    suggested = (
        unmapped.join(by_spelling, "category", "left")
        .join(by_payee, ["ledger_id", "payee"], "left")
        .withColumn("suggested_category", F.coalesce("_spelling", "_usual"))
        .withColumn("basis", F.when(F.col("_spelling").isNotNull(), "spelling").when(F.col("_usual").isNotNull(), "payee"))
    )
    groups = taxonomy.select(F.col("category").alias("suggested_category"), F.col("macro_group").alias("suggested_group"))
    return suggested.join(groups, "suggested_category", "left").select(
        "ledger_id", "txn_id", "category", "payee", "suggested_category", "suggested_group", "basis"
    )
