"""Fetch bookkeeping over landed pages: completeness of fetches and the page change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FETCH_KEY = ["ledger_id", "snapshot_at"]


def check_snapshot_completeness(landed: DataFrame) -> DataFrame:
    """One row per fetch: responses, distinct pages, last response number and completeness.

    A fetch is complete when its response numbers are exactly 0..last, every response but the
    last said more follow, and the last did not. Exact copies of rows change nothing.
    """
    # Each aggregation combines rows before its shuffle, so a large fetch is never in one task.
    rows = landed.select(*FETCH_KEY, "response_no", "page_id", "has_more")
    responses = rows.groupBy(*FETCH_KEY, "response_no").agg(F.bool_or("has_more").alias("more"))
    per_fetch = responses.groupBy(*FETCH_KEY).agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("response_no").alias("last_response"),
        F.min("response_no").alias("_first"),
        F.count_if(F.col("more")).alias("_with_more"),
        F.max_by(F.col("more"), F.col("response_no")).alias("_last_more"),
    )
    pages = rows.groupBy(*FETCH_KEY).agg(F.countDistinct("page_id").alias("pages"))
    complete = (
        (F.col("_first") == 0)
        & (F.col("responses") == F.col("last_response").cast("long") + 1)
        & (F.col("_with_more") == F.col("responses") - 1)
        & ~F.col("_last_more")
    )
    return per_fetch.join(pages, FETCH_KEY).select(
        *FETCH_KEY, "responses", "pages", "last_response", complete.alias("complete")
    )


def page_change_feed(landed: DataFrame) -> DataFrame:
    """Every distinct page version as insert, update or delete, numbered in version order."""
    # One shuffle by page: the version aggregation and the numbering window reuse it.
    rows = landed.select("ledger_id", "page_id", "last_edited_time", "snapshot_at", "archived")
    versions = rows.repartition("ledger_id", "page_id").groupBy("ledger_id", "page_id", "last_edited_time").agg(
        F.min("snapshot_at").alias("first_landed_at"),
        F.bool_or("archived").alias("_archived"),
    )
    w = Window.partitionBy("ledger_id", "page_id").orderBy("last_edited_time")
    numbered = versions.withColumn("version_no", F.row_number().over(w).cast("int"))
    change = (
        F.when(F.col("_archived"), F.lit("delete"))
        .when(F.col("version_no") == 1, F.lit("insert"))
        .otherwise(F.lit("update"))
    )
    return numbered.select(
        "ledger_id", "page_id", "last_edited_time", "first_landed_at", "version_no", change.alias("change")
    )
