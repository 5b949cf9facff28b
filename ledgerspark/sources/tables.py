"""Readers for the landed pages and the dimension tables, each with its declared schema.

A tables folder holds one Parquet dataset per table, named `<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark import schemas
from ledgerspark.vocabulary import DEFAULT_TAXONOMY, MONTH_NAMES


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_landed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed page versions with the declared nested schema (nested fields are pruned at the scan)."""
    return read_table(spark, tables_dir, "landed_pages", schemas.LANDED_PAGES)


def read_taxonomy(spark: SparkSession, tables_dir: str | None = None) -> DataFrame:
    """Category -> expense group; the built-in default taxonomy when no folder is given."""
    if tables_dir is None:
        return spark.createDataFrame(list(DEFAULT_TAXONOMY.items()), schemas.TAXONOMY)
    return read_table(spark, tables_dir, "category_groups", schemas.TAXONOMY)


def read_calendar(spark: SparkSession, tables_dir: str | None = None) -> DataFrame:
    """Payment-month label -> month number; the built-in calendar when no folder is given."""
    if tables_dir is None:
        return spark.createDataFrame([(m, i + 1) for i, m in enumerate(MONTH_NAMES)], schemas.CALENDAR)
    return read_table(spark, tables_dir, "pay_months", schemas.CALENDAR)


def read_ledger_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_settings", schemas.LEDGER_SETTINGS)


def read_ledger_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_households", schemas.LEDGER_HOUSEHOLDS)


def read_spending_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spending_caps", schemas.SPENDING_CAPS)


def read_debts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "debts", schemas.DEBTS)


# An API response file plus the fetch columns its folder names carry.
API_RESPONSE_FILES = T.StructType(schemas.API_RESPONSE.fields + [
    T.StructField("ledger_id", T.LongType()),
    T.StructField("snapshot_us", T.LongType()),
    T.StructField("response_no", T.IntegerType()),
])


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed API response files (JSON, one response per file) as landed page rows.

    Concatenates the `results` of every response; a response without `results` adds nothing.
    Files sit at `<path>/ledger_id=<id>/snapshot_us=<epoch microseconds>/response_no=<n>/*.json`,
    so partition discovery supplies the fetch columns and prunes by ledger or fetch.
    """
    return pages_from_responses(spark.read.schema(API_RESPONSE_FILES).option("multiLine", True).json(path))


def stream_api_responses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as `read_api_responses`, read as a stream of newly landed files of any age."""
    reader = spark.readStream.schema(API_RESPONSE_FILES).option("multiLine", True).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return pages_from_responses(reader.json(path))


def pages_from_responses(raw: DataFrame) -> DataFrame:
    """One landed page row per page inside the `results` of each response row."""
    pages = raw.select(
        "ledger_id", "snapshot_us", "response_no", "has_more", "next_cursor",
        F.explode("results").alias("page"),
    )
    return pages.select(
        "ledger_id",
        F.timestamp_micros("snapshot_us").alias("snapshot_at"),
        "response_no",
        F.coalesce(F.col("has_more"), F.lit(False)).alias("has_more"),
        "next_cursor",
        F.col("page.id").alias("page_id"),
        F.col("page.created_time").alias("created_time"),
        F.col("page.last_edited_time").alias("last_edited_time"),
        F.coalesce(F.col("page.archived"), F.lit(False)).alias("archived"),
        F.col("page.properties").alias("properties"),
    )
