"""Keep the stored ledger, and the cash flow derived from it, current from a stream of
landed pages.

Landed files are read with Structured Streaming. Each micro-batch is added to the page store
(see `ledgerspark.plans.ledger_store`) by `foreachBatch`. Replaying a micro-batch after a failure
changes no result, and the checkpoint records which files were consumed, so a restart resumes where
it stopped with no row lost or applied twice. Files and rows may arrive in any order, however old.
The cash flow keeps, for every ledger, the totals that the last batch with its rows led to; a batch reads
only the parts of the store that hold its ledgers. Once a run has caught up, a store in which old page
versions have piled up is compacted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import cashflow
from ledgerspark.plans import ledger_store
from ledgerspark.schemas import LANDED_PAGES
from ledgerspark.sources.folders import exists

FLOW = "ledger_id long, pay_month string, month_no int, income decimal(18,2), spend decimal(18,2), net_inv decimal(18,2), batch long"
#: Spark skips files a week older than the newest one unless told otherwise; late files count here.
ANY_AGE = "36500d"


def landed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed page files under `source` (a folder or glob) as a stream, schema declared."""
    reader = spark.readStream.schema(LANDED_PAGES).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, apply_batch, checkpoint: str) -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_ledger_updates(
    spark: SparkSession,
    source: str | DataFrame,
    taxonomy: DataFrame,
    calendar: DataFrame,
    store_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge newly landed files into the store, then return the stored ledger.

    `source` is a folder (or glob) of landed-page Parquet files, or any streaming DataFrame
    of landed page rows, such as `sources.tables.stream_api_responses`.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        ledger_store.merge_into_store(batch, taxonomy, calendar, store_root)

    stream = source if isinstance(source, DataFrame) else landed_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream, apply_batch, checkpoint)
    ledger_store.compact_when_grown(spark, store_root)
    return ledger_store.read_ledger(spark, store_root)


def current_generation(spark: SparkSession, source: str, root: str) -> str:
    """The folder under `root` for state built from `source`, a new one once known files have changed.

    The path, size and time of every file seen are kept. New files are merged into the state there is;
    a file that was replaced or removed makes it stale, so everything is read again into a new folder.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "length", "modificationTime")
    number = 0
    while exists(spark, os.path.join(root, str(number + 1))):
        number += 1
    known = os.path.join(root, str(number), "sources")
    if exists(spark, known):
        before = spark.read.schema(files.schema).parquet(known)
        if before.join(files, files.columns, "left_anti").head(1):
            known = os.path.join(root, str(number + 1), "sources")
        else:
            files = files.join(before, files.columns, "left_anti")
    files.write.mode("append").parquet(known)
    return os.path.dirname(known)


def refresh_cash_flow(spark: SparkSession, store_root: str, flow_root: str, batch: DataFrame, batch_id: int) -> None:
    """Add the monthly totals of every ledger in `batch`, computed from the store.

    A ledger without any month left gets one row with a null month, which hides its earlier totals.
    """
    touched = batch.select("ledger_id").distinct()
    # At most ledger_store.PARTS numbers, whatever the batch holds.
    parts = [row.part for row in touched.select(ledger_store.part_of(F.col("ledger_id")).alias("part")).distinct().collect()]
    live = ledger_store.read_ledger(spark, store_root, parts).join(touched, "ledger_id", "left_semi")
    totals = touched.join(cashflow.monthly_totals(live), "ledger_id", "left")
    totals.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(flow_root)


def read_cash_flow(spark: SparkSession, flow_root: str) -> DataFrame:
    """The maintained cash flow: every ledger's latest totals, with derived measures."""
    stored = spark.read.schema(FLOW).parquet(flow_root) if exists(spark, flow_root) else spark.createDataFrame([], FLOW)
    latest = stored.groupBy("ledger_id").agg(F.max("batch").alias("batch"))
    totals = stored.join(latest, ["ledger_id", "batch"]).filter("month_no is not null").dropDuplicates(["ledger_id", "month_no"])
    return cashflow.cash_flow(totals.select("ledger_id", "pay_month", "month_no", "income", "spend", "net_inv"))


def stream_cash_flow(
    spark: SparkSession,
    source: str,
    taxonomy: DataFrame,
    calendar: DataFrame,
    store_root: str,
    flow_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Merge newly landed files into the store and refresh the cash flow of the ledgers they
    touch; return the maintained cash flow."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        ledger_store.merge_into_store(batch, taxonomy, calendar, store_root)
        refresh_cash_flow(spark, store_root, flow_root, batch, batch_id)

    run_until_caught_up(landed_stream(spark, source, max_files_per_trigger), apply_batch, checkpoint)
    ledger_store.compact_when_grown(spark, store_root)
    return read_cash_flow(spark, flow_root)
