"""Tables that operators keep in the cluster's shared folder between their steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.folders import new_step_folder


def stored(table: DataFrame, label: str) -> DataFrame:
    """`table` written to the shared folder and read back.

    Later steps then neither repeat the work nor depend on any executor's local files. The table is removed
    when the Spark application ends.
    """
    path = f"{new_step_folder(table.sparkSession, label)}/rows"
    table.write.option("compression", "zstd").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def id_checksum(doc_id: Column) -> Column:
    """crc32 of an id written as text; splits rows into folds that never change."""
    return F.crc32(doc_id.cast("string"))
