"""Report sink: write any report table to a folder and read it back with the same types.

Every write adds a version beside the earlier ones and then makes it the current one (see
`ledgerspark.sources.folders`). A rerun so replaces what new readers see, while results that still
read the version before stay valid.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerspark.sources.folders import current_version, new_version, publish

# Times are kept to the microsecond.
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Texts are kept exactly: no trimming on either side, quoted when they hold separators. A backslash is
# an ordinary character, and an unquoted \\N stands for null, so an empty text stays one.
CSV_OPTIONS = {
    "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "escape": '"', "nullValue": "\\N",
}
TEXT_OPTIONS = {"json": TIMES, "csv": TIMES | CSV_OPTIONS}
# Ledger rows take little more than half the space that they have with Spark's default codec.
WRITE_OPTIONS = TEXT_OPTIONS | {"parquet": {"compression": "zstd"}}


def write_report(df: DataFrame, path: str, fmt: str = "parquet", sort_by: list[str] | None = None) -> DataFrame:
    """Write `df` as the current version of the report at `path` and return the rows it holds.

    Rows are sorted within partitions by `sort_by` (for example ledger_id) so readers that
    filter on it skip row groups, without making one small file per key.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    version = new_version(path)
    out.write.format(fmt).options(**WRITE_OPTIONS.get(fmt, {})).save(version)
    publish(df.sparkSession, path, version, {"format": fmt, "schema": df.schema.jsonValue()})
    return _read(df.sparkSession, version, fmt, df.schema)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a report written by `write_report`, with its original column types."""
    current = current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no report was written to {path}")
    version, about = current
    return _read(spark, version, about["format"], T.StructType.fromJson(about["schema"]))


def _read(spark: SparkSession, version: str, fmt: str, schema: T.StructType) -> DataFrame:
    reader = spark.read.schema(schema).format(fmt).options(**TEXT_OPTIONS.get(fmt, {}))
    return (reader.option("multiLine", True) if fmt == "csv" else reader).load(version)
