"""A stored ledger that absorbs newly landed fetches.

The store is a Parquet table of page states: typed rows with their version, deleted pages included
(`archived` true). A merge appends the current version of every page in its batch and touches nothing
that is already there, so its cost is the batch's and a stop part way through loses nothing. Readers
take the greatest version of each page in the order (last_edited_time, snapshot_at, response_no), so
batches may come in any order, in pieces or twice.

Ledgers are dealt to PARTS partitions by a hash, so a reader of a few ledgers opens only their parts.
`compact_store` writes one row per page as a new version of the table when old page versions have piled
up. A store has one writer at a time; readers need not wait for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators.pages import VERSION_ORDER, build_page_state
from ledgerspark.schemas import LANDED_PAGES, LEDGER, LEDGER_COLUMNS
from ledgerspark.sources.folders import current_version, new_version, publish

STATE = T.StructType([
    *LEDGER.fields,
    *[T.StructField(name, LANDED_PAGES[name].dataType) for name in VERSION_ORDER],
    T.StructField("archived", T.BooleanType()),
])
STORED = T.StructType([*STATE.fields, T.StructField("part", T.IntegerType())])
PARTS = 64
# A store is compacted once it holds this many times the rows it had when it was last written anew.
MOST_GROWTH = 2.0


def part_of(ledger_id: Column) -> Column:
    """The part of the store that holds a ledger."""
    return F.pmod(F.xxhash64(ledger_id), F.lit(PARTS)).cast("int")


def _write(state: DataFrame, version: str) -> None:
    """Rows lie in order of ledger and page, so readers of some ledgers skip most row groups."""
    keys = ["part", "ledger_id", "txn_id"]
    rows = state.select(*STATE.names, part_of(F.col("ledger_id")).alias("part"))
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.mode("append").partitionBy("part").parquet(version)


def _stored(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(version)


def _write_anew(state: DataFrame, root: str) -> None:
    version, spark = new_version(root), state.sparkSession
    _write(state, version)
    publish(spark, root, version, {"rows": _stored(spark, version).count()})


def read_state(spark: SparkSession, root: str, parts: list[int] | None = None) -> DataFrame:
    """Greatest version of every page, live or deleted; no rows when nothing was stored yet.

    With `parts`, only ledgers of those parts, and only their files are read.
    """
    current = current_version(spark, root)
    if current is None:
        return spark.createDataFrame([], STATE)
    stored = _stored(spark, current[0])
    if parts is not None:
        stored = stored.filter(F.col("part").isin(parts))
    page = ["ledger_id", "txn_id"]
    rest = F.struct(*[c for c in STATE.names if c not in page])
    return stored.groupBy(*page).agg(F.max_by(rest, F.struct(*VERSION_ORDER)).alias("_page")).select(*page, "_page.*").select(*STATE.names)


def read_ledger(spark: SparkSession, root: str, parts: list[int] | None = None) -> DataFrame:
    """The stored ledger: live pages only, in the typed ledger's columns."""
    return read_state(spark, root, parts).filter(~F.col("archived")).select(*LEDGER_COLUMNS)


def read_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Deleted pages with the version that deleted them."""
    return read_state(spark, root).filter(F.col("archived")).select("ledger_id", "txn_id", *VERSION_ORDER)


def create_store(landed: DataFrame, taxonomy: DataFrame, calendar: DataFrame, root: str) -> None:
    """(Re)build the store from landed rows; readers of the content before keep what they read."""
    _write_anew(build_page_state(landed, taxonomy, calendar), root)


def merge_into_store(batch: DataFrame, taxonomy: DataFrame, calendar: DataFrame, root: str) -> None:
    """Add the landed rows `batch` to the store."""
    current = current_version(batch.sparkSession, root)
    state = build_page_state(batch, taxonomy, calendar)
    if current is None:
        _write_anew(state, root)
    else:
        _write(state, current[0])


def compact_store(spark: SparkSession, root: str) -> None:
    """Write the store's current rows as its new version, from which readers and merges go on."""
    _write_anew(read_state(spark, root), root)


def compact_when_grown(spark: SparkSession, root: str, most_growth: float = MOST_GROWTH) -> bool:
    """Compact the store if merges have made it `most_growth` times as long; counting reads file footers only."""
    current = current_version(spark, root)
    if current is None or _stored(spark, current[0]).count() <= most_growth * max(current[1]["rows"], 1):
        return False
    compact_store(spark, root)
    return True
