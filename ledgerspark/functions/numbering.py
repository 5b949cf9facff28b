"""Row numbering within groups that may be very large.

A plain `row_number()` over `partitionBy(group)` sends a whole group to one task, so a hot
group (one ledger can hold a large share of all rows) becomes one huge sort. Here each group
is cut into chunks by keys that are monotone in the sort order. Chunks are numbered
independently, and each chunk's starting offset is the number of rows in earlier chunks,
taken from a small table of chunk sizes. When that table can itself be large for one group,
a coarser level of chunks splits it the same way. The result equals `row_number()` over the
whole group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Chunk:
    """A coarse key of the sort order. `expr` must never be NULL, and must be monotone in the
    full order: rows in an earlier chunk (by `ascending`) sort before rows in a later one."""

    name: str
    expr: Column
    ascending: bool = True

    def sort(self) -> Column:
        return F.col(self.name).asc() if self.ascending else F.col(self.name).desc()


def number_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    chunks: list[Chunk],
    name: str = "position",
    coarser: list[list[Chunk]] | None = None,
) -> DataFrame:
    """Add `name`: 1-based row number within `group_cols` in `order` (which must be total).

    `chunks` split each group; each list in `coarser` splits the chunk-size table of the level
    before it, its expressions written over that level's chunk names.
    """
    before = rows_before(df.withColumn("_one", F.lit(1).cast("long")), group_cols, order, chunks, "_one", coarser)
    return before.withColumn(name, (F.col("_before") + 1).cast("int")).drop("_before", "_one")


def rows_before(
    df: DataFrame, group_cols: list[str], order: list[Column], chunks: list[Chunk], weight: str,
    coarser: list[list[Chunk]] | None = None,
) -> DataFrame:
    """Add `_before`: the sum of `weight` over rows of the same group that sort earlier."""
    return sums_before(df, group_cols, order, chunks, {"_before": weight}, coarser)


def sums_before(
    df: DataFrame, group_cols: list[str], order: list[Column], chunks: list[Chunk], sums: dict[str, str],
    coarser: list[list[Chunk]] | None = None,
) -> DataFrame:
    """For each name and weight in `sums`, add the sum of the weight over rows of the same group that sort earlier."""

    def within(*keys: str) -> dict[str, Column]:
        earlier = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return {name: F.coalesce(F.sum(weight).over(earlier), F.lit(0)).cast("long") for name, weight in sums.items()}

    if not chunks:
        return df.withColumns(within(*group_cols))
    chunk_cols = [c.name for c in chunks]
    keyed = df.select("*", *[c.expr.alias(c.name) for c in chunks])
    sizes = keyed.groupBy(*group_cols, *chunk_cols).agg(*[F.sum(w).cast("long").alias(w) for w in sums.values()])
    # Join and window share one key, so rows are shuffled once. Structs are equal where both hold a null.
    chunk = F.struct(*group_cols, *chunk_cols).alias("_chunk")
    offsets = sums_before(
        sizes, group_cols, [c.sort() for c in chunks], coarser[0] if coarser else [], sums, coarser[1:] if coarser else None
    ).select(chunk, *[F.col(name).alias(f"_offset{name}") for name in sums])
    joined = keyed.select("*", chunk).drop(*chunk_cols).join(offsets, "_chunk")
    return joined.withColumns(
        {name: F.col(f"_offset{name}") + before for name, before in within("_chunk").items()}
    ).drop("_chunk", *[f"_offset{name}" for name in sums])


def number_small_groups(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Plain `row_number()` for groups whose size is bounded (aggregated rows, such as months
    of one ledger or payees of one ledger)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))
