"""Exact top-k search by inner product through histograms of the scores.

Every query is scored against every vector, block by block. Tasks count scores in wide bins from the
top down; the sums over all tasks show which bin holds each query's k-th best score, and the next
round divides that bin, until the k-th value itself is known. A last round returns the vectors that
reach it, ties decided by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored

_BINS = 256
_SCORED_AT_ONCE = 2048


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * component); rows whose vector or id is null, or not finite throughout, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )


def _by_width(ids: np.ndarray, vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each length."""
    sizes, flat = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    ends = np.cumsum(sizes)
    found = {}
    for width in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == width)
        found[width] = ids[rows], flat[(ends[rows] - width)[:, None] + np.arange(width)]
    return found


def _search_block(vectors: DataFrame, queries: dict[int, tuple[np.ndarray, np.ndarray]], k: int) -> DataFrame:
    spark, shared = vectors.sparkSession, vectors.sparkSession.sparkContext.broadcast(queries)
    longest = vectors.agg(F.max(F.expr("aggregate(vector, 0D, (s, x) -> s + x * x)")).alias("square")).first()["square"] or 0.0
    bound = int(np.sqrt(longest) * max(np.sqrt((matrix**2).sum(axis=1).max(initial=0)) for _, matrix in queries.values())) + 1
    ids = np.concatenate([ids for ids, _ in queries.values()])
    low, width = dict.fromkeys(ids.tolist(), -bound), 1
    while width * _BINS <= 2 * bound:
        width *= _BINS
    missing = dict.fromkeys(low, k)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, len(batch), _SCORED_AT_ONCE):
                part = batch.slice(start, _SCORED_AT_ONCE)
                for size, (own_ids, matrix) in _by_width(part["vec_id"].to_numpy(), part["vector"]).items():
                    if size in shared.value:
                        query_ids, query_matrix = shared.value[size]
                        yield query_ids, own_ids, (query_matrix @ matrix.T).astype(np.int64)

    while True:
        limits = spark.sparkContext.broadcast((low, width, missing))

        def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            floors, step, wanted = limits.value
            counts: dict[int, np.ndarray] = {}
            for query_ids, own_ids, products in scores(batches):
                for query, row in zip(query_ids.tolist(), products, strict=True):
                    bins = (row[own_ids != query] - floors[query]) // step
                    own = counts.setdefault(query, np.zeros(_BINS + 1, np.int64))
                    own += np.bincount(bins[(bins >= 0) & (bins < _BINS)], minlength=_BINS + 1)
            found = []
            for query, own in counts.items():
                filled = np.flatnonzero(own)[::-1]
                needed = filled[: np.searchsorted(np.cumsum(own[filled]), wanted[query]) + 1]
                found += [(query, int(b), int(own[b]), wanted[query]) for b in needed]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 4)], ["query_id", "bin", "n", "wanted"])

        bins = vectors.mapInArrow(count_bins, "query_id long, bin long, n long, wanted long").groupBy("query_id", "bin", "wanted").agg(F.sum("n").alias("n"))
        bins = bins.withColumn("above", F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin"))) - F.col("n"))
        kth = bins.where("above < wanted").groupBy("query_id").agg(F.min(F.struct("bin", "above")).alias("kth"))
        for query, (place, above) in kth.collect():
            low[query] += place * width
            missing[query] -= above
        if width == 1:
            break
        width //= _BINS

    floors = spark.sparkContext.broadcast(low)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, own_ids, products in scores(batches):
            found = []
            for query, row in zip(query_ids.tolist(), products, strict=True):
                hits = np.flatnonzero((row >= floors.value[query]) & (own_ids != query))
                hits = hits[np.lexsort((own_ids[hits], -row[hits]))[:k]]
                found += zip([query] * len(hits), own_ids[hits].tolist(), row[hits].tolist(), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 3)], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = vectors.mapInArrow(reach, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return hits.select("query_id", "rank", "vec_id", "score")


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int, scale: int = 256, queries_at_once: int = 4096) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's `k` best vectors (all, if fewer).

    `vectors` has vec_id and embedding. Components become floor(scale * x) and the score is the inner
    product, exact as long as it stays below 2**53. Ties go to the smaller id. Vectors that are null or
    hold a null or non-finite component take no part; vectors of different lengths are not compared.
    Queries are handled in blocks of about `queries_at_once`, the only rows that every task holds.
    """
    rows = stored(whole_numbers(vectors, scale), "whole-number-vectors")
    queries = rows.where(is_query)
    n = queries.count()
    blocks = max(1, -(-n // queries_at_once))
    found = rows.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    for block in range(blocks if n else 0):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        if len(own):
            table = own.to_batches()[0]
            found = found.union(_search_block(rows, _by_width(table["vec_id"].to_numpy(), table["vector"]), k))
    return found
