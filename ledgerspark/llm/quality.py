"""Quality score of every text from a kernel model over a few statistics of it.

Random Fourier features approximate a Gaussian kernel over document statistics. Each partition
sums its part of the normal equations, the sums give the ridge weights, and isotonic regression
on labelled rows that the ridge did not see turns raw scores into probabilities.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored

STATISTICS = [
    "log_length", "distinct_words", "top_word", "word_length", "letters", "capitals", "digits", "symbols", "symbol_words", "distinct_lines",
]
_CAPITALS = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACES = b" \t\n\r\x0b\x0c"
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
_SYMBOLS = bytes(set(range(128)) - set(_LETTERS + _DIGITS + _SPACES))
_BINS = 2000


def text_statistics(text: str | None) -> list[float]:
    """The numbers in STATISTICS for a whole text; an empty or null text gives zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts, lines = Counter(words), raw.split(b"\n")
    share = lambda kind: 1 - len(raw.translate(None, kind)) / len(raw)
    marked = sum(n for word, n in counts.items() if word[-2:].translate(None, _SYMBOLS) == b"")
    return [
        math.log1p(len(raw)), len(counts) / len(words), max(counts.values()) / len(words), math.log(len(raw) / len(words)),
        share(_LETTERS), share(_CAPITALS), share(_DIGITS), share(_SYMBOLS), marked / len(words), len(set(lines)) / len(lines),
    ]


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.centre) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * math.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.levels)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(len(batch), len(STATISTICS))


def isotonic_levels(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Non-decreasing positive shares closest to the observed ones: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for n, k in zip(totals.tolist(), positives.tolist(), strict=True):
        pools.append([n, k, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([k / n for n, k, _ in pools], [int(width) for *_, width in pools])


def fit_quality_model(labelled: DataFrame, waves: int = 192, width: float = 2.5, penalty: float = 1e-3) -> QualityModel | None:
    """Fit on every row of `labelled` (row_hash, statistics, quality 0 or 1); None if there is none.

    A quarter of the rows, picked by hash, is kept for the calibration.
    """
    n = len(STATISTICS)
    moments = labelled.agg(F.count(F.lit(1)).alias("n"), *[f(F.col("statistics")[k]).alias(f"{name}{k}") for k in range(n) for name, f in (("mean", F.mean), ("std", F.stddev_pop))]).first()
    if not moments["n"]:
        return None
    draws = np.random.default_rng(7)
    model = QualityModel(
        np.array([moments[f"mean{k}"] for k in range(n)]), np.array([max(moments[f"std{k}"], 1e-3) for k in range(n)]),
        draws.normal(0, 1 / width, (n, waves)), draws.uniform(0, 2 * math.pi, waves), np.zeros(waves + 1), np.array([0.0]), np.array([0.0]),
    )
    side = waves + 1

    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side + 1))
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                rows = model.features(_matrix(part))
                total += rows.T @ np.column_stack([rows, part["quality"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(side * (side + 1))
        for batch in batches:
            for sums in batch["sums"]:
                total += np.frombuffer(sums.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    held_back = F.pmod("row_hash", F.lit(4)) == 0
    partial = labelled.where(~held_back).select("statistics", "quality").mapInArrow(part_sums, "sums binary")
    total = sum(np.frombuffer(r["sums"]) for r in partial.repartition(8).mapInArrow(add, "sums binary").collect()).reshape(side, side + 1)
    rows = max(total[-1, side - 1], 1.0)
    model.weights = np.linalg.solve(total[:, :side] + penalty * rows * np.eye(side), total[:, side])

    def raw_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip((model.raw(_matrix(batch)) + 0.5) * _BINS / 2, 0, _BINS - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(bins), batch["quality"]], ["bin", "quality"])

    seen = labelled.where(held_back).select("statistics", F.col("quality").cast("long").alias("quality"))
    bins = seen.mapInArrow(raw_bins, "bin long, quality long").groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("k")).orderBy("bin").collect()
    if bins:
        model.steps = (np.array([r["bin"] for r in bins]) + 0.5) * 2 / _BINS - 0.5
        model.levels = isotonic_levels(np.array([r["n"] for r in bins]), np.array([r["k"] for r in bins]))
    else:
        model.steps = model.levels = np.array([0.0, 1.0])
    return model


def score_quality(documents: DataFrame, labels: DataFrame, learn_from: Column) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of `documents` (doc_id, text).

    `labels` has doc_id and quality (1 good, 0 bad); `learn_from` marks the ids whose labels may be
    learned. Other qualities, null ones and labels of unknown documents teach nothing. Empty and
    null texts are scored like any other; without any usable label every score is 1, so that nothing
    is rejected unseen. Repeated rows, and rows without an id, each get their own result row.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_statistics(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])

    described = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, "doc_id long, statistics array<double>")
    described = stored(described, "text-statistics")
    known = labels.where(learn_from & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    labelled = described.join(known, "doc_id").select(F.xxhash64("doc_id").alias("row_hash"), "statistics", "quality")
    model = fit_quality_model(stored(labelled, "labelled-statistics"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(_matrix(batch)) if model else np.ones(len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return described.mapInArrow(score, "doc_id long, score double")
