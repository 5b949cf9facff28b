"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every string of the given length owns an anchor: the short byte sequence within it whose hash is
smallest. Equal strings own equal anchors, so all occurrences of a string meet where its anchor's hash
is dealt to, and no text whose anchors are unique is moved at all.

1. Neighbouring strings with the same anchor form one stretch. Stretches are counted by hashes of
   their anchor and content, so thousands of copies become one row before anything is shuffled.
2. One example of each stretch that shares its anchor with different ones goes to the shard of that
   anchor. A suffix array of the shard, made by induced sorting, and its common prefixes show which
   strings occur twice.
3. An anchor with very many different stretches (a passage quoted in countless places) would make one
   shard too large. Its strings are counted one by one instead, which Spark spreads over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored
from ledgerspark.llm.suffix_arrays import neighbour_prefixes

_SCANNED_AT_ONCE = 1 << 20
_SHARD_BYTES = 4 << 20
_PLACE_BITS = np.uint64(24)
#: Never part of UTF-8 text, so no string of a text reaches over it.
_BETWEEN = b"\xff"
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SCANNED_AT_ONCE * 2), _powers(pow(_BASE, -1, 1 << 64), _SCANNED_AT_ONCE * 2)


def string_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the `length` bytes from every position on."""
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _UP[: len(text)], dtype=np.uint64))
    mixed = (sums[length:] - sums[:-length]) * _DOWN[: len(text) - length + 1]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the `width` values from every position on."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1 : len(values)])


def stretches(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor hash of every stretch of `text`.

    `ends` holds for every position where its document ends; strings do not reach over it.
    """
    short = length // 8
    hashes = string_hashes(text, short)
    ranked = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_least_in_window(ranked, length - short + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
    whole = np.arange(len(anchors)) + length <= ends[: len(anchors)]
    strings = np.flatnonzero(whole)
    if not len(strings):
        return strings, strings, strings
    new = np.append(True, (np.diff(anchors[strings]) != 0) | (np.diff(strings) != 1))
    firsts = np.flatnonzero(new)
    return strings[firsts], np.diff(firsts, append=len(strings)), hashes[anchors[strings[firsts]]].view(np.int64)


def _keep_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row, compressor = TaskContext.get().partitionId() << 33, zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = pa.array([compressor.compress(text.as_py() or b"") for text in batch["text"]], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(range(row, row + len(batch)), pa.int64()), batch["doc_id"], texts], ["row", "doc_id", "text"])
        row += len(batch)


def _batch(rows: list[tuple], names: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names.split())


def _find_stretches(length: int):
    def scan(pieces: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(text) for _, _, text in pieces])
        joined = b"".join(text for _, _, text in pieces)
        ends = np.cumsum(sizes)
        first, count, anchor = stretches(np.frombuffer(joined, np.uint8), np.repeat(ends, sizes), length)
        piece = np.searchsorted(ends, first, side="right")
        rows, offsets = np.array([row for row, _, _ in pieces]), np.array([offset for _, offset, _ in pieces])
        content = [hashlib.blake2b(joined[a:b], digest_size=8).digest() for a, b in zip(first.tolist(), (first + count + length - 1).tolist(), strict=True)]
        columns = [rows[piece], first - (ends - sizes)[piece] + offsets[piece], count, anchor, np.frombuffer(b"".join(content), np.int64)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["row", "first", "count", "anchor", "content"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, held = [], 0
        for batch in batches:
            for row, packed in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                text = zstandard.decompress(packed.as_py())
                for offset in range(0, len(text) - length + 1, _SCANNED_AT_ONCE):
                    pieces.append((row, offset, text[offset : offset + _SCANNED_AT_ONCE + length - 1]))
                    held += len(pieces[-1][2])
                    if held > _SCANNED_AT_ONCE // 2:
                        yield from map(scan, [pieces] if held < 1.5 * _SCANNED_AT_ONCE else [pieces[:-1], pieces[-1:]] if pieces[:-1] else [pieces])
                        pieces, held = [], 0
        if pieces:
            yield scan(pieces)

    return find


def _cut_examples(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, wanted in zip(batch["text"], batch["wanted"], strict=True):
                text = zstandard.decompress(packed.as_py())
                rows = [(w["anchor"], w["content"], text[w["first"] : w["first"] + w["count"] + length - 1]) for w in wanted.as_py()]
                yield _batch(rows, "anchor content text", [pa.int64(), pa.int64(), pa.binary()])

    return cut


def _repeats_in_shard(rows: list[tuple[int, int, bytes]], length: int) -> pa.RecordBatch:
    """anchor, content, from and to of every run of strings in `rows` that occur twice among them."""
    text = np.frombuffer(_BETWEEN.join([r[2] for r in rows]) + _BETWEEN, np.uint8)
    sizes = np.array([len(r[2]) + 1 for r in rows])
    ends = np.cumsum(sizes)
    order, shared = neighbour_prefixes(text)
    whole = np.arange(len(text)) + length < np.repeat(ends, sizes)
    like_previous = shared[order] >= length
    twice = np.zeros(len(text), dtype=bool)
    twice[order] = like_previous | np.append(like_previous[1:], False)
    edges = np.diff((twice & whole).astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    own = np.searchsorted(ends, first, side="right")
    starts = (ends - sizes)[own]
    keys = np.array([r[:2] for r in rows], dtype=np.int64)[own]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (keys[:, 0], keys[:, 1], first - starts, last - starts)], ["anchor", "content", "from", "to"])


def _sort_shards(length: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last = [], 0, None
        for batch in batches:
            for row in zip(batch["anchor"].to_pylist(), batch["content"].to_pylist(), batch["text"].to_pylist(), strict=True):
                if held > _SHARD_BYTES and row[0] != last:
                    yield _repeats_in_shard(rows, length)
                    rows, held = [], 0
                rows.append(row)
                held, last = held + len(row[2]), row[0]
        if rows:
            yield _repeats_in_shard(rows, length)

    return sort


def _single_strings(length: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, content, text in zip(batch["anchor"].to_pylist(), batch["content"].to_pylist(), batch["text"], strict=True):
                strings = string_hashes(np.frombuffer(text.as_py(), np.uint8), length).view(np.int64)
                columns = [np.full(len(strings), anchor), np.full(len(strings), content), np.arange(len(strings)), strings]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "content", "place", "string"])

    return split


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, packed, runs in zip(batch["doc_id"].to_pylist(), batch["text"], batch["runs"], strict=True):
            text, kept, end, spans = zstandard.decompress(packed.as_py()), [], 0, 0
            for run in sorted((r["from"], r["to"]) for r in runs.as_py() or ()):
                if run[0] > end or not spans:
                    kept.append(text[end : run[0]])
                    spans += 1
                end = max(end, run[1])
            left = b"".join([*kept, text[end:]])
            rows.append((doc_id, left, len(text), len(text) - len(left), spans))
        yield _batch(rows, "doc_id kept n_bytes n_removed n_spans", [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])


def remove_repeated_passages(documents: DataFrame, length: int = 400, most_alike: int = 4000) -> DataFrame:
    """`documents` (doc_id, text) without the bytes of every `length`-byte string that also starts elsewhere.

    Strings are judged on the texts as given and lie within one document; the other occurrence may be
    in the same one and may overlap. Returns doc_id, kept (the bytes that are left), n_bytes, n_removed
    and n_spans (removed runs). A null text is empty; repeated rows are repeats of each other. An anchor
    with over `most_alike` different stretches has its strings counted one by one; results are the same.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = stored(texts.mapInArrow(_keep_texts, "row long, doc_id long, text binary"), "packed-texts")
    found = stored(texts.select("row", "text").mapInArrow(_find_stretches(length), "row long, first long, count long, anchor long, content long"), "stretches")

    anchors = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1")
    # Reading the anchors back lets Spark split a frequent one's rows in the join.
    shared = stored(found.join(stored(anchors.select("anchor", "mixed"), "anchors"), "anchor"), "shared-anchors")
    mixed = shared.where("mixed").groupBy("anchor", "content").agg(F.min(F.struct("row", "first", "count")).alias("example"), F.count(F.lit(1)).alias("n"))
    mixed = stored(mixed, "unlike-stretches")

    wanted = mixed.groupBy("example.row").agg(F.collect_list(F.struct("anchor", "content", "example.first", "example.count")).alias("wanted"))
    examples = texts.join(wanted, "row").select("text", "wanted").mapInArrow(_cut_examples(length), "anchor long, content long, text binary")
    crowded = mixed.groupBy("anchor").agg(F.count(F.lit(1)).alias("stretches")).where(F.col("stretches") > most_alike).select("anchor", F.lit(True).alias("crowded"))
    examples = stored(examples.join(stored(crowded, "crowded-anchors"), "anchor", "left"), "examples")

    runs = "anchor long, content long, from long, to long"
    sharded = examples.where("crowded is null").select("anchor", "content", "text").repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(_sort_shards(length), runs)
    single = examples.where("crowded").select("anchor", "content", "text").mapInArrow(_single_strings(length), "anchor long, content long, place long, string long")
    twice = single.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    by_place = Window.partitionBy("anchor", "content").orderBy("place")
    counted = single.join(twice, ["anchor", "string"]).withColumn("run", F.col("place") - F.row_number().over(by_place))
    counted = counted.groupBy("anchor", "content", "run").agg(F.min("place").alias("from"), F.max("place").alias("to")).drop("run")
    repeated = stored(sharded.unionByName(counted), "repeated-strings")

    copied = mixed.where("n > 1").select("anchor", "content", F.lit(0).alias("from"), (F.col("example.count") - 1).alias("to"))
    partial = shared.where("mixed").join(repeated.unionByName(copied), ["anchor", "content"]).select("row", "first", "from", "to")
    covered = partial.unionByName(shared.where("not mixed").select("row", "first", F.lit(0).alias("from"), (F.col("count") - 1).alias("to")))
    covered = covered.select("row", F.struct((F.col("first") + F.col("from")).alias("from"), (F.col("first") + F.col("to") + length).alias("to")).alias("run"))
    covered = covered.groupBy("row").agg(F.collect_list("run").alias("runs"))
    return texts.join(covered, "row", "left").select("doc_id", "text", "runs").mapInArrow(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
