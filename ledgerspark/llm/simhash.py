"""Near duplicates by SimHash: fingerprints a few bits apart are linked.

Two fingerprints that differ in at most `radius` bits agree on one of `radius + 1` blocks. For each
block, all distinct fingerprints are rotated so that it leads, and those that share it form a binary
trie over the remaining bits. The trie is joined with itself: pairs of nodes are followed downwards
together, their differing bits add up, and a pair is dropped once it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.staging import stored

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SEED = 42
_KEYS_AT_ONCE = 50_000
_PAIRS_AT_ONCE = 500_000
_COMPARE_DIRECTLY = 64


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """64-bit SimHash of a text's word shingles, repeats included; zero for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return bytes(8)
    size = min(shingle_words, len(words))
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends = (starts + sizes)[size - 1 :]
    shingles = map(joined.__getitem__, map(slice, starts[: len(ends)].tolist(), ends.tolist()))
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), np.uint8)
    return np.packbits(2 * np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64) > len(ends)).tobytes()


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and fingerprint (long) of every row of `documents` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.frombuffer(b"".join(fingerprint(text.as_py() or b"", shingle_words) for text in batch["text"]), ">i8")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.astype(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (range number, position) of the ranges that begin at `starts`."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def trie_pairs(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of keys that share a trie and differ in at most `radius` bits.

    Trie k holds the distinct, ascending `keys[starts[k]:ends[k]]`, which agree above the lowest `bits`
    bits. A node is a range of keys; within it, keys with a clear next bit come first.
    """
    ones = [np.concatenate([[0], np.cumsum(keys >> np.uint64(bit) & np.uint64(1), dtype=np.int64)]) for bit in range(bits)]
    todo = [(bits, np.column_stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        level, pairs = todo.pop()
        if len(pairs) > _PAIRS_AT_ONCE:
            todo += [(level, part) for part in np.array_split(pairs, len(pairs) // _PAIRS_AT_ONCE + 1)]
            continue
        a, a_end, b, b_end, differing = pairs.T
        same, size = a == b, (a_end - a) * (b_end - b)
        pairs = pairs[(size > 0) & (differing <= radius) & ~(same & (size == 1))]
        a, a_end, b, b_end, differing = pairs.T
        small = ((a_end - a) * (b_end - b) <= _COMPARE_DIRECTLY) | (level == 0)
        near = pairs[small]
        owner, place = _ranges(near[:, 0], (near[:, 1] - near[:, 0]) * (near[:, 3] - near[:, 2]))
        width = (near[:, 3] - near[:, 2])[owner]
        first, second = near[owner, 0] + place // np.maximum(width, 1), near[owner, 2] + place % np.maximum(width, 1)
        close = (first < second) & (np.bitwise_count(keys[first] ^ keys[second]) <= radius)
        yield first[close], second[close]
        pairs = pairs[~small]
        if not len(pairs):
            continue
        a, a_end, b, b_end, differing = pairs.T
        level -= 1
        a_mid = a_end - ones[level][a_end] + ones[level][a]
        b_mid = b_end - ones[level][b_end] + ones[level][b]
        crossed = a != b
        todo.append((level, np.concatenate([
            np.column_stack([a, a_mid, b, b_mid, differing]),
            np.column_stack([a_mid, a_end, b_mid, b_end, differing]),
            np.column_stack([a, a_mid, b_mid, b_end, differing + 1]),
            np.column_stack([a_mid, a_end, b, b_mid, differing + 1])[crossed],
        ])))


def _join_roots(parent: np.ndarray, first: np.ndarray, second: np.ndarray) -> None:
    """Union the sets of each pair in place; afterwards every entry points at its set's smallest position."""
    while len(first):
        first, second = parent[first], parent[second]
        apart = first != second
        first, second = first[apart], second[apart]
        np.minimum.at(parent, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(shorter := parent[parent], parent):
            parent[:] = shorter


def near_fingerprints(nodes: DataFrame, radius: int, largest_trie: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `radius` bits apart.

    `nodes` has distinct fingerprints and a node number for each. Every task returns a spanning forest
    of the links it found, never all pairs of a group. A trie with more than `largest_trie`
    fingerprints is divided: its next 4 or 8 bits name subtrees, and each pair of subtrees close enough
    to hold links is joined on its own.
    """
    blocks, bits = radius + 1, 64 - 64 // (radius + 1)
    turns = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    turned = nodes.select("node", "fingerprint", turns.alias("block")).withColumn("shift", F.col("block") * (64 // blocks))
    key = F.expr("shiftleft(fingerprint, shift) | if(shift = 0, 0L, shiftrightunsigned(fingerprint, 64 - shift))")
    turned = turned.select("node", key.alias("key"), F.expr(f"block * {1 << (64 - bits)}L").alias("base")).withColumn("trie", F.col("base") + F.shiftrightunsigned("key", bits))
    sizes = turned.groupBy("trie").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > largest_trie)
    split = F.when(F.col("n").isNull(), 0).when(F.col("n") <= 8 * largest_trie, 4).otherwise(8)
    # At most one row per leading block value: a fixed bound, whatever the number of fingerprints.
    turned = turned.join(F.broadcast(sizes), "trie", "left").withColumn("split", split)
    child = F.expr(f"if(split = 0, 0, shiftrightunsigned(key, {bits} - split) & (shiftleft(1, split) - 1))").cast("int")
    turned = turned.withColumn("child", child)
    partner = F.explode(F.expr(f"filter(sequence(0, shiftleft(1, split) - 1), x -> bit_count(x ^ child) <= {radius})"))
    turned = turned.select("node", "key", "trie", "child", partner.alias("partner"))
    turned = turned.select("node", "key", "trie", F.expr("least(child, partner) * 256 + greatest(child, partner)").alias("part"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def forest(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.concatenate([[True], np.any(rows[1:, 2:] != rows[:-1, 2:], axis=1)])) if len(rows) else np.empty(0, np.int64)
            ends = np.append(starts[1:], len(rows))[: len(starts)]
            keys = np.ascontiguousarray(rows[:, 1]).view(np.uint64)
            parent = np.arange(len(rows))
            for first, second in trie_pairs(keys, starts, ends, bits, radius):
                _join_roots(parent, first, second)
            tied = np.flatnonzero(parent != np.arange(len(rows)))
            return pa.RecordBatch.from_arrays([pa.array(rows[tied, 0]), pa.array(rows[parent[tied], 0])], ["a", "b"])

        for batch in batches:
            held.append(np.column_stack([batch[name].to_numpy() for name in ("node", "key", "trie", "part")]))
            if sum(map(len, held)) > _KEYS_AT_ONCE:
                rows = np.concatenate(held)
                whole = np.flatnonzero(np.any(rows[:, 2:] != rows[-1, 2:], axis=1))
                cut = whole[-1] + 1 if len(whole) else 0
                held = [rows[cut:]]
                if cut:
                    yield forest(rows[:cut])
        yield forest(np.concatenate(held or [np.empty((0, 4), np.int64)]))

    return turned.repartition("trie", "part").sortWithinPartitions("trie", "part", "key").mapInArrow(link, "a long, b long")


def find_near_duplicates(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `documents` (doc_id, text).

    Words are split at ASCII white space after A-Z is lower-cased. component_id is the smallest id that a
    document reaches over links of at most `radius` differing bits, itself included. A null text counts
    as empty, and texts without words share the fingerprint 0. A row without an id gets the component of
    its fingerprint, null if no row with an id shares it.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct-fingerprints")
    components = connected_components(near_fingerprints(nodes, radius))
    resolved = nodes.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(stored(resolved, "fingerprint-components"), "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
