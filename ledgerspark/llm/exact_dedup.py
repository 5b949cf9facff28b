"""Exact duplicates, found through an extendible-hash index on shared files.

1. Every task collapses the copies it sees itself and writes one entry per distinct text (its
   first copy) to the index, with a 64-bit key and the text.
2. A directory maps the leading key bits to buckets. It starts at the depth that the volume
   suggests; while a bucket is overfull, the directory doubles and that bucket alone is split.
3. Owner tasks read one or more buckets each, in key order. Entries with the same key are
   chained and told apart by comparing their bytes.
Because copies are collapsed before anything is shuffled, a text that makes up a third of all
rows costs each owner one entry per writing task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored

_TO_SPACE = bytes(32 if 9 <= c <= 13 else c for c in range(256))
_COMPARED_BYTES = 64 << 20


def single_spaced(text: bytes) -> bytes:
    """The text with every run of ASCII white space replaced by one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def _collapse_own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document; only the first copy of a text in this task carries the text."""
    row = TaskContext.get().partitionId() << 33
    seen: dict[bytes, list[tuple[bytes, int]]] = {}
    held = 0
    for batch in batches:
        found = []
        for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = single_spaced(raw.as_py() or b"")
            digest = hashlib.sha256(text).digest()
            chain = seen.setdefault(digest, [])
            entry = next((first for own, first in chain if own == text), None)
            new = entry is None
            if new:
                entry = row
                chain.append((text, row))
                held += len(text) + 200
            found.append((row, doc_id, entry, digest.hex(), int.from_bytes(digest[:8], "big", signed=True), len(text), text if new else None))
            row += 1
            if held > _COMPARED_BYTES:
                seen, held = {}, 0
        columns = zip(*found, strict=True) if found else [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["row", "doc_id", "entry", "text_sha256", "key", "size", "text"])


def _slot(key: Column | str, depth: int) -> Column:
    """Leading `depth` bits of the key: its place in the directory."""
    return F.shiftrightunsigned(key, 64 - depth).cast("int") if depth else F.lit(0)


@dataclass(frozen=True)
class Directory:
    """Leads every key to its bucket.

    It starts with one bucket for each value of the key's leading `depth` bits. Each doubling looks at
    one more bit, and `splits` names the buckets it divided, with the new bucket that takes the keys in
    which that bit is set. Slots of undivided buckets are not listed, so the directory stays small
    however many buckets there are.
    """

    depth: int
    splits: tuple[dict[int, int], ...] = ()

    @property
    def buckets(self) -> int:
        return (1 << self.depth) + sum(map(len, self.splits))

    def bucket(self, key: str) -> Column:
        found = _slot(key, self.depth)
        for level, upper in enumerate(self.splits):
            is_upper = F.shiftrightunsigned(key, 63 - self.depth - level).bitwiseAND(F.lit(1)) == 1
            new = F.element_at(F.create_map(*[F.lit(n) for pair in upper.items() for n in pair]), found)
            found = F.coalesce(F.when(is_upper, new), found)
        return found


def grow_directory(entries: DataFrame, bucket_bytes: int, most_splits: int = 4) -> Directory:
    """Double the directory until no bucket is overfull.

    It stops after `most_splits` doublings: by then only a key with very many copies can still
    overfill a bucket, and more bits would not divide it. Owners read buckets in order and keep one
    chain in memory, so such a bucket is only longer, not too large.
    """
    volume = entries.agg(F.sum("size").alias("size")).first()["size"] or 0
    directory = Directory((volume // bucket_bytes).bit_length())
    for _ in range(most_splits):
        sizes = entries.groupBy(directory.bucket("key").alias("bucket")).agg(F.sum("size").alias("size"), (F.min("key") != F.max("key")).alias("divisible"))
        overfull = [r["bucket"] for r in sizes.where((F.col("size") > 2 * bucket_bytes) & F.col("divisible")).collect()]
        if not overfull:
            break
        upper = {bucket: directory.buckets + k for k, bucket in enumerate(sorted(overfull))}
        directory = Directory(directory.depth, (*directory.splits, upper))
    return directory


def _chain_equal_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries arrive in key order; each is given the first entry with the same bytes."""
    key, chain = None, []
    for batch in batches:
        firsts = []
        for own_key, entry, text in zip(batch["key"].to_pylist(), batch["entry"].to_pylist(), batch["text"], strict=True):
            if own_key != key:
                key, chain = own_key, []
            text = text.as_py()
            first = next((f for own, f in chain if own == text), None)
            if first is None:
                first = entry
                chain.append((text, entry))
            firsts.append(first)
        yield pa.RecordBatch.from_arrays([batch["entry"], pa.array(firsts, pa.int64())], ["entry", "first"])


def find_exact_copies(documents: DataFrame, bucket_bytes: int = 64 << 20, most_owners: int = 20_000) -> DataFrame:
    """Every row of `documents` (doc_id, text) with the copy that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Texts are equal when they are
    identical after each run of ASCII white space becomes one space; null counts as empty. The row
    with the smallest id stays; rows without an id come last, and of rows that repeat an id only
    one stays, so exactly one row per text has `kept` true. However many buckets the index has, at most
    `most_owners` tasks read them.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = stored(rows.mapInArrow(_collapse_own_copies, "row long, doc_id long, entry long, text_sha256 string, key long, size long, text binary"), "text-index")
    entries = rows.where("text is not null")
    directory = grow_directory(entries, bucket_bytes)
    owners = min(directory.buckets, most_owners)
    owner = F.pmod(directory.bucket("key"), F.lit(owners))
    owned = entries.select("key", "entry", "text").repartitionById(owners, owner).sortWithinPartitions("key", "entry")
    same = stored(owned.mapInArrow(_chain_equal_keys, "entry long, first long"), "equal-entries")

    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    own = rows.groupBy("entry").agg(F.min(order).alias("keep"), F.count(F.lit(1)).alias("n")).join(same, "entry")
    groups = own.groupBy("first").agg(F.min("keep").alias("keep"), F.sum("n").alias("group_size"))
    kept = stored(same.join(groups, "first").select("entry", "keep", "group_size"), "kept-copies")
    return rows.select("row", "doc_id", "entry", "text_sha256").join(kept, "entry").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256"
    )
