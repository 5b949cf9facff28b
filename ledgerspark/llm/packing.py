"""Training sequences packed along a space-filling curve.

A text's hashed trigram counts are projected to a few dimensions; its place on a Hilbert curve
through that space is its key. Documents are range-sorted by the key and laid end to end, so that a
sequence holds documents that resemble each other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored
from ledgerspark.llm.token_ids import document_ids, word_tokenizer

_DIMENSIONS = 4
_BITS = 12
_HASHES = 4096
_AT_ONCE = 512
_PIECE = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


def projected(text: str | None, directions: np.ndarray) -> np.ndarray:
    """Coordinates from 0 to 1 of the text's hashed trigrams; texts that share them lie close together."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace") + b"   ", np.uint8).astype(np.uint32)
    mixed = raw[:-2] * np.uint32(0x9E3779B1) + raw[1:-1] * np.uint32(0x85EBCA6B) + raw[2:] * np.uint32(0xC2B2AE35)
    counts = np.sqrt(np.bincount(mixed >> np.uint32(20), minlength=_HASHES))
    return 0.5 + np.arctan(4 * (counts @ directions) / np.linalg.norm(counts)) / np.pi


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points, `bits` per coordinate.

    From the top bit down, every coordinate's bit says whether the curve's lower bits are mirrored
    or swapped there; a Gray code then orders the cells.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            mirrored = (x[axis] >> level) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(mirrored, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def _curve_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    directions = np.random.default_rng(11).normal(size=(_HASHES, _DIMENSIONS))
    for batch in batches:
        points = np.array([projected(text.as_py(), directions) for text in batch["text"]]).reshape(len(batch), _DIMENSIONS)
        keys = hilbert_keys(np.minimum(points * (1 << _BITS), (1 << _BITS) - 1), _BITS)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], pa.array(keys)], ["doc_id", "text", "key"])


def pack_documents(documents: DataFrame, tokenizer_path: str, partitions: int, sequence_tokens: int = 1024) -> DataFrame:
    """Pieces of `documents` (doc_id, text) laid into sequences of at most `sequence_tokens` ids.

    A document is its ids and the end id 0; a null text is empty. Documents follow each other along
    the curve, equal keys by id, and are cut where a sequence is full. What is left at the end of a
    partition goes to sequences whose lengths are powers of two, so no sequence needs padding.
    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset per piece. Repeated
    rows, and rows without an id, are packed like any other.
    """
    placed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_curve_keys, "doc_id long, text string, key long")
    placed = stored(placed, "curve-keys")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        sequence, held = TaskContext.get().partitionId() << 33, []
        room = sequence_tokens

        def emit(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces, strict=True) if pieces else [[]] * len(_PIECE)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list(_PIECE))

        def piece(doc_id: int | None, ids: bytes, start: int, length: int, offset: int) -> tuple:
            return doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), len(ids) // 4, sequence, offset

        for batch in batches:
            for first in range(0, len(batch), _AT_ONCE):
                part, pieces = batch.slice(first, _AT_ONCE), []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), document_ids(tokenizer, part["text"].to_pylist()), strict=True):
                    start, total = 0, len(ids) // 4
                    while start < total:
                        length = min(room, total - start)
                        held.append((doc_id, ids, start, length))
                        start, room = start + length, room - length
                        if not room:
                            offset = 0
                            for own in held:
                                pieces.append(piece(*own, offset))
                                offset += own[3]
                            sequence, held, room = sequence + 1, [], sequence_tokens
                yield emit(pieces)
        pieces, left = [], sequence_tokens - room
        size = 1 << max(left.bit_length() - 1, 0)
        offset = 0
        for doc_id, ids, start, length in held:
            while length:
                taken = min(length, size - offset)
                pieces.append(piece(doc_id, ids, start, taken, offset))
                start, length, offset = start + taken, length - taken, offset + taken
                if offset == size:
                    left -= size
                    sequence, offset, size = sequence + 1, 0, 1 << max(left.bit_length() - 1, 0)
        yield emit(pieces)

    ordered = placed.repartitionByRange(partitions, "key", "doc_id").sortWithinPartitions("key", "doc_id")
    return ordered.mapInArrow(pack, ", ".join(f"{name} {kind}" for name, kind in _PIECE.items()))
