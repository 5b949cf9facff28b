"""Token-id files from which single documents can be read.

A file holds zstandard frames, each compressed on its own and by default with a single document, then a
table of the documents and one of the frames, then a fixed-size tail. All integers are little-endian:

    frame         zstandard data of the ids, 4 bytes each, documents one after the other
    documents     per document: id (8 bytes), frame number (4), first id in the frame (4), ids (4)
    frames        per frame: position (8), compressed length (4), crc32 of the compressed bytes (4)
    tail          documents (8), frames (8), crc32 of both tables (4), the letters TIDS

A reader loads the tail and tables, then only the frames that hold the requested documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.token_ids import document_ids, word_tokenizer

_DOCUMENT = np.dtype([("doc_id", "<i8"), ("frame", "<u4"), ("first", "<u4"), ("length", "<u4")])
_FRAME = np.dtype([("position", "<u8"), ("length", "<u4"), ("crc", "<u4")])
_TAIL = np.dtype([("documents", "<u8"), ("frames", "<u8"), ("crc", "<u4"), ("mark", "S4")])
_MARK = b"TIDS"
_ENCODE_AT_ONCE = 512
_READ_AT_ONCE = 1 << 20


class TokenFileWriter:
    """Writes one file; `frame_bytes` is the least size of a frame before compression."""

    def __init__(self, out: pa.NativeFile, frame_bytes: int) -> None:
        self._out, self._frame_bytes = out, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._documents: list[tuple[int, int, int, int]] = []
        self._frames: list[tuple[int, int, int]] = []
        self._open, self._held, self._position = [], 0, 0

    def add(self, doc_id: int, ids: bytes) -> None:
        self._documents.append((doc_id, len(self._frames), self._held // 4, len(ids) // 4))
        self._open.append(ids)
        self._held += len(ids)
        if self._held >= self._frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        data = self._compressor.compress(b"".join(self._open))
        self._frames.append((self._position, len(data), zlib.crc32(data)))
        self._out.write(data)
        self._open, self._held, self._position = [], 0, self._position + len(data)

    def finish(self) -> int:
        """Write the tables and return the number of ids in the file."""
        if self._open:
            self._end_frame()
        tables = np.array(self._documents, _DOCUMENT).tobytes() + np.array(self._frames, _FRAME).tobytes()
        self._out.write(tables + np.array([(len(self._documents), len(self._frames), zlib.crc32(tables), _MARK)], _TAIL).tobytes())
        return sum(length for *_, length in self._documents)


def read_token_file(source: pa.NativeFile, wanted: Collection[int] | None = None) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, ids of the file before it, its ids) in file order, for all or only `wanted` documents."""
    size = source.size()
    (documents, frames, crc, mark) = np.frombuffer(source.read_at(_TAIL.itemsize, size - _TAIL.itemsize), _TAIL)[0].tolist()
    length = documents * _DOCUMENT.itemsize + frames * _FRAME.itemsize
    tables = source.read_at(length, size - _TAIL.itemsize - length)
    if mark != _MARK or zlib.crc32(tables) != crc:
        raise ValueError("the token file's tables are damaged")
    rows = np.frombuffer(tables, _DOCUMENT, documents)
    frame_rows = np.frombuffer(tables, _FRAME, frames, documents * _DOCUMENT.itemsize)
    starts = np.cumsum(rows["length"], dtype=np.int64) - rows["length"]
    if wanted is not None:
        chosen = np.isin(rows["doc_id"], np.fromiter(wanted, np.int64))
        rows, starts = rows[chosen], starts[chosen]
    decompressor, loaded, ids = zstandard.ZstdDecompressor(), -1, np.empty(0, "<u4")
    ahead, held_from, held = _READ_AT_ONCE if wanted is None else 0, 0, b""
    for (doc_id, frame, first, count), start in zip(rows.tolist(), starts.tolist(), strict=True):
        if frame != loaded:
            position, packed, frame_crc = frame_rows[frame].tolist()
            if position + packed > held_from + len(held) or position < held_from:
                held_from, held = position, source.read_at(max(packed, ahead), position)
            data = held[position - held_from : position - held_from + packed]
            if zlib.crc32(data) != frame_crc:
                raise ValueError(f"frame {frame} of the token file is damaged")
            ids, loaded = np.frombuffer(decompressor.decompress(data), "<u4"), frame
        yield doc_id, start, ids[first : first + count]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, files: int, frame_bytes: int = 0) -> DataFrame:
    """Write the ids of `documents` (doc_id, text) to about `files` files in ascending id order.

    Every document is a frame of its own unless `frame_bytes` asks for larger ones, which take less room.
    `folder` is a new folder that all executors reach, as a path or URI. A null text is empty; rows
    without an id have no place in the order and come first, as id -1. A file gets its final name only
    when it is complete, so a task that runs again leaves no half-written file. Returns file, place and
    n_ids per file; `place` orders the files.
    """
    target, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    target.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        tokenizer = word_tokenizer(tokenizer_path)
        name = f"{path}/part-{task.partitionId():06d}"
        with store.open_output_stream(f"{name}.{task.taskAttemptId()}.open") as out:
            writer = TokenFileWriter(out, frame_bytes)
            for batch in batches:
                for start in range(0, len(batch), _ENCODE_AT_ONCE):
                    part = batch.slice(start, _ENCODE_AT_ONCE)
                    for doc_id, ids in zip(part["doc_id"].to_pylist(), document_ids(tokenizer, part["text"].to_pylist()), strict=True):
                        writer.add(doc_id, ids)
            total = writer.finish()
        store.move(f"{name}.{task.taskAttemptId()}.open", f"{name}.ids")
        yield pa.RecordBatch.from_pylist([{"file": f"part-{task.partitionId():06d}.ids", "place": task.partitionId(), "n_ids": total}])

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"), "text")
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "file string, place long, n_ids long")


def read_token_files(files: DataFrame, folder: str, wanted: Collection[int] | None = None) -> DataFrame:
    """doc_id, file_start (ids of its file before it), place, n_tokens and ids_crc32 per document.

    `files` is what `write_token_files` returned; files are read in parallel.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        for batch in batches:
            for file, place in zip(batch["file"].to_pylist(), batch["place"].to_pylist(), strict=True):
                with store.open_input_file(f"{path}/{file}") as source:
                    found = [(doc_id, start, place, len(ids), zlib.crc32(ids.tobytes())) for doc_id, start, ids in read_token_file(source, wanted)]
                names = ["doc_id", "file_start", "place", "n_tokens", "ids_crc32"]
                columns = zip(*found, strict=True) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return files.select("file", "place").mapInArrow(read, "doc_id long, file_start long, place long, n_tokens long, ids_crc32 long")
