"""Fill-in-the-middle examples: documents cut at two lines and put together in another order.

Texts are stored as frames that zstandard can decompress one by one, each with the lines and code points up
to its end. The cuts are chosen from these counts; only the frames that hold a cut are decompressed, and all
others go to the example as they are. A corpus stored once gives new examples for every seed.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in each form, and the mark before each.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_ANY_MARK = re.compile(b"|".join(FORMS["psm"]))
#: lines and chars count line ends and code points from the text's start to the frame's end.
FRAMED = "doc_id long, marked boolean, units long, size long, frames array<struct<data:binary,size:long,lines:long,chars:long>>"
_FRAME = pa.struct([("data", pa.binary()), ("size", pa.int64()), ("lines", pa.int64()), ("chars", pa.int64())])
_EXAMPLE = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def code_points(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def frame_texts(documents: DataFrame, frame_bytes: int = 1 << 16) -> DataFrame:
    """`documents` (doc_id, text) as frames of up to `frame_bytes`, with the number of lines (`units`).

    The last line may lack its line end. `marked` tells whether the text holds one of the marks that
    examples are built with. A null text is empty and has no frames.
    """

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or b""
                frames, lines, chars = [], 0, 0
                for start in range(0, len(text), frame_bytes):
                    part = text[start : start + frame_bytes]
                    lines, chars = lines + part.count(b"\n"), chars + code_points(part)
                    frames.append({"data": compressor.compress(part), "size": len(part), "lines": lines, "chars": chars})
                units = lines + (text[-1:] not in (b"", b"\n"))
                rows.append((doc_id, any(mark in text for mark in FORMS["psm"]), units, len(text), frames))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(_FRAME)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "marked", "units", "size", "frames"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(frame, FRAMED)


class _Frames:
    """The frames of one text, which can be cut at a line without decompressing the others."""

    def __init__(self, frames: list[dict], units: int) -> None:
        self._frames, self._units = frames, units
        self._pack, self._unpack = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()

    def place(self, lines: int) -> tuple[int, int, int]:
        """Frame, byte in it and code points of the text before the end of line number `lines`."""
        if lines == 0:
            return 0, 0, 0
        if lines == self._units:
            return len(self._frames), 0, self._frames[-1]["chars"]
        at = bisect_left(self._frames, lines, key=lambda frame: frame["lines"])
        before = self._frames[at - 1] if at else {"lines": 0, "chars": 0}
        text = self._unpack.decompress(self._frames[at]["data"])
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10)
        end = int(ends[lines - before["lines"] - 1]) + 1
        return at, end, before["chars"] + code_points(text[:end])

    def between(self, first: tuple[int, int, int], last: tuple[int, int, int]) -> bytes:
        """Frames of the text between two places; only cut frames are compressed anew."""
        found, at = [], first[0]
        while at < last[0] or (at == last[0] and last[1]):
            start, end = first[1] if at == first[0] else 0, last[1] if at == last[0] else self._frames[at]["size"]
            data = self._frames[at]["data"]
            if end - start < self._frames[at]["size"]:
                data = self._pack.compress(self._unpack.decompress(data)[start:end])
            found.append(data)
            at += 1
        return b"".join(found)


def fill_in_middle(framed: DataFrame, seed: int = 7, transformed_percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """An example for every text of `framed` (see `frame_texts`).

    Two cuts between lines, drawn from a hash of `seed` and the document's id, part a text into prefix,
    middle and suffix. `form` says how they follow each other in `output`: psm (prefix, suffix, middle) or
    spm (suffix, prefix, middle), each behind its mark; or plain, the text as it is, for empty texts, texts
    that hold a mark, and those beyond `transformed_percent`. `output` is a zstandard stream of the
    example (see `output_parts`). Returns also n (lines), prefix_chars and middle_chars (null if plain).
    Repeated rows give the same example; rows without an id are drawn as if it were empty text.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = {mark: zstandard.ZstdCompressor().compress(mark) for mark in FORMS["psm"]}
        for batch in batches:
            rows = []
            for doc_id, marked, units, frames in zip(*(batch[c].to_pylist() for c in ("doc_id", "marked", "units", "frames")), strict=True):
                digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
                draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
                if not units or marked or draws[2] % 100 >= transformed_percent:
                    rows.append((doc_id, units, "plain", None, None, b"".join(frame["data"] for frame in frames)))
                    continue
                form = "spm" if draws[3] % 100 < suffix_first_percent else "psm"
                text = _Frames(frames, units)
                cuts = [0, *sorted(draw % (units + 1) for draw in draws[:2]), units]
                start, first, second, end = map(text.place, cuts)
                parts = {PREFIX: text.between(start, first), MIDDLE: text.between(first, second), SUFFIX: text.between(second, end)}
                output = b"".join(marks[mark] + parts[mark] for mark in FORMS[form])
                rows.append((doc_id, units, form, first[2], second[2] - first[2], output))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return framed.select("doc_id", "marked", "units", "frames").mapInArrow(rearrange, _EXAMPLE)


def output_parts(output: bytes) -> Iterator[bytes]:
    """The bytes of an example in order, a part at a time."""
    with zstandard.ZstdDecompressor().stream_reader(output, read_across_frames=True) as source:
        while part := source.read(1 << 16):
            yield part


def original_text(example: bytes, form: str) -> list[bytes]:
    """Prefix, middle and suffix of the text that an example was made from."""
    if form == "plain":
        return [example]
    parts = dict(zip(FORMS[form], _ANY_MARK.split(example)[1:], strict=True))
    return [parts[PREFIX], parts[MIDDLE], parts[SUFFIX]]


def example_digests(examples: DataFrame) -> DataFrame:
    """`examples` with the sha256 of each output and of the text rebuilt from it, instead of the output."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for output, form in zip(batch["output"], batch["form"].to_pylist(), strict=True):
                example, whole = hashlib.sha256(), []
                for part in output_parts(output.as_py()):
                    example.update(part)
                    whole.append(part)
                restored = hashlib.sha256()
                for part in original_text(b"".join(whole), form):
                    restored.update(part)
                digests.append((example.hexdigest(), restored.hexdigest()))
            columns = zip(*digests, strict=True) if digests else [[]] * 2
            kept = batch.select([name for name in batch.schema.names if name != "output"])
            for name, column in zip(("output_sha256", "restored_sha256"), columns, strict=True):
                kept = kept.append_column(name, pa.array(column, pa.string()))
            yield kept

    schema = _EXAMPLE.replace("output binary", "output_sha256 string, restored_sha256 string")
    return examples.mapInArrow(describe, schema)
