"""Token files, packing and the word-wise tokenizer against plain encoding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerspark.llm.packing import hilbert_keys, pack_documents
from ledgerspark.llm.token_files import read_token_files, write_token_files
from ledgerspark.llm.token_ids import WordTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("remembered", [0, 50, 10_000])
def test_word_wise_ids_equal_plain_ids(plain, remembered):
    draws, pieces = random.Random(3), ["a", "it's", " ", "  ", "\n", "\t", " \n ", " ", " ", "​", "é", "日本", "12", "!?", "\x1c", "x" * 40, "\x85", "🎉"]
    pieces += ["<|endoftext|>", "<|endof"]
    texts = ["".join(draws.choices(pieces, k=draws.randrange(30))) for _ in range(3000)]
    found = WordTokenizer(PATH, remembered).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain(text)[:-1] for text in texts]


@pytest.mark.parametrize("remembered", [0, 5, 40, 10_000])
def test_ids_stay_the_same_over_many_calls(plain, remembered):
    draws, words = random.Random(5), [f"{a}{b}" for a in ("the", "Größe", "x" * 33, "7", "it's\n") for b in ("", "s", ".", "\n\nNew", "  ", "日本")]
    texts = [" ".join(draws.choices(words, k=draws.randrange(12))) for _ in range(400)] + ["", " ", " a", "a ", "  a"]
    tokenizer = WordTokenizer(PATH, remembered)
    found = [ids for start in range(0, len(texts), 30) for ids in tokenizer.encode(texts[start : start + 30])]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain(text)[:-1] for text in texts]
    assert tokenizer.encode([]) == []


def test_added_token_in_a_text_has_its_own_id():
    (ids,) = WordTokenizer(PATH).encode(["one text <|endoftext|> and another"])
    assert np.frombuffer(ids, "<u4").tolist().count(50256) == 1


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, odd_documents, plain, tmp_path):
    folder = str(tmp_path / "ids")
    files = write_token_files(odd_documents, folder, PATH, files=3, frame_bytes=64)
    files = spark.createDataFrame(files.collect(), files.schema)
    found = sorted((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in read_token_files(files, folder).collect())
    expected = [(-1 if r["doc_id"] is None else r["doc_id"], len(plain(r["text"])), crc(plain(r["text"]))) for r in odd_documents.collect()]
    assert found == sorted(expected)
    assert {r["doc_id"] for r in read_token_files(files, folder, wanted=[3, 7, 99]).collect()} == {3, 7}
    places = {r["doc_id"]: r["place"] for r in read_token_files(files, folder).orderBy("doc_id").collect()}
    assert list(places.values()) == sorted(places.values())


def test_damaged_token_file_is_refused(spark, odd_documents, tmp_path):
    folder = tmp_path / "ids"
    files = write_token_files(odd_documents, str(folder), PATH, files=1)
    files = spark.createDataFrame(files.collect(), files.schema)
    path = next(folder.glob("*.ids"))
    data = bytearray(path.read_bytes())
    data[10] ^= 255
    path.write_bytes(data)
    with pytest.raises(Exception, match="damaged"):
        read_token_files(files, str(folder)).collect()


def test_a_document_is_read_without_its_neighbours(spark, odd_documents, plain, tmp_path):
    folder = tmp_path / "ids"
    files = write_token_files(odd_documents.where("doc_id in (3, 6, 8)").distinct(), str(folder), PATH, files=1)
    files = spark.createDataFrame(files.collect(), files.schema)
    path = next(p for p in folder.glob("*.ids") if p.stat().st_size > 100)
    data = bytearray(path.read_bytes())
    data[10] ^= 255
    path.write_bytes(data)
    assert [r["n_tokens"] for r in read_token_files(files, str(folder), wanted=[6]).collect()] == [len(plain("12 34 !? 56"))]


def test_packing_places_every_id_once(odd_documents, plain):
    pieces = pack_documents(odd_documents, PATH, partitions=3, sequence_tokens=64).collect()
    texts = {r["doc_id"]: plain(r["text"]) for r in odd_documents.collect()}
    covered, sequences = {}, {}
    for p in pieces:
        ids = texts[p["doc_id"]]
        assert p["doc_tokens"] == len(ids) and crc(ids[p["start"] : p["start"] + p["length"]]) == p["ids_crc32"]
        covered[p["doc_id"]] = covered.get(p["doc_id"], 0) + p["length"]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert covered == {doc_id: len(ids) * (2 if doc_id == 3 else 1) for doc_id, ids in texts.items()}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_hilbert_keys_visit_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.all(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1)


def test_no_documents_give_no_tokens(spark, no_documents, tmp_path):
    assert pack_documents(no_documents, PATH, partitions=2).count() == 0
    files = write_token_files(no_documents, str(tmp_path / "none"), PATH, files=2)
    files = spark.createDataFrame(files.collect(), files.schema)
    assert read_token_files(files, str(tmp_path / "none")).count() == 0
