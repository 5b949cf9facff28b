import hashlib
import os
import zlib
from collections import Counter

import numpy as np
from test_personal_data import plain_spans
from tokenizers import Tokenizer

from ledgerspark.llm import queries
from ledgerspark.llm.personal_data import KINDS


def test_personal_data_counts_and_checksum(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    texts = {r["doc_id"]: r["text"] or "" for r in queries.read_table(spark, folder, "documents").collect()}
    found = queries.locate_personal_data(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = plain_spans(texts[row["doc_id"]])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in expected)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row["spans"].split(","))
        counts = Counter(k for _, k, _ in expected)
        assert [row[f"n_{kind}"] for kind in KINDS] == [counts[k] for k in range(4)]


def test_token_ids_of_all_documents_in_order(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    expected, start = [], 0
    for row in queries.read_table(spark, folder, "documents").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = queries.store_token_ids(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected
