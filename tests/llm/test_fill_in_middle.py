"""Fill-in-the-middle examples against plain string slicing, and their exact way back."""

import hashlib
import random
import re

import pytest

from ledgerspark.llm.fill_in_middle import example_digests, fill_in_middle, frame_texts, original_text, output_parts


def plain_example(doc_id, text, seed):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    first, second = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if draws[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_examples_equal_plain_slicing(spark, frame_bytes):
    draws = random.Random(3)
    texts = ["".join(draws.choices(["a", "é", "🎉", "\n", "\n\n", "bc", "<P", ">"], k=draws.randrange(40))) for _ in range(500)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    examples = fill_in_middle(frame_texts(documents, frame_bytes)).collect()
    assert len(examples) == len(texts)
    for row in examples:
        example = b"".join(output_parts(row["output"])).decode()
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], example) == plain_example(row["doc_id"], texts[row["doc_id"]], 7)
        assert b"".join(original_text(example.encode(), row["form"])).decode() == texts[row["doc_id"]]


def test_shares_and_seeds(spark):
    framed = frame_texts(spark.range(400).selectExpr("id as doc_id", r"repeat('line\n', 20) as text"))
    forms = {seed: [row["form"] for row in fill_in_middle(framed, seed, 50, 0).orderBy("doc_id").collect()] for seed in (1, 2)}
    assert forms[1] != forms[2] and set(forms[1]) == {"plain", "psm"} and 150 < forms[1].count("psm") < 250


def test_odd_documents(odd_documents, no_documents):
    found = example_digests(fill_in_middle(frame_texts(odd_documents.withColumn("form", odd_documents.text)))).collect()
    texts = sorted(hashlib.sha256((row["text"] or "").encode()).hexdigest() for row in odd_documents.collect())
    assert sorted(row["restored_sha256"] for row in found) == texts
    assert example_digests(fill_in_middle(frame_texts(no_documents))).count() == 0
