import random

import numpy as np
import pytest

from ledgerspark.llm.repeated_passages import remove_repeated_passages
from ledgerspark.llm.suffix_arrays import neighbour_prefixes


def without_repeats(texts, length):
    """Remaining bytes and removed runs of every text, by looking up each string in a dictionary."""
    texts = [(t or "").encode() for t in texts]
    places = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((k, i))
    gone = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for k, i in found if len(found) > 1 else ():
            gone[k][i : i + length] = b"\1" * length
    return [(bytes(c for c, g in zip(t, own, strict=True) if not g), len([r for r in own.split(b"\0") if r])) for t, own in zip(texts, gone, strict=True)]


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(300):
        text = bytes(rng.choice(rng.choice([b"a", b"ab", b"abc\xff", bytes(range(256))])) for _ in range(rng.randint(1, 60)))
        order, shared = neighbour_prefixes(np.frombuffer(text, np.uint8))
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert order.tolist() == expected
        for a, b in zip(expected, expected[1:]):
            same = shared[b]
            assert text[a : a + same] == text[b : b + same] and text[a + same : a + same + 1] != text[b + same : b + same + 1]


@pytest.mark.parametrize("most_alike", [2, 4000])
def test_equals_looking_up_every_string(spark, most_alike):
    rng = random.Random(5)
    words = ["oak", "élan", "river", "stone", "a", "of", "42", "\n"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(n))
    passages = [text(rng.randint(8, 60)) for _ in range(6)]
    texts = [" ".join(rng.choice(passages)[rng.randint(0, 20) :] if rng.random() < 0.4 else text(9) for _ in range(rng.randint(0, 9))) for _ in range(150)]
    texts += [texts[0], None, "", "la " * 300, "x" + "la " * 70]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: r for r in remove_repeated_passages(rows, length=80, most_alike=most_alike).collect()}
    expected = without_repeats(texts, 80)
    assert [(bytes(found[k]["kept"]), found[k]["n_spans"]) for k in range(len(texts))] == expected
    assert all(found[k]["n_bytes"] - found[k]["n_removed"] == len(found[k]["kept"]) for k in found)


def test_odd_and_no_documents(odd_documents, no_documents):
    found = remove_repeated_passages(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert {r["doc_id"] for r in found if r["n_removed"]} == {9}
    assert remove_repeated_passages(no_documents).count() == 0
