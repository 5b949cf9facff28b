"""Spelling variants against a comparison of all words with all others."""

import random
import re
from collections import Counter

from ledgerspark.llm.spelling_variants import count_words, group_spelling_variants


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain_groups(counts):
    near = {word: [other for other in counts if one_letter_apart(word, other)] for word in counts}
    best = {word: min(others, key=lambda other: (-counts[other], other)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 2 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(word, form.get(word), root(word), n, len(near[word]), counts.get(form.get(word))) for word, n in counts.items()}


def test_groups_equal_comparing_all_words(spark):
    draws = random.Random(4)
    # Few letters, so that pairs of letters repeat within words and most words have neighbours.
    words = {"".join(draws.choices("abé", k=draws.randint(5, 8))) for _ in range(500)} | {"aaaaa", "aaaaaa", "aaaaaaa", "àaaaa"}
    counts = {word: draws.choice([3, 5, 5, 12, 30, 100]) for word in words}
    found = group_spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in found.collect()} == plain_groups(counts)


def test_words_are_counted_in_whole_texts(spark, odd_documents, no_documents):
    texts = [row["text"] or "" for row in odd_documents.collect()]
    plain = Counter(word for text in texts for word in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in text)))
    found = {row["word"]: row["n"] for row in count_words(odd_documents, 4, 2).collect()}
    assert found == {word: n for word, n in plain.items() if len(word) >= 4 and n >= 2} and found["long"] == 60_000
    assert group_spelling_variants(count_words(no_documents)).count() == 0
