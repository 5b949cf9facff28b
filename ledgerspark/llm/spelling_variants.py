"""Spelling variants of words: each word's most frequent neighbour that differs by one letter.

Every word picks two disjoint pairs of letters, its pivots. One inserted, deleted or replaced letter can
spoil only one of them: either the left pivot stays and with it the word's beginning, or the right pivot
stays and with it the word's end. So each word looks its beginning up to the left pivot, and its end from
the right pivot on, among the beginnings and ends of all other words.

Pairs of letters are ordered by how many words have them, rarest first. A word is listed under its three
rarest pairs only, and picks its pivots among them: of two similar words, the one whose third pair is rarer
always finds the other by a pair that both are listed under.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.staging import stored

#: Keeps the letters A-Z, in lower case, a-z and U+00C0 to U+00FF of Latin-1 text; all else parts words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_COUNTED_AT_ONCE = 500_000
#: Of the words that agree so far, about one in so many also agrees in the next letter.
_LETTER_CHOICES = 7.0


def count_words(documents: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """word and n, its number of occurrences in `documents` (text), for words of enough letters and occurrences.

    A word is an unbroken run of letters from A to Z or U+00C0 to U+00FF; A to Z become lower-case. Null
    texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([word.decode("latin-1") for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                words = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
                counts.update([word for word in words if len(word) >= least_letters])
                if len(counts) > _COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = documents.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def pivots(word: str, rank: dict[str, int], count: dict[str, int]) -> tuple[list[int], int, int]:
    """Places of the letter pairs that `word` is listed under, and of its left and right pivot.

    The pivots are the two disjoint pairs for which the fewest words are expected to agree with `word`
    up to the left or from the right one on. The best left pivot is carried along from left to right.
    """
    last = len(word) - 2
    pairs = [word[k : k + 2] for k in range(last + 1)]
    limit = sorted(rank[pair] for pair in pairs)[2]
    listed = [k for k, pair in enumerate(pairs) if rank[pair] <= limit]
    lefts = [(count[pairs[k]] / _LETTER_CHOICES**k, k) for k in listed]
    found, left, ready = (float("inf"), -1, -1), (float("inf"), -1), 0
    for k in listed:
        while lefts[ready][1] <= k - 2:
            left, ready = min(left, lefts[ready]), ready + 1
        found = min(found, (left[0] + count[pairs[k]] / _LETTER_CHOICES ** (last - k), left[1], k))
    return listed, found[1], found[2]


def lookup_keys(word: str, listed: list[int], left: int, right: int) -> tuple[list[str], list[str]]:
    """What `word` is listed under, and what it looks up.

    Similar words share their first and last letter, unless one of these is what differs: such words are
    equal without it. All others agree in a beginning and the last letter, or in the first letter and an
    end; their lengths differ by one at most.
    """
    size = len(word)
    own = [f"<{word[: k + 2]}|{word[-1]}|{size}" for k in listed if k + 2 < size]
    own += [f">{word[0]}|{word[k:]}|{size}" for k in listed if k]
    sought = [
        key for length in (size - 1, size, size + 1)
        for key in (f"<{word[: left + 2]}|{word[-1]}|{length}", f">{word[0]}|{word[right:]}|{length}")
    ]
    return own + [f"<{word[:-1]}", f">{word[1:]}"], sought + [f"<{word[:-1]}", f"<{word}", f">{word[1:]}", f">{word}"]


def similar_words(words: DataFrame) -> DataFrame:
    """word, other and other_n for all words of `words` (word, n) that differ by exactly one letter, both ways.

    Words must be distinct and have four letters or more.
    """
    pairs = F.expr("transform(sequence(1, length(word) - 1), k -> substring(word, k, 2))")
    # The alphabet has 90 letters, so there are 8,100 pairs at most, however many words there are.
    frequency = words.select(F.explode(F.array_distinct(pairs)).alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    count = {row["pair"]: row["n"] for row in frequency.orderBy("n", "pair").collect()}
    rank = {pair: k for k, pair in enumerate(count)}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lookup_keys(word, *pivots(word, rank, count)) for word in batch["word"].to_pylist()]
            own, sought = (pa.array([pair[side] for pair in found], pa.list_(pa.string())) for side in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], own, sought], ["word", "n", "own", "sought"])

    keyed = stored(words.mapInArrow(keys, "word string, n long, own array<string>, sought array<string>"), "word-keys")
    listed = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("own").alias("key"))
    seeking = keyed.select("word", "n", F.explode("sought").alias("key"))
    alike = seeking.join(listed, "key").where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
    both = F.array(F.struct("word", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return alike.select(F.inline(both)).distinct()


def group_spelling_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n for every row of `words` (word, n).

    Near words differ by exactly one inserted, deleted or replaced letter; n_near counts them. A word's
    form is its most frequent near word (of equal ones the first in code-point order), if that occurs
    at least `least_ratio` (2 or more) times as often; else null, like form_n, the form's count. The root is the end of the chain
    of forms, and the word itself if it has no form.
    """
    words = stored(words.select("word", "n"), "words")
    first = F.min(F.struct((-F.col("other_n")).alias("n"), "other"))
    near = similar_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("best"))
    is_form = -F.col("best.n") >= least_ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = follow_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def follow_forms(roots: DataFrame) -> DataFrame:
    """word and the last word that its chain of `roots` (word, root) leads to.

    Every round doubles the steps taken. Counts at least double along a chain, so a few rounds do.
    """
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if not roots.where("moved").head(1):
            return roots.select("word", "root")
        roots = roots.select("word", "root")
