"""Token ids of whole texts, from a tokenizer file of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A byte-level tokenizer always starts a new word at a space before a visible character, so texts
#: can be cut there without changing their ids.
_WORD_START = re.compile(r" (?=[!-~¡-ᙿ])")
_OTHER_SPACE = r" (?:[^!-~¡-ᙿ]|$)"
_LONGEST_KEPT = 32
_WORDS_AT_ONCE = 256
_TEXTS = pa.large_string()
END_OF_DOCUMENT = np.uint32(0).tobytes()


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of up to `remembered` words.

    The distinct words of all given texts are looked up once, and only new ones go through the tokenizer,
    many at a time. Words beyond `remembered` are encoded anew for every call, so memory stays bounded and
    results are the same. The string of an added token, such as <|endoftext|>, has that token's id wherever
    it stands; texts that hold one are encoded whole, as such a token also decides how the text around it is cut.
    """

    def __init__(self, path: str, remembered: int = 700_000) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self._uneven = "|".join([_OTHER_SPACE, *map(re.escape, added)])
        vocabulary = self._tokenizer.get_vocab()
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self._remembered = remembered
        self._known = {"": 0}
        self._ids, self._lengths = np.empty(0, "<u4"), np.zeros(1, np.int64)

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, one after the other, and how many each piece has."""
        found = [piece.ids for piece in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int64)

    def _encoded_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words without spaces, each as it is after a space; that space tells where its ids start."""
        ids, _ = self._encoded([" " + " ".join(words[i : i + _WORDS_AT_ONCE]) for i in range(0, len(words), _WORDS_AT_ONCE)])
        return ids, np.diff(np.flatnonzero(self._after_space[ids]), append=len(ids))

    def _joined(self, beginnings: list[str], words: pa.Array) -> list[bytes]:
        """Ids of texts given as their beginnings and lists of words; a list's first entry stands for the beginning."""
        coded, known = words.values.dictionary_encode(), self._known
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in known]
        short = [word for word in new if len(word) <= _LONGEST_KEPT and " " not in word]
        others = [word for word in new if len(word) > _LONGEST_KEPT or " " in word]
        parts = (self._ids, self._lengths), self._encoded_words(short), self._encoded([" " + word for word in others] + beginnings)
        ids, lengths = map(np.concatenate, zip(*parts, strict=True))
        before = len(known)
        known.update(zip(short + others, range(before, before + len(new)), strict=True))
        numbers = np.fromiter(map(known.__getitem__, distinct), np.int64)[coded.indices.to_numpy()]
        firsts = words.offsets.to_numpy()
        numbers[firsts[:-1]] = np.arange(len(lengths) - len(beginnings), len(lengths))

        kept = min(len(short), max(self._remembered - before, 0))
        for word in (short + others)[kept:]:
            del known[word]
        self._lengths = lengths[: before + kept]
        self._ids = ids[: self._lengths.sum()]

        counts = lengths[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        shift = (np.cumsum(lengths) - lengths)[numbers] - ends[:-1]
        laid = ids[np.repeat(shift, counts) + np.arange(ends[-1])]
        bounds = ends[firsts].tolist()
        return [laid[start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:], strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        column = pa.array(texts, _TEXTS)
        uneven = pc.match_substring_regex(column, self._uneven)
        words = pc.split_pattern(column.filter(pc.invert(uneven)), " ")
        even = iter(self._joined(words.values.take(words.offsets[:-1]).to_pylist(), words))
        split = [[text] if self._added.search(text) else _WORD_START.split(text) for text in column.filter(uneven).to_pylist()]
        rest = iter(self._joined([own[0] for own in split], pa.array([["", *own[1:]] for own in split], pa.list_(_TEXTS))))
        return [next(rest if other else even) for other in uneven.to_pylist()]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; Python workers keep it from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def document_ids(tokenizer: WordTokenizer, texts: list[str | None]) -> list[bytes]:
    """Ids of every text with the end-of-document id 0 appended; a null text is empty."""
    return [ids + END_OF_DOCUMENT for ids in tokenizer.encode([text or "" for text in texts])]
