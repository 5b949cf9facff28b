"""Suffix arrays of byte texts by induced sorting, with numpy working on whole buckets at a time."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For every suffix whether it is smaller than the one that follows it; the end of the text is smallest."""
    differs = np.append(text[1:] != text[:-1], True)
    place = np.where(differs, np.arange(len(text)), len(text))
    until = np.minimum.accumulate(place[::-1])[::-1]
    rises = np.append(text[:-1] < text[1:], False)
    return rises[until]


def _deal(found: np.ndarray, letters: np.ndarray, edges: np.ndarray, order: np.ndarray, step: int) -> None:
    """Put `found` at the edges of its letters' buckets, in turn, and move the edges by `step` each."""
    by_letter = np.argsort(letters, kind="stable")
    letters = letters[by_letter]
    counts = np.bincount(letters, minlength=256)
    turn = np.arange(len(letters)) - (np.cumsum(counts) - counts)[letters]
    order[edges[letters] + step * turn - (step < 0)] = found[by_letter]
    edges += step * counts


def induced_order(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the leftmost-smaller ones in the order given by `seeds`."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    heads, order = ends - counts, np.full(len(text), -1, dtype=np.int64)
    seeded = np.bincount(text[seeds], minlength=256)
    by_letter = np.split(seeds[np.argsort(text[seeds], kind="stable")], np.cumsum(seeded)[:-1])

    def larger_before(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[~small[before]]
        _deal(before, text[before], heads, order, 1)

    _deal(np.array([len(text) - 1]), text[-1:], heads, order, 1)
    for letter in np.flatnonzero(counts).tolist():
        done = ends[letter] - counts[letter]
        while done < heads[letter]:
            block, done = order[done : heads[letter]].copy(), heads[letter]
            larger_before(block)
        larger_before(by_letter[letter])

    tails = ends.copy()

    def smaller_before(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[small[before]]
        _deal(before, text[before], tails, order, -1)

    for letter in np.flatnonzero(counts).tolist()[::-1]:
        done = ends[letter]
        while done > tails[letter]:
            block, done = order[tails[letter] : done][::-1].copy(), tails[letter]
            smaller_before(block)
        smaller_before(order[ends[letter] - counts[letter] : heads[letter]][::-1].copy())
    return order


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer, first byte lowest."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    words = padded[: len(text)].copy()
    for k in range(1, 8):
        words |= padded[k : len(text) + k] << np.uint64(8 * k)
    return words


def common_prefixes(words: np.ndarray, first: np.ndarray, second: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at `first` and `second` share from their start on, `most` at most."""
    shared = np.zeros(len(first), dtype=np.int64)
    most = np.minimum(most, len(words) - np.maximum(first, second))
    left = np.flatnonzero(most > 0)
    while len(left):
        unlike = words[first[left] + shared[left]] ^ words[second[left] + shared[left]]
        same = np.zeros(len(left), dtype=np.int64)
        for k in range(1, 9):
            same += (unlike << np.uint64(64 - 8 * k)) == 0
        shared[left] += same
        left = left[(same == 8) & (shared[left] < most[left])]
    return np.minimum(shared, np.maximum(most, 0))


def suffix_array(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Start of every suffix of `text` (unsigned bytes, not empty) in ascending order.

    Suffixes smaller than both neighbours split the text into substrings. Those are sorted by
    induction and named; those that share a name are sorted again by the names that follow them,
    twice as far each time, until all differ (prefix doubling, n log² n at worst). The sorted suffixes then induce the order of all others.
    """
    small = _smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        number = np.full(len(text), -1, dtype=np.int64)
        number[leftmost] = np.arange(len(leftmost))
        order = number[induced_order(text, small, leftmost)]
        order = order[order >= 0]
        length = np.diff(leftmost, append=len(text)) + 1
        a, b = order[:-1], order[1:]
        new = (length[a] != length[b]) | (common_prefixes(words, leftmost[a], leftmost[b], np.minimum(length[a], length[b])) < length[a])
        slots, covered, names = np.arange(len(order)), 1, np.zeros(len(order) + 1, dtype=np.int64)
        new = np.append(True, new)
        while True:
            names[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
            slots = slots[~(new & np.append(new[1:], True))]
            if not len(slots):
                break
            tied = order[slots]
            pairs = names[tied] << 32 | names[np.minimum(tied + covered, len(order))]
            by_pair = np.argsort(pairs)
            order[slots], new = tied[by_pair], np.append(True, np.diff(pairs[by_pair]) != 0)
            covered *= 2
        leftmost = leftmost[order]
    return induced_order(text, small, leftmost)


def neighbour_prefixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and for every text position the bytes shared with the suffix sorted before it.

    Only positions whose preceding letters differ are compared; each next one shares a byte less.
    """
    words = eight_bytes(text)
    order = suffix_array(text, words)
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    compared = np.ones(len(text), dtype=bool)
    compared[1:] = (before[1:] < 1) | (text[:-1] != text[before[1:] - 1])
    starts = np.flatnonzero(compared)
    shared = np.where(before[starts] < 0, 0, common_prefixes(words, starts, np.maximum(before[starts], 0), np.full(len(starts), len(text))))
    run = np.cumsum(compared) - 1
    return order, shared[run] - (np.arange(len(text)) - starts[run])
