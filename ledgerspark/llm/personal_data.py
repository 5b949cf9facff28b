"""Personal data in texts: mail addresses, network addresses, card and phone numbers.

Written forms that leave no doubt are found by rules. A semi-Markov conditional random field, trained on
them, then looks at what is left around digits and @ signs and adds spans that look alike as a whole,
such as a phone number without its country code or a card number beside another number. Spans found by
rules always stay.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.segment_field import Lattice, fit_field, most_likely_spans, span_chances

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match never starts within a run of digits, so the look-behind changes nothing but the time on long runs.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_NUMBER = re.compile(r"[+(]*[0-9](?:[ ().-]{0,3}[0-9]){6,}")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s+|.", re.DOTALL)
_LAST_GROUPS = re.compile(r"[0-9]{3}[ .-][0-9]{4}$")
#: How card numbers are usually written, and phone numbers without their country code.
_CARD_FORM = re.compile(r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])")
_NATIONAL_FORM = re.compile(r"(?<![0-9])(?:(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}|0[0-9](?:[ .-][0-9]{2}){4})(?![0-9])")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]?(?=\()|\+[0-9]{1,3}[ .-]")
_MOST_TOKENS = 16
_LONGEST = 80
_PIECE = 8 * _LONGEST
_FEATURES = 23


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def spans_by_rule(text: str) -> list[Span]:
    """start, kind number and end of every certain span, leftmost first and without overlaps per kind."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            found.append((start, 0, free))
        at = text.find("@", free)
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if 12 <= len(match[0]) and 12 <= len(digits := _NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def doubtful_windows(text: str) -> list[tuple[int, int]]:
    """Stretches around numbers of seven or more digits and around @ signs."""
    near = [(m.start(), m.end()) for m in _NUMBER.finditer(text)]
    near += [(m.start() - 30, m.end() + 40) for m in re.finditer("@", text)]
    merged: list[tuple[int, int]] = []
    for start, end in sorted((max(0, a - 8), min(len(text), b + 8)) for a, b in near):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def span_features(text: str, start: int, end: int) -> np.ndarray:
    """What a span looks like as a whole and what it is cut from."""
    span, before, behind = text[start:end], text[max(0, start - 2) : start], text[end : end + 2]
    digits, letters = _NOT_DIGIT.sub("", span), any(map(str.isalpha, span))
    count, parts = len(digits), span.split(".")
    card_size = 12 <= count <= 19
    luhn = card_size and passes_luhn(digits)
    address = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 for p in parts)
    mail = span.count("@") == 1
    host = mail and _HOST.fullmatch(span.partition("@")[2].strip()) is not None
    return np.array(
        [
            1, count < 9, 9 <= count <= 11, count > 15, luhn and not letters, card_size and not luhn, mail, host, letters and not mail,
            address and all(int(p) <= 255 for p in parts), address and any(int(p) > 255 for p in parts), span[0] == "+", "+" in span[1:],
            "(" in span and span.find("(") < span.find(")"), span.count("(") != span.count(")"), _LAST_GROUPS.search(span) is not None,
            before[-1:].isalnum(), behind[:1].isalnum(), before[-1:] in {"+", "(", ".", "-", "@", "_"}, any(map(str.isdigit, before[:1] + behind[1:])),
            any(map(str.isspace, span)), count == len(span), luhn and _CARD_FORM.fullmatch(span) is not None,
        ],
        dtype=float,
    )


def candidate_spans(text: str, start: int, end: int) -> tuple[Lattice, list[tuple[int, int]]]:
    """Spans of up to 16 tokens within a window that hold an @ sign or seven digits, and their places."""
    tokens = [(m.start(), m.end()) for m in _TOKEN.finditer(text, start, end)]
    first, after, places = [], [], []
    for i, (a, _) in enumerate(tokens):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        digits = at = 0
        for j in range(i, min(i + _MOST_TOKENS, len(tokens))):
            c, d = tokens[j]
            digits += d - c if text[c].isdigit() else 0
            at += text[c] == "@"
            if at > 1 or d - a > _LONGEST or text[c] == "\n":
                break
            if (at or digits >= 7) and text[c].isalnum():
                first.append(i)
                after.append(j + 1)
                places.append((a, d))
    features = np.array([span_features(text, a, b) for a, b in places]).reshape(len(places), _FEATURES)
    return Lattice(len(tokens), first, after, features), places


def _without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """`text` with a slash for every character of the spans, so that no number reaches across them."""
    for start, end in spans:
        text = text[:start] + "/" * (end - start) + text[end:]
    return text


def added_spans(text: str, certain: list[Span], weights: np.ndarray, least_chance: float) -> list[Span]:
    """Further spans that the field finds likely, none of which touches a certain one.

    Long windows are looked at in pieces, to bound memory. A piece also sees two longest spans to either
    side and gives only the spans that start in it.
    """
    found: list[Span] = []
    pieces = [(max(start, at - 2 * _LONGEST), at, min(end, at + _PIECE), min(end, at + _PIECE + 2 * _LONGEST)) for start, end in doubtful_windows(text) for at in range(start, end, _PIECE)]
    for start, first, last, end in pieces:
        own = [(a, b) for a, _, b in certain if a < end and b > start]
        if own and not _NUMBER.search(_without_spans(text[start:end], [(max(a - start, 0), min(b, end) - start) for a, b in own])):
            continue
        lattice, places = candidate_spans(text, start, end)
        if not places:
            continue
        scores = lattice.features @ weights
        chances = span_chances(lattice, scores)
        for k, label in most_likely_spans(lattice, scores):
            a, b = places[k]
            if first <= a < last and chances[k, label] >= least_chance and all(b <= c or a >= d for c, d in own) and (not found or a >= found[-1][2]):
                found.append((a, label, b))
    return found


def is_undecided(window: str, certain: list[Span]) -> bool:
    """Whether a number outside the certain spans may be personal data that the rules cannot judge.

    That is a card number that other digits follow or precede, or a phone number without a country code.
    """
    rest = _without_spans(window, [(a, b) for a, _, b in certain])
    return _NATIONAL_FORM.search(rest) is not None or any(passes_luhn(_NOT_DIGIT.sub("", m[0])) for m in _CARD_FORM.finditer(rest))


def _windows_to_learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that the rules can judge; of a long one its beginning, up to a space."""
    for batch in batches:
        found = []
        for text in batch["text"].to_pylist():
            for start, end in doubtful_windows(text or ""):
                window = text[start:end] if end - start <= 4 * _LONGEST else text[start : start + 4 * _LONGEST].rpartition(" ")[0]
                if not is_undecided(window, spans_by_rule(window)):
                    found.append(window)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["window"])


def written_otherwise(judged: list[tuple[str, list[Span]]], least: int = 200) -> list[tuple[str, list[Span]]]:
    """Texts with the cards and phone numbers of `judged` in forms that the rules miss, and their spans.

    Phone numbers lose their country code, digits are grouped in other ways, and numbers are listed one
    after the other, among them some with a wrong check digit. There are at least `least` texts, so that rare kinds are learned as well.
    """
    numbers: dict[int, list[tuple[str, str, str]]] = {2: [], 3: []}
    for text, spans in judged:
        ends = [0, *(end for *_, end in spans)]
        starts = [*(start for start, *_ in spans), len(text)]
        for k, (start, kind, end) in enumerate(spans):
            if kind in numbers:
                numbers[kind].append((text[max(ends[k], start - 8) : start], text[start:end], text[end : max(end, min(starts[k + 1], end + 8))]))
    kinds = [kind for kind, found in numbers.items() if found]
    draws, shown = random.Random(5), []
    for k in range(max(least, min(2 * least, sum(map(len, numbers.values())))) if kinds else 0):
        kind = kinds[k % len(kinds)]
        before, _, behind = draws.choice(numbers[kind])
        text, spans = before, []
        for place in range(draws.choice([1, 2, 2, 3])):
            number, true = draws.choice(numbers[kind if draws.random() < 0.8 else draws.choice(kinds)])[1], True
            of_kind = 3 if number[0] == "+" else 2
            if of_kind == 3 and draws.random() < 0.8:
                number = _COUNTRY_CODE.sub("", number, count=1)
                if draws.random() < 0.6:
                    number = re.sub(r"\(([0-9]+)\) ?", rf"\g<1>{draws.choice(' .-')}", number)
            elif of_kind == 2 and draws.random() < 0.3:
                number, true = number[:-1] + str((int(number[-1]) + draws.randint(1, 9)) % 10), False
            if of_kind == 2 and len(number) == 16 and number.isdigit() and draws.random() < 0.5:
                number = draws.choice(" -").join(number[at : at + 4] for at in range(0, 16, 4))
            text += draws.choice([" ", " ", " ", ", "]) if place else ""
            if true:
                spans.append((len(text), of_kind, len(text) + len(number)))
            text += number
        shown.append((text + behind, spans))
    return shown


def fit_personal_data_field(documents: DataFrame, training_documents: int = 20_000, training_windows: int = 1000) -> np.ndarray | None:
    """Weights learned from the spans that rules find in a sample; None if they find none.

    About `training_documents` rows, picked by a hash of their id, give at most `training_windows`
    windows. Windows with numbers that the rules cannot judge are left out, so that the field does not
    learn to pass over them; it learns such numbers from certain ones written otherwise.
    """
    share = min(1.0, training_documents / max(documents.count(), 1))
    luck = F.pmod(F.xxhash64("doc_id", F.lit("personal data sample")), F.lit(1 << 20)) / (1 << 20)
    windows = documents.where(luck < share).select("text").mapInArrow(_windows_to_learn, "window string").distinct()
    picked = windows.orderBy(F.xxhash64("window"), "window").limit(training_windows).collect()
    return fit_to_windows([row["window"] for row in picked])


def fit_to_windows(windows: list[str]) -> np.ndarray | None:
    """Weights learned from what the rules find in `windows` and from the same numbers written otherwise."""
    judged = [(text, spans_by_rule(text)) for text in windows]
    examples = []
    for text, spans in judged + written_otherwise(judged):
        lattice, places = candidate_spans(text, 0, len(text))
        number = {place: k for k, place in enumerate(places)}
        truth = [(number[a, b], kind) for a, kind, b in spans if (a, b) in number]
        if places and len(truth) == len(spans) and all(x[2] <= y[0] for x, y in zip(spans, spans[1:])):
            examples.append((lattice, truth))
    return fit_field(examples, len(KINDS), rounds=80) if any(truth for _, truth in examples) else None


def find_personal_data(documents: DataFrame, least_chance: float = 0.9) -> DataFrame:
    """Personal data in every whole text of `documents` (doc_id, text).

    Returns doc_id and two arrays of (start, kind, end), ordered by start and then kind: `certain`, found by
    rules, and `spans`, which adds what the field finds with a chance of `least_chance` or more. Places
    count code points, the end excluded. A null text is empty; repeated rows each get a result.
    """
    weights = fit_personal_data_field(documents.select("doc_id", "text"))
    spans = "array<struct<start:int,kind:string,end:int>>"
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def named(found: list[Span]) -> list[dict]:
        return [{"start": a, "kind": KINDS[k], "end": b} for a, k, b in found]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            certain, every = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                own = spans_by_rule(text)
                certain.append(named(own))
                every.append(named(sorted(own + (added_spans(text, own, weights, least_chance) if weights is not None else []))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(certain, kind), pa.array(every, kind)], ["doc_id", "certain", "spans"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, certain {spans}, spans {spans}")
