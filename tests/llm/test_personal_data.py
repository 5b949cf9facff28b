import random
import re

import numpy as np

from ledgerspark.llm.personal_data import find_personal_data, passes_luhn, spans_by_rule
from ledgerspark.llm.segment_field import Lattice, most_likely_spans, span_chances

#: Made-up contact lines; none belongs to a person.
LINES = [
    "write to anna.b@mail1.example.com today", "call +1 (325) 555-8094 now", "host 10.20.30.40 is up", "pay 4111 1111 1111 1111 please",
    "number 4111111111111112 fails", "value 999.20.30.40 fails", "a@b and @c.example fail", "1.2.3.4.5.6.7.8", "+12 34 is short",
]


def plain_spans(text):
    """The four patterns as they are written down, matched by the standard library."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return sorted(found)


def test_rules_equal_their_patterns():
    rng = random.Random(2)
    pieces = ["@", ".", "a", "b-c", "12", "255", "0", "+1", " ", "-", "(", ")", "4111111111111111", "x.example", "é", "\n", "%", "300"]
    for text in LINES + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 30))) for _ in range(20_000)]:
        assert spans_by_rule(text) == plain_spans(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_digits_of_other_scripts_and_very_long_runs_of_zeros(spark):
    texts = [
        "order 1234567 host 192.168.10.12\u00b2 up", "order 1234567 host \u0661\u0662.1.2.3 \u0968\u0969 up", "a \u00b9\u00b2\u00b3 4111 1111 1111 1111\u00b2",
        "1.2.3." + "0" * 5000 + " end", "1.2.3." + "0" * 5000 + "7 end", "1.2.3." + "9" * 5000, "0" * 6000 + "@x.example +" + "0" * 6000,
    ]
    # Known contact lines make sure that a field is learned and looks at all of them.
    rows = list(enumerate(texts + LINES * 20))
    found = {r["doc_id"]: r["certain"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    ips = {k: [(s["start"], s["end"]) for s in found[k] if s["kind"] == "ip"] for k in range(len(texts))}
    assert ips == {0: [(19, 32)], 1: [], 2: [], 3: [(0, 5006)], 4: [(0, 5007)], 5: [], 6: []}


def test_field_equals_listing_every_division():
    rng = np.random.default_rng(4)
    first, after = zip(*[(i, j) for i in range(5) for j in range(i + 1, min(i + 3, 5) + 1)], strict=True)
    lattice, scores = Lattice(5, list(first), list(after), np.zeros((len(first), 1))), rng.normal(size=(len(first), 2))
    divisions = [(0, [])]
    whole = []
    while divisions:
        at, chosen = divisions.pop()
        if at == 5:
            whole.append(chosen)
            continue
        divisions.append((at + 1, chosen))
        divisions += [(after[k], [*chosen, (k, y)]) for k in range(len(first)) if first[k] == at for y in (0, 1)]
    weight = [np.exp(sum(scores[c] for c in chosen)) for chosen in whole]
    expected = np.zeros_like(scores)
    for w, chosen in zip(weight, whole, strict=True):
        for c in chosen:
            expected[c] += w / sum(weight)
    assert np.allclose(span_chances(lattice, scores), expected)
    assert most_likely_spans(lattice, scores) == whole[int(np.argmax(weight))]


def test_finds_numbers_that_rules_miss(spark):
    rng = random.Random(1)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    kinds = [lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: f"u.{number(2)}@mail{number(1)}.example.com", lambda: number(16), lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))]
    rows = [(k, f"some words {rng.choice(kinds)()} and more.") for k in range(400)]
    rows += [(1000, "ring (325) 555-8094 at noon"), (1001, "no numbers here"), (1002, "order 1234567890123456 left")]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[1000]["spans"]] == [(5, "phone", 19)] and not found[1000]["certain"]
    assert not found[1001]["spans"] and not found[1002]["spans"]
    assert all([(s["start"], s["kind"]) for s in found[k]["certain"]] == [(a, ["email", "ip", "card", "phone"][y]) for a, y, _ in plain_spans(text)] for k, text in rows)


def made_up_numbers(seed):
    """Endless card numbers that pass the check digit and phone numbers without a country code; all are invented."""
    rng = random.Random(seed)
    while True:
        card = next(c for c in iter(lambda: str(rng.randrange(10**15, 10**16)), "") if passes_luhn(c))
        yield card, f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"


def test_finds_numbers_that_rules_miss_where_they_are_frequent(spark):
    numbers = made_up_numbers(6)
    rows, expected = [], {}
    for k in range(600):
        (one, phone), (two, _) = next(numbers), next(numbers)
        text, found = [
            (f"paid with {one} {two} today", [(10, "card", 26), (27, "card", 43)]), (f"please ring {phone} at noon", [(12, "phone", 26)]),
            (f"sent {one} there", [(5, "card", 21)]), (f"call +1 {phone} now", [(5, "phone", 22)]),
        ][k % 4 if k % 20 < 4 else k % 2]
        rows.append((k, text))
        expected[k] = found
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in found} == expected


def test_finds_every_number_of_a_long_list(spark):
    numbers = made_up_numbers(7)
    rows = [(k, f"call +1 {phone} now" if k % 2 else f"sent {card} there") for k, (card, phone) in zip(range(200), numbers)]
    cards, phones = zip(*(next(numbers) for _ in range(150)), strict=True)
    lists = {1000: cards[:5], 1001: phones[:6], 1002: cards, 1003: phones}
    rows += [(k, " ".join(listed)) for k, listed in lists.items()]
    found = {r["doc_id"]: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, listed in lists.items():
        text = " ".join(listed)
        assert [text[s["start"] : s["end"]] for s in found[k]["spans"]] == list(listed)


def test_odd_and_no_documents(odd_documents, no_documents):
    found = find_personal_data(odd_documents).collect()
    assert len(found) == odd_documents.count() and not any(r["spans"] for r in found)
    assert find_personal_data(no_documents).count() == 0
