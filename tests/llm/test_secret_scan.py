"""The automaton against the standard library's regular expressions, on made-up texts and credentials."""

import random
import re

import pytest

from ledgerspark.llm.automaton import backwards, compile_automaton, parse
from ledgerspark.llm.secret_scan import BASE_RULES, SERVICE_RULES, SecretScanner, compile_rules, find_secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")
PIECES = ["token", "secret", "Password", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "A1B2C3D4E5", "0123456789abcdef",
          "ff", "é", "🎉", "x", ".", "\n", "==", "passwd", "tok", "abcdefgh"]


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 32])


def test_base_rules_equal_their_patterns():
    draws, scanner = random.Random(1), SecretScanner(compile_rules(BASE_RULES + SERVICE_RULES))
    for _ in range(20_000):
        text = "".join(draws.choices(PIECES, k=draws.randrange(15)))
        assert [span for span in scanner.find(text.encode()) if span[1] < 3] == plain_spans(text), text


@pytest.mark.parametrize("pattern", ["a(b|cd)*e?", "[^a-c]+x{2}", "x{1,3}y{2,}", r"\.\x41|(ab?)+", "", "a|", "[a-]+"])
def test_expressions_match_like_the_standard_library(pattern):
    draws, forward, reverse = random.Random(2), compile_automaton([parse(pattern)]), compile_automaton([backwards(parse(pattern))])
    for _ in range(3000):
        text = "".join(draws.choices("abcdexyA.-", k=draws.randrange(8)))
        longest = max((end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])), default=None)
        assert forward.longest(text.encode(), 0) == longest
        assert (reverse.longest(text[::-1].encode(), 0) == len(text)) == bool(re.fullmatch(pattern, text))


@pytest.mark.parametrize("pattern", ["(a", r"\d"])
def test_unknown_expressions_are_refused(pattern):
    with pytest.raises(ValueError):
        parse(pattern)


def test_service_formats():
    scanner = SecretScanner(compile_rules(SERVICE_RULES))
    texts = ["ghp_" + "a1B2" * 9, "AIza" + "Zz-_9" * 7, "xoxb-1234567890-abcdefghij", "sk_live_" + "4eC39HqLyjWDarjtT1zdp7dc", "eyJhbGciOi.eyJzdWIi.c2ln",
             "-----BEGIN RSA PRIVATE KEY-----", "ftp://user:pass-word@host.example"]
    for k, text in enumerate(texts):
        ((start, rule, end),) = scanner.find(f"é {text} .".encode())
        assert (start, rule) == (2, k) and end == 2 + len(text.removesuffix("host.example"))
    assert not scanner.find(b"ghp_short AIza https://host.example:80/a@b eyJ.eyJ.x")


def test_odd_documents(spark, odd_documents, no_documents):
    found = find_secrets(odd_documents.withColumn("spans", odd_documents.doc_id)).collect()
    assert len(found) == odd_documents.count() and not any(row["spans"] for row in found)
    assert find_secrets(no_documents).count() == 0
    long = spark.createDataFrame([(1, "word " * 100_000 + "token = 0123456789 " + "f" * 100_000)], "doc_id long, text string")
    assert [tuple(s) for s in find_secrets(long).first()["spans"]] == [(500_000, "assign", 500_018), (500_019, "hex", 600_019)]
