"""Secrets in texts: passwords given to a name, access keys, long hexadecimal numbers and tokens.

All rules are compiled into one automaton that reads a text once, from its end to its start, and so knows
at every byte which rules match from there on. Most texts end without any match. For the others the
places where matches begin are listed, and each rule takes the leftmost of its own, as far as it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.automaton import Automaton, backwards, compile_automaton, parse


@dataclass(frozen=True)
class Rule:
    """A secret is a `value` of at least `least` bytes behind what `before` matches (in either case).

    Each part reaches as far as it can. A match with too short a value is no secret, but the next one is
    looked for behind it.
    """

    kind: str
    value: str
    least: int = 1
    before: str = ""


#: The rules that texts are always judged by.
BASE_RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=-]+", 8, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that well-known services and standards give to their credentials.
SERVICE_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_password", r"[^\x00-\x20/:@]+@", 2, r"[a-z]+://[^\x00-\x20/:@]*:"),
)
Span = tuple[int, int, int]


@dataclass(frozen=True)
class CompiledRules:
    """`starts` reads a text backwards and matches where secrets begin; `parts` has the automata of each
    rule's `before` and `value`."""

    rules: tuple[Rule, ...]
    starts: Automaton
    parts: list[tuple[Automaton, Automaton]]


@cache
def compile_rules(rules: tuple[Rule, ...]) -> CompiledRules:
    parts = [(parse(rule.before, any_case=True), parse(rule.value)) for rule in rules]
    starts = compile_automaton([backwards(("all", list(pair))) for pair in parts], anywhere=True)
    return CompiledRules(rules, starts, [(compile_automaton([before]), compile_automaton([value])) for before, value in parts])


class SecretScanner:
    """Finds the matches of all rules in UTF-8 texts."""

    def __init__(self, compiled: CompiledRules) -> None:
        self._rules, self._starts, self._parts = compiled.rules, compiled.starts, compiled.parts
        self._first, self._matched = self._linked(self._starts)

    @staticmethod
    def _linked(automaton: Automaton) -> tuple[list, list]:
        """The automaton as lists that hold the next list for each kind of byte, so that a step is one
        look-up. All states with a match are one list that leads to itself."""
        matched: list = []
        rows = [matched if found else [] for found in automaton.matches]
        for row, moves in zip(rows, automaton.moves, strict=True):
            if row is not matched:
                row.extend(rows[state] for state in moves)
        matched.extend([matched] * len(automaton.moves[0]))
        return rows[0], matched

    def _places(self, kinds: bytes) -> list[list[int]]:
        """Where matches of each rule begin, in ascending order; `kinds` are the text's, last first."""
        found: list[list[int]] = [[] for _ in self._rules]
        moves, matches, state, last = self._starts.moves, self._starts.matches, 0, len(kinds) - 1
        for read, kind in enumerate(kinds):
            state = moves[state][kind]
            if matches[state]:
                for k, places in enumerate(found):
                    if matches[state] >> k & 1:
                        places.append(last - read)
        return [places[::-1] for places in found]

    def find(self, text: bytes) -> list[Span]:
        """start, rule number and end of every secret in code points, ordered by start and rule."""
        kinds = text.translate(self._starts.kinds)[::-1]
        row = self._first
        for kind in kinds:
            row = row[kind]
        if row is not self._matched:
            return []
        found = []
        for k, (places, rule, (before, value)) in enumerate(zip(self._places(kinds), self._rules, self._parts, strict=True)):
            free = 0
            for start in places:
                begin = before.longest(text, start) if start >= free else None
                end = value.longest(text, begin) if begin is not None else None
                if end is not None:
                    free = end
                    if end - begin >= rule.least:
                        found.append((start, k, end))
        if not found:
            return []
        is_first_byte = np.frombuffer(text, np.uint8) & 0xC0 != 0x80
        code_points = np.append(0, np.cumsum(is_first_byte))
        return sorted((int(code_points[start]), k, int(code_points[end])) for start, k, end in found)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """Secrets in every whole text of `documents` (doc_id, text).

    Returns doc_id and spans, an array of (start, kind, end) ordered by start and then by rule. Places
    count code points, the end excluded. Matches of one kind don't overlap, those of different kinds may.
    A null text is empty; repeated rows each get a result, and other columns are ignored.
    """
    compiled = compile_rules(rules)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(compiled)
        for batch in batches:
            spans = [
                [{"start": start, "kind": rules[k].kind, "end": end} for start, k, end in scanner.find(text.as_py() or b"")]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(find, "doc_id long, spans array<struct<start:long,kind:string,end:long>>")
