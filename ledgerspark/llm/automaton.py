"""Deterministic automata that read bytes, compiled from regular expressions.

Expressions have literals, escapes (\\xHH and escaped signs), classes, groups, alternatives and the
repetitions ? * + {n} {n,} {n,m}. Several expressions can share one automaton: its states then tell which
of them match. States are sets of positions in the expressions (subset construction); states that lead to
the same answers are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_COUNTS = re.compile(r"\{([0-9]+)(,?)([0-9]*)\}")
#: A parsed expression: ("one", bytes it may be), ("all", parts in order), ("any", alternatives) or
#: ("repeat", part, least times, most times or None).
Node = tuple


class _Reader:
    def __init__(self, pattern: str) -> None:
        self._text, self._at = pattern, 0

    def _next(self) -> str:
        return self._text[self._at : self._at + 1]

    def _take(self) -> str:
        self._at += 1
        return self._text[self._at - 1]

    def alternatives(self) -> Node:
        found = [self._parts()]
        while self._next() == "|":
            self._take()
            found.append(self._parts())
        return ("any", found)

    def _parts(self) -> Node:
        found = []
        while self._next() not in ("", "|", ")"):
            found.append(self._repeated(self._single()))
        return ("all", found)

    def _repeated(self, part: Node) -> Node:
        counts = _COUNTS.match(self._text, self._at)
        if counts:
            self._at = counts.end()
            least = int(counts[1])
            return ("repeat", part, least, int(counts[3]) if counts[3] else None if counts[2] else least)
        times = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(self._next())
        if times is None:
            return part
        self._take()
        return ("repeat", part, *times)

    def _single(self) -> Node:
        sign = self._take()
        if sign == "(":
            inner = self.alternatives()
            if self._next() != ")":
                raise ValueError(f"unclosed group in {self._text}")
            self._take()
            return inner
        if sign == "[":
            return ("one", self._members())
        return ("one", frozenset({self._value(sign)}))

    def _value(self, sign: str) -> int:
        if sign != "\\":
            return ord(sign)
        sign = self._take()
        if sign == "x":
            self._at += 2
            return int(self._text[self._at - 2 : self._at], 16)
        if sign.isalnum():
            raise ValueError(f"unknown escape \\{sign} in {self._text}")
        return ord(sign)

    def _members(self) -> frozenset[int]:
        others = self._next() == "^"
        if others:
            self._take()
        members: set[int] = set()
        while (sign := self._take()) != "]":
            first = last = self._value(sign)
            if self._next() == "-" and self._text[self._at + 1] != "]":
                self._take()
                last = self._value(self._take())
            members.update(range(first, last + 1))
        return frozenset(set(range(256)) - members if others else members)


def parse(pattern: str, any_case: bool = False) -> Node:
    """`pattern` as a tree; with `any_case`, ASCII letters match in either case."""
    return _either_case(_Reader(pattern).alternatives()) if any_case else _Reader(pattern).alternatives()


def _either_case(node: Node) -> Node:
    if node[0] == "one":
        return ("one", node[1] | {value ^ 32 for value in node[1] if chr(value).isalpha() and value < 128})
    if node[0] == "repeat":
        return ("repeat", _either_case(node[1]), *node[2:])
    return (node[0], [_either_case(part) for part in node[1]])


def backwards(node: Node) -> Node:
    """What matches the reversed bytes."""
    if node[0] == "one":
        return node
    if node[0] == "repeat":
        return ("repeat", backwards(node[1]), *node[2:])
    parts = [backwards(part) for part in node[1]]
    return (node[0], parts[::-1] if node[0] == "all" else parts)


class _Positions:
    """Positions in the expressions, with the bytes or nothing at all that lead from one to another."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def new(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, node: Node, start: int) -> int:
        """Lay `node` from position `start` on and return the position behind it."""
        if node[0] == "one":
            end = self.new()
            self.steps[start].append((node[1], end))
        elif node[0] == "all":
            end = start
            for part in node[1]:
                end = self.add(part, end)
        elif node[0] == "any":
            end = self.new()
            for part in node[1]:
                first = self.new()
                self.free[start].append(first)
                self.free[self.add(part, first)].append(end)
        else:
            _, part, least, most = node
            end = start
            for _ in range(least):
                end = self.add(part, end)
            if most is None:
                loop, after = self.new(), self.new()
                self.free[end] += [loop]
                self.free[loop].append(after)
                self.free[self.add(part, loop)].append(loop)
                return after
            stops = [end]
            for _ in range(most - least):
                end = self.add(part, end)
                stops.append(end)
            after = self.new()
            for stop in stops:
                self.free[stop].append(after)
            end = after
        return end

    def reach(self, places: Iterable[int]) -> frozenset[int]:
        found, left = set(places), list(places)
        while left:
            for place in self.free[left.pop()]:
                if place not in found:
                    found.add(place)
                    left.append(place)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """`moves[state][kind of byte]` is the next state; state 0 is the first. `matches[state]` has bit k
    set where expression k matches up to here. `dead` is the state without a way to any match, or -1."""

    kinds: bytes
    moves: list[list[int]]
    matches: list[int]
    dead: int

    def longest(self, data: bytes, start: int) -> int | None:
        """End of the longest match that begins at `start`."""
        state, end = 0, start if self.matches[0] else None
        for at in range(start, len(data)):
            state = self.moves[state][self.kinds[data[at]]]
            if state == self.dead:
                break
            if self.matches[state]:
                end = at + 1
        return end


def compile_automaton(expressions: list[Node], anywhere: bool = False) -> Automaton:
    """One automaton for all `expressions`; with `anywhere`, matches may begin at any byte."""
    places = _Positions()
    start = places.new()
    if anywhere:
        places.steps[start].append((frozenset(range(256)), start))
    ends = []
    for node in expressions:
        first = places.new()
        places.free[start].append(first)
        ends.append(places.add(node, first))

    classes = sorted({members for steps in places.steps for members, _ in steps}, key=sorted)
    signature = [tuple(value in members for members in classes) for value in range(256)]
    kind_of = {own: kind for kind, own in enumerate(dict.fromkeys(signature))}
    examples = [signature.index(own) for own in kind_of]

    states = {places.reach([start]): 0}
    moves: list[list[int]] = []
    for state in (listed := list(states)):
        steps = [step for place in state for step in places.steps[place]]
        row = []
        for value in examples:
            target = places.reach({place for members, place in steps if value in members})
            if target not in states:
                states[target] = len(states)
                listed.append(target)
            row.append(states[target])
        moves.append(row)
    matches = [sum(1 << k for k, end in enumerate(ends) if end in state) for state in listed]
    return merged(Automaton(bytes(kind_of[own] for own in signature), moves, matches, -1))


def merged(automaton: Automaton) -> Automaton:
    """The same automaton with states merged that no further bytes can tell apart."""
    moves = np.array(automaton.moves)
    _, group = np.unique(np.array(automaton.matches), return_inverse=True)
    groups = 0
    while group.max() + 1 != groups:
        groups = group.max() + 1
        _, group = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        group = group.ravel()
    order = np.unique(group, return_index=True)[1]
    # The first state stays state 0.
    number = np.empty(groups, dtype=np.int64)
    number[np.argsort(order)] = np.arange(groups)
    examples = np.sort(order)
    rows = number[group[moves[examples]]].tolist()
    matches = [automaton.matches[k] for k in examples.tolist()]
    dead = next((k for k, row in enumerate(rows) if not matches[k] and set(row) == {k}), -1)
    return Automaton(automaton.kinds, rows, matches, dead)
