"""A semi-Markov conditional random field: texts are divided into labelled spans as a whole.

Candidate spans are scored by features of the entire span. Forward and backward sums over all ways to
choose spans that do not overlap give the likelihood for training and each span's probability; spans
have a greatest length, so the work grows with the length of the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Lattice:
    """Candidate spans over `length` tokens: first token, token after the last, and a row of features each."""

    length: int
    first: list[int]
    after: list[int]
    features: np.ndarray


def span_chances(lattice: Lattice, scores: np.ndarray) -> np.ndarray:
    """Probability of every candidate span (row) with every label (column)."""
    best = scores.max(axis=1)
    any_label = (best + np.log(np.exp(scores - best[:, None]).sum(axis=1))).tolist()
    ending, beginning = [[[] for _ in range(lattice.length + 1)] for _ in range(2)]
    for k, (first, after) in enumerate(zip(lattice.first, lattice.after, strict=True)):
        ending[after].append(k)
        beginning[first].append(k)
    forward, backward = [0.0] * (lattice.length + 1), [0.0] * (lattice.length + 1)
    for at in range(1, lattice.length + 1):
        forward[at] = float(np.logaddexp.reduce([forward[at - 1], *(forward[lattice.first[k]] + any_label[k] for k in ending[at])])) if ending[at] else forward[at - 1]
    for at in range(lattice.length - 1, -1, -1):
        backward[at] = float(np.logaddexp.reduce([backward[at + 1], *(backward[lattice.after[k]] + any_label[k] for k in beginning[at])])) if beginning[at] else backward[at + 1]
    around = np.array(forward)[lattice.first] + np.array(backward)[lattice.after] - forward[-1]
    return np.exp(scores + around[:, None])


def most_likely_spans(lattice: Lattice, scores: np.ndarray) -> list[tuple[int, int]]:
    """Candidate and label of the spans of the best division of the text."""
    label = scores.argmax(axis=1)
    value = scores.max(axis=1)
    ending: list[list[int]] = [[] for _ in range(lattice.length + 1)]
    for k, after in enumerate(lattice.after):
        ending[after].append(k)
    best, chosen = [0.0] * (lattice.length + 1), [-1] * (lattice.length + 1)
    for at in range(1, lattice.length + 1):
        best[at] = best[at - 1]
        for k in ending[at]:
            if (total := best[lattice.first[k]] + value[k]) > best[at]:
                best[at], chosen[at] = total, k
    found, at = [], lattice.length
    while at:
        k = chosen[at]
        if k >= 0:
            found.append((k, int(label[k])))
        at = lattice.first[k] if k >= 0 else at - 1
    return found[::-1]


def fit_field(examples: list[tuple[Lattice, list[tuple[int, int]]]], labels: int, rounds: int = 40, penalty: float = 0.002) -> np.ndarray:
    """Weights (feature, label) that make the given spans likely; adaptive gradient steps over all examples."""
    weights = np.zeros((examples[0][0].features.shape[1], labels))
    steps = np.full_like(weights, 1e-6)
    for _ in range(rounds):
        slope = -penalty * weights
        for lattice, truth in examples:
            missing = -span_chances(lattice, lattice.features @ weights)
            for k, label in truth:
                missing[k, label] += 1
            slope += lattice.features.T @ missing / len(examples)
        steps += slope**2
        weights += slope / np.sqrt(steps)
    return weights
