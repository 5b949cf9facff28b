"""Small linear classifiers, fitted with numpy on bounded samples."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


def support_vector_plane(rows: np.ndarray, signs: np.ndarray, penalty: float = 0.01, rounds: int = 25) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    Newton steps: rows inside the margin form a ridge regression, solved again until
    the set of such rows no longer changes.
    """
    weights = np.zeros(rows.shape[1])
    inside = np.ones(len(rows), dtype=bool)
    for _ in range(rows.shape[1] and rounds):
        near = rows[inside]
        gram = near.T @ near
        gram[np.diag_indices_from(gram)] += penalty
        weights = np.linalg.solve(gram, near.T @ signs[inside])
        now = signs * (rows @ weights) < 1
        if np.array_equal(now, inside):
            break
        inside = now
    return weights


@dataclass
class PairwiseVote:
    """One support vector machine for every two labels; the label that wins most pairs is chosen."""

    labels: list[str]
    pairs: list[tuple[int, int]]
    planes: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, labels: np.ndarray) -> PairwiseVote:
        names = sorted(set(labels.tolist()))
        pairs = list(combinations(range(len(names)), 2))
        planes = []
        for first, second in pairs:
            own = (labels == names[first]) | (labels == names[second])
            planes.append(support_vector_plane(rows[own], np.where(labels[own] == names[first], 1.0, -1.0)))
        return PairwiseVote(names, pairs, np.array(planes).reshape(len(pairs), rows.shape[1]))

    def choose(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the chosen label and its confidence from 0 to 1, per row."""
        sure = 1 / (1 + np.exp(-np.clip(4 * (rows @ self.planes.T), -50, 50)))
        votes, trust = np.zeros((2, len(rows), len(self.labels)))
        for k, (first, second) in enumerate(self.pairs):
            votes[:, first] += sure[:, k] >= 0.5
            votes[:, second] += sure[:, k] < 0.5
            trust[:, first] += sure[:, k]
            trust[:, second] += 1 - sure[:, k]
        best = np.argmax(votes * len(self.labels) + trust, axis=1)
        if not self.pairs:
            return best, np.ones(len(rows))
        return best, trust[np.arange(len(rows)), best] / (len(self.labels) - 1)
