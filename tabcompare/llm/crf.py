"""A linear-chain conditional random field over discrete token features, in numpy.

Sequences are processed side by side: step ``t`` of the forward, backward and
Viterbi recursions handles token ``t`` of every sequence at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _steps(lengths: np.ndarray):
    """Order sequences by falling length; yield how many are still running at each step."""
    order = np.argsort(-lengths, kind="stable")
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    return order, running


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class ChainCrf:
    """``emissions[f][v]`` scores each label where feature ``f`` has value ``v``."""

    emissions: list[np.ndarray]
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sum(table[features[:, f]] for f, table in enumerate(self.emissions))

    def viterbi(self, features: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Most likely label of every token; sequence ``i`` is ``lengths[i]`` tokens from ``starts[i]``."""
        score = self.scores(features)
        back = np.zeros(score.shape, np.int8)
        labels = np.zeros(len(score), np.int8)
        order, running = _steps(lengths)
        starts, lengths = starts[order], lengths[order]
        for t in range(1, len(running)):
            at = starts[: running[t]] + t
            options = score[at - 1][:, :, None] + self.transitions
            back[at] = options.argmax(axis=1)
            score[at] += options.max(axis=1)
        ends = starts + lengths - 1
        labels[ends] = score[ends].argmax(axis=1)
        for t in range(len(running) - 1, 0, -1):
            at = starts[: running[t]] + t
            labels[at - 1] = back[at, labels[at]]
        return labels

    @classmethod
    def fit(
        cls, features: np.ndarray, sizes: list[int], labels: np.ndarray, n_labels: int,
        starts: np.ndarray, lengths: np.ndarray, ridge: float = 0.05, steps: int = 120,
    ) -> ChainCrf:
        """Maximise the penalised likelihood of labelled sequences by adaptive gradient steps."""
        model = cls([np.zeros((n, n_labels)) for n in sizes], np.zeros((n_labels, n_labels)))
        parameters = [*model.emissions, model.transitions]
        squares = [np.full(p.shape, 1e-6) for p in parameters]
        order, running = _steps(lengths)
        starts, lengths = starts[order], lengths[order]
        ends = starts + lengths - 1
        follows = np.ones(len(labels), bool)
        follows[starts] = False
        inner = np.flatnonzero(follows)
        for _ in range(steps):
            score = model.scores(features)
            forward, backward = score.copy(), np.zeros(score.shape)
            for t in range(1, len(running)):
                at = starts[: running[t]] + t
                forward[at] += _logsum(forward[at - 1][:, :, None] + model.transitions, 1)
            for t in range(len(running) - 1, 0, -1):
                at = starts[: running[t]] + t
                backward[at - 1] = _logsum(model.transitions + (score[at] + backward[at])[:, None, :], 2)
            total = np.zeros(len(labels))
            total[starts] = _logsum(forward[ends], 1)
            total = np.repeat(total[np.sort(starts)], lengths[np.argsort(starts)])
            expected = np.exp(forward + backward - total[:, None])
            wrong = -expected
            wrong[np.arange(len(labels)), labels] += 1
            gradients = []
            for f, table in enumerate(model.emissions):
                gradient = np.zeros(table.shape)
                np.add.at(gradient, features[:, f], wrong)
                gradients.append(gradient)
            pairs = np.exp(
                forward[inner - 1][:, :, None] + model.transitions + (score[inner] + backward[inner])[:, None, :]
                - total[inner][:, None, None]
            ).sum(axis=0)
            gradient = -pairs
            np.add.at(gradient, (labels[inner - 1], labels[inner]), 1)
            gradients.append(gradient)
            for p, g, s in zip(parameters, gradients, squares, strict=True):
                g -= ridge * p
                s += g * g
                p += 0.5 * g / np.sqrt(s)
        return model
