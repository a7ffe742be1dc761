"""Exact, batched forward-backward inference for linear-chain conditional random fields.

The chains are concatenated and split into equal-length segments, and numpy operations are vectorised across the
segments. A first pass computes each segment's transfer matrix, which maps a message from one end to the other.
These give each segment's incoming messages, so one long chain costs no more than many short ones.
"""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Posterior:
    """``marginals[t, k]`` is the probability that position ``t`` has label ``k``, given its whole chain."""

    marginals: np.ndarray
    _forward: np.ndarray
    _moves: np.ndarray
    _starts: np.ndarray

    def transition_counts(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition within chains."""
        positions = np.flatnonzero(~self._starts)
        prev_forward = _from_segments(self._forward)[positions - 1]
        return self._moves * (
            prev_forward.T @ (self.marginals[positions] / (prev_forward @ self._moves))
        )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> Posterior:
    """Compute the posterior label distribution at each position. Requires at least one position.

    :param emissions: the score of each label (column) at each position (row).
    :param transitions: the score for one label (row) being followed by another (column).
    :param starts: whether a new chain begins at each position; must be true at the first.
    """
    num_positions, num_labels = emissions.shape
    segment_length = math.isqrt(num_positions // 2) + 1
    scores = _to_segments(emissions.astype(np.float32), segment_length, 0)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    is_chain_start = _to_segments(starts[:, None], segment_length, True)
    transition_potentials = np.exp(transitions - transitions.max()).astype(np.float32)

    def propagate(weights: np.ndarray, messages: np.ndarray, step: int) -> np.ndarray:
        """Propagate messages across the transition before ``step``, resetting them at chain boundaries."""
        return np.where(
            is_chain_start[step],
            messages.sum(axis=-2, keepdims=True),
            weights @ messages,
        )

    transfers = np.broadcast_to(
        np.eye(num_labels, dtype=np.float32)[:, :, None],
        (num_labels, *potentials.shape[1:]),
    )
    for step in range(segment_length):
        transfers = (
            propagate(transition_potentials.T, transfers, step) * potentials[step]
        )
        transfers /= transfers.sum(axis=(0, 1))

    forward = np.empty_like(potentials)
    messages = _incoming_messages(transfers.transpose(2, 0, 1))
    for step in range(segment_length):
        messages = forward[step] = _normalised(
            propagate(transition_potentials.T, messages, step) * potentials[step]
        )

    marginals = np.empty_like(potentials)
    messages = _incoming_messages(transfers.transpose(2, 1, 0)[::-1])[:, ::-1]
    for step in reversed(range(segment_length)):
        marginals[step] = _normalised(forward[step] * messages)
        messages = _normalised(
            propagate(transition_potentials, messages * potentials[step], step)
        )
    return Posterior(
        _from_segments(marginals)[:num_positions],
        forward,
        transition_potentials,
        starts,
    )


def _to_segments(
    rows: np.ndarray, segment_length: int, pad_value: float | bool
) -> np.ndarray:
    """Pad and reshape a (position, label) array to (step, label, segment)."""
    padded = np.pad(
        rows, ((0, -len(rows) % segment_length), (0, 0)), constant_values=pad_value
    )
    return np.ascontiguousarray(
        padded.reshape(-1, segment_length, rows.shape[1]).transpose(1, 2, 0)
    )


def _from_segments(segmented: np.ndarray) -> np.ndarray:
    return segmented.transpose(2, 0, 1).reshape(-1, segmented.shape[1])


def _incoming_messages(transfers: np.ndarray) -> np.ndarray:
    """Return the incoming message of each segment, with shape (label, segment)."""
    messages = np.ones(transfers.shape[:2], np.float32)
    for segment in range(1, len(transfers)):
        messages[segment] = _normalised(messages[segment - 1] @ transfers[segment - 1])
    return messages.T


def _normalised(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=0)
