"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF).

All words in a batch are concatenated into one chain that resets at the start of each text. The
chain is split into equal-length chunks (lanes) that are processed in vectorized steps, so a long
text takes no more steps than a short one.
"""

from typing import NamedTuple

import numpy as np

LANE_WORDS = 128
TOLERANCE = 1e-6
# Prevents label probabilities from underflowing to zero in float32.
MIN_LOG_POTENTIAL = -30.0


class Posterior(NamedTuple):
    """Forward-backward results. Per-word arrays have shape (n_labels, n_words)."""

    potentials: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray
    transitions: np.ndarray

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each word."""
        joint = self.from_left * self.potentials * self.from_right
        return joint / joint.sum(axis=0)

    def expected_transitions(self, start_mask: np.ndarray) -> np.ndarray:
        """Return the expected transition count for each label pair, excluding text boundaries."""
        non_start_indices = np.flatnonzero(~start_mask)
        left = (self.from_left * self.potentials)[:, non_start_indices - 1]
        right = (self.from_right * self.potentials)[:, non_start_indices]
        normalizers = ((self.transitions.T @ left) * right).sum(axis=0)
        return (left / normalizers) @ right.T * self.transitions


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, start_mask: np.ndarray
) -> Posterior:
    """Run the forward and backward passes.

    Args:
        emissions: emission score of each label (row) at each word (column).
        transitions: transition score from one label (row) to the next (column).
        start_mask: boolean mask marking the first word of each text.
    """
    potentials = _exponentiate(emissions - emissions.max(axis=0))
    transition_potentials = _exponentiate(transitions - transitions.max())
    forward = _compute_messages(potentials, transition_potentials, start_mask)
    backward = _compute_messages(
        potentials[:, ::-1], transition_potentials.T, np.roll(start_mask, -1)[::-1]
    )[:, ::-1]
    return Posterior(potentials, forward, backward, transition_potentials)


def _exponentiate(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores, MIN_LOG_POTENTIAL), dtype=np.float32)


def _compute_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, start_mask: np.ndarray
) -> np.ndarray:
    """Compute each word's incoming message from the preceding words.

    Each lane is initialized with the preceding lane's final message from the previous iteration,
    until these boundary messages converge. The influence of the initial state decays quickly, so
    two iterations are usually enough.
    """
    n_labels, n_words = potentials.shape
    n_lanes = n_words // LANE_WORDS + 1
    padding = n_lanes * LANE_WORDS - n_words
    padded = np.pad(potentials, [(0, 0), (0, padding)], constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(n_labels, n_lanes, -1).transpose(2, 0, 1)
    )
    resets = (
        np.pad(start_mask, (0, padding), constant_values=True).reshape(n_lanes, -1).T
    )
    resets = [np.flatnonzero(lane_mask) for lane_mask in resets]

    messages = np.empty_like(step_potentials)
    boundary_messages = np.full((n_labels, n_lanes), 1 / n_labels, np.float32)
    for _ in range(n_lanes):
        message = boundary_messages.copy()
        for step in range(LANE_WORDS):
            message[:, resets[step]] = 1 / n_labels
            messages[step] = message
            message = transition_potentials.T @ (message * step_potentials[step])
            message /= message.sum(axis=0)
        if np.allclose(
            message[:, :-1], boundary_messages[:, 1:], rtol=TOLERANCE, atol=0
        ):
            break
        boundary_messages[:, 1:] = message[:, :-1]
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
