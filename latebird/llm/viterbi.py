"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np

from latebird.llm.batches import lengths_to_offsets


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximise each sequence's total score minus ``switch_penalty`` per label change.

    ``scores`` has one row per label and one column per element, with sequences of the given ``lengths`` concatenated.
    Each time step is vectorized across sequences, so batches of similar length are most efficient. Ties keep the
    current label, or otherwise resolve to the first label.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(n_active)[:-1]
    step = np.repeat(np.arange(len(n_active)), n_active)
    time_major_indices = (
        lengths_to_offsets(lengths)[longest_first][
            np.arange(len(step)) - step_offsets[step]
        ]
        + step
    )
    steps = list(zip(step_offsets.tolist(), n_active.tolist()))

    # Forward pass: each label's best path score relative to the overall best, after each element.
    relative_scores = np.take(scores, time_major_indices, axis=1)
    previous_scores = np.zeros((len(scores), len(lengths)), scores.dtype)
    for start, n in steps:
        current_scores = relative_scores[:, start : start + n]
        current_scores += np.maximum(previous_scores[:, :n], -switch_penalty)
        current_scores -= current_scores.max(axis=0)
        previous_scores = current_scores

    path = relative_scores.argmax(axis=0)
    for (start, _), (next_start, n) in zip(steps[-2::-1], steps[:0:-1]):
        next_labels = path[next_start : next_start + n]
        keeps_label = (
            relative_scores[next_labels, np.arange(start, start + n)] >= -switch_penalty
        )
        np.copyto(path[start : start + n], next_labels, where=keeps_label)
    labels = np.empty_like(path)
    labels[time_major_indices] = path
    return labels
