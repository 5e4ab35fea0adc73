"""Batched inference for linear-chain conditional random fields (Lafferty et al. 2001)."""

import numpy as np


def potentials(scores: np.ndarray) -> np.ndarray:
    """Exponentiate the label scores (one row per word), scaled so that each row's maximum is 1."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities for each word, and the expected label transition counts.

    ``emissions`` holds the per-word ``potentials`` of the concatenated sequences, which have the given
    ``lengths``. ``transitions[a, b]`` is the score of a transition from label a to label b.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_indices = [starts[:count] + step for step, count in enumerate(batch_sizes)]
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))

    step_emissions = [emissions.take(indices, axis=0) for indices in step_indices]
    alphas = []
    for emission in step_emissions:
        unscaled_alpha = (
            emission * (alphas[-1][: len(emission)] @ exp_transitions)
            if alphas
            else emission
        )
        alphas.append(unscaled_alpha / (unscaled_alpha @ ones))

    marginals = np.empty_like(emissions)
    pairwise_sums = np.zeros_like(exp_transitions)
    next_message = emissions[:0]
    for indices, emission, alpha in zip(
        reversed(step_indices), reversed(step_emissions), reversed(alphas)
    ):
        beta = np.ones_like(emission)
        beta[: len(next_message)] = next_message @ exp_transitions.T
        scale = 1 / ((alpha * beta) @ ones)
        pairwise_sums += (alpha * scale)[: len(next_message)].T @ next_message
        beta *= scale
        marginals[indices] = alpha * beta
        next_message = emission * beta
    return marginals, pairwise_sums * exp_transitions
