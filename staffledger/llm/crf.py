"""A linear-chain conditional random field that labels each block of a page as main text or not.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001). With binary labels, each
feature needs only one weight: its contribution to the "main" score. There are two transition
matrices, selected by whether a block is a sibling of the previous block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staffledger.llm.html_blocks import Block

_ITERATIONS = 120
_STEP_SIZE = 0.25
# Inverse variances of the Gaussian priors. Labels come in long runs, so unregularised transitions
# would dominate the fit and leave feature weights too small to detect an advert inside an article.
_FEATURE_REGULARISATION = 1.0
_TRANSITION_REGULARISATION = 300.0


class BlockLabeller(NamedTuple):
    """CRF feature weights, and transitions indexed by ``[is_sibling][previous label][label]``."""

    weights: dict[str, float]
    transitions: list

    def viterbi(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the most likely label sequence. Ties resolve to non-main text."""
        other_score = main_score = 0.0
        backpointers = []
        for block in blocks:
            from_other, from_main = self.transitions[block.is_sibling]
            if backpointers:
                to_other = other_score + from_other[0], main_score + from_main[0]
                to_main = other_score + from_other[1], main_score + from_main[1]
            else:
                to_other = to_main = 0.0, 0.0
            backpointers.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            emission = sum(
                [self.weights.get(feature, 0.0) for feature in block.features]
            )
            other_score = max(to_other)
            main_score = max(to_main) + emission
        labels, label = [], main_score > other_score
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


def fit_labeller(chains: pa.ListArray) -> BlockLabeller:
    """Fit the CRF on short chains of labelled blocks, maximising regularised likelihood with Adam.

    Each block is a struct of ``features``, ``is_sibling`` and ``is_main``.
    """
    if not len(chains):
        return BlockLabeller({}, np.zeros((2, 2, 2)).tolist())
    blocks = chains.flatten()
    lengths = pc.list_value_length(chains).to_numpy()
    features = blocks.field("features").flatten().dictionary_encode()
    codes = features.indices.to_numpy().astype(np.int64)
    n_features = len(features.dictionary)
    block_indices = pc.list_parent_indices(blocks.field("features")).to_numpy()
    is_block = np.arange(lengths.max()) < lengths[:, None]
    labels, is_sibling = np.zeros((2, *is_block.shape), np.int64)
    labels[is_block] = blocks.field("is_main").to_numpy(zero_copy_only=False)
    is_sibling[is_block] = blocks.field("is_sibling").to_numpy(zero_copy_only=False)
    is_step = is_block[:, 1:]
    transition_ids = (is_sibling[:, 1:] * 4 + labels[:, :-1] * 2 + labels[:, 1:])[
        is_step
    ]
    observed_counts = np.bincount(transition_ids, minlength=8)
    l2_penalties = np.repeat(
        [_FEATURE_REGULARISATION, _TRANSITION_REGULARISATION], [n_features, 8]
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        emissions = np.zeros(is_block.shape)
        emissions[is_block] = np.bincount(block_indices, params[codes], len(blocks))
        transitions = (
            params[n_features:].reshape(2, 2, 2)[is_sibling[:, 1:]]
            * is_step[..., None, None]
        )
        p_main, p_pair = compute_marginals(emissions, transitions)
        expected_counts = [
            p_pair[is_step & (is_sibling[:, 1:] == flag)].sum(axis=0) for flag in (0, 1)
        ]
        feature_grad = np.bincount(
            codes, (labels - p_main)[is_block][block_indices], n_features
        )
        transition_grad = observed_counts - np.ravel(expected_counts)
        return np.concatenate([feature_grad, transition_grad]) - l2_penalties * params

    params, moment1, moment2 = np.zeros((3, n_features + 8))
    for iteration in range(1, _ITERATIONS + 1):
        grad = compute_gradient(params)
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        update = (
            moment1
            / (1 - 0.8**iteration)
            / (np.sqrt(moment2 / (1 - 0.9**iteration)) + 1e-8)
        )
        params += _STEP_SIZE * (1 - iteration / (_ITERATIONS + 1)) * update
    weights = dict(zip(features.dictionary.to_pylist(), params.tolist()))
    return BlockLabeller(weights, params[n_features:].reshape(2, 2, 2).tolist())


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on a batch of chains.

    ``emissions[chain, block]`` scores "main" and ``transitions[chain, step, from, to]`` scores each
    transition. Returns the marginal probability of "main" per block and of each label pair per step.
    """
    main_potentials = np.exp(np.clip(emissions, -50, 50))
    potentials = np.stack([np.ones_like(main_potentials), main_potentials], axis=-1)
    factors = np.exp(transitions) * potentials[:, 1:, None, :]
    # Move chains to the last axis so each step operates on contiguous memory.
    factors = np.ascontiguousarray(factors.transpose(1, 2, 3, 0))
    forward, backward = np.ones((2, emissions.shape[1], 2, emissions.shape[0]))
    forward[0] = potentials[:, 0].T
    for step, factor in enumerate(factors):
        alpha = (forward[step, :, None] * factor).sum(axis=0)
        forward[step + 1] = alpha / alpha.sum(axis=0)
    for step in reversed(range(len(factors))):
        beta = (factors[step] * backward[step + 1]).sum(axis=1)
        backward[step] = beta / beta.sum(axis=0)
    label_scores = forward * backward
    p_pair = forward[:-1, :, None] * factors * backward[1:, None]
    p_pair /= p_pair.sum(axis=(1, 2), keepdims=True)
    return (label_scores[:, 1] / label_scores.sum(axis=1)).T, p_pair.transpose(
        3, 0, 1, 2
    )
