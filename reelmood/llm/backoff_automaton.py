"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each history seen in training is a state, and each n-gram is an arc out of its history. If a state
has no arc for a token, its failure arc applies a backoff weight and leads to the history one word
shorter. The empty history is the root.

Unigrams use add-one smoothing. Each higher order uses the next lower order as its Dirichlet prior
(MacKay and Peto, 1995), with weight ``a``::

    p(w | h) = (count(h w) + a * p(w | h[1:])) / (count(h) + a)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# End-of-text token. It also serves as the history of a text's first word.
END = 0

_ROOT = 0
_LANE_TOKENS = 256


@dataclass(frozen=True)
class NGrams:
    """The n-grams of one order, with their training counts.

    ``histories`` and ``suffixes`` are indices into the next lower order. They identify each n-gram
    without its last token and without its first token, respectively. Both are 0 for unigrams.
    """

    last_tokens: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray


class BackoffAutomaton:
    """The subset of a model covered by the given n-grams. Weights are log10 probabilities."""

    def __init__(
        self, orders: Sequence[NGrams], prior_weights: Sequence[float], n_tokens: int
    ):
        """Build the automaton from the n-grams of each order.

        ``prior_weights`` has one weight per order. The first is the vocabulary size, including one
        entry shared by all unknown words. ``n_tokens`` is the number of training tokens.
        """
        self._history_length = len(orders) - 1
        self._unknown_weight = -np.log10(n_tokens + prior_weights[0])
        counts = np.array([n_tokens])
        states = np.array([_ROOT])
        probabilities = np.array([1 / prior_weights[0]])
        arcs = []
        failure_arcs = [(states, np.zeros(1))]
        n_states = 1
        start_state = _ROOT
        for order, (ngrams, prior) in enumerate(zip(orders, prior_weights), 1):
            probabilities = ngrams.counts + prior * probabilities[ngrams.suffixes]
            probabilities /= counts[ngrams.histories] + prior
            counts = ngrams.counts
            sources = states[ngrams.histories]
            states = states[ngrams.suffixes]
            if order < len(orders):
                failure_arcs.append(
                    (states, -np.log10(1 + counts / prior_weights[order]))
                )
                states = n_states + np.arange(len(counts))
                n_states += len(counts)
            is_end_token = ngrams.last_tokens == END
            if order == 1:
                start_state = states[is_end_token][0]
            keys = sources << 32 | ngrams.last_tokens
            seen = counts > 0
            targets = np.where(is_end_token, start_state, states)
            arcs.append((keys[seen], targets[seen], np.log10(probabilities[seen])))

        keys, targets, weights = map(np.concatenate, zip(*arcs))
        sort_indices = np.argsort(keys)
        self._arc_keys = np.append(keys[sort_indices], np.iinfo(np.int64).max)
        self._arc_targets = targets[sort_indices]
        self._arc_weights = weights[sort_indices]
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each token of the concatenated texts in one left-to-right pass.

        Tokens are split into fixed-size lanes for vectorised processing. Each lane first reads the
        history preceding its own tokens, so it starts in the final state of the previous lane.
        """
        overlap = self._history_length
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        padded = np.full(overlap + n_lanes * _LANE_TOKENS, END)
        padded[overlap : overlap + len(tokens)] = tokens
        states = np.full(n_lanes, _ROOT)
        weights = np.empty((overlap + _LANE_TOKENS, n_lanes))
        for step in range(overlap + _LANE_TOKENS):
            weights[step] = self._advance(states, padded[step::_LANE_TOKENS][:n_lanes])
        return weights[overlap:].T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token, backing off as needed; return the weights."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            keys = states[lanes] << 32 | tokens[lanes]
            arc_indices = np.searchsorted(self._arc_keys, keys)
            has_arc = self._arc_keys[arc_indices] == keys
            weights[lanes[has_arc]] += self._arc_weights[arc_indices[has_arc]]
            states[lanes[has_arc]] = self._arc_targets[arc_indices[has_arc]]
            lanes = lanes[~has_arc]
            at_root = states[lanes] == _ROOT
            weights[lanes[at_root]] += self._unknown_weight
            lanes = lanes[~at_root]
            weights[lanes] += self._failure_weights[states[lanes]]
            states[lanes] = self._failure_targets[states[lanes]]
        return weights
