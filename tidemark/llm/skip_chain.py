"""A skip-chain conditional random field (Sutton and McCallum, 2004), for use on executors.

Linear-chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word. Edges of the
same type share one potential matrix. Skip edges create cycles, so marginals are estimated by loopy belief propagation.
Each iteration sweeps every mention chain forward and backward, so evidence propagates across chains of any length.
Belief and message arrays have one row per label.
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

_ROUNDS = 6
_MIN_SCORE = -20.0
_STEP, _PENALTY, _LEAST_SCALE = 0.1, 0.01, 0.1

_TokenIndex = slice | np.ndarray
_Pair = tuple[np.ndarray, np.ndarray]


class TokenGraph(NamedTuple):
    """Token features and edges of a skip-chain graph.

    ``features`` has one row of weight indices per feature template. ``breaks`` lists the tokens that end a sequence.
    Skip edges run from ``earlier`` to ``later``; neither array may contain duplicates.
    """

    features: list[np.ndarray]
    breaks: np.ndarray
    earlier: np.ndarray
    later: np.ndarray


def _normalize(values: np.ndarray) -> np.ndarray:
    values *= 1 / values.sum(axis=0)
    return values


class _Edges:
    """Belief propagation messages for all edges of one type. Edges in ``masked_edges`` pass no messages."""

    def __init__(
        self,
        beliefs: np.ndarray,
        scores: np.ndarray,
        src: _TokenIndex,
        dst: _TokenIndex,
        masked_edges: np.ndarray,
    ):
        self._beliefs = beliefs
        self._first = src
        self._second = dst
        self._cut = masked_edges
        self._potentials = np.exp(scores)
        self._forward = np.ones_like(beliefs[:, src])
        self._backward = np.ones_like(beliefs[:, src])

    def _without_own_messages(self) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._beliefs[:, self._first] / self._backward,
            self._beliefs[:, self._second] / self._forward,
        )

    def update(self) -> None:
        src_beliefs, dst_beliefs = self._without_own_messages()
        forward = _normalize(np.einsum("ab,an->bn", self._potentials, src_beliefs))
        backward = _normalize(np.einsum("ab,bn->an", self._potentials, dst_beliefs))
        forward[:, self._cut] = backward[:, self._cut] = 1
        self._beliefs[:, self._second] = dst_beliefs * forward
        self._beliefs[:, self._first] *= backward / self._backward
        self._forward, self._backward = forward, backward

    def surplus(self, one_hot_labels: np.ndarray) -> np.ndarray:
        """Return the observed minus expected count of each label pair on these edges."""
        src_beliefs, dst_beliefs = (
            _normalize(beliefs) for beliefs in self._without_own_messages()
        )
        edge_mask = np.ones(src_beliefs.shape[1], np.float32)
        edge_mask[self._cut] = 0
        weights = edge_mask / np.einsum(
            "an,ab,bn->n", src_beliefs, self._potentials, dst_beliefs
        )
        observed = np.einsum(
            "an,bn->ab",
            one_hot_labels[:, self._first] * edge_mask,
            one_hot_labels[:, self._second],
        )
        return observed - self._potentials * np.einsum(
            "an,bn->ab", src_beliefs * weights, dst_beliefs
        )


class _SkipEdges(_Edges):
    """Skip edges that form mention chains. Sweeps are vectorized across chains and advance one edge at a time."""

    def __init__(
        self, beliefs: np.ndarray, scores: np.ndarray, src: np.ndarray, dst: np.ndarray
    ):
        outgoing_edge = np.full(beliefs.shape[1], -1)
        outgoing_edge[src] = np.arange(len(src))
        levels = [np.flatnonzero(~np.isin(src, dst))]
        while (next_edges := outgoing_edge[dst[levels[-1]]]).max(initial=-1) >= 0:
            levels.append(next_edges[next_edges >= 0])
        order = np.concatenate(levels)
        super().__init__(beliefs, scores, src[order], dst[order], order[:0])
        self._levels = [
            slice(*bounds)
            for bounds in pairwise(accumulate(map(len, levels), initial=0))
        ]

    def _sweep(
        self,
        levels: list[slice],
        potentials: np.ndarray,
        endpoints: _Pair,
        messages: _Pair,
    ) -> None:
        (src, dst), (outgoing, incoming) = endpoints, messages
        for level in levels:
            src_beliefs = self._beliefs[:, src[level]] / incoming[:, level]
            message = _normalize(np.einsum("ab,an->bn", potentials, src_beliefs))
            self._beliefs[:, dst[level]] *= message / outgoing[:, level]
            outgoing[:, level] = message

    def update(self) -> None:
        endpoints = (self._first, self._second)
        messages = (self._forward, self._backward)
        self._sweep(self._levels, self._potentials, endpoints, messages)
        self._sweep(
            self._levels[::-1], self._potentials.T, endpoints[::-1], messages[::-1]
        )

    def beside_cues(self) -> tuple[np.ndarray, np.ndarray]:
        """For chains with a cue, return the other mentions and their marginals given a single skip edge to the cue."""
        local_beliefs = self._beliefs.copy()
        heads = np.arange(self._beliefs.shape[1])
        local_beliefs[:, self._first] /= self._backward
        local_beliefs[:, self._second] /= self._forward
        for level in self._levels:
            heads[self._second[level]] = heads[self._first[level]]
        mentions = np.union1d(self._first, self._second)
        local_beliefs = _normalize(local_beliefs[:, mentions])
        heads = heads[mentions]
        order = np.lexsort((local_beliefs[0], heads))
        cues = order[heads[order].searchsorted(heads)]
        has_cue = (local_beliefs[0, cues] < 0.5) & (mentions[cues] != mentions)
        evidence = np.einsum(
            "ab,an->bn", self._potentials, local_beliefs[:, cues[has_cue]]
        )
        return mentions[has_cue], _normalize(local_beliefs[:, has_cue] * evidence)


class SkipChainCrf:
    """A CRF with log-potentials ``unary`` (per feature and label), ``chain`` and ``skip`` (both per label pair)."""

    def __init__(self, n_features: int, n_labels: int):
        self.unary = np.zeros((n_features, n_labels), np.float32)
        self.chain, self.skip = np.zeros((2, n_labels, n_labels), np.float32)

    def _propagate(self, graph: TokenGraph) -> tuple[np.ndarray, _Edges, _Edges]:
        scores = sum(self.unary.take(row, axis=0) for row in graph.features).T.copy()
        beliefs = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        chain_edges = _Edges(
            beliefs, self.chain, slice(0, -1), slice(1, None), graph.breaks
        )
        skip_edges = _SkipEdges(beliefs, self.skip, graph.earlier, graph.later)
        for _ in range(_ROUNDS):
            chain_edges.update()
            skip_edges.update()
        return beliefs, chain_edges, skip_edges

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        return _normalize(self._propagate(graph)[0])

    def cued_marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return marginals where a cue influences each mention of its word at least as much as in a two-mention chain.

        A chain's cue is the mention with the lowest probability of label 0 given only its local context, provided
        that probability is below 0.5. In the standard marginals, its evidence decays with each edge and can be
        outweighed by a few mentions with uninformative context.
        """
        beliefs, _, skip_edges = self._propagate(graph)
        mentions, cued_probs = skip_edges.beside_cues()
        marginals = _normalize(beliefs)
        marginals[:, mentions] = np.where(
            cued_probs[0] < marginals[0, mentions], cued_probs, marginals[:, mentions]
        )
        return marginals

    def _gradients(self, graph: TokenGraph, labels: np.ndarray) -> list[np.ndarray]:
        one_hot_labels = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        beliefs, chain_edges, skip_edges = self._propagate(graph)
        chain_grad = chain_edges.surplus(one_hot_labels)
        skip_grad = skip_edges.surplus(one_hot_labels)
        features = np.concatenate(graph.features)
        residuals = np.tile(one_hot_labels - _normalize(beliefs), len(graph.features))
        unary_grad = np.array(
            [np.bincount(features, row, len(self.unary)) for row in residuals]
        ).T
        return [unary_grad, chain_grad, (skip_grad + skip_grad.T) / 2]

    def fit(self, batches: list[tuple[TokenGraph, np.ndarray]], epochs: int) -> None:
        """Maximize the label likelihood using Adam with learning rate decay. Expectations come from the beliefs."""
        parameters = [self.unary, self.chain, self.skip]
        schedule = batches * epochs
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step, (graph, labels) in enumerate(schedule):
            learning_rate = _STEP * (1 - step / len(schedule))
            for param, (exp_avg, exp_avg_sq), grad in zip(
                parameters, moments, self._gradients(graph, labels)
            ):
                grad -= _PENALTY * param
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
                param += learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + _LEAST_SCALE)
