"""An Aho-Corasick automaton over integer word ids, stored in flat arrays that can be shared between processes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

UNKNOWN = -1

_ROOT = 0
_LANE_WORDS = 64


class AhoCorasickAutomaton(NamedTuple):
    """States are numbered in breadth-first order, so the trie edges form a single sorted array."""

    edges: (
        np.ndarray
    )  # incoming edge per state: parent state in the high 32 bits, word id in the low 32 bits
    depths: np.ndarray
    fallbacks: (
        np.ndarray
    )  # failure links: the state of each state's longest proper suffix
    outputs: (
        np.ndarray
    )  # output links: the deepest accepting state on the failure chain (self included), or the root

    @classmethod
    def build(
        cls, word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[AhoCorasickAutomaton, np.ndarray]:
        """Build an automaton from patterns given as slices of `word_ids`. Return it and each pattern's final state."""
        level_edges = [np.array([UNKNOWN], np.int64)]
        pattern_states = np.zeros(len(starts), np.int64)
        num_states = 1
        for depth in range(lengths.max(initial=0)):
            is_active = lengths > depth
            edges, edge_indices = np.unique(
                pattern_states[is_active] << 32 | word_ids[starts[is_active] + depth],
                return_inverse=True,
            )
            pattern_states[is_active], num_states = (
                num_states + edge_indices,
                num_states + len(edges),
            )
            level_edges.append(edges)

        depths = np.repeat(
            np.arange(len(level_edges), dtype=np.min_scalar_type(len(level_edges))),
            [*map(len, level_edges)],
        )
        automaton = cls(
            np.concatenate(level_edges),
            depths,
            np.zeros(num_states, np.int32),
            np.zeros(num_states, np.int32),
        )
        automaton.outputs[pattern_states] = pattern_states
        for depth in range(2, len(level_edges)):
            level = slice(*np.searchsorted(depths, [depth, depth + 1]))
            edges = level_edges[depth]
            automaton.fallbacks[level] = automaton._advance(
                automaton.fallbacks[edges >> 32], edges & 0xFFFFFFFF
            )
            automaton.outputs[level] = np.maximum(
                automaton.outputs[level], automaton.outputs[automaton.fallbacks[level]]
            )
        return automaton, pattern_states

    def matches(self, word_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of end positions and accepting states for all pattern matches in `word_ids`.

        A state depends on at most as many words as the longest pattern has. The input is therefore split into lanes
        that overlap by that length, and all lanes advance together in vectorized steps.
        """
        overlap = int(self.depths[-1])
        num_lanes = -(-len(word_ids) // _LANE_WORDS)
        padded = np.pad(
            word_ids,
            (overlap, num_lanes * _LANE_WORDS - len(word_ids)),
            constant_values=UNKNOWN,
        )
        states = np.zeros(num_lanes, np.int64)
        states_by_step = []
        for step in range(overlap + _LANE_WORDS):
            states = self._advance(states, padded[step::_LANE_WORDS][:num_lanes])
            states_by_step.append(states)

        end_positions = np.arange(len(word_ids))
        match_states = self.outputs[
            np.stack(states_by_step[overlap:], axis=1).ravel()[: len(word_ids)]
        ]
        while match_states.any():
            end_positions = end_positions[match_states != _ROOT]
            match_states = match_states[match_states != _ROOT]
            yield end_positions, match_states
            match_states = self.outputs[self.fallbacks[match_states]]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the next state for each state and word id, following failure links until an edge matches."""
        next_states = np.zeros(len(states), np.int64)
        pending = np.flatnonzero(word_ids != UNKNOWN)
        states = states[pending]
        while len(pending):
            edge_keys = states.astype(np.int64) << 32 | word_ids[pending]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge]
            needs_fallback = ~has_edge & (states != _ROOT)
            pending = pending[needs_fallback]
            states = self.fallbacks[states[needs_fallback]]
        return next_states
