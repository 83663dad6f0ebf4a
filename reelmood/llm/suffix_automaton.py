"""Build the suffix automaton of a text and cross-parse other texts against it."""

from __future__ import annotations

import numpy as np

from reelmood.llm.arrays import sizes_to_offsets, parent_indices

# Texts are split into lanes of this many bytes for vectorized parsing. Phrases never span lanes.
LANE_BYTES = 512
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF


def build_automaton(text: bytes) -> np.ndarray:
    """Return the suffix automaton's transitions as ``(source, byte, target)`` rows.

    Starting from state 0, they accept exactly the substrings of ``text``.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (source, *edge)
        for source, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


class Lanes:
    """Texts split into fixed-size lanes so one array operation advances every lane by a byte."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self._n_texts = len(offsets) - 1
        n_lanes = -(-np.diff(offsets) // LANE_BYTES)
        self._text_of_lane = parent_indices(n_lanes)
        padded = np.full(n_lanes.sum() * LANE_BYTES, _PADDING, np.uint8)
        for dest, start, end in zip(
            sizes_to_offsets(n_lanes) * LANE_BYTES, offsets[:-1], offsets[1:]
        ):
            padded[dest : dest + end - start] = data[start:end]
        self._steps = padded.reshape(-1, LANE_BYTES).T.tobytes()

    def count_phrases(self, transitions: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each text. An unmatched byte counts as one phrase."""
        table, byte_to_column = _build_transition_table(transitions)
        row_offsets, phrase_counts = np.zeros((2, len(self._text_of_lane)), np.int32)
        columns = np.frombuffer(self._steps.translate(byte_to_column), np.uint8)
        for step_columns in columns.reshape(LANE_BYTES, len(row_offsets)):
            row_offsets += step_columns
            row_offsets = table.take(row_offsets)
            phrase_counts += row_offsets & 1
            row_offsets >>= 1
        return np.bincount(self._text_of_lane, phrase_counts, self._n_texts)


def _build_transition_table(transitions: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Return a flattened dense transition table and its byte-to-column mapping.

    Each entry is twice the next state's row offset, plus one if the byte starts a new phrase.
    """
    sources, symbols, targets = transitions.T
    alphabet = np.unique(symbols)
    unmatched_column, padding_column, width = range(len(alphabet), len(alphabet) + 3)
    byte_to_column = np.full(256, unmatched_column, np.uint8)
    byte_to_column[alphabet], byte_to_column[_PADDING] = (
        np.arange(len(alphabet)),
        padding_column,
    )

    restart_row = np.ones(width, np.int32)
    restart_row[byte_to_column[symbols[sources == 0]]] += (
        2 * width * targets[sources == 0]
    )
    restart_row[padding_column] = 0
    table = np.tile(restart_row, (targets.max(initial=0) + 1, 1))
    table[sources, byte_to_column[symbols]] = 2 * width * targets
    table[0] = restart_row
    return table.ravel(), byte_to_column.tobytes()
