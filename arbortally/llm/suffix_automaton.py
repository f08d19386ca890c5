"""Build a suffix automaton for a reference text and greedily parse texts into its substrings."""

import numpy as np


def build_automaton_edges(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of `reference` and return its (state, byte, next state) edges.

    Paths from state 0 spell out the substrings. There are at most two states and three edges per
    byte (Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_link, max_len = [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        suffix_link.append(link)
        max_len.append(length)
        return len(transitions) - 1

    last = 0
    for byte in reference:
        state, last = last, add_state({}, 0, max_len[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = suffix_link[last] = transitions[state][byte]
        if max_len[target] > max_len[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_link[target], max_len[state] + 1
            )
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_link[state]
    edges = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each column of `byte_matrix`.

    A byte missing from the reference counts as its own phrase. Vectorised across columns.
    """
    table, byte_to_symbol = _build_transition_table(edges)
    width = table.shape[1]
    state = np.zeros(byte_matrix.shape[1], np.int32)
    phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
    for row in byte_matrix:
        state = table.take(state + byte_to_symbol.take(row))
        phrase_counts += state < width * width
    return phrase_counts


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense transition table and a byte-to-column lookup. A mismatch starts a new phrase.

    Entries are row offsets into the flattened table. The first rows, one per column, represent a
    phrase that has just started with that symbol. The automaton's own states follow. Column 0 is
    reserved for unknown bytes.
    """
    source, byte, target = edges.T
    alphabet = np.flatnonzero(np.bincount(byte))
    width = len(alphabet) + 1
    byte_to_symbol = np.zeros(256, np.intp)
    byte_to_symbol[alphabet] = np.arange(1, width)
    table = np.tile(
        np.arange(width, dtype=np.int32) * width, (width + target.max() + 1, 1)
    )
    table[width + source, byte_to_symbol[byte]] = (width + target) * width
    table[1:width] = table[table[width, 1:] // width]
    return table, byte_to_symbol
