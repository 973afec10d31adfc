"""Cross parsing: greedily split a text into the longest phrases that occur in a sample text."""

from typing import NamedTuple

import numpy as np

from cotravel.llm.text import translate

# Pads a matrix column past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_PADDING_SYMBOL, _UNSEEN_SYMBOL, _FIRST_SYMBOL = range(3)


class Parser(NamedTuple):
    """The suffix automaton of a sample, stored as a (state, symbol) transition table.

    ``symbols`` maps bytes to symbol ids. Where the automaton has no transition, the current phrase
    ends and the table points to the state whose id equals the symbol id, which represents a new
    phrase starting with that symbol. State 0 is the root, and padding transitions to it.
    """

    symbols: np.ndarray
    table: np.ndarray


def build_parser(sample: bytes) -> Parser:
    """Build the parser for ``sample``. The automaton has fewer than two states per byte."""
    alphabet = sorted(set(sample))
    symbols = np.full(256, _UNSEEN_SYMBOL, np.uint8)
    symbols[alphabet], symbols[PADDING] = (
        _FIRST_SYMBOL + np.arange(len(alphabet)),
        _PADDING_SYMBOL,
    )
    n_symbols = _FIRST_SYMBOL + len(alphabet)

    transitions = _build_transitions(sample.translate(symbols.tobytes()))
    n_states = n_symbols + len(transitions)
    table = np.tile(
        np.arange(n_symbols, dtype=np.min_scalar_type(n_states)), (n_states, 1)
    )
    for state, edges in enumerate(transitions, start=n_symbols):
        for symbol, target in edges.items():
            table[state, symbol] = n_symbols + target
    for symbol, target in transitions[0].items():
        table[symbol] = table[n_symbols + target]
    return Parser(symbols, table)


def count_phrases(byte_matrix: np.ndarray, parser: Parser) -> np.ndarray:
    """Count the phrases in each column of ``byte_matrix``, vectorized across columns.

    Each phrase is the longest match from its start position. A byte that does not occur in the
    sample counts as a separate phrase.
    """
    n_symbols = parser.table.shape[1]
    table = parser.table.ravel()
    states = np.zeros(byte_matrix.shape[1], table.dtype)
    n_phrases = np.zeros(byte_matrix.shape[1], np.int32)
    for symbols in translate(byte_matrix, parser.symbols):
        flat_indices = np.multiply(states, n_symbols, dtype=np.intp)
        flat_indices += symbols
        states = table.take(flat_indices)
        n_phrases += (states < n_symbols) & (symbols != _PADDING_SYMBOL)
    return n_phrases


def _build_transitions(sample: bytes) -> list[dict[int, int]]:
    """Build transitions with the online algorithm of Blumer et al. (1985). State 0 is the root."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions
