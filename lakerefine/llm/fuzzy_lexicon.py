"""Fuzzy matching of lexicon terms in text.

The terms are stored in a trie, which is intersected with their Levenshtein automata. Each state is
the set of trie nodes reachable from the input so far, each with its minimum edit distance. States
are precomputed, so matching costs one table lookup per letter regardless of lexicon size, and most
words are rejected after three letters.

Special characters delimit words but can also mask letters, as in ``n!twit`` or ``n**wit``. If none
of the parts matches, the whole masked word is therefore also looked up in the trie.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from lakerefine.llm.arrays import concat_ranges
from lakerefine.llm.characters import fold_case, is_word_character, encode_symbols

STEM_MARKER = "*"
LETTER_WILDCARD = "*"
# Digits and special characters used as substitutes for similar-looking letters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
LEETSPEAK_MAP |= {"@": "a", "$": "s", "!": "i"}
_BREAK, _MASK, _INNER_MASK, _OTHER = range(4)
# At a word boundary, an inner mask character is treated as punctuation or emphasis.
_MASKS = {"@": _MASK, "$": _MASK, "!": _INNER_MASK, LETTER_WILDCARD: _INNER_MASK}
_DEAD, _START = 0, 1


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance by term length. Short terms get 0 to avoid false positives."""
    length = len(term.removesuffix(STEM_MARKER))
    if length < 5:
        return 0
    return 1 if length < 9 else 2


def folded(character: str) -> str:
    return LEETSPEAK_MAP.get(character) or fold_case(character)


@dataclass(frozen=True)
class Matches:
    """Parallel arrays of each match's text index, span in that text, term index and edit count."""

    texts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    terms: np.ndarray
    edits: np.ndarray
    words_per_text: np.ndarray


@dataclass(frozen=True)
class FuzzyMatcher:
    """Match each word to the closest term by edit distance, breaking ties by term order.

    A term ending in ``*`` is a stem and matches any word that starts with it or with a misspelling
    of it. A masked word must match exactly apart from its mask characters, each of which counts as
    one edit.
    """

    trie: _TrieNode
    alphabet: dict[str, int]
    transitions: np.ndarray
    accepted: np.ndarray
    longest: int

    @classmethod
    def of(cls, terms: Sequence[str]) -> FuzzyMatcher:
        root = _TrieNode()
        for term_id, term in enumerate(terms):
            root.insert(term, term_id)
        letters = sorted(
            {folded(c) for term in terms for c in term.removesuffix(STEM_MARKER)}
        )
        alphabet = {letter: symbol for symbol, letter in enumerate(letters, _OTHER + 1)}

        states = [frozenset(), _epsilon_closure([(root, 0)])]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions, accepted = [], []
        for state in states:
            row = np.full(_OTHER + 1 + len(alphabet), _DEAD, np.int32)
            for letter in (
                None,
                *{letter for node, _ in state for letter in node.children},
            ):
                next_state = _step(state, letter)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                row[alphabet.get(letter, slice(_OTHER, None))] = state_ids[next_state]
            transitions.append(row)
            candidates = (
                (edits, node.term) for node, edits in state if edits <= node.term_edits
            )
            accepted.append(min(candidates, default=(0, -1)))
        max_length = max((len(term) + allowed_edits(term) for term in terms), default=0)
        return cls(
            root,
            alphabet,
            np.array(transitions),
            np.array(accepted, np.int32),
            max_length,
        )

    def find(self, texts: Sequence[str]) -> Matches:
        """Find all matching words. Each text must start and end with a non-word character."""
        symbols, offsets = encode_symbols(texts, self._symbol)
        starts, stops = _find_runs(symbols >= _OTHER)
        final_states = self._final_states(symbols, starts)
        matched = np.flatnonzero(self.accepted[:, 1][final_states] >= 0)
        plain_matches = np.column_stack(
            [starts[matched], stops[matched], self.accepted[final_states[matched]]]
        )
        all_matches = np.vstack(
            [
                plain_matches,
                *self._masked_matches("".join(texts), symbols, starts[matched]),
            ]
        )

        match_starts, match_stops, edits, term_ids = all_matches[
            np.argsort(all_matches[:, 0])
        ].T
        text_ids = np.searchsorted(offsets, match_starts, "right") - 1
        spans = match_starts - offsets[text_ids], match_stops - offsets[text_ids]
        return Matches(
            text_ids, *spans, term_ids, edits, np.diff(np.searchsorted(starts, offsets))
        )

    def _final_states(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each word's final automaton state, advancing all words one letter per step."""
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        states = np.full(len(starts), _START, np.int32)
        width = self.transitions.shape[1]
        table = self.transitions.ravel()
        # Past the maximum term length only stem matches remain, and they accept any suffix.
        for position in range(self.longest + 1):
            letters = symbols[starts[word_ids] + position].view(np.int32)
            ended = np.flatnonzero(letters < _OTHER)
            final_states[word_ids[ended]] = states[ended]
            states = table[states * width + letters]
            active = np.flatnonzero(states)
            word_ids = word_ids[active]
            states = states[active]
        final_states[word_ids] = states
        return final_states

    def _masked_matches(
        self, text: str, symbols: np.ndarray, match_starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, stop, edits, term ID) for masked words that contain no existing match."""
        starts, stops, mask_counts = _find_masked_words(symbols)
        unmatched = np.searchsorted(match_starts, starts) == np.searchsorted(
            match_starts, stops
        )
        for start, stop, edits in np.column_stack([starts, stops, mask_counts])[
            unmatched
        ].tolist():
            if (term_id := self.trie.term_behind(text[start:stop])) >= 0:
                yield start, stop, edits, term_id

    def _symbol(self, character: str) -> int:
        if is_word_character(character) or character.isdigit():
            return self.alphabet.get(folded(character), _OTHER)
        return _MASKS.get(character, _BREAK)


def _find_runs(flags: np.ndarray) -> np.ndarray:
    """Return the starts and stops of runs of true values. The first and last flag must be false."""
    return (np.flatnonzero(np.diff(flags)) + 1).reshape(-1, 2).T


def _find_masked_words(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, stop offset and mask character count of each masked word."""
    in_word = symbols != _BREAK
    starts, stops = _find_runs(symbols == _INNER_MASK)
    at_boundary = ~(in_word[starts - 1] & in_word[stops])
    in_word[concat_ranges(starts[at_boundary], (stops - starts)[at_boundary])] = False
    starts, stops = _find_runs(in_word)
    mask_positions = np.flatnonzero(in_word & (symbols < _OTHER))
    word_ids, counts = np.unique(
        np.searchsorted(starts, mask_positions, "right") - 1, return_counts=True
    )
    return starts[word_ids], stops[word_ids], counts


@dataclass(eq=False)
class _TrieNode:
    """A node in the lexicon trie.

    ``budget`` is the maximum edit distance allowed by any term in the subtree. An ``open`` node
    accepts any suffix at no cost.
    """

    children: dict[str, _TrieNode] = field(default_factory=dict)
    budget: int = 0
    term: int = -1
    term_edits: int = -1
    stem: _TrieNode | None = None
    open: bool = False

    def insert(self, term: str, term_id: int) -> None:
        node, max_edits = self, allowed_edits(term)
        node.budget = max(node.budget, max_edits)
        for character in term.removesuffix(STEM_MARKER):
            node = node.children.setdefault(folded(character), _TrieNode())
            node.budget = max(node.budget, max_edits)
        if term.endswith(STEM_MARKER):
            node.stem = node.stem or _TrieNode(budget=max_edits, open=True)
            node = node.stem
        if node.term < 0:
            node.term, node.term_edits = term_id, max_edits

    def term_behind(self, masked_word: str) -> int:
        """Return the ID of the first term that matches the masked word, or -1 if none does."""
        nodes, stems = [self], []
        for letter in map(folded, masked_word):
            if letter == LETTER_WILDCARD:
                nodes = [child for node in nodes for child in node.children.values()]
            else:
                nodes = [
                    node.children[letter] for node in nodes if letter in node.children
                ]
            if not nodes:
                break
            stems += [node.stem for node in nodes if node.stem]
        return min((node.term for node in nodes + stems if node.term >= 0), default=-1)


_State = frozenset[tuple[_TrieNode, int]]


def _step(state: _State, letter: str | None) -> _State:
    """Consume a letter as an insertion, match or substitution. ``None`` means any other letter."""
    successors = [(node, edits + (not node.open)) for node, edits in state]
    for node, edits in state:
        successors += [
            (child, edits + (label != letter)) for label, child in node.children.items()
        ]
    return _epsilon_closure(successors)


def _epsilon_closure(stack: list[tuple[_TrieNode, int]]) -> _State:
    """Add the nodes reachable by deletions and prune those that exceed their edit budget."""
    min_edits: dict[_TrieNode, int] = {}
    while stack:
        node, edits = stack.pop()
        if edits < min_edits.get(node, node.budget + 1):
            min_edits[node] = edits
            stack += [(child, edits + 1) for child in node.children.values()]
            stack += [(node.stem, edits)] if node.stem else []
    return frozenset(min_edits.items())
