"""Fuzzy matching of words against a lexicon by edit distance (Schulz and Mihov, IJDAR 2002)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tidemark.llm.words import to_code_points

# Above this many cells, the cached transition table is cleared and rebuilt lazily.
_MAX_TABLE_CELLS = 1 << 23


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with the trie of a lexicon.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit
    distance. States are built lazily and their transitions cached in a table, so a batch of words
    advances with one array lookup per character. An edit is an insertion, deletion, substitution
    or adjacent transposition. Term ``i`` allows up to ``tolerances[i]`` edits.
    """

    def __init__(self, terms: Sequence[str], tolerances: Sequence[int]):
        self.alphabet = np.array(
            sorted({ord(char) for term in terms for char in term}), int
        )
        self.tolerances = list(tolerances)
        self.children: list[dict[int, int]] = [{}]
        self.allowed = [max(tolerances, default=0)]
        self.term_at: dict[int, int] = {}
        for term_index, (term, tolerance) in enumerate(
            zip(terms, tolerances, strict=True)
        ):
            node = 0
            for symbol in self._letters(
                np.array([ord(char) for char in term])
            ).tolist():
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.allowed.append(0)
                self.allowed[node] = max(self.allowed[node], tolerance)
            self.term_at.setdefault(node, term_index)
        self._reset()

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of each word's closest term, or -1 if none matches.

        Ties go to the earlier term.
        """
        if self.table.size > _MAX_TABLE_CELLS:
            self._reset()
        code_points, offsets = to_code_points(words)
        states = np.ones(len(words), np.int64)
        positions = offsets[:-1].copy()
        active = np.flatnonzero(positions < offsets[1:])
        while len(active):
            cells = states[active] * (len(self.alphabet) + 1) + self._letters(
                code_points[positions[active]]
            )
            for cell in np.unique(cells[self.table[cells] < 0]).tolist():
                next_state = self._step(*divmod(cell, len(self.alphabet) + 1))
                self.table[cell] = next_state
            states[active] = self.table[cells]
            positions[active] += 1
            active = active[
                (states[active] > 0) & (positions[active] < offsets[active + 1])
            ]
        edits, terms = self.accepted[states].T
        return terms, edits

    def _letters(self, code_points: np.ndarray) -> np.ndarray:
        """Map code points to 1-based alphabet indices, or 0 if the lexicon does not use them."""
        indices = np.searchsorted(self.alphabet, code_points, side="right")
        return indices * (np.append(-1, self.alphabet)[indices] == code_points)

    def _reset(self) -> None:
        """Clear the cache, leaving only the dead state 0 and the start state 1."""
        self.states: list[tuple] = []
        self.numbers: dict[tuple, int] = {}
        self.table = np.full(len(self.alphabet) + 1, -1, np.int32)
        self.accepted = np.full((1, 2), -1)
        self._number({}, set())
        start_nodes: dict[int, int] = {}
        self._reach(start_nodes, 0, 0)
        self._number(start_nodes, set())

    def _step(self, state_id: int, symbol: int) -> int:
        nodes, edit_counts, pending_transpositions = self.states[state_id]
        reachable: dict[int, int] = {}
        new_transpositions = set()
        for node, edits, expected_symbol in pending_transpositions:
            if symbol == expected_symbol:
                self._reach(reachable, node, edits)
        for node, edits in zip(nodes, edit_counts):
            if symbol in self.children[node]:
                self._reach(reachable, self.children[node][symbol], edits)
            if edits < self.allowed[node]:
                self._reach(reachable, node, edits + 1)
                for skipped_symbol, child in self.children[node].items():
                    self._reach(reachable, child, edits + 1)
                    if symbol in self.children[child]:
                        new_transpositions.add(
                            (self.children[child][symbol], edits + 1, skipped_symbol)
                        )
        return self._number(reachable, new_transpositions)

    def _reach(self, reachable: dict[int, int], node: int, edits: int) -> None:
        """Add a node to ``reachable``, along with the descendants reachable through deletions."""
        if edits < reachable.get(node, self.allowed[node] + 1):
            reachable[node] = edits
            if edits < self.allowed[node]:
                for child in self.children[node].values():
                    self._reach(reachable, child, edits + 1)

    def _number(self, reachable: dict[int, int], pending_transpositions: set) -> int:
        nodes = tuple(sorted(reachable))
        state = (
            nodes,
            bytes(reachable[node] for node in nodes),
            tuple(sorted(pending_transpositions)),
        )
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
            if state_id == len(self.accepted):
                self.table = np.append(self.table, np.full_like(self.table, -1))
                self.accepted = np.vstack([self.accepted, self.accepted])
            candidates = [
                (reachable[node], self.term_at[node])
                for node in nodes
                if node in self.term_at
            ]
            matches = [
                (edits, term)
                for edits, term in candidates
                if edits <= self.tolerances[term]
            ]
            self.accepted[state_id] = min(matches, default=(-1, -1))
        return state_id
