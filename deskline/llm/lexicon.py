"""Fuzzy matching of words against a lexicon by edit distance."""

from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

from deskline.llm import ragged
from deskline.llm.texts import TextBuffer

NO_MATCH = 255
STEM_WILDCARD = "*"

_INITIAL, _NOT_BUILT = 0, -1


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Short terms, and especially stems, get less to avoid false positives."""
    if term.endswith(STEM_WILDCARD):
        return int(len(term) > 7)
    return (len(term) >= 5) + (len(term) >= 9)


@dataclass(eq=False)
class _TrieNode:
    """A trie node with the edit limits of the word and stem ending here (-1 if none) and the subtree's maximum."""

    children: dict = field(default_factory=dict)
    word_edits: int = -1
    stem_edits: int = -1
    most_edits: int = 0


class Lexicon:
    """The intersection of Levenshtein automata with a trie of terms. A term that ends in ``*`` matches as a prefix.

    A state is the set of trie nodes reachable from the input so far, each with its minimum edit count. A branch is
    pruned once that count exceeds the limit of every term under it. States are built lazily and cached in a transition
    table, so that matching is vectorized over arrays of words.
    """

    def __init__(self, terms: Iterable[str]):
        self.terms = tuple(
            sorted({term.lower() for term in terms if term.removesuffix(STEM_WILDCARD)})
        )
        root = _TrieNode()
        for term in self.terms:
            path = [root]
            for character in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(ord(character), _TrieNode()))
            for node in path:
                node.most_edits = max(node.most_edits, allowed_edits(term))
            setattr(
                path[-1],
                "stem_edits" if term.endswith(STEM_WILDCARD) else "word_edits",
                allowed_edits(term),
            )
        # The last symbol is a sentinel outside the Unicode range that represents all characters not in any term.
        self._letters = np.array(
            [
                *sorted({ord(character) for term in self.terms for character in term}),
                1 << 21,
            ]
        )
        self._states = []
        self._numbers = {}
        self._edits = []
        self._table = np.full((2, len(self._letters)), _NOT_BUILT, np.int32)
        self._state([(root, 0)], NO_MATCH)

    def __reduce__(self) -> tuple:
        """Serialize only the terms for the executors, because the trie may be too deep to pickle."""
        return Lexicon, (self.terms,)

    def edits(self, words: TextBuffer) -> np.ndarray:
        """Return each word's minimum edit distance to a term within that term's limit, or ``NO_MATCH``."""
        codes = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        offsets = ragged.lengths_to_offsets(words.code_point_counts())
        states = np.full(len(words), _INITIAL)
        active = np.flatnonzero(words.lengths)
        depth = 0
        while active.size:
            state = states[active]
            code = codes[offsets[active] + depth]
            symbol = np.searchsorted(self._letters, code)
            symbol[self._letters[symbol] != code] = len(self._letters) - 1
            missing = self._table[state, symbol] == _NOT_BUILT
            for source, column in set(
                zip(state[missing].tolist(), symbol[missing].tolist())
            ):
                self._build_transition(source, column)
            states[active], depth = self._table[state, symbol], depth + 1
            # Stop early once no node is reachable: the rest of the word cannot change the result.
            has_nodes = np.array([bool(reached) for reached, _ in self._states])
            active = active[
                has_nodes[states[active]]
                & (offsets[active] + depth < offsets[active + 1])
            ]
        return np.array(self._edits, np.uint8)[states]

    def _build_transition(self, source: int, column: int) -> None:
        reached, stem_edits = self._states[source]
        code, frontier = int(self._letters[column]), []
        for node, edits in reached:
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (expected != code))
                for expected, child in node.children.items()
            ]
        target = self._state(frontier, stem_edits)
        self._table[source, column] = target

    def _state(self, frontier: list[tuple[_TrieNode, int]], stem_edits: int) -> int:
        """Return the id of the state for ``frontier``, closed under deletions, with the best stem match so far."""
        reached = {}
        while frontier:
            node, edits = frontier.pop()
            if edits <= node.most_edits and edits < reached.get(node, NO_MATCH):
                reached[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        stem_edits = min(
            [
                stem_edits,
                *(edits for node, edits in reached.items() if edits <= node.stem_edits),
            ]
        )
        state = (frozenset(reached.items()), stem_edits)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._edits.append(
                min(
                    [
                        stem_edits,
                        *(
                            edits
                            for node, edits in state[0]
                            if edits <= node.word_edits
                        ),
                    ]
                )
            )
            if len(self._states) > len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _NOT_BUILT)]
                )
        return self._numbers[state]
