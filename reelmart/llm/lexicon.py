"""Fuzzy-match words against a lexicon by edit distance.

A word's Levenshtein automaton is run against a trie of all terms. A state is the set of trie nodes
reachable from the characters read so far, each with its minimum edit distance. States are built
lazily and cached, so matching a word costs about one lookup per character.
"""

from array import array
from collections.abc import Container, Iterable, Iterator
from typing import NamedTuple

MAX_CACHE_BYTES = 32 << 20
BYTES_PER_STEP = 250

# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (4, 9)


class Term(NamedTuple):
    """A lexicon entry. A stem matches any word that starts with it or with a misspelling of it."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def allowed_edits(self) -> int:
        return sum(len(self.text) >= n for n in EDIT_LENGTH_THRESHOLDS)


class Match(NamedTuple):
    """A term match. `spelling` is the matched text: the whole word, or its prefix for a stem."""

    term: Term
    edits: int
    spelling: str


# Sorted 32-bit integers, each packed as trie node * 4 + edit count.
State = bytes
MatchedTerms = tuple[tuple[Term, int], ...]


class Matcher:
    def __init__(self, terms: Iterable[Term]):
        self._children: list[dict[str, int]] = [{}]
        self._budget = [0]
        self._words: dict[int, Term] = {}
        self._stems: dict[int, Term] = {}
        for term in sorted(terms):
            path = [0]
            for char in term.text:
                path.append(
                    self._children[path[-1]].setdefault(char, len(self._children))
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._budget.append(0)
            for node in path:
                self._budget[node] = max(self._budget[node], term.allowed_edits)
            (self._stems if term.is_stem else self._words)[path[-1]] = term
        self._start = self._closed([(0, 0)])
        self._steps: dict[tuple[State, str], tuple[State, MatchedTerms]] = {}
        self._remembered = 0

    def match(self, word: str, allowlist: Container[str] = ()) -> Match | None:
        """Return the match with the fewest edits, preferring whole terms, then longer stems.
        Spellings in `allowlist` are never treated as misspellings.
        """
        candidates = (
            m for m in self.matches(word) if not (m.edits and m.spelling in allowlist)
        )
        return min(candidates, key=_match_sort_key, default=None)

    def matches(self, word: str) -> Iterator[Match]:
        """Yield all matches within the allowed edit distance. Stems match the word's prefixes."""
        state = self._start
        for length, char in enumerate(word, 1):
            state, stems = self._steps.get((state, char)) or self._step(state, char)
            for stem, edits in stems:
                yield Match(stem, edits, word[:length])
            if not state:
                return
        for term, edits in _get_matched_terms(state, self._words):
            yield Match(term, edits, word)

    def _step(self, state: State, char: str) -> tuple[State, MatchedTerms]:
        reachable = []
        for node, edits in _members(state):
            children = self._children[node]
            if char in children:
                reachable.append((children[char], edits))
            if edits < self._budget[node]:
                # Treat the character as an insertion or a substitution.
                reachable += [
                    (next_node, edits + 1) for next_node in (node, *children.values())
                ]
        next_state = self._closed(reachable)
        self._remembered += len(next_state) + BYTES_PER_STEP
        if self._remembered > MAX_CACHE_BYTES:
            self._steps, self._remembered = {}, 0
        self._steps[state, char] = transition = next_state, _get_matched_terms(
            next_state, self._stems
        )
        return transition

    def _closed(self, pending: list[tuple[int, int]]) -> State:
        """Compute the epsilon closure over deletions, pruning nodes over their edit budget."""
        min_edits: dict[int, int] = {}
        for node, edits in pending:
            if edits < min_edits.get(node, self._budget[node] + 1):
                min_edits[node] = edits
                if edits < self._budget[node]:
                    pending += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        return array(
            "I", sorted(node << 2 | edits for node, edits in min_edits.items())
        ).tobytes()


def _members(state: State) -> list[tuple[int, int]]:
    return [divmod(packed, 4) for packed in array("I", state)]


def _get_matched_terms(state: State, terms: dict[int, Term]) -> MatchedTerms:
    candidates = (
        (terms[node], edits) for node, edits in _members(state) if node in terms
    )
    return tuple(
        (term, edits) for term, edits in candidates if edits <= term.allowed_edits
    )


def _match_sort_key(match: Match) -> tuple:
    term = match.term
    return match.edits, term.is_stem, -len(term.text) * term.is_stem, -term.weight, term
