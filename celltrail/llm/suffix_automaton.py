"""A generalised suffix automaton for substring matching against multiple token sequences."""

from collections.abc import Hashable, Iterable, Iterator

ROOT = 0
_NO_STATE = -1


class SuffixAutomaton:
    """Suffix automaton built in linear time, with at most two states per token (Blumer et al., 1985).

    Each state represents the substrings that share a set of end positions, which are suffixes of one
    another. ``longest[state]`` is their maximum length in tokens, and ``link[state]`` is the suffix link.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]]):
        self.edges: list[dict[Hashable, int]] = [{}]
        self.link = [_NO_STATE]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def longest_matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for each end position's longest match of at least ``min_length`` tokens."""
        edges = self.edges
        link = self.link
        longest = self.longest
        vocabulary = edges[ROOT]
        state, length = ROOT, 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state, length = ROOT, 0
                continue
            while token not in edges[state]:
                state = link[state]
                length = longest[state]
            state = edges[state][token]
            length += 1
            if length >= min_length:
                yield end, length, state

    def states_after_their_links(self) -> list[int]:
        """Return the non-root states in topological order, each after the target of its suffix link."""
        return sorted(range(1, len(self.longest)), key=self.longest.__getitem__)

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self.edges[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state != _NO_STATE and token not in self.edges[state]:
            self.edges[state][token] = new_state
            state = self.link[state]
        if state != _NO_STATE:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the successor on ``token`` with length ``longest[state] + 1``, cloning the target if needed."""
        target = self.edges[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state != _NO_STATE and self.edges[state][token] == target:
            self.edges[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, edges: dict[Hashable, int], link: int, max_length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.longest) - 1
