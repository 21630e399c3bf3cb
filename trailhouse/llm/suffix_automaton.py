"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton built incrementally, with at most two states per token (Blumer et al., 1987).

    Each state represents substrings with the same end positions: its longest substring (of length ``longest``) and
    the suffixes of it that are longer than any substring of its suffix link (``links``). State 0 is the empty string.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def walk(
        self, tokens: Iterable[int], at_least: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each token, unless shorter than ``at_least``."""
        transitions = self.moves
        suffix_links = self.links
        max_lengths = self.longest
        state = length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            if length >= at_least:
                yield end, length, state

    def shortest_first(self) -> list[int]:
        """Return all non-root states by increasing length, so each comes after its suffix link."""
        return sorted(range(1, len(self.longest)), key=self.longest.__getitem__)

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exactly_after(state, token)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exactly_after(state, token)
        return new_state

    def _exactly_after(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.longest[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
