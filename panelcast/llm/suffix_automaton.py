"""A generalised suffix automaton: the minimal automaton for matching every substring of a set of sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Substring index in which each state represents the substrings that share a set of end positions."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._longest = [0]
        self._link = [-1]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_idx, end))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_idx, end in prefixes:
            while state > 0:
                self._ends[state].append((sequence_idx, end))
                state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest substring match ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (length, sequence index, end) wherever a match or its suffix of at least ``min_length`` tokens occurs.

        Each end position is reported once, with the longest suffix that matches there.
        """
        seen: frozenset[tuple[int, int]] = frozenset()
        while length >= min_length:
            yield from (
                (length, *position)
                for position in self._ends[state]
                if position not in seen
            )
            seen = frozenset(self._ends[state])
            state = self._link[state]
            length = self._longest[state]

    def _extend(self, last: int, token: int) -> int:
        """Return the state for the longest substring of ``last`` followed by ``token``, creating it if needed."""
        if token in self._moves[last]:
            return self._separate(last, token)
        new_state = self._add_state({}, self._longest[last] + 1, 0)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._separate(last, token)
        return new_state

    def _separate(self, state: int, token: int) -> int:
        """Follow an existing transition, cloning the target state if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._longest[state] + 1, self._link[target]
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], max_length: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(max_length)
        self._link.append(suffix_link)
        return len(self._moves) - 1
