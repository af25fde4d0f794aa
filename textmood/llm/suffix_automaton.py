"""Generalised suffix automaton over a set of word sequences (Blumer et al., 1985)."""

from collections.abc import Iterable


class SuffixAutomaton:
    """Recognises every substring of the added sequences, using space linear in their total length."""

    def __init__(self) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._suffix = [-1]
        self._length = [0]

    def add(self, sequence: Iterable[int]) -> None:
        """Add a sequence. Matches never cross sequence boundaries."""
        transitions = self._moves
        suffix_links = self._suffix
        lengths = self._length
        last = 0
        for symbol in sequence:
            if symbol in transitions[last]:
                last = self._solid_target(last, symbol)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = self._solid_target(state, symbol)

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning if needed."""
        transitions = self._moves
        suffix_links = self._suffix
        lengths = self._length
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
        return clone

    def matching_statistics(self, sequence: Iterable[int]) -> list[int]:
        """Return the length of the longest match ending at each position."""
        transitions = self._moves
        suffix_links = self._suffix
        lengths = self._length
        state = match_length = 0
        match_lengths = []
        for symbol in sequence:
            while state and symbol not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(symbol, 0)
            match_length = match_length + 1 if state else 0
            match_lengths.append(match_length)
        return match_lengths

    def maximal_matches(
        self, sequence: Iterable[int], min_length: int
    ) -> list[tuple[int, int]]:
        """Return ``(first, end)`` for each match of at least ``min_length`` symbols that cannot be extended."""
        match_lengths = self.matching_statistics(sequence)
        return [
            (end - match_length, end)
            for end, (match_length, next_length) in enumerate(
                zip(match_lengths, [*match_lengths[1:], 0]), start=1
            )
            if next_length <= match_length >= min_length
        ]
