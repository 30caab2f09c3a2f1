"""A generalized suffix automaton over word sequences (Blumer et al. 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognizes every substring (contiguous span of words) of the input sequences.

    The automaton has at most two states per input word. ``ends[state]`` lists the sequence index
    and exclusive end position of every occurrence of the state's substrings. ``completes[state]``
    lists the indices of the sequences that are suffixes of the state's longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self.completes: list[list[int]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for state, length in self.matching_statistics(sequence):
                self.ends[state].append((sequence_index, length))
                if length == len(sequence):
                    self.completes[state].append(sequence_index)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._lengths.__getitem__
        )
        for state in states_by_length:
            self.completes[state] += self.completes[self._links[state]]
        for state in reversed(states_by_length):
            self.ends[self._links[state]] += self.ends[state]

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while state and word not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                length = length + 1
            yield state, length

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self._lengths[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
