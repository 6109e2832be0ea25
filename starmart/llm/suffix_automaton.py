"""A generalised suffix automaton over words (Blumer et al., 1985 and 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SearchPattern(NamedTuple):
    """A word sequence to search for. Any ``window`` consecutive words of it count as a match."""

    name: Hashable
    words: Sequence[bytes]
    window: int


class WindowMatch(NamedTuple):
    """A window at ``start:end`` that occurs in the patterns listed in ``names``.

    ``matched`` is the length in words of the longest match ending at ``end``.
    """

    start: int
    end: int
    matched: int
    names: set


class SuffixAutomaton:
    """Recognises every word n-gram of every pattern, with at most two states per pattern word."""

    def __init__(self, items: Sequence[SearchPattern]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for pattern in items:
            state = 0
            for word in pattern.words:
                state = self._extend(state, word)
        self._windows = self._windows_by_state(items)

    def matching_lengths(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and the length of the longest suffix found in a pattern."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def find(self, words: Iterable[bytes]) -> Iterator[WindowMatch]:
        """Yield every occurrence of a pattern window in a stream of words."""
        for end, (state, match_length) in enumerate(self.matching_lengths(words), 1):
            for window_size, names in self._windows[state]:
                if window_size <= match_length:
                    yield WindowMatch(end - window_size, end, match_length, names)

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        state = self._new_state({}, 0, self._length[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``source`` followed by ``word``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[source][word]
        length = self._length[source] + 1
        if self._length[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1

    def _windows_by_state(
        self, items: Sequence[SearchPattern]
    ) -> list[tuple[tuple[int, set], ...]]:
        """For each state, list the sizes and pattern names of the windows among its suffixes."""
        direct_windows: dict[int, dict[int, set]] = {}
        for pattern in items:
            state = 0
            for prefix_length, word in enumerate(pattern.words, 1):
                state = self._moves[state][word]
                while self._length[self._link[state]] >= pattern.window:
                    state = self._link[state]
                if prefix_length >= pattern.window:
                    direct_windows.setdefault(state, {}).setdefault(
                        pattern.window, set()
                    ).add(pattern.name)
        windows = [()] * len(self._link)
        for state in sorted(range(1, len(windows)), key=self._length.__getitem__):
            windows[state] = windows[self._link[state]] + tuple(
                direct_windows.get(state, {}).items()
            )
        return windows
