"""A generalised suffix automaton over words (Blumer et al., 1987).

It accepts every word n-gram that occurs in any indexed text, and has fewer than two states per
word. Streaming a document through it yields the longest match ending at each word.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import compress, count

_ROOT = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the n-grams with the same end positions.

    ``ends[state]`` lists those positions as ``(text index, exclusive end offset)``.
    ``whole[state]`` lists the indices of texts that are suffixes of the state's longest n-gram.
    """

    def __init__(self, texts: Sequence[Sequence[Hashable]]) -> None:
        self._next: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for words in texts:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._next]
        self.whole: list[list[int]] = [[] for _ in self._next]
        for text_idx, words in enumerate(texts):
            state = _ROOT
            for end, word in enumerate(words, start=1):
                state = self._next[state][word]
                self.ends[state].append((text_idx, end))
            if words:
                self.whole[state].append(text_idx)
        states_by_length = sorted(
            range(1, len(self._next)), key=self._longest.__getitem__
        )
        for state in states_by_length:
            self.whole[state] += self.whole[self._link[state]]
        for state in reversed(states_by_length):
            self.ends[self._link[state]] += self.ends[state]

    def matching_statistics(
        self, words: Sequence[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(exclusive end offset, length, state)`` for the longest match ending at each word.

        Out-of-vocabulary words are skipped, as their match length is 0.
        """
        transitions = self._next
        suffix_links = self._link
        max_lengths = self._longest
        state, length, prev_end = _ROOT, 0, 0
        for end in compress(count(1), map(transitions[_ROOT].__contains__, words)):
            if end > prev_end + 1:
                state, length = _ROOT, 0
            word, prev_end = words[end - 1], end
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield end, length, state

    def _extend(self, state: int, word: Hashable) -> int:
        if word in self._next[state]:
            return self._split(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, word)
        return new_state

    def _split(self, source: int, word: Hashable) -> int:
        """Return the state whose longest n-gram is ``source``'s plus ``word``, cloning if needed."""
        target = self._next[source][word]
        max_length = self._longest[source] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state({**self._next[target]}, self._link[target], max_length)
        self._link[target] = clone
        while source >= 0 and self._next[source].get(word) == target:
            self._next[source][word] = clone
            source = self._link[source]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
