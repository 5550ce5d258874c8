"""A word-level generalized suffix automaton (Blumer et al., 1987) that indexes all substrings of a set of items."""

from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from holdfast.llm.texts import lengths_to_offsets, ranges

# Shared by all non-branching states. Must not be mutated.
_NO_TRANSITIONS: dict[int, int] = {}


class SuffixAutomaton:
    """Suffix automaton whose states represent substrings with the same end positions. State 0 is the empty string.

    ``depth`` is the length of a state's longest substring. ``link`` is its suffix link: the state of the longest suffix
    with more end positions. There are fewer than two states per input word. Most have a single transition, so the
    first is stored in flat arrays and only branching states allocate a dictionary for the rest.
    """

    def __init__(self, items: Iterable[Sequence[int]]):
        self.link = array("i", [-1])
        self.depth = array("i", [0])
        self._first_word = array("i", [0])
        self._first_target = array("i", [0])
        self._others = [_NO_TRANSITIONS]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)

    def move(self, state: int, word: int) -> int:
        """Return the next state for ``word``, or 0 if there is no such transition."""
        if self._first_word[state] == word:
            return self._first_target[state]
        return self._others[state].get(word, 0)

    def match(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each word."""
        move = self.move
        link = self.link
        depth = self.depth
        state = length = 0
        for word in words:
            while not (target := move(state, word)) and state:
                state = link[state]
                length = depth[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def _extend(self, state: int, word: int) -> int:
        if self.move(state, word):
            return self._exact_successor(state, word)
        new_state = self._add_state(0, self.depth[state] + 1)
        while state >= 0 and not self.move(state, word):
            self._set_move(state, word, new_state)
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor on ``word`` with depth ``depth[state] + 1``, cloning the target state if needed."""
        target = self.move(state, word)
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(self.link[target], self.depth[state] + 1)
        self._set_move(clone, self._first_word[target], self._first_target[target])
        self._others[clone] = dict(self._others[target]) or _NO_TRANSITIONS
        self.link[target] = clone
        while state >= 0 and self.move(state, word) == target:
            self._set_move(state, word, clone)
            state = self.link[state]
        return clone

    def _set_move(self, state: int, word: int, target: int) -> None:
        if not self._first_target[state] or self._first_word[state] == word:
            self._first_word[state], self._first_target[state] = word, target
        elif self._others[state]:
            self._others[state][word] = target
        else:
            self._others[state] = {word: target}

    def _add_state(self, link: int, depth: int) -> int:
        self.link.append(link)
        self.depth.append(depth)
        self._first_word.append(0)
        self._first_target.append(0)
        self._others.append(_NO_TRANSITIONS)
        return len(self.link) - 1


class WindowMatcher:
    """Matches sliding windows (n-grams) of ``window`` words from the items. Shorter items are matched in full.

    Each window is identified by its automaton state.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self._automaton = automaton = SuffixAutomaton(items)
        n_states = len(automaton.depth)
        self._width = array("i", [0]) * n_states
        states, item_indices = array("i"), array("i")
        for item_index, item in enumerate(items):
            width = min(window, len(item))
            for state in self._windows(item, width):
                self._width[state] = width
                states.append(state)
                item_indices.append(item_index)
        self._owners = np.asarray(item_indices)[np.argsort(states, kind="stable")]
        self._owner_bounds = lengths_to_offsets(np.bincount(states, minlength=n_states))
        self.shortest = min(filter(None, self._width), default=window)

        # Nearest window state on each state's suffix link chain (including itself), or 0 if there is none.
        self._nearest = array("i", [0]) * n_states
        for state in memoryview(np.argsort(automaton.depth)[1:]):
            self._nearest[state] = (
                state if self._width[state] else self._nearest[automaton.link[state]]
            )

    def find(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matched window's state, start and end, and the length of the longest match ending there."""
        nearest = self._nearest
        width = self._width
        link = self._automaton.link
        min_width = self.shortest
        for end, (state, length) in enumerate(self._automaton.match(words), 1):
            window_state = nearest[state] if length >= min_width else 0
            while window_state:
                if width[window_state] <= length:
                    yield window_state, end - width[window_state], end, length
                window_state = nearest[link[window_state]]

    def items_of(self, windows: Iterable[int]) -> list[int]:
        """Return the sorted indices of the items that produced any of the given windows."""
        states = np.fromiter(windows, np.int64)
        starts = self._owner_bounds[states]
        ends = self._owner_bounds[states + 1]
        return np.unique(self._owners[ranges(starts, ends - starts)]).tolist()

    def _windows(self, item: Sequence[int], width: int) -> set[int]:
        automaton = self._automaton
        state = 0
        windows = set()
        for end, word in enumerate(item, 1):
            state = automaton.move(state, word)
            while automaton.depth[automaton.link[state]] >= width:
                state = automaton.link[state]
            if end >= width:
                windows.add(state)
        return windows
