"""Suffix automaton used for licence scanning and language identification."""

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """Accepts exactly the substrings of the input texts, with at most two states per input symbol.

    State 0 is the initial state. ``moves[s]`` is the transition table of state s, ``length[s]`` is
    the length of the longest string that reaches s, and ``link[s]`` is its suffix link: the state
    of that string's longest suffix that reaches a different state.
    ``prefix_states[t][i]`` is the state after the first i + 1 symbols of text t.
    """

    def __init__(self, texts: Iterable[Sequence[Hashable]]):
        self.moves: list[dict] = [{}]
        self.length = [0]
        self.link = [-1]
        self.prefix_states: list[list[int]] = []
        for text in texts:
            state, states = 0, []
            for symbol in text:
                state = self._extend(state, symbol)
                states.append(state)
            self.prefix_states.append(states)

    def _extend(self, state: int, symbol: Hashable) -> int:
        if symbol in self.moves[state]:
            return self._split(state, symbol)
        new_state = self._add_state({}, self.length[state] + 1, 0)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, symbol)
        return new_state

    def _split(self, source: int, symbol: Hashable) -> int:
        """Get or create the state whose longest string is that of ``source`` plus ``symbol``."""
        target = self.moves[source][symbol]
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.length[source] + 1, self.link[target]
        )
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(symbol) == target:
            self.moves[source][symbol] = clone
            source = self.link[source]
        return clone

    def _add_state(self, transitions: dict, length: int, suffix_link: int) -> int:
        self.moves.append(transitions)
        self.length.append(length)
        self.link.append(suffix_link)
        return len(self.moves) - 1
