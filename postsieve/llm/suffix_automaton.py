"""A word-level suffix automaton (Blumer et al., 1985) over a small set of passages."""

from collections.abc import Iterable

# Words are never empty, so this separator prevents matches from crossing passage boundaries.
_PASSAGE_SEPARATOR = b""


class SuffixAutomaton:
    """Indexes every contiguous word sequence in the passages and where its first occurrence ends.

    Passages are ``(start_position, words)`` tuples and must be sorted by position.
    """

    def __init__(self, passages: Iterable[tuple[int, list[bytes]]]) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._first_ends = [-1]
        state, interned_words = 0, {}
        for start, words in passages:
            for position, word in enumerate([*words, _PASSAGE_SEPARATOR], start):
                state = self._extend(
                    state, interned_words.setdefault(word, word), position
                )

    def matching_statistics(self, words: list[bytes], start: int) -> list[int]:
        """Return the length of the longest previously seen sequence ending at each word.

        Word positions begin at ``start``. Only occurrences that end at an earlier position count,
        so a passage indexed by the automaton does not match itself.
        """
        transitions = self._moves
        first_ends = self._first_ends
        state, match_length, statistics = 0, 0, []
        for position, word in enumerate(words, start):
            while True:
                target = transitions[state].get(word)
                if target is not None and first_ends[target] < position:
                    state, match_length = target, match_length + 1
                    break
                if state == 0:
                    break
                state = self._links[state]
                match_length = self._lengths[state]
            statistics.append(match_length)
        return statistics

    def _extend(self, last_state: int, word: bytes, position: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, 0, lengths[last_state] + 1, position)
        state = last_state
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state < 0:
            return new_state
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            links[new_state] = target
            return new_state
        first_end = self._first_ends[target]
        clone = self._add_state(
            dict(transitions[target]), links[target], lengths[state] + 1, first_end
        )
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = links[state]
        links[target] = links[new_state] = clone
        return new_state

    def _add_state(
        self, transitions: dict[bytes, int], link: int, length: int, first_end: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        self._first_ends.append(first_end)
        return len(self._moves) - 1
