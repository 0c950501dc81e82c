"""Compile text templates with optional and variable regions into word-level automata.

The markup follows the SPDX license list. `<<beginOptional>> ... <<endOptional>>` marks an optional region
and can be nested. `<<var;name="holder";words="1-8">>` matches that many arbitrary words (1 to 12 by default).
All other words are mandatory. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_WORD_RANGE_PATTERN = re.compile(r'words="(\d+)-(\d+)"')
_DEFAULT_WORD_RANGE = (1, 12)
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    return text.translate(_WORD_BYTES).split()


class Match(NamedTuple):
    start: int
    end: int
    literal_words: int


class Automaton:
    """A nondeterministic finite automaton (NFA). State i consumes `_expected[i]`, where None is a wildcard."""

    def __init__(self, markup: str) -> None:
        self._expected: list[bytes | None] = []
        self.mandatory: set[bytes] = set()
        epsilon_transitions: list[tuple[int, int]] = []
        open_regions: list[int] = []
        parts = _MARKUP_PATTERN.split(markup) + [None, None]
        for text, tag, attributes in zip(parts[::3], parts[1::3], parts[2::3]):
            words = split_words(text.encode())
            self._expected += words
            self.mandatory.update(() if open_regions else words)
            position = len(self._expected)
            if tag == "beginOptional":
                open_regions.append(position)
            elif tag == "endOptional":
                if not open_regions:
                    raise ValueError("an optional region ends that never began")
                epsilon_transitions.append((open_regions.pop(), position))
            elif tag == "var":
                range_match = _WORD_RANGE_PATTERN.search(attributes)
                min_words, max_words = (
                    map(int, range_match.groups())
                    if range_match
                    else _DEFAULT_WORD_RANGE
                )
                self._expected += [None] * max_words
                epsilon_transitions += [
                    (position + i, position + max_words)
                    for i in range(min_words, max_words)
                ]
        if open_regions or not self.mandatory:
            raise ValueError(
                "a template needs mandatory words and an end to each optional region"
            )

        self._accepting = len(self._expected)
        self.literal_words = self._accepting - self._expected.count(None)
        # Epsilon transitions only point forward, so their closures can be computed in one reverse pass.
        self._reachable = [{state} for state in range(self._accepting + 1)]
        for source, target in sorted(epsilon_transitions, reverse=True):
            self._reachable[source] |= self._reachable[target]
        self._first_words = {self._expected[state] for state in self._reachable[0]}

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        """Yield non-overlapping matches in `words`, left to right."""
        last_end = 0
        starts_with_wildcard = None in self._first_words
        for start, word in enumerate(words):
            if start >= last_end and (
                starts_with_wildcard or word in self._first_words
            ):
                if match := self._match_from(words, start):
                    last_end = match.end
                    yield match

    def _match_from(self, words: list[bytes], start: int) -> Match | None:
        """Return the match at `start` with the most literal words, preferring the shortest on ties."""
        best_match = None
        active_states = dict.fromkeys(self._reachable[0], 0)
        end = start
        while active_states and end < len(words):
            next_states: dict[int, int] = {}
            for state, literal_count in active_states.items():
                expected = self._expected[state]
                if expected is None or expected == words[end]:
                    for target in self._reachable[state + 1]:
                        next_states[target] = max(
                            next_states.get(target, 0),
                            literal_count + (expected is not None),
                        )
            active_states, end = next_states, end + 1
            if (literal_count := active_states.pop(self._accepting, 0)) > (
                best_match.literal_words if best_match else 0
            ):
                best_match = Match(start, end, literal_count)
        return best_match
