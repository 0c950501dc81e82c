"""Password strength estimation: the number of guesses needed by an attacker who knows common patterns.

A password is segmented into words, dates, repeats, keyboard walks and brute-force spans. Each part has
a guess count for its pattern type, the counts multiply, and dynamic programming finds the minimum-cost
segmentation. Costs are log10 guess counts. The model follows zxcvbn (Wheeler, USENIX Security 2016).
"""

import re
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import comb, inf, log10
from typing import NamedTuple

# Common passwords and password components, in roughly descending order of frequency.
COMMON_WORDS = """
    password 123456 qwerty admin letmein welcome iloveyou monkey dragon abc123 login master secret
    changeme default root test guest user pass hello love sunshine princess football baseball shadow
    superman batman trustno1 freedom whatever starwars computer internet example sample demo temp
    summer winter spring autumn soccer hockey killer hunter ranger buster tiger pepper ginger cookie
    cheese coffee orange purple yellow silver golden diamond flower angel magic happy lucky money
    michael jordan jennifer thomas robert daniel jessica charlie andrew george david james john maria
    access server system database oracle postgres mysql backup public private office company google
    january february march april may june july august september october november december monday friday
    correct horse battery staple blue red green black white cat dog house world baby family friend
    passwort hallo geheim azerty bonjour soleil motdepasse hola amor clave the my your new key token
""".split()

# US keyboard rows, unshifted and shifted. A leading space represents the row's half-key offset.
_KEY_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_MIN_WALK_LENGTH = 3

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Map leetspeak characters to letters. `1` can mean either `i` or `l`, so both normalize to `i`.
_LEET_SUBSTITUTIONS = str.maketrans("4@31!l05$7", "aaeiiiosst")

_NUM_YEARS = 120
_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:1[0-2]|0?[1-9])"
_DAY = "(?:[12][0-9]|3[01]|0?[1-9])"
_ANY_YEAR = f"(?:{_YEAR}|[0-9]{{2}})"
_DATE_ORDERS = (
    (_ANY_YEAR, _MONTH, _DAY),
    (_DAY, _MONTH, _ANY_YEAR),
    (_MONTH, _DAY, _ANY_YEAR),
)
_DATE_PATTERNS = [
    re.compile(rf"(?=({first}([-/._]?){second}\2{third}))")
    for first, second, third in _DATE_ORDERS
]
_STANDALONE_YEAR_PATTERN = re.compile(f"(?=({_YEAR}))")
_REPEAT_PATTERNS = [
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{2,32})\1+", re.DOTALL),
]

_COST_PER_CHARACTER = 1.0
# The attacker also has to guess the pattern type of each additional part.
_COST_PER_PART = log10(5)


class PasswordPart(NamedTuple):
    kind: str
    start: int
    end: int
    cost: float


class _PatternRun(NamedTuple):
    """A pattern match that remains valid when trimmed; `cost(start, end)` returns the cost of any subspan."""

    kind: str
    start: int
    end: int
    shortest: int
    cost: Callable[[int, int], float]


class PasswordStrengthEstimator:
    """Estimates password guessing cost from a word list ranked most likely first."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        self._words: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate(words, 1):
            word = word.translate(_LOWER_CASE)
            self._words.setdefault(word.translate(_LEET_SUBSTITUTIONS), (rank, word))
        self._beginnings = {
            word[:end] for word in self._words for end in range(1, len(word) + 1)
        }

    def cheapest(self, password: str) -> tuple[float, list[PasswordPart]]:
        """Return the cost and parts of the minimum-cost segmentation of `password`."""
        parts_by_end = defaultdict(list)
        for part in self.patterns(password):
            parts_by_end[part.end].append(part)
        min_costs = [-_COST_PER_PART]
        backpointers = [None]
        # Track the best segmentation ending in a brute-force span, which can be extended with no per-part penalty.
        brute_cost, brute_start = inf, 0
        for end in range(1, len(password) + 1):
            if min_costs[-1] + _COST_PER_PART < brute_cost:
                brute_cost = min_costs[-1] + _COST_PER_PART
                brute_start = end - 1
            brute_cost += _COST_PER_CHARACTER
            candidates = [
                (min_costs[part.start] + _COST_PER_PART + part.cost, part)
                for part in parts_by_end.pop(end, ())
            ]
            candidates.append(
                (
                    brute_cost,
                    PasswordPart(
                        "brute",
                        brute_start,
                        end,
                        (end - brute_start) * _COST_PER_CHARACTER,
                    ),
                )
            )
            cost, part = min(candidates)
            min_costs.append(cost)
            backpointers.append(part)
        parts, end = [], len(password)
        while end:
            parts.append(backpointers[end])
            end = parts[-1].start
        return max(min_costs[-1], 0.0), parts[::-1]

    def patterns(self, password: str) -> list[PasswordPart]:
        """Find all dictionary words, dates, repeats and keyboard walks in `password`.

        Repeats and walks are returned both in full and trimmed where their ends overlap another match.
        """
        fixed_parts = [*self._words_in(password), *_find_dates(password)]
        runs = [*self._repeats(password), *_find_keyboard_walks(password)]
        boundaries = sorted(
            {boundary for run in runs for boundary in (run.start, run.end)}
        )
        overlaps = defaultdict(list)
        for pattern in (*fixed_parts, *runs):
            for boundary in boundaries[
                bisect_right(boundaries, pattern.start) : bisect_left(
                    boundaries, pattern.end
                )
            ]:
                overlaps[boundary].append(pattern)
        return fixed_parts + [
            PasswordPart(run.kind, start, end, run.cost(start, end))
            for run in runs
            for start in {
                run.start,
                *(preceding.end for preceding in overlaps[run.start]),
            }
            for end in {run.end, *(following.start for following in overlaps[run.end])}
            if end - start >= run.shortest
        ]

    def _words_in(self, password: str) -> Iterator[PasswordPart]:
        lowercased = password.translate(_LOWER_CASE)
        normalized = lowercased.translate(_LEET_SUBSTITUTIONS)
        for start in range(len(normalized)):
            end = start + 1
            while end <= len(normalized) and normalized[start:end] in self._beginnings:
                if entry := self._words.get(normalized[start:end]):
                    rank, word = entry
                    leet_variants = 2 ** sum(
                        actual != expected
                        for actual, expected in zip(lowercased[start:end], word)
                    )
                    yield PasswordPart(
                        "word",
                        start,
                        end,
                        log10(
                            rank
                            * leet_variants
                            * _count_case_variants(password[start:end])
                        ),
                    )
                end += 1

    def _repeats(self, password: str) -> Iterator[_PatternRun]:
        """Find repeated substrings. The guess count is that of the base substring times the repeat count."""

        def compute_cost(period: int, start: int, end: int) -> float:
            return self.cheapest(password[start : start + period])[0] + log10(
                (end - start) / period
            )

        for pattern in _REPEAT_PATTERNS:
            for match in pattern.finditer(password):
                period = (match[1] * 2).index(match[1], 1)
                yield _PatternRun(
                    "repeat", *match.span(), 2 * period, partial(compute_cost, period)
                )


def _count_case_variants(word: str) -> int:
    """Count the capitalization variants an attacker must try to guess `word`."""
    num_upper = sum(map(str.isupper, word))
    num_lower = sum(map(str.islower, word))
    if not num_upper:
        return 1
    if not num_lower or (num_upper == 1 and word[0].isupper()):
        return 2
    return sum(
        comb(num_upper + num_lower, count)
        for count in range(1, min(num_upper, num_lower) + 1)
    )


def _find_dates(password: str) -> Iterator[PasswordPart]:
    for match in _STANDALONE_YEAR_PATTERN.finditer(password):
        yield PasswordPart("date", *match.span(1), log10(_NUM_YEARS))
    for pattern in _DATE_PATTERNS:
        for match in pattern.finditer(password):
            yield PasswordPart(
                "date", *match.span(1), log10(365 * _NUM_YEARS * (4 if match[2] else 1))
            )


def _find_keyboard_walks(password: str) -> Iterator[_PatternRun]:
    """Find runs of three or more adjacent keys. The cost covers guessing the first key, length and each direction."""
    steps = [
        prev_pos and next_pos and (next_pos[0] - prev_pos[0], next_pos[1] - prev_pos[1])
        for prev_pos, next_pos in pairwise(map(_KEY_POSITIONS.get, password))
    ]

    def compute_cost(start: int, end: int) -> float:
        num_directions = sum(1 for _ in groupby(steps[start : end - 1]))
        return log10(len(_KEY_POSITIONS) * (end - start - 1)) + num_directions * log10(
            len(_ADJACENT_KEY_OFFSETS)
        )

    start = 0
    for is_walk, run in groupby(steps, lambda step: step in _ADJACENT_KEY_OFFSETS):
        end = start + len(list(run)) + 1
        if is_walk and end - start >= _MIN_WALK_LENGTH:
            yield _PatternRun("walk", start, end, _MIN_WALK_LENGTH, compute_cost)
        start = end - 1
