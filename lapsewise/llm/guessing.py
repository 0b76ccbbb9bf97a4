"""Password strength estimation by guess count, following zxcvbn (Wheeler, USENIX Security 2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Costs are base-10
logarithms of guess counts, so they are additive, and dynamic programming finds the minimum-cost segmentation.
"""

import heapq
import re
import string
from collections.abc import Iterable, Iterator
from math import comb, inf, log10
from operator import attrgetter
from typing import NamedTuple

# Common passwords, placeholders and words that follow "password" in prose, roughly ordered by likelihood.
COMMON_WORDS = """
    password admin secret test example changeme default letmein welcome login root user guest master pass token key
    api access private your my the here none null true false empty todo dummy sample placeholder redacted hidden
    string value insert enter replace change me new old not set required optional missing invalid incorrect wrong
    correct expired valid reset changed stored saved encrypted hashed protected unknown undefined provided needed
    generated available disabled enabled secure strong weak too short long case sensitive important environment
    config settings get self this name text data database server client service account auth demo temp local
    iloveyou love monkey dragon football baseball soccer sunshine princess shadow superman batman starwars freedom
    whatever hello world computer internet summer winter spring autumn flower cookie cheese coffee orange purple
    horse battery staple hunter tiger angel michael jordan jennifer charlie thomas daniel maria
""".split()

# US keyboard rows, unshifted and shifted. Each row is offset half a key to the right of the one above.
_KEYBOARD_LAYOUT = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column, shifted)
    for row, layers in enumerate(_KEYBOARD_LAYOUT)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
    if key != " "
}

# Longer keyboard walks are split into multiple segments.
MAX_KEYBOARD_WALK_LENGTH = 16

# Maps uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@31!05$7", string.ascii_lowercase + "aaeiiosst"
)

_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_SEPARATORS = ("", "-", "/", r"\.", "_")
_DATE_PATTERN = re.compile(
    "|".join(sep.join(order) for order in _DATE_ORDERS for sep in _DATE_SEPARATORS),
    re.ASCII,
)
_DATE_CANDIDATE_PATTERN = re.compile(r"(?=(\d[\d./_-]{3,9}))", re.ASCII)
_YEAR_PATTERN = re.compile(r"(?:19|20)\d\d", re.ASCII)
_NUM_CANDIDATE_YEARS = 100

# Maximum length of the repeated substring in a repeat match.
MAX_REPEAT_UNIT_LENGTH = 32
_REPEAT_PATTERN = re.compile(rf"(.{{1,{MAX_REPEAT_UNIT_LENGTH}}}?)\1+", re.DOTALL)

# Ten guesses per character is the paper's deliberately low estimate. Each additional segment doubles the guess count.
BRUTE_FORCE_COST = 1.0
SEGMENT_TRANSITION_COST = log10(2)


class Segment(NamedTuple):
    """A span from ``start`` to ``end`` (exclusive), with its ``pattern`` type and log10 guess ``cost``."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessCostEstimator:
    """Estimates guess cost, assuming an attacker tries the dictionary ``words`` in the given order."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        normalized_words = dict.fromkeys(
            word.translate(_LEET_TRANSLATION) for word in words
        )
        self.ranks = {word: rank for rank, word in enumerate(normalized_words, start=1)}
        self.prefixes = {
            word[:length] for word in self.ranks for length in range(1, len(word) + 1)
        }

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` and the corresponding segmentation, in linear time."""
        # For each prefix, track the minimum cost and a backpointer: a pattern match or a brute-force start index.
        costs = [-SEGMENT_TRANSITION_COST] + [inf] * len(value)
        backpointers: list[Segment | int] = [0] * len(costs)
        matches = self.patterns(value)
        match = next(matches, None)
        brute_force_start = 0
        brute_force_total = inf
        for pos in range(len(value)):
            base_cost = costs[pos] + SEGMENT_TRANSITION_COST
            while match and match.start == pos:
                if base_cost + match.cost < costs[match.end]:
                    costs[match.end], backpointers[match.end] = (
                        base_cost + match.cost,
                        match,
                    )
                match = next(matches, None)
            if base_cost < brute_force_total:
                brute_force_start = pos
                brute_force_total = base_cost
            brute_force_total += BRUTE_FORCE_COST
            if brute_force_total < costs[pos + 1]:
                costs[pos + 1], backpointers[pos + 1] = (
                    brute_force_total,
                    brute_force_start,
                )

        segments, end = [], len(value)
        while end:
            segment = backpointers[end]
            if not isinstance(segment, Segment):
                segment = Segment(
                    "brute_force", segment, end, (end - segment) * BRUTE_FORCE_COST
                )
            segments.append(segment)
            end = segment.start
        return max(costs[-1], 0.0), segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield the word, date, repeat and keyboard walk matches in ``value``, ordered by start index."""
        matchers = (self._words, _match_dates, self._repeats, _match_keyboard_walks)
        return heapq.merge(
            *(matcher(value) for matcher in matchers), key=attrgetter("start")
        )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in _REPEAT_PATTERN.finditer(value):
            unit_cost, _ = self.cheapest(match[1])
            yield Segment(
                "repeat",
                *match.span(),
                unit_cost + log10(len(match[0]) / len(match[1])),
            )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while end <= len(value) and normalized[start:end] in self.prefixes:
                if rank := self.ranks.get(normalized[start:end]):
                    yield Segment(
                        "word",
                        start,
                        end,
                        log10(rank * _count_spelling_variants(value[start:end])),
                    )
                end += 1


def _count_spelling_variants(token: str) -> int:
    """Estimate how many case and leetspeak variants of a word an attacker tries to reach ``token``."""
    upper = sum(map(str.isupper, token))
    lower = sum(map(str.islower, token))
    if upper and (not lower or token == token.capitalize()):
        case_variants = 2
    else:
        case_variants = sum(
            comb(upper + lower, num_changed)
            for num_changed in range(min(upper, lower) + 1)
        )
    return case_variants * 2 ** (len(token) - upper - lower)


def _match_dates(value: str) -> Iterator[Segment]:
    for match in _DATE_CANDIDATE_PATTERN.finditer(value):
        for length in range(4, len(match[1]) + 1):
            candidate = match[1][:length]
            if _YEAR_PATTERN.fullmatch(candidate):
                yield Segment(
                    "date",
                    match.start(),
                    match.start() + length,
                    log10(_NUM_CANDIDATE_YEARS),
                )
            elif _DATE_PATTERN.fullmatch(candidate):
                num_formats = 1 if candidate.isdigit() else len(_DATE_SEPARATORS)
                yield Segment(
                    "date",
                    match.start(),
                    match.start() + length,
                    log10(365 * _NUM_CANDIDATE_YEARS * num_formats),
                )


def _adjacent_key_offset(first: str, second: str) -> tuple[int, int] | None:
    if first not in _KEY_POSITIONS or second not in _KEY_POSITIONS:
        return None
    offset = (
        _KEY_POSITIONS[second][0] - _KEY_POSITIONS[first][0],
        _KEY_POSITIONS[second][1] - _KEY_POSITIONS[first][1],
    )
    return offset if offset in _ADJACENT_KEY_OFFSETS else None


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield walks of three or more adjacent keys. The cost accounts for the start key, length, turns and shifts."""
    directions = list(map(_adjacent_key_offset, value, value[1:]))
    for start in range(len(directions)):
        num_runs = num_shifts = 0
        for pos in range(
            start, min(len(directions), start + MAX_KEYBOARD_WALK_LENGTH - 1)
        ):
            if directions[pos] is None:
                break
            num_runs += pos == start or directions[pos] != directions[pos - 1]
            num_shifts += (
                _KEY_POSITIONS[value[pos]][2] != _KEY_POSITIONS[value[pos + 1]][2]
            )
            num_steps = pos - start + 1
            if num_steps >= 2:
                num_paths = (
                    comb(num_steps - 1, num_runs - 1)
                    * len(_ADJACENT_KEY_OFFSETS) ** num_runs
                    * comb(num_steps, num_shifts)
                )
                yield Segment(
                    "keyboard_walk",
                    start,
                    pos + 2,
                    log10(len(_KEY_POSITIONS) // 2 * num_steps * num_paths),
                )
