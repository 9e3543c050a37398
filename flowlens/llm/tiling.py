"""Greedy string tiling of two token sequences using running Karp-Rabin matching (Wise, 1993)."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

FIRST_SEARCH_LENGTH = 16
MODULUS = 2**61 - 1
BASE = 1_000_003
UNMARKED_RUN = re.compile(b"\0+")

Tokens = Sequence[int | None]


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(pattern: Tokens, text: Tokens, min_length: int) -> list[Tile]:
    """Mark the longest common run of unmarked tokens, again and again, until none has `min_length`.

    The tiles come in the order of marking, and ties go to the earliest place in the pattern and then in the text.
    They overlap on neither side, and their order on the two sides may differ. `None` matches nothing.
    """
    pattern, text, tiles = list(pattern), list(text), []
    pattern_marks = bytearray(len(pattern))
    text_marks = bytearray(len(text))
    search_length = max(FIRST_SEARCH_LENGTH, min_length)
    while True:
        queue = [
            (-length, p, t)
            for p, t, length in _find_maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            match = Tile(p, t, -neg_length)
            for part in _unmarked_parts(pattern_marks, text_marks, match):
                if part == match:
                    pattern[p : p + match.length] = text[t : t + match.length] = [
                        None
                    ] * match.length
                    pattern_marks[p : p + match.length] = text_marks[
                        t : t + match.length
                    ] = (b"\1" * match.length)
                    tiles.append(match)
                elif part.length >= search_length:
                    heapq.heappush(
                        queue, (-part.length, part.pattern_start, part.text_start)
                    )
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def _window_hashes(tokens: Tokens, size: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of `size` unmarked tokens."""
    base_power = pow(BASE, size, MODULUS)
    rolling_hash = run_length = 0
    for i, token in enumerate(tokens):
        if token is None:
            rolling_hash = run_length = 0
            continue
        run_length += 1
        rolling_hash = (
            rolling_hash * BASE
            + token
            - (base_power * tokens[i - size] if run_length > size else 0)
        ) % MODULUS
        if run_length >= size:
            yield i - size + 1, rolling_hash


def _find_maximal_matches(
    pattern: Tokens, text: Tokens, min_length: int
) -> Iterator[Tile]:
    """Yield all maximal matches of at least `min_length` unmarked tokens.

    Windows with the same hash are grouped by their preceding token, so those that only continue a match are skipped
    together. Repetitive text therefore costs one step per match rather than one per pair of windows.
    """
    sentinel = object()
    masked_pattern = [sentinel if token is None else token for token in pattern]
    starts_by_hash = defaultdict(lambda: defaultdict(list))
    for p, key in _window_hashes(pattern, min_length):
        starts_by_hash[key][masked_pattern[p - 1] if p else sentinel].append(p)
    for t, key in _window_hashes(text, min_length) if starts_by_hash else ():
        for prev_token, positions in starts_by_hash.get(key, {}).items():
            for p in () if t and prev_token == text[t - 1] else positions:
                if (
                    length := _common_prefix_length(masked_pattern, p, text, t)
                ) >= min_length:
                    yield Tile(p, t, length)


def _common_prefix_length(pattern: Sequence, p: int, text: Sequence, t: int) -> int:
    """Return the common prefix length of `pattern[p:]` and `text[t:]`, using galloping search over slices."""
    length = 0
    stride = FIRST_SEARCH_LENGTH
    limit = min(len(pattern) - p, len(text) - t)
    while stride := min(stride, limit - length):
        if (
            pattern[p + length : p + length + stride]
            == text[t + length : t + length + stride]
        ):
            length, stride = length + stride, stride * 2
        else:
            limit, stride = length + stride - 1, stride // 2
    return length


def _unmarked_parts(
    pattern_marks: bytearray, text_marks: bytearray, match: Tile
) -> list[Tile]:
    """Return the parts of a match that do not overlap an existing tile in either sequence."""
    p, t, length = match
    combined_marks = int.from_bytes(pattern_marks[p : p + length]) | int.from_bytes(
        text_marks[t : t + length]
    )
    runs = UNMARKED_RUN.finditer(combined_marks.to_bytes(length))
    return [Tile(p + run.start(), t + run.start(), len(run[0])) for run in runs]
