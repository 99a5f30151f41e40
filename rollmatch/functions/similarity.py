"""Fuzzy name matching using partial-ratio similarity.

The score is the Ratcliff/Obershelp ratio between the shorter name and the best-aligned substring
of the longer one. The algorithm is recursive, so it is the only comparison that runs in Python.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, contains, expr, least, levenshtein
from pyspark.sql.pandas.types import from_arrow_type

from rollmatch.functions.text import ColumnOrName

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _matching_blocks(first: str, second: str) -> Iterator[tuple[int, int]]:
    """Yield (offset, length) for the longest common substring, then repeat on either side of it."""
    spans = [(0, len(first), 0, len(second))]
    while spans:
        first_start, first_stop, second_start, second_stop = spans.pop()
        cursor, length = first_start, 0
        while cursor + length < first_stop:
            match_pos = second.find(
                first[cursor : cursor + length + 1], second_start, second_stop
            )
            if match_pos < 0:
                cursor += 1
            else:
                first_pos = cursor
                second_pos = match_pos
                length = length + 1
        if length:
            yield second_pos - first_pos, length
            if first_start < first_pos and second_start < second_pos:
                spans.append((first_start, first_pos, second_start, second_pos))
            if first_pos + length < first_stop and second_pos + length < second_stop:
                spans.append(
                    (first_pos + length, first_stop, second_pos + length, second_stop)
                )


def fit_score(first: str | None, second: str | None) -> int:
    """Return the partial-ratio similarity of two names from 0 to 100, or 0 if either is missing."""
    if not first or not second:
        return 0
    shorter, longer = (first, second) if len(first) <= len(second) else (second, first)
    if shorter in longer:
        return 100
    starts = {max(offset, 0) for offset, _ in _matching_blocks(shorter, longer)} | {
        len(longer) - len(shorter)
    }
    best_score = 0.0
    for start in starts:
        window = longer[start : start + len(shorter)]
        matched_chars = sum(length for _, length in _matching_blocks(shorter, window))
        best_score = max(best_score, 200 * matched_chars / (len(shorter) + len(window)))
    return round(best_score)


def _longest_common_subsequence(first: str, second: str) -> int:
    """Compute the LCS length using the bit-vector algorithm of Crochemore et al. (2001)."""
    char_masks: dict[str, int] = {}
    for index, char in enumerate(first):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    row = full_mask = (1 << len(first)) - 1
    for char in second:
        match_bits = row & char_masks.get(char, 0)
        row = (row + match_bits) | (row - match_bits)
    return len(first) - (row & full_mask).bit_count()


def _min_overlap_fraction(threshold: int) -> tuple[int, int]:
    """Return the minimum ratio of LCS length to shorter name length, as (numerator, denominator).

    Reaching `threshold` requires a similarity ratio of at least r = (threshold - 0.5) / 100, which
    requires a common subsequence covering r / (2 - r) of the shorter name.
    """
    return 2 * threshold - 1, 401 - 2 * threshold


def fits(first: str | None, second: str | None, threshold: int) -> bool:
    """Check whether `fit_score` reaches `threshold`, exiting early for clearly dissimilar names."""
    if not first or not second:
        return False
    numerator, denominator = _min_overlap_fraction(threshold)
    if (
        _longest_common_subsequence(first, second) * denominator
        < min(len(first), len(second)) * numerator
    ):
        return False
    return fit_score(first, second) >= threshold


def _make_distinct_pair_udf(
    compare: Callable, return_type: pa.DataType
) -> Callable[..., Column]:
    def compare_batch(first: pa.Array, second: pa.Array) -> pa.Array:
        pairs = list(
            zip(*(names.to_numpy(zero_copy_only=False) for names in (first, second)))
        )
        results = {pair: compare(*pair) for pair in set(pairs)}
        return pa.array([results[pair] for pair in pairs], return_type)

    return arrow_udf(compare_batch, from_arrow_type(return_type))


def name_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compute `fit_score` for two columns."""
    return _make_distinct_pair_udf(fit_score, pa.int32())(first, second)


def is_similar(first: ColumnOrName, second: ColumnOrName, threshold: int) -> Column:
    """Check whether the similarity of two columns reaches `threshold`; never null."""
    return _make_distinct_pair_udf(partial(fits, threshold=threshold), pa.bool_())(
        first, second
    )


def either_contains_other(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Check whether either name is a substring of the other, which gives a similarity of 100."""
    return contains(first, second) | contains(second, first)


def _min_common_letters(
    first: ColumnOrName, second: ColumnOrName, threshold: int
) -> Column:
    numerator, denominator = _min_overlap_fraction(threshold)
    return ceil(least(F.length(first), F.length(second)) * numerator / denominator)


def may_be_similar(first: ColumnOrName, second: ColumnOrName, threshold: int) -> Column:
    """Prefilter pairs without a Python UDF; false only if the similarity cannot reach `threshold`.

    One name can be transformed into the other by deleting and inserting the characters outside their
    common subsequence, which gives an upper bound on the edit distance of similar names.
    """
    max_edits = (
        F.length(first)
        + F.length(second)
        - 2 * _min_common_letters(first, second, threshold)
    )
    return levenshtein(first, second) <= max_edits


def letter_bitmask(name: str) -> Column:
    """Encode the letters of a name as a bitmask for `share_enough_letters`."""
    set_bit_expr = "(bits, letter) -> bits | shiftleft(1L, ascii(letter))"
    return expr(f"aggregate(split(`{name}`, ''), 0L, {set_bit_expr})")


def share_enough_letters(
    names: tuple[str, str], bitmasks: tuple[str, str], threshold: int
) -> Column:
    """Prefilter pairs cheaply on precomputed `letter_bitmask` columns; less selective than `may_be_similar`."""
    overlap_bounds = [
        F.length(name) - expr(f"bit_count({mask} & ~{other_mask})")
        for name, mask, other_mask in zip(names, bitmasks, reversed(bitmasks))
    ]
    return least(*overlap_bounds) >= _min_common_letters(*names, threshold)
