"""Column expressions for matching strings by edit distance. Lengths are in code points."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import accumulate, pairwise, product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    bit_get,
    call_function,
    concat,
    encode,
    get,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    octet_length,
    overlay,
    replace,
    sequence,
    shiftleft,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventloom.functions.values import make_struct
from eventloom.llm.expressions import indices, let

MAX_EDITS = 30
_CHAR_BYTES = 4
_MAX_WORD_CHARS = 100
# Matching runs are compared against these powers of two in turn, so short runs copy little data.
_RUN_BITS = (4, 8, 12, 28)
# Any ASCII characters give the same results, but frequent ones prune the most pairs.
_COUNTED_CHARS = " etaonisr"
_COUNT_BITS = 6
_COUNT_MASK = (1 << _COUNT_BITS) - 1


def segment_keys(text: Column, max_edits: int) -> Column:
    """Return a string's hashed index keys, followed by its probe-only keys.

    If a string is split into ``max_edits + 1`` segments, ``max_edits`` edits leave at least one
    intact. The first ``max_edits + 1`` keys are the string's own segments. The rest are substrings
    that could match a segment of an equal-length or shorter string. Each key includes the indexed
    string's length and the segment number, which partitions the index by length.
    """
    # Outside higher-order functions, the projection is compiled and encodes the text only once.
    chars = to_fixed_width(text)
    length = _fixed_width_length(chars)

    def build_key(probe: _Probe) -> Column:
        start, size = probe.span(length, max_edits)
        substring = fixed_width_substring(chars, start - 1, size)
        return xxhash64(length - probe.shorter_by, lit(probe.segment), substring)

    return array(*map(build_key, _generate_probes(max_edits)))


def remove_segment(text: Column, key_index: Column, max_edits: int) -> Column:
    """Remove the substring that corresponds to the ``segment_keys`` entry at ``key_index``.

    Two strings within ``max_edits`` share a key whose substring can be removed from both without
    changing their edit distance.
    """

    def get_span(length: Column) -> Column:
        return array(
            *(array(*p.span(length, max_edits)) for p in _generate_probes(max_edits))
        )[key_index]

    return let(
        let(F.length(text), get_span),
        lambda span: overlay(text, lit(""), span[0], span[1]),
    )


class _Probe(NamedTuple):
    """A lookup for ``segment`` of a string ``shorter_by`` characters shorter, offset by ``shift``."""

    shorter_by: int
    segment: int
    shift: int

    def span(self, length: Column, max_edits: int) -> tuple[Column, Column]:
        """Return the 1-based start and the size of the probed substring for this string length."""
        indexed_length = (length - self.shorter_by).cast("long")
        start, end = (
            (indexed_length * (self.segment + k) / (max_edits + 1)).cast("int")
            for k in (0, 1)
        )
        return start + self.shift + 1, end - start


def _generate_probes(max_edits: int) -> list[_Probe]:
    """List a string's own segments, then the multi-match-aware probes of Li et al. (2011).

    Some intact segment i has at most i edits to its left and ``max_edits - i`` to its right, which
    bounds its shift.
    """
    probes = []
    for shorter_by, segment in product(range(max_edits + 1), repeat=2):
        right_edits = max_edits - segment
        min_shift, max_shift = max(-segment, shorter_by - right_edits), min(
            segment, shorter_by + right_edits
        )
        probes += (
            _Probe(shorter_by, segment, shift)
            for shift in range(min_shift, max_shift + 1)
        )
    return sorted(probes, key=lambda probe: bool(probe.shorter_by or probe.shift))


def common_prefix_length(first: Column, second: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""

    def count_leading_matches(pair: Column) -> Column:
        a, b = pair["first"], pair["second"]
        matches = transform(
            indices(_fixed_width_length(a)),
            lambda i: fixed_width_substring(a, i) == fixed_width_substring(b, i),
        )
        return array_position(array_append(matches, False), False).cast("int") - 1

    return let(
        make_struct(first=to_fixed_width(first), second=to_fixed_width(second)),
        count_leading_matches,
    )


def bigram_parity(text: Column) -> Column:
    """Return a 64-bit signature with the parity of each hash bucket of the text's bigrams.

    One edit flips at most four bits.
    """

    def compute_signature(chars: Column) -> Column:
        def flip_bit(acc: Column, i: Column) -> Column:
            bit_index = F.hash(fixed_width_substring(chars, i, 2)).bitwiseAND(63)
            return acc.bitwiseXOR(
                call_function("shiftleft", _long_literal(1), bit_index)
            )

        return aggregate(
            indices(_fixed_width_length(chars) - 1), _long_literal(0), flip_bit
        )

    return let(to_fixed_width(text), compute_signature)


def passes_parity_filter(
    first_parity: Column, second_parity: Column, max_edits: int
) -> Column:
    """Return false only if the ``bigram_parity`` values prove a distance above ``max_edits``."""
    return bit_count(first_parity.bitwiseXOR(second_parity)) <= 4 * max_edits


def char_counts(text: Column, length: Column) -> Column:
    """Pack the low bits of each tracked character's count, and of the remainder, into one long."""
    stripped_texts = accumulate(map(lit, _COUNTED_CHARS), replace, initial=text)
    sizes = [octet_length(stripped) for stripped in stripped_texts]
    counts = [
        *(before - after for before, after in pairwise(sizes)),
        length - sizes[0] + sizes[-1],
    ]
    fields = (count.bitwiseAND(_COUNT_MASK).cast("long") for count in counts)
    return reduce(
        lambda acc, field: shiftleft(acc, _COUNT_BITS).bitwiseOR(field), fields
    )


def passes_count_filter(
    first_counts: Column, second_counts: Column, length_diff: Column, max_edits: Column
) -> Column:
    """Return false only if the ``char_counts`` values prove a distance above ``max_edits``.

    ``length_diff`` is the difference between the string lengths. Each edit changes either two
    counts, or one count and the length, by one.
    """
    half_range = 1 << (_COUNT_BITS - 1)

    def count_diff(field_index: int) -> Column:
        a, b = (
            shiftright(counts, _COUNT_BITS * field_index)
            for counts in (first_counts, second_counts)
        )
        return F.abs((a - b + half_range).bitwiseAND(_COUNT_MASK) - half_range)

    return (
        sum(map(count_diff, range(len(_COUNTED_CHARS) + 1)), F.abs(length_diff))
        <= 2 * max_edits
    )


def banded_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, capped at ``max_edits + 1``.

    Uses Hyyrö's banded variant of Myers' bit-parallel algorithm: one machine word holds the
    vertical deltas of the ``2 * max_edits + 1`` cells around the diagonal, and a few bitwise
    operations advance all of them by one character of ``second``.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band holds 0 to {MAX_EDITS} edits, not {max_edits}")
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def compute_distance(chars: Column) -> Column:
        rows, columns = chars["rows"], chars["columns"]
        length_diff = (
            _fixed_width_length(rows) - max_edits - _fixed_width_length(columns)
        )

        def advance(state: Column, j: Column) -> Column:
            vertical_pos = state["up"]
            vertical_neg = state["down"]

            def compute_diagonal_zero(match_mask: Column) -> Column:
                carry_bits = (
                    match_mask.bitwiseAND(vertical_pos) + vertical_pos
                ).bitwiseXOR(vertical_pos)
                return (
                    carry_bits.bitwiseOR(match_mask)
                    .bitwiseOR(vertical_neg)
                    .bitwiseAND(band_mask)
                )

            def build_next_state(diagonal_zero: Column) -> Column:
                horizontal_pos = vertical_neg.bitwiseOR(
                    bitwise_nor(diagonal_zero, vertical_pos)
                )
                horizontal_neg = diagonal_zero.bitwiseAND(vertical_pos)
                shifted_diagonal_zero = shiftright(diagonal_zero, 1)
                return make_struct(
                    up=horizontal_neg.bitwiseOR(
                        bitwise_nor(shifted_diagonal_zero, horizontal_pos)
                    ),
                    down=shifted_diagonal_zero.bitwiseAND(horizontal_pos),
                    score=state["score"]
                    + 1
                    - bit_get(diagonal_zero, max_edits + length_diff),
                )

            match_bits = (
                when(
                    fixed_width_substring(rows, j + k)
                    == fixed_width_substring(columns, j),
                    _long_literal(1 << k),
                ).otherwise(0)
                for k in range(band_width)
            )
            return let(
                let(
                    reduce(lambda a, b: a.bitwiseOR(b), match_bits),
                    compute_diagonal_zero,
                ),
                build_next_state,
            )

        def advance_if_within_limit(state: Column, j: Column) -> Column:
            return when(state["score"] > max_edits, state).otherwise(advance(state, j))

        # The score tracks the diagonal that ends in the last cell, along which it never decreases.
        initial_state = make_struct(
            up=_long_literal(band_mask >> max_edits << max_edits),
            down=_long_literal(0),
            score=greatest(length_diff, lit(0)),
        )
        score = aggregate(
            indices(_fixed_width_length(columns)),
            initial_state,
            advance_if_within_limit,
        )["score"]
        return least(when(F.abs(length_diff) <= max_edits, score), lit(max_edits + 1))

    # The band starts above the first row, so pad with rows that match no character.
    padded = concat(lit(b"\xff" * _CHAR_BYTES * max_edits), to_fixed_width(first))
    return let(
        make_struct(rows=padded, columns=to_fixed_width(second)), compute_distance
    )


def within_edit_distance(first: Column, second: Column, max_edits: Column) -> Column:
    """Check whether the Levenshtein distance is at most ``max_edits``, a per-row limit of any size.

    Spark's ``levenshtein`` is quadratic in the length even with a threshold, so it runs only on
    prefixes, to reject unrelated strings early. This is safe because removing equal-length suffixes
    never increases the distance.
    """
    length_diff = F.length(second) - F.length(first)
    prefixes = left(first, 2 * max_edits), left(second, 2 * max_edits + length_diff)
    wordwise_bound = when(
        _count_spaces(first) == _count_spaces(second),
        wordwise_distance_bound(first, second),
    )
    return (
        when(F.abs(length_diff) > max_edits, False)
        .when(wordwise_bound <= max_edits, True)
        .when(call_function("levenshtein", *prefixes, max_edits) < 0, False)
        .otherwise(_ukkonen_within_distance(first, second, max_edits))
    )


def _ukkonen_within_distance(
    first: Column, second: Column, max_edits: Column
) -> Column:
    """Run Ukkonen's diagonal algorithm on strings whose lengths differ by at most ``max_edits``.

    After each edit, the frontier holds the furthest position in ``first`` for every diagonal that
    can still reach the last cell. This takes about ``max_edits ** 2 / 2`` steps, regardless of the
    string length.
    """

    def search_diagonals(
        rows: Column, columns: Column, edit_limit: Column, length_diff: Column
    ) -> Column:
        def min_diagonal(n_edits: Column) -> Column:
            return greatest(-n_edits, length_diff - edit_limit + n_edits)

        def extend_match(byte_pos: Column, shift: Column) -> Column:
            return _find_first_mismatch(rows, columns, byte_pos, shift)

        def null_if_finished(frontier: Column, n_edits: Column) -> Column:
            is_finished = get(frontier, length_diff - min_diagonal(n_edits)) > F.length(
                rows
            )
            return when(is_finished, None).otherwise(frontier)

        def advance(frontier: Column, n_edits: Column) -> Column:
            def position_after_edit(i: Column) -> Column:
                substituted_or_deleted = greatest(
                    get(frontier, i), get(frontier, i + 1)
                )
                return greatest(
                    get(frontier, i - 1), substituted_or_deleted + _CHAR_BYTES
                )

            low = min_diagonal(n_edits)
            high = least(n_edits, length_diff + edit_limit - n_edits)
            frontier_indices = sequence(
                low - min_diagonal(n_edits - 1), high - min_diagonal(n_edits - 1)
            )
            shifts = sequence(_CHAR_BYTES * low, _CHAR_BYTES * high, lit(_CHAR_BYTES))
            next_frontier = zip_with(
                transform(frontier_indices, position_after_edit), shifts, extend_match
            )
            return when(
                frontier.isNotNull(),
                let(next_frontier, lambda x: null_if_finished(x, n_edits)),
            )

        initial_frontier = let(
            array(extend_match(lit(1), lit(0))), lambda x: null_if_finished(x, lit(0))
        )
        return aggregate(
            indices(edit_limit), initial_frontier, lambda acc, i: advance(acc, i + 1)
        ).isNull()

    def compare_encoded(rows: Column, columns: Column) -> Column:
        length_diff = _fixed_width_length(columns) - _fixed_width_length(rows)
        return _let_pair(
            max_edits,
            length_diff,
            lambda limit, diff: search_diagonals(rows, columns, limit, diff),
        )

    return _let_pair(to_fixed_width(first), to_fixed_width(second), compare_encoded)


def _find_first_mismatch(
    rows: Column, columns: Column, start_byte: Column, shift: Column
) -> Column:
    """Return the byte position in ``rows`` of the first mismatch at or after ``start_byte``.

    Each character is compared with the one ``shift`` bytes further along in ``columns``.
    """

    def matches_at(pos: Column, size: Column | int) -> Column:
        return F.substring(rows, pos, size) == F.substring(columns, pos + shift, size)

    def binary_search(bits: int) -> Column:
        sizes = lit([_CHAR_BYTES << bit for bit in reversed(range(bits))])
        return aggregate(
            sizes,
            start_byte,
            lambda pos, n: when(matches_at(pos, n), pos + n).otherwise(pos),
        )

    mismatch_pos = when(
        ~matches_at(start_byte, _CHAR_BYTES) | (start_byte > F.length(rows)), start_byte
    )
    for count in (1, 2):
        mismatch_pos = mismatch_pos.when(
            ~matches_at(start_byte, _CHAR_BYTES * (count + 1)),
            start_byte + _CHAR_BYTES * count,
        )
    for bits in _RUN_BITS[:-1]:
        mismatch_pos = mismatch_pos.when(
            ~matches_at(start_byte, _CHAR_BYTES << bits), binary_search(bits)
        )
    return mismatch_pos.otherwise(binary_search(_RUN_BITS[-1]))


def _let_pair(
    first: Column, second: Column, body: Callable[[Column, Column], Column]
) -> Column:
    return zip_with(array(first), array(second), body)[0]


def wordwise_distance_bound(first: Column, second: Column) -> Column:
    """Compute an upper bound on the edit distance in linear time by aligning words by position."""

    def word_cost(a: Column, b: Column) -> Column:
        max_length = greatest(F.length(a), F.length(b))
        return (
            when(a == b, 0)
            .when(a.isNull() | b.isNull(), max_length + 1)
            .when(max_length > _MAX_WORD_CHARS, max_length)
            .otherwise(levenshtein(a, b))
        )

    costs = zip_with(split(first, " "), split(second, " "), word_cost)
    return aggregate(costs, lit(0), lambda acc, x: acc + x)


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 for constant-time indexing, using far less memory than an array."""
    return encode(text, "UTF-32")


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _fixed_width_length(chars: Column) -> Column:
    return (F.length(chars) / _CHAR_BYTES).cast("int")


def fixed_width_substring(
    chars: Column, index: Column, count: Column | int = 1
) -> Column:
    """Return ``count`` characters of a ``to_fixed_width`` value from the 0-based ``index``."""
    return F.substring(chars, _CHAR_BYTES * index + 1, _CHAR_BYTES * count)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
