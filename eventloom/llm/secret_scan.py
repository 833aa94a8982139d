"""Detect and redact credentials by pattern and entropy, using only built-in Spark functions.

Random keys have higher Shannon entropy than words. Entropy is computed over a sliding window, so
keys embedded in longer low-entropy strings are also detected. Each character class has its own
threshold, because hexadecimal can never reach the entropy of base64. The scan requires no
shuffle.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    instr,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from eventloom.functions.values import ColumnOrName, any_of, make_struct
from eventloom.llm.expressions import indices, let, sanitise_text, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """Regexes for a ``lead`` prefix and a ``value`` of at least ``min_chars``; spans cover both."""

    kind: str
    lead: str
    value: str
    min_chars: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An ``alphabet`` and the minimum entropy, in bits per character, that indicates a secret."""

    kind: str
    alphabet: str
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        min_chars=6,
    ),
    SecretPattern("access", "", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "", r"[0-9a-f]{24,}"),
)

# Smallest alphabet first. Each threshold is about two standard deviations below the entropy of
# twenty random characters of the class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base36", string.digits + string.ascii_uppercase, 3.5),
    CharacterClass("entropy_base36_lower", string.digits + string.ascii_lowercase, 3.5),
    CharacterClass(
        "entropy_base64", string.digits + string.ascii_letters + "+/_-", 3.75
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9_+/-]+$",  # numbers and dates
    r"^(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})$",  # UUIDs
    r"^(?:[A-Z]?[a-z_+/-]+|[A-Z_+/-]+)$",  # words, slugs, paths and constants
    r"^(?:[A-Z]?[a-z]{2,}+|[_+/-]++[0-9]*+)++[0-9]*$",  # camel case and numbered names
    r"^sha(?:256|384|512)-",  # subresource integrity hashes
    r"(?i:example|placeholder|abcdefghij|0123456789)",  # example values and alphabets
)


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allow-list suppresses entropy findings, never pattern matches.

    It is checked against each single-class run and the enclosing run of characters from any class.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    window: int = 20


def find_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, the result of ``find_secret_spans``, for every row.

    Null and empty texts have no secrets. Duplicate rows and null ids pass through, other columns
    are ignored, and empty input produces empty output.
    """
    return documents.select("doc_id", find_secret_spans("text", rules).alias("secrets"))


def redact_secrets(
    documents: DataFrame,
    rules: SecretRules = SecretRules(),
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Prefixes such as ``password=`` are preserved, as are all rows and other columns. Null text stays
    null.
    """

    def redact(text: Column) -> Column:
        value_spans = find_secret_spans(text, rules, with_leads=False)
        return let(value_spans, lambda spans: _replace_spans(text, spans, placeholder))

    redacted = when(col("text").isNotNull(), let(sanitise_text("text"), redact))
    return documents.withColumn("text", redacted)


def find_secret_spans(
    text: ColumnOrName, rules: SecretRules = SecretRules(), with_leads: bool = True
) -> Column:
    """Return an array of secret spans, sorted by ``start`` and then by rule ``rank``.

    Each has a ``kind``, ``start`` and exclusive ``end`` in code points, and ``byte_start`` and
    ``byte_end`` in UTF-8. Spans of the same kind never overlap; spans of different kinds may.
    Pattern spans cover the whole match, or only the value if ``with_leads`` is false.
    """

    def find_pattern_spans(text: Column, rank: int, pattern: SecretPattern) -> Column:
        def classify(value: Column) -> Column:
            return when(length(value) >= pattern.min_chars, pattern.kind)

        return _find_match_spans(
            text, pattern.lead, pattern.value, rank, classify, with_leads
        )

    def find_all_spans(text: Column) -> Column:
        pattern_spans = [
            find_pattern_spans(text, rank, pattern)
            for rank, pattern in enumerate(rules.shapes)
        ]
        entropy_spans = [_find_high_entropy_spans(text, rules)] if rules.classes else []
        return sort_array(concat(*pattern_spans, *entropy_spans))

    return let(sanitise_text(text), find_all_spans)


def max_window_entropy(
    value: Column, alphabet: str, window: int, stop_threshold: float | None = None
) -> Column:
    """Return the maximum entropy, in bits per character, of any ``window`` consecutive characters.

    ``value`` must have at least ``window`` characters, all from the ASCII ``alphabet``. Each step
    updates the counts and the sum of c log c for the outgoing and incoming characters. The scan
    stops at the first window that reaches ``stop_threshold``, if given.
    """
    entropy_terms = [
        count * log2(count) if count else 0.0 for count in range(window + 1)
    ]
    term_deltas = array(
        *(
            lit(entropy_terms[count + 1] - entropy_terms[count])
            for count in range(window)
        )
    )

    def scan_windows(codes: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            counts, incoming = state["counts"], codes[i]
            outgoing = coalesce(get(codes, i - window), lit(-1))
            decrement = when(
                outgoing >= 0, term_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            increment = term_deltas[
                counts[incoming] - (incoming == outgoing).cast("int")
            ]
            total = state["total"] - decrement + increment
            entropy = when(i >= window - 1, log2(window) - total / window)
            next_counts = transform(
                counts,
                lambda n, k: n
                + (k == incoming).cast("int")
                - (k == outgoing).cast("int"),
            )
            next_state = make_struct(
                counts=next_counts, total=total, peak=greatest(state["peak"], entropy)
            )
            if stop_threshold is None:
                return next_state
            return when(state["peak"] >= stop_threshold, state).otherwise(next_state)

        zeros = array_repeat(lit(0), len(alphabet))
        initial_state = make_struct(counts=zeros, total=lit(0.0), peak=lit(0.0))
        return aggregate(indices(size(codes)), initial_state, slide_window)["peak"]

    def encode(data: Column) -> Column:
        def get_alphabet_index(i: Column) -> Column:
            return instr(lit(alphabet), substring(data, i + 1, 1).cast("string")) - 1

        return transform(indices(length(data)), get_alphabet_index)

    return let(let(value.cast("binary"), encode), scan_windows)


def _find_high_entropy_spans(text: Column, rules: SecretRules) -> Column:
    """Return the spans of character runs that meet their class's entropy threshold.

    The text is scanned once with the union of all alphabets; only candidates are scanned per class.
    """

    def build_run_pattern(alphabet: str) -> str:
        escaped_chars = "".join(rf"\x{ord(c):02x}" for c in sorted(set(alphabet)))
        return f"[{escaped_chars}]{{{rules.window},}}"

    def is_not_allowlisted(value: Column) -> Column:
        return ~any_of(value.rlike(pattern) for pattern in rules.allow_list)

    def find_class_spans(value: Column, class_index: int) -> Column:
        def classify(run: Column) -> Column:
            return when(
                is_not_allowlisted(run), _classify_by_entropy(run, class_index, rules)
            )

        pattern = build_run_pattern(rules.classes[class_index].alphabet)
        return _find_match_spans(
            value, "", pattern, len(rules.shapes) + class_index, classify
        )

    def scan_candidate(data: Column, candidate: Column) -> Column:
        def to_absolute_offsets(span: Column) -> Column:
            for start_field, end_field in (
                ("start", "end"),
                ("byte_start", "byte_end"),
            ):
                span = span.withField(
                    start_field, span[start_field] + candidate[start_field]
                ).withField(end_field, span[end_field] + candidate[start_field])
            return span

        def scan_all_classes(value: Column) -> Column:
            return concat(
                *(find_class_spans(value, i) for i in range(len(rules.classes)))
            )

        start = candidate["byte_start"]
        end = candidate["byte_end"]
        value = substring(data, start + 1, end - start).cast("string")
        return transform(let(value, scan_all_classes), to_absolute_offsets)

    candidate_pattern = build_run_pattern(
        "".join(char_class.alphabet for char_class in rules.classes)
    )
    candidates = _find_match_spans(
        text,
        "",
        candidate_pattern,
        0,
        lambda value: when(is_not_allowlisted(value), "candidate"),
    )
    return flatten(
        let(
            text.cast("binary"),
            lambda data: transform(candidates, lambda c: scan_candidate(data, c)),
        )
    )


def _classify_by_entropy(run: Column, class_index: int, rules: SecretRules) -> Column:
    """Return the character class's ``kind`` if ``run`` meets its entropy threshold, else null.

    Skips runs that are fully covered by a narrower class with an equal or lower threshold.
    """
    char_class = rules.classes[class_index]
    entropy = max_window_entropy(
        run, char_class.alphabet, rules.window, char_class.min_bits
    )
    kind = when(entropy >= char_class.min_bits, char_class.kind)
    for narrower_class in rules.classes[:class_index]:
        if narrower_class.min_bits <= char_class.min_bits:
            kind = when(btrim(run, lit(narrower_class.alphabet)) != "", kind)
    return kind


def _find_match_spans(
    text: Column,
    prefix_pattern: str,
    value_pattern: str,
    rank: int,
    classify: Callable[[Column], Column],
    include_prefix: bool = False,
) -> Column:
    """Return spans of matched values for which ``classify`` is non-null, optionally with prefixes.

    Spark does not return match offsets, so they are computed as cumulative sums of the lengths of
    the matches and the gaps between them.
    """
    pattern = f"{prefix_pattern}({value_pattern})"

    def compute_spans(values: Column, span_texts: Column, segments: Column) -> Column:
        def build_spans(end_offsets: Column) -> Column:
            def build_span(value: Column, i: Column) -> Column:
                end = end_offsets["chars"][i]
                byte_end = end_offsets["bytes"][i]
                return make_struct(
                    start=end - length(span_texts[i]),
                    rank=lit(rank),
                    end=end,
                    kind=classify(value),
                    byte_start=byte_end - octet_length(span_texts[i]),
                    byte_end=byte_end,
                )

            return F.filter(
                transform(values, build_span), lambda span: span["kind"].isNotNull()
            )

        end_offsets = make_struct(
            chars=prefix_scan(transform(segments, length), operator.add),
            bytes=prefix_scan(transform(segments, octet_length), operator.add),
        )
        return let(end_offsets, build_spans)

    def locate_values(values: Column) -> Column:
        def locate_matches(matches: Column) -> Column:
            span_texts = matches if include_prefix else values
            segments = zip_with(
                split(text, pattern), matches, lambda gap, m: concat(gap, m)
            )
            return let(segments, lambda bound: compute_spans(values, span_texts, bound))

        spans = let(
            regexp_extract_all(text, lit(pattern), 0) if prefix_pattern else values,
            locate_matches,
        )
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 1), locate_values)


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans by byte offset; slicing by code point would rescan the text for every span."""

    def rebuild_text(inputs: Column) -> Column:
        data = inputs["data"]
        running_max_ends = inputs["reached"]

        def build_redacted_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(running_max_ends, i - 1), lit(0))
            gap = substring(data, prev_end + 1, span["byte_start"] - prev_end).cast(
                "string"
            )
            return when(span["byte_start"] >= prev_end, concat(gap, lit(placeholder)))

        tail = substr(data, element_at(running_max_ends, -1) + 1).cast("string")
        return concat(array_join(transform(spans, build_redacted_segment), ""), tail)

    inputs = make_struct(
        data=text.cast("binary"), reached=prefix_scan(spans["byte_end"], greatest)
    )
    return when(size(spans) == 0, text).otherwise(let(inputs, rebuild_text))
