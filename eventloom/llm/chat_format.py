"""Render conversations as training text that is verified to round-trip to the same turns.

Each rendered turn is parsed and compared with its source. If they differ, because the content
contains a marker or looks like an escape sequence, the escape level is raised until they match.
Ordinary text therefore stays verbatim, and content cannot inject a turn or shift the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, isnotnull, lit

from eventloom.llm.batches import Rows, map_rows
from eventloom.llm.expressions import sanitise_text

TURNS_PER_SECTION = 4096
CHARS_PER_PART = 4 << 20

# Escape sequences: _BREAK decodes to "" and splits up a marker; _BACKSLASH decodes to a backslash.
_BREAK, _BACKSLASH = "\\&", "\\\\"
_ESCAPE = re.compile(r"\\(?:&|(\\))")

_PART_SCHEMA = (
    "conv_id bigint, section bigint, part int, text string, n_turns bigint, n_escaped bigint, "
    "loss_spans array<struct<start: bigint, end: bigint>>, is_whole boolean"
)

Turn = tuple[str, str]


class EscapeLevel(IntEnum):
    """How much escaping to apply. Each level includes all lower levels."""

    NOTHING = 0
    MARKERS = 1
    BACKSLASHES = 2
    BOTH_ENDS = 3


class ParsedTurn(NamedTuple):
    """A parsed turn, with the offsets of its escaped text in the rendered string."""

    role: str
    text: str
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opener role separator text closer spacer)*``.

    Once rendered, neither role nor text may contain the opener or the closer, and the role may not
    contain the separator.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>"
    spacer: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (self.opener, self.separator, self.closer):
            if len(marker) < 2 or set(marker) & set(_BREAK):
                raise ValueError(
                    f"a marker has two characters or more and no \\ or &: {marker!r}"
                )

    def render(self, role: str, text: str) -> tuple[str, EscapeLevel]:
        """Render one turn using the lowest escape level that round-trips."""
        for level in EscapeLevel:
            escaped_role = _escape(
                role, level, (self.opener, self.closer, self.separator)
            )
            escaped_text = _escape(text, level, (self.opener, self.closer))
            rendered = f"{self.opener}{escaped_role}{self.separator}{escaped_text}{self.closer}{self.spacer}"
            if self._reads_as(rendered, [(role, text)]):
                return rendered, level
        raise ChatSyntaxError("no escaping makes this turn parse back to itself")

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse turns from left to right, ending each field at its first terminating marker."""
        turns, position = [], 0
        while position < len(rendered):
            position = self._skip(rendered, position, self.opener)
            role, start = self._field(rendered, position, self.separator)
            text, position = self._field(rendered, start, self.closer)
            turns.append(ParsedTurn(role, text, start, position - len(self.closer)))
            position = self._skip(rendered, position, self.spacer)
        return turns

    def _reads_as(self, rendered: str, expected_turns: list[Turn]) -> bool:
        try:
            return [turn[:2] for turn in self.parse(rendered)] == expected_turns
        except ChatSyntaxError:
            return False

    def _skip(self, rendered: str, position: int, literal: str) -> int:
        if not rendered.startswith(literal, position):
            raise ChatSyntaxError(f"expected {literal!r} at {position}")
        return position + len(literal)

    def _field(self, rendered: str, start: int, terminator: str) -> tuple[str, int]:
        end = rendered.find(terminator, start)
        if end < 0 or self._stray_marker.search(rendered, start, end):
            raise ChatSyntaxError(
                f"expected {terminator!r} as the next marker after {start}"
            )
        return unescape(rendered[start:end]), end + len(terminator)

    @cached_property
    def _stray_marker(self) -> re.Pattern[str]:
        return re.compile(f"{re.escape(self.opener)}|{re.escape(self.closer)}")


def unescape(content: str) -> str:
    """Decode escape sequences. A backslash that does not start one is kept as a literal."""
    return _ESCAPE.sub(r"\1", content) if "\\" in content else content


def _escape(content: str, level: EscapeLevel, markers: Sequence[str]) -> str:
    if level >= EscapeLevel.BACKSLASHES:
        content = content.replace("\\", _BACKSLASH)
    if level >= EscapeLevel.MARKERS:
        marker_start_pattern = f"(?s)(?={'|'.join(map(re.escape, markers))})."
        content = re.sub(marker_start_pattern, lambda match: match[0] + _BREAK, content)
    return f"{_BREAK}{content}{_BREAK}" if level >= EscapeLevel.BOTH_ENDS else content


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_part: int = CHARS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``, shuffling each text only once.

    Returns ``conv_id``, ``section``, ``part``, ``text``, ``n_turns``, ``n_escaped`` and
    ``loss_spans``, the code point ranges of ``text`` that belong to trained roles. Each
    conversation produces one row unless it is very large: it is partitioned into sections of
    ``turns_per_section`` turn numbers, and each section starts a new part after ``chars_per_part``
    characters. Concatenating the texts in section and part order gives the full conversation.
    ``is_whole`` flags a section 0 row that is its conversation's only row and needs no reassembly.

    A null role or text is treated as empty, and a null turn sorts last. Ties are broken by role,
    then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Turns are never split, other columns are ignored, and empty input gives empty
    output.
    """
    section = coalesce(floor(col("turn") / turns_per_section), lit(2**63 - 1))
    sanitised_df = turns_df.select(
        col("conv_id").cast("long"),
        section.alias("section"),
        "turn",
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    # A sentinel row has null text. It sorts first in section 0 to signal that other sections exist.
    sentinels_df = sanitised_df.filter(col("section") != 0).select(
        "conv_id", lit(0).alias("section")
    )
    sorted_df = (
        sanitised_df.unionByName(sentinels_df.distinct(), allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", isnotnull("text"), "turn", "role", "text"
        )
    )

    def render_sections(rows: Rows) -> Rows:
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            first_row = next(section_rows)
            is_only_section = section == 0 and first_row["text"] is not None
            turn_rows = (
                section_rows
                if first_row["text"] is None
                else chain([first_row], section_rows)
            )
            parts = _parts(map(itemgetter("role", "text"), turn_rows), chars_per_part)
            for part_index, (part, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                key = {"conv_id": conv_id, "section": section, "part": part_index}
                is_whole = is_only_section and part_index == 0 and next_part is None
                yield key | _render_part(part, template) | {"is_whole": is_whole}

    return map_rows(sorted_df, render_sections, _PART_SCHEMA)


def _parts(turns: Iterable[Turn], chars_per_part: int) -> Iterator[list[Turn]]:
    buffer, n_chars = [], 0
    for role, text in turns:
        buffer.append((role, text))
        n_chars += len(role) + len(text) + 1
        if n_chars >= chars_per_part:
            yield buffer
            buffer, n_chars = [], 0
    if buffer:
        yield buffer


def _render_part(turns: list[Turn], template: ChatTemplate) -> dict[str, object]:
    """Render one part, deriving the loss mask by parsing the final text as a consumer would."""
    rendered_turns, escape_levels = zip(
        *(template.render(role, text) for role, text in turns)
    )
    text = "".join(rendered_turns)
    parsed_turns = template.parse(text)
    if [turn[:2] for turn in parsed_turns] != turns:
        raise ChatSyntaxError("turns that parse back one by one do not when joined")
    trained_turns = [
        turn for turn in parsed_turns if turn.role in template.trained_roles
    ]
    return {
        "text": text,
        "n_turns": len(parsed_turns),
        "n_escaped": sum(level > EscapeLevel.NOTHING for level in escape_levels),
        "loss_spans": [
            {"start": turn.start, "end": turn.end} for turn in trained_turns
        ],
    }
