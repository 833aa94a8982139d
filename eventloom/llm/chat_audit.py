"""Audit formatted conversations by hashing the content a trainer would read."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame

from eventloom.llm.batches import Rows, map_rows
from eventloom.llm.chat_format import ChatTemplate, unescape

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_DIGEST_OR_PART_SCHEMA = (
    f"{_DIGEST_SCHEMA}, section bigint, part int, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return one digest row per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask. Single-row conversations are
    hashed before the shuffle. SHA-256 is sequential, so all parts of any other conversation are
    streamed through a single task, one at a time.
    """

    def digest_whole_conversations(rows: Rows) -> Rows:
        for row in rows:
            yield _digest(row["conv_id"], [row], template) if row["is_whole"] else row

    def digest_split_conversations(rows: Rows) -> Rows:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            first_row = next(parts)
            is_digested = first_row["text"] is None
            yield (
                first_row
                if is_digested
                else _digest(conv_id, chain([first_row], parts), template)
            )

    digests_and_parts_df = map_rows(
        formatted_df, digest_whole_conversations, _DIGEST_OR_PART_SCHEMA
    )
    sorted_df = digests_and_parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return map_rows(sorted_df, digest_split_conversations, _DIGEST_SCHEMA)


def _digest(
    conv_id: int | None, parts: Iterable[Mapping[str, Any]], template: ChatTemplate
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for turn in template.parse(part["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
