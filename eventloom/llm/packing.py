"""Pack tokenised documents into training sequences with minimal padding.

A document is split only if it is longer than a sequence. Spark computes a histogram of piece
lengths, the packing is planned from that histogram alone (``packing_plan``), and each piece is
assigned to a sequence by its rank among pieces of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    raise_error,
    sort_array,
    struct,
    when,
)

from eventloom.llm.batches import arrow_schema, split_text_batches
from eventloom.llm.byte_bpe import (
    ByteBpe,
    validate_tokenizer_definition,
    get_max_token_id,
)
from eventloom.llm.expressions import sanitise_text
from eventloom.llm.packing_plan import PackingPlan, plan_windows
from eventloom.operators.running import row_index, with_running_aggregates
from eventloom.runtime import (
    broadcast_if_small,
    collect_bounded,
    create_local_dataframe,
    stage_to_parquet,
)

WINDOW = 1024
END_OF_DOCUMENT = 0
# Longer windows are planned in multi-token units to bound the size of the plan.
MAX_LENGTH_CLASSES = 1024
# Larger batches contain a higher share of repeated words, which makes tokenisation cheaper.
TEXT_BYTES_PER_BATCH = 32 << 20

ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = "units int, first_rank bigint, end_rank bigint, per_sequence int, first_sequence bigint"


def fits_short_ids(tokenizer_path: str, end_id: int = END_OF_DOCUMENT) -> bool:
    """Return whether all token ids fit in 16 bits, so ``short_ids`` can halve the piece size."""
    return (
        max(get_max_token_id(Path(tokenizer_path).read_text(encoding="utf-8")), end_id)
        < 1 << 16
    )


def tokenise_and_split_documents(
    documents: DataFrame,
    tokenizer_path: str,
    window: int = WINDOW,
    end_id: int = END_OF_DOCUMENT,
    short_ids: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces of up to ``window`` tokens.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.
    Token ids are little-endian 32-bit integers, or 16-bit with ``short_ids``. A null or empty text
    yields only the end id, and there is no limit on text length. Duplicate rows and null document
    ids pass through, other columns are ignored, and empty input produces empty output. The
    tokenizer file is read on the driver and broadcast to the executors.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    validate_tokenizer_definition(definition)
    if short_ids and not fits_short_ids(tokenizer_path, end_id):
        raise ValueError("these ids do not fit in 16 bits")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    schema = arrow_schema(_PIECE_SCHEMA)

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteBpe(broadcast_definition.value)
        for batch in split_text_batches(batches, TEXT_BYTES_PER_BATCH):
            for row_offset, ids in tokenizer.encode(batch["text"]):
                row_indices, *columns = _split_token_ids(
                    ids, window, end_id, "<u2" if short_ids else "<u4"
                )
                yield pa.record_batch(
                    [batch["doc_id"].take(row_offset + row_indices), *columns],
                    schema=schema,
                )

    texts = documents.select(
        col("doc_id").cast("long"), sanitise_text("text").alias("text")
    )
    return texts.mapInArrow(tokenise_batches, _PIECE_SCHEMA)


def assign_pieces_to_sequences(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces from ``tokenise_and_split_documents``.

    Sequence ids are consecutive from 0. Only ``doc_id``, ``start`` and ``length`` are required;
    other columns pass through. Pieces of equal length are assigned in order of ``doc_id`` and
    ``start``, and each duplicate row gets its own position. A length that is null or outside 1 to
    ``window`` fails the job.
    """
    tokens_per_unit = ceil(window / MAX_LENGTH_CLASSES)
    capacity = window // tokens_per_unit
    length = col("length")
    units = when(
        length.between(1, window),
        least(F.ceil(length / tokens_per_unit), lit(capacity)),
    )
    units = units.otherwise(
        raise_error(f"a piece must have 1 to {window} tokens")
    ).cast("int")
    # Stage to Parquet so tokenisation runs once and the generated ids survive executor loss.
    numbered = stage_to_parquet(
        pieces.select(
            monotonically_increasing_id().alias("number"),
            units.alias("units"),
            struct("*").alias("piece"),
        ),
        "pieces",
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in collect_bounded(
        numbered.groupBy("units").count(), capacity, "lengths"
    ):
        histogram[size] = count
    slots = create_local_dataframe(
        pieces.sparkSession, _generate_slots(plan_windows(histogram)), _SLOT_SCHEMA
    )

    piece_metadata = numbered.select(
        "number", "units", "piece.doc_id", "piece.start", "piece.length"
    )
    sort_keys = ["doc_id", "start", "number"]
    ranked = with_running_aggregates(
        piece_metadata, ["units"], sort_keys, {"rank": row_index()}
    )
    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("units"), "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = (
        ranked.join(broadcast(slots), "units")
        .filter((col("rank") >= col("first_rank")) & (col("rank") < col("end_rank")))
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
        .withColumn("offset", coalesce(F.sum("length").over(preceding_window), lit(0)))
        .select("number", "sequence_id", "offset")
    )
    assigned_piece = col("piece")
    for name in ("sequence_id", "offset"):
        assigned_piece = assigned_piece.withField(name, col(name))
    joined = numbered.join(broadcast_if_small(assignments), "number")
    return joined.select(assigned_piece.alias("piece")).select("piece.*")


def assemble_sequences(
    assigned_pieces: DataFrame,
    window: int = WINDOW,
    pad_id: int = 0,
    carry: Sequence[str] = (),
    short_ids: bool = False,
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_lengths`` and ``ids``.

    The ids are padded to ``window`` unless the token count is already a power of two. Each
    ``carry`` column becomes an array with one value per piece, in the order of ``piece_lengths``.
    Sequences always have 32-bit ids, even if the pieces were created with ``short_ids``.
    """
    fields = dict.fromkeys(["offset", "length", "ids", *carry])
    pieces = sort_array(collect_list(struct(*fields)))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    if short_ids:
        ids = arrow_udf(_widen_ids, "binary")(ids)
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    padded_ids = call_function(
        "rpad", ids, (ID_BYTES * padded_length).cast("int"), padding
    )
    piece_lengths = col("pieces.length").alias("piece_lengths")
    passthrough_columns = (col("pieces")[name].alias(name) for name in carry)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        piece_lengths,
        padded_ids.alias("ids"),
        *passthrough_columns,
    )


def _widen_ids(ids: pa.Array) -> pa.Array:
    widened = (
        np.frombuffer(value.as_buffer(), "<u2").astype("<u4").tobytes() for value in ids
    )
    return pa.array(widened, pa.binary())


def _split_token_ids(
    ids: pa.ListArray, window: int, end_id: int, dtype: str
) -> list[np.ndarray | pa.Array]:
    """Return per-piece arrays of source row index, start, length, document length and id bytes."""
    doc_offsets = ids.offsets.to_numpy().astype(np.int64)
    flat_ids = np.insert(ids.values.to_numpy(), doc_offsets[1:], end_id).astype(dtype)
    doc_lengths = np.diff(doc_offsets) + 1

    piece_counts = -(-doc_lengths // window)
    row_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = window * (
        np.arange(len(row_indices))
        - np.repeat(np.cumsum(piece_counts) - piece_counts, piece_counts)
    )
    lengths = np.minimum(doc_lengths[row_indices] - starts, window)
    byte_offsets = (flat_ids.itemsize * np.append(0, np.cumsum(lengths))).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat_ids)]
    pieces = pa.Array.from_buffers(pa.binary(), len(row_indices), buffers)
    return [row_indices, starts, lengths, doc_lengths[row_indices], pieces]


def _generate_slots(plan: PackingPlan) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the rank range of each length assigned to each pattern's consecutive sequences."""
    next_rank, next_sequence_id = Counter(), 0
    for pattern, repeats in plan:
        for units, per_sequence in pattern.items():
            yield units, next_rank[units], next_rank[
                units
            ] + per_sequence * repeats, per_sequence, next_sequence_id
            next_rank[units] += per_sequence * repeats
        next_sequence_id += repeats
