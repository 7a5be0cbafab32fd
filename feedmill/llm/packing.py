"""Pack tokenized documents into as few fixed-capacity training sequences as possible."""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from feedmill.functions.sql import columns
from feedmill.llm.batches import sizes_to_offsets, concat_ranges
from feedmill.llm.corpus import TEXT, alias_passthrough_columns
from feedmill.llm.packing_plan import PackingPattern, plan_sequences
from feedmill.llm.storage import checkpoint_result
from feedmill.llm.tokens import make_batch_encoder
from feedmill.llm.totals import with_prefix_sum

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, ids ARRAY<INT>"
_RUN_FIELDS = (
    "run_length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "run_offset",
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize `docs` (`doc_id`, `text`), splitting only those longer than `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids_crc32, ids)`. The checksum is computed over the
    token ids as little-endian 32-bit integers. Every document ends with `end_id`, which is the only
    token for a null or empty text. Duplicate rows are processed separately, null document ids are
    preserved, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encode(batches):
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.arange(len(batch)).repeat(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                np.diff(doc_offsets)[doc_indices] - piece_indices * capacity, capacity
            )
            piece_offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:end])
                        for start, end in pairwise(piece_offsets)
                    ],
                    "ids": pa.ListArray.from_arrays(
                        piece_offsets, token_ids.view(np.int32)
                    ),
                }
            )

    return docs.select(*columns(doc_id="bigint(doc_id)", text=TEXT)).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset`, replacing any such columns.

    `pieces` must have `doc_id`, `piece` and `length`. Gaps are filled by an exact complement of up
    to three pieces where possible, and by best fit otherwise (see `plan_sequences`). The plan
    covers the whole corpus but needs only a histogram of at most `capacity` lengths. Each piece is
    joined to the plan by its rank among pieces of equal length, ordered by a hash of its id.

    Duplicate rows are packed separately, and empty input produces empty output. A piece whose
    length is null or outside 1 to `capacity` gets a null `sequence_id` and `offset`.
    """
    aliased_cols, restored_cols = alias_passthrough_columns(
        pieces, "sequence_id", "offset"
    )
    key_cols = columns(
        size="bigint(coalesce(length, 0))", draw="xxhash64(doc_id, piece)"
    )
    sized_pieces = checkpoint_result(pieces.select(*aliased_cols, *key_cols))
    length_counts = (
        sized_pieces.filter(f"size BETWEEN 1 AND {capacity}")
        .groupBy("size")
        .count()
        .collect()
    )
    runs = pieces.sparkSession.createDataFrame(
        _build_run_table(plan_sequences(dict(length_counts), capacity))
    )
    ranked = with_prefix_sum(sized_pieces, "size", "draw", "1", into="rank")
    join_condition = (
        "size = run_length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    position_cols = columns(
        sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
        offset="run_offset + (rank - first_rank) % per_sequence * size",
    )
    return ranked.join(broadcast(runs), expr(join_condition), "left").select(
        *restored_cols, *position_cols
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into `(sequence_id, ids, doc_ids, offsets)` rows."""
    sorted_pieces_col = columns(
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))"
    )
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(*sorted_pieces_col)
    )
    output_cols = columns(
        ids="flatten(parts.ids)", doc_ids="parts.doc_id", offsets="parts.offset"
    )
    return sequences.select("sequence_id", *output_cols)


def _build_run_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Build a table of the rank range assigned to each run of each pattern. Nearly every run
    exhausts a length or a pattern, so there are only a few rows per distinct length, regardless of
    the number of pieces."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.runs:
            num_pieces = count * pattern.sequences
            rows.append(
                (length, next_rank[length], num_pieces, count, first_sequence, offset)
            )
            next_rank[length] += num_pieces
            offset += length * count
        first_sequence += pattern.sequences
    values = np.array(rows, np.int64).reshape(-1, len(_RUN_FIELDS))
    return pa.table(dict(zip(_RUN_FIELDS, values.T)))
