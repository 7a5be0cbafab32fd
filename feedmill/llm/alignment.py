"""Align the output of two tokenizers on the same texts.

Tokens with overlapping byte spans form a group, so each group ends at a shared token boundary.
The last tokens of the two sides form a link: at that point both models have consumed the same text,
so their predictions can be compared. Link counts over a corpus give a mapping between the two
vocabularies, as needed for cross-tokenizer distillation or embedding transfer.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.functions.sql import columns, name
from feedmill.llm.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    chunk_by_size,
    with_computed_columns,
)
from feedmill.llm.corpus import TEXT, other_columns
from feedmill.llm.spelled_tokens import TokenizerAdapter, load_tokenizer_adapter

ALIGNMENT_COLUMNS = ("a_ids", "b_ids", "a_sizes", "b_sizes")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")
_GROUPS_PER_CHUNK = 2**18


class TokenBatch(NamedTuple):
    """Flattened token `ids`, per-text `offsets` into them, and per-token end bytes (`ends`)."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class AlignmentGroups(NamedTuple):
    """Flattened `ALIGNMENT_COLUMNS` for a batch of rows, with per-row `offsets` into the groups."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    offsets: np.ndarray

    @property
    def links(self) -> np.ndarray:
        """The last token IDs of both sides of each group, packed into one int64."""
        last_a = self.a_ids[np.cumsum(self.a_sizes) - 1].astype(np.int64)
        return last_a << 32 | self.b_ids[np.cumsum(self.b_sizes) - 1]


def align_tokens(docs_df: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Encode space-prefixed `text` with two tokenizers and add the token IDs and group sizes.

    Group i contains the next `a_sizes[i]` of `a_ids` and the next `b_sizes[i]` of `b_ids`. Each
    path points to a byte-level `tokenizers` file or a SentencePiece model, which is read on the
    driver and broadcast. Special token strings are treated as ordinary text.

    Null or empty texts produce no tokens, nor do texts that fail to round-trip byte for byte with
    either tokenizer. Texts are never truncated and rows are not deduplicated. Existing
    `ALIGNMENT_COLUMNS` are replaced and other columns are preserved. Empty input returns an empty
    DataFrame.
    """
    tokenizer_files = [Path(path).read_bytes() for path in (a_path, b_path)]
    broadcast = docs_df.sparkSession.sparkContext.broadcast({"files": tokenizer_files})

    def align_batch(texts: pa.Array) -> dict[str, pa.Array]:
        # Workers reuse broadcast values across tasks, which preserves the tokenizers' word caches.
        if "spellers" not in broadcast.value:
            broadcast.value["spellers"] = [
                load_tokenizer_adapter(file) for file in broadcast.value["files"]
            ]
        a, b = _tokenize_lossless(texts, broadcast.value["spellers"])
        labels = group_labels(a.ends, b.ends)
        sizes = [np.bincount(side) for side in labels]
        group_offsets = np.append(labels[0], len(sizes[0]))[a.offsets]
        list_parts = [
            (a.offsets, a.ids),
            (b.offsets, b.ids),
            *((group_offsets, side) for side in sizes),
        ]
        return {
            column: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for column, (offsets, values) in zip(ALIGNMENT_COLUMNS, list_parts)
        }

    fields_ddl = ", ".join(f"{column} ARRAY<INT>" for column in ALIGNMENT_COLUMNS)
    return with_computed_columns(
        docs_df, f"IF({TEXT} = '', '', ' ' || text)", align_batch, fields_ddl
    )


def group_labels(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group index of each token in two tokenizations of the same bytes.

    Each token points to the rightmost overlapping token on the other side, which contains its last
    byte. Two tokens with the same end offset would form a cycle, so the one on side B becomes the
    group's root. Pointer jumping then reaches the roots in a logarithmic number of steps.
    """
    a_to_b = np.searchsorted(b_ends, a_ends)
    b_to_a = np.searchsorted(a_ends, b_ends)
    is_root = a_ends[b_to_a] == b_ends
    b_count = len(b_ends)
    parents = np.concatenate(
        [np.where(is_root, np.arange(b_count), b_count + b_to_a), a_to_b]
    )
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    labels = (np.cumsum(is_root) - 1)[parents]
    return labels[b_count:], labels[:b_count]


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return `(a_id, b_id, count, is_best)` for every linked pair of token IDs in `aligned_df`.

    `is_best` marks the pairs with the highest count for their `b_id`, including ties. In any link,
    one token is a suffix of the other, so the number of pairs is roughly bounded by the total size
    of the vocabularies in bytes (a few hundred thousand), regardless of corpus size.
    """

    def count_partition_links(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for groups in _iter_group_chunks(batch.columns):
                links, counts = np.unique(groups.links, return_counts=True)
                yield pa.record_batch({"link": links, "count": counts})

    partial_counts_df = aligned_df.select(*ALIGNMENT_COLUMNS).mapInArrow(
        count_partition_links, "link BIGINT, count BIGINT"
    )
    by_pair = partial_counts_df.groupBy(
        *columns(a_id="int(link >> 32)", b_id=f"int(link % {2**32})")
    )
    is_best = columns(is_best="count = max(count) OVER (PARTITION BY b_id)")
    return by_pair.agg(*columns(count="sum(count)")).select("*", *is_best)


def with_link_scores(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add per-row link scores, replacing existing columns with the same names.

    `n_links` is the number of links, `n_best` the number marked `is_best`, and `count_sum` the sum
    of their counts. Pairs missing from `counts_df` count as 0.

    `counts_df` is broadcast; see `count_links` for the bound on its size.
    """
    link = columns(link="bigint(a_id) << 32 | b_id")
    lookup_table = (
        counts_df.select(*link, "count", "is_best").toArrow().combine_chunks()
    )
    broadcast = aligned_df.sparkSession.sparkContext.broadcast(lookup_table)

    def compute_scores(groups: AlignmentGroups) -> dict[str, np.ndarray]:
        indices = pc.index_in(groups.links, broadcast.value["link"])

        def sum_per_row(column: str) -> np.ndarray:
            values = (
                broadcast.value[column]
                .cast(pa.int64())
                .take(indices)
                .fill_null(0)
                .to_numpy()
            )
            return np.diff(sizes_to_offsets(values)[groups.offsets])

        return dict(
            zip(
                _SCORE_COLUMNS,
                (np.diff(groups.offsets), sum_per_row("is_best"), sum_per_row("count")),
            )
        )

    scores = _apply_groups_udf(
        compute_scores, ", ".join(f"{score} BIGINT" for score in _SCORE_COLUMNS)
    )
    passthrough_cols = map(name, other_columns(aligned_df, *_SCORE_COLUMNS))
    return aligned_df.select(
        *passthrough_cols, *(scores[score].alias(score) for score in _SCORE_COLUMNS)
    )


def groups_digest() -> Column:
    """Return the SHA-256 of each row's groups, serialized as `a1,a2|b1;a3|b2,b3`.

    Rows with no groups get an empty string.
    """

    def compute_digests(groups: AlignmentGroups) -> dict[str, list[str]]:
        serialized, offsets = _serialize_groups(groups)
        # Drop the trailing semicolon from each row.
        rows = (
            serialized[start : max(start, end - 1)] for start, end in pairwise(offsets)
        )
        return {
            "digest": [
                hashlib.sha256(row).hexdigest() if len(row) else "" for row in rows
            ]
        }

    return _apply_groups_udf(compute_digests, "digest STRING")["digest"]


def _tokenize_lossless(
    texts: pa.Array, tokenizers: list[TokenizerAdapter]
) -> list[TokenBatch]:
    """Encode with each tokenizer, keeping tokens only for texts that round-trip in all of them."""
    encoded = [tokenizer.encode(texts) for tokenizer in tokenizers]
    is_lossless = np.ones(len(texts), bool)
    token_lengths = []
    for tokenizer, (ids, offsets) in zip(tokenizers, encoded):
        data, byte_offsets = flat_bytes(tokenizer.spelling.take(ids))
        is_equal = pc.equal(
            binary_array(data, byte_offsets[offsets]), texts.cast(pa.binary())
        )
        is_lossless &= is_equal.to_numpy(zero_copy_only=False)
        token_lengths.append(np.diff(byte_offsets))
    batches = []
    for (ids, offsets), lengths in zip(encoded, token_lengths):
        counts = np.diff(offsets)
        mask = is_lossless.repeat(counts)
        batches.append(
            TokenBatch(
                ids[mask],
                sizes_to_offsets(counts * is_lossless),
                np.cumsum(lengths[mask]),
            )
        )
    return batches


def _iter_group_chunks(arrays: list[pa.ListArray]) -> Iterator[AlignmentGroups]:
    group_counts = arrays[-1].value_lengths().to_numpy()
    for rows in chunk_by_size(group_counts, _GROUPS_PER_CHUNK):
        yield AlignmentGroups(
            *(array[rows].flatten().to_numpy() for array in arrays),
            sizes_to_offsets(group_counts[rows]),
        )


def _apply_groups_udf(
    compute: Callable[[AlignmentGroups], Mapping[str, Iterable]], fields_ddl: str
) -> Column:
    """Run `compute` on the alignment columns as an Arrow UDF returning a struct of `fields_ddl`."""
    return_type = StructType.fromDDL(fields_ddl)
    schema = to_arrow_schema(return_type)

    @arrow_udf(return_type)
    def compute_batch(*arrays: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(compute(groups), schema=schema)
            for groups in _iter_group_chunks(arrays)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return compute_batch(*ALIGNMENT_COLUMNS)


def _serialize_groups(groups: AlignmentGroups) -> tuple[np.ndarray, np.ndarray]:
    """Serialize each group with a trailing semicolon; return the bytes and per-row offsets."""
    a_offsets = sizes_to_offsets(groups.a_sizes)
    b_offsets = sizes_to_offsets(groups.b_sizes)
    codes = np.empty(len(groups.a_ids) + len(groups.b_ids), np.int32)
    codes[np.arange(len(groups.a_ids)) + b_offsets[:-1].repeat(groups.a_sizes)] = (
        3 * groups.a_ids
    )
    codes[np.arange(len(groups.b_ids)) + a_offsets[1:].repeat(groups.b_sizes)] = (
        3 * groups.b_ids
    )
    codes[a_offsets[1:] + b_offsets[:-1] - 1] += 1
    codes[a_offsets[1:] + b_offsets[1:] - 1] += 2
    serialized, byte_offsets = flat_bytes(
        _delimited_id_strings(int(codes.max(initial=0) // 3).bit_length()).take(codes)
    )
    return serialized, byte_offsets[(a_offsets + b_offsets)[groups.offsets]]


def _delimited_id_strings(num_bits: int) -> pa.Array:
    """Build a lookup table of `<id>,`, `<id>|` and `<id>;` for every ID below `2**num_bits`."""
    id_strings = pa.array(np.arange(2**num_bits).repeat(3)).cast(pa.string())
    delimiters = pa.array([",", "|", ";"]).take(np.arange(len(id_strings)) % 3)
    return pc.binary_join_element_wise(id_strings, delimiters, "")
