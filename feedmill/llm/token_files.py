"""Store a tokenized corpus as entropy-coded binary files with independently decodable blocks.

An output folder contains `frequencies.bin`, the frequency table shared by all blocks;
`blocks/*.rans`, which hold the documents in ascending id order when sorted by file name; and
`checkpoints/`, a Parquet index of each block's file, byte range and starting token offset. The
index is written last and marks the folder as complete.

All numbers are little-endian. A block consists of a header, document ids (int64), null id flags
(uint8), token counts (uint32), rANS lane states (int64), code words (uint32), and a CRC-32 of all
preceding bytes. The header contains the magic bytes `RANS`, the document, lane and code word
counts, and the CRC-32s of the frequency table and of the decoded token ids as uint32.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from feedmill.functions.sql import columns
from feedmill.llm.batches import (
    binary_array,
    find_equal_runs,
    flat_bytes,
    sizes_to_offsets,
    chunk_texts,
)
from feedmill.llm.corpus import TEXT
from feedmill.llm.rans import RansCoder, normalize_frequencies
from feedmill.llm.storage import new_file, open_file, require_path_absent, workspace
from feedmill.llm.tokens import make_batch_encoder, get_vocab_size
from feedmill.llm.totals import sum_batch_counts
from feedmill.operators.ordering import number_rows

BLOCK_TOKENS = 2**21
# Each lane adds 8 bytes of overhead, under 1.5% of the encoded size of this many tokens.
_LANE_TOKENS = 512

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4s5I"
_BLOCK_SCHEMA = (
    "position BIGINT, file STRING, offset BIGINT, bytes BIGINT, n_tokens BIGINT"
)
_DOCUMENT_SCHEMA = (
    "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT, ids ARRAY<INT>"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize `docs` (`doc_id`, `text`) and write them to a new `folder` in ascending id order.

    `end_id` is appended to every document and is the only token of a null or empty text.
    Frequencies are computed over all tokens. Documents never span blocks, so a block may exceed
    `block_tokens` by less than the length of its last document. Null ids sort first, ties are
    broken by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces a folder with no blocks.
    """
    spark = docs.sparkSession
    require_path_absent(spark, folder)
    vocab_size = max(get_vocab_size(tokenizer_path), end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
    with workspace(spark) as stage:
        tokens = stage(_tokenize_in_order(docs, tokenizer_path, end_id, id_dtype))
        freq_table = normalize_frequencies(_token_counts(tokens, id_dtype, vocab_size))
        with new_file(f"{folder}/frequencies.bin") as file:
            file.write(freq_table.tobytes())

        def write_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _consecutive_blocks(batches, block_tokens * id_dtype.itemsize)
            for _, run in groupby(blocks, itemgetter(0)):
                yield _write_file(folder, map(itemgetter(1), run), freq_table, id_dtype)

        blocks = stage(tokens.mapInArrow(write_partition, _BLOCK_SCHEMA))
        numbered = number_rows(blocks, [], ["position"], weight="n_tokens")
        checkpoints = numbered.selectExpr(
            "file", "offset", "bytes", "n_tokens", "pos - 1 AS start"
        )
        checkpoints.write.parquet(f"{folder}/checkpoints")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode blocks in parallel, returning `(doc_id, start, n_tokens, ids_crc32, ids)` rows.

    Each row is one document, and `start` is the total token count of all preceding documents. A
    corrupt block or frequency table fails the task.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open_file(f"{folder}/frequencies.bin") as file:
            freq_table = np.frombuffer(file.read(), "<u4")
        coder = RansCoder(freq_table)
        for checkpoint in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(f"{folder}/{checkpoint['file']}") as file:
                block = file.read_at(checkpoint["bytes"], checkpoint["offset"])
            try:
                yield _decode_block(
                    block, coder, zlib.crc32(freq_table), checkpoint["start"]
                )
            except ValueError as error:
                raise ValueError(
                    "{file} at {offset}: {0}".format(error, **checkpoint)
                ) from None

    checkpoints = spark.read.parquet(f"{folder}/checkpoints")
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return checkpoints.repartition(n_partitions).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _tokenize_in_order(
    docs: DataFrame, tokenizer_path: str, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Sort and tokenize `docs` into `(position, doc_id, ids)` rows. Positions increase in sort
    order and are consecutive within each partition."""
    encode = make_batch_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids, offsets in encode(batches):
            packed = binary_array(ids.astype(id_dtype), offsets)
            yield rows.drop_columns("text").append_column("ids", packed)

    keyed = docs.select(
        *columns(doc_id="bigint(doc_id)", text=TEXT, tie=f"xxhash64({TEXT})")
    )
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    numbered = ordered.selectExpr(
        "monotonically_increasing_id() AS position", "doc_id", "text"
    )
    return numbered.mapInArrow(
        tokenize_partition, "position BIGINT, doc_id BIGINT, ids BINARY"
    )


def _token_counts(tokens: DataFrame, id_dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
        buffers = (
            flat_bytes(batch["ids"][chunk])[0] for chunk in chunk_texts(batch["ids"])
        )
        return sum(
            np.bincount(data.view(id_dtype), minlength=vocab_size) for data in buffers
        )

    return sum_batch_counts(tokens.select("ids"), count_tokens, vocab_size)


def _consecutive_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(run_id, rows)` for each block. The run id changes at every gap in `position`."""
    row_offset = 0
    for batch in batches:
        run_ids = batch["position"].to_numpy() - np.arange(
            row_offset, row_offset + len(batch)
        )
        row_offset += len(batch)
        for run in find_equal_runs(run_ids):
            for chunk in chunk_texts(batch[run]["ids"], block_bytes):
                yield run_ids[run.start], batch[run][chunk]


def _write_file(
    folder: str,
    blocks: Iterator[pa.RecordBatch],
    freq_table: np.ndarray,
    id_dtype: np.dtype,
) -> pa.RecordBatch:
    first_block = next(blocks)
    coder = RansCoder(freq_table)
    checkpoints = []
    name = f"blocks/{first_block['position'][0].as_py():016x}.rans"
    with new_file(f"{folder}/{name}") as file:
        for rows in chain([first_block], blocks):
            data, offsets = flat_bytes(rows["ids"])
            ids, sizes = data.view(id_dtype), np.diff(offsets) // id_dtype.itemsize
            block = _encode_block(
                rows["doc_id"], sizes, ids, coder, zlib.crc32(freq_table)
            )
            entry = {
                "position": rows["position"][0].as_py(),
                "file": name,
                "offset": file.tell(),
            }
            checkpoints.append(
                entry | {"bytes": file.write(block), "n_tokens": len(ids)}
            )
    return pa.RecordBatch.from_pylist(checkpoints)


def _encode_block(
    doc_ids: pa.Array,
    sizes: np.ndarray,
    ids: np.ndarray,
    coder: RansCoder,
    table_crc: int,
) -> bytes:
    states, words = coder.encode(ids, lanes=-(-len(ids) // _LANE_TOKENS))
    ids_crc = zlib.crc32(ids.astype("<u4"))
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(sizes), len(states), len(words), table_crc, ids_crc
    )
    sections = (
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        pc.is_null(doc_ids).to_numpy(zero_copy_only=False),
        sizes.astype("<u4"),
        states.astype("<i8"),
        words,
    )
    body = b"".join([header, *(section.tobytes() for section in sections)])
    return body + zlib.crc32(body).to_bytes(4, "little")


def _decode_block(
    block: bytes, coder: RansCoder, table_crc: int, start: int
) -> pa.RecordBatch:
    if (
        not block.startswith(_MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise ValueError("the block fails its checksum")
    _, n_docs, n_lanes, n_words, stored_table_crc, ids_crc = struct.unpack_from(
        _HEADER_FORMAT, block
    )
    if stored_table_crc != table_crc:
        raise ValueError("the frequency table fails the block's checksum")
    layout = [
        ("<i8", n_docs),
        ("?", n_docs),
        ("<u4", n_docs),
        ("<i8", n_lanes),
        ("<u4", n_words),
    ]
    sections = []
    byte_offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in layout:
        sections.append(np.frombuffer(block, dtype, count, byte_offset).copy())
        byte_offset += sections[-1].nbytes
    doc_ids, is_null, sizes, states, words = sections
    offsets = sizes_to_offsets(sizes)
    ids = coder.decode(states, words, int(offsets[-1]))
    if zlib.crc32(ids) != ids_crc:
        raise ValueError("the decoded ids fail their checksum")
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=is_null),
            "start": start + offsets[:-1],
            "n_tokens": sizes.astype(np.int64),
            "ids_crc32": [
                zlib.crc32(ids[begin:end]) for begin, end in pairwise(offsets)
            ],
            "ids": pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
        }
    )
