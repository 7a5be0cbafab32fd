"""Encode text with a `tokenizers` file, caching the token ids of each distinct word."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedmill.llm.batches import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    concat_ranges,
    chunk_texts,
)

_CHUNK_BYTES = 5 * 2**19
_CACHE_BYTES = 14 * 2**20
_CACHE_MISS_BATCH_SIZE = 2**14

# Synthetic text that covers every kind of split boundary.
_PROBE_TEXT = (
    "It's so,  they'd say.\n\n Ça va, Straße 12.5 -- \tOK ...x , y  z 　 日本語. a1,b "
)

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


def tokenizer_file(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def get_vocab_size(tokenizer_path: str) -> int:
    """Return the tokenizer's highest token id plus one."""
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) + 1


def make_batch_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Build an executor-side function that encodes batches into `(rows, ids, offsets)`.

    The `text` column must be non-null. The tokens of row i are `ids[offsets[i]:offsets[i + 1]]`,
    ending in `end_id`; no other special token is added. The tokenizer file (a few MB) is read on
    the driver and broadcast, so executors do not need a local copy.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(broadcast.value["definition"])
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                ids, offsets = broadcast.value["encoder"].encode(batch["text"][chunk])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield batch[chunk], terminated_ids, offsets + np.arange(len(offsets))
            pa.default_memory_pool().release_unused()

    return encode


class CachingEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` several times faster.

    Texts are split into cacheable pieces at boundaries that no token can span: before a word's
    leading space, and between a letter and a period or comma. Falls back to encoding whole texts
    if splitting changes the ids of a probe text, e.g. when the tokenizer adds a prefix space.
    """

    def __init__(self, definition: str, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache_bytes = cache_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._offsets = sizes_to_offsets([])
        self._spelling = self._spell_letters()
        self.cuts_texts = bool(self._spelling)
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._encode_whole(
            _PROBE_TEXT
        ):
            self.cuts_texts = False
            self._keep_first(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data, offsets = flat_bytes(texts)
        is_boundary = (
            _safe_split_mask(data) if self.cuts_texts else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._places(pieces.dictionary)
        codes = pieces.indices.to_numpy()
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        sizes = (ends - starts).astype(np.int32)[codes]
        ids = self._ids[concat_ranges(starts[codes], sizes)]
        while self._pieces.nbytes > self._cache_bytes:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._keep_first(len(self._pieces) // 2)
        return ids, sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]

    def _places(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        # Looking up cached pieces in the batch needs a smaller hash table than the reverse.
        batch_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        ids, ends = [self._ids], [self._offsets]
        for start in range(0, len(misses), _CACHE_MISS_BATCH_SIZE):
            chunk = misses.slice(start, _CACHE_MISS_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode_each(
                [piece.decode(errors="replace") for piece in chunk]
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            ends.append(
                ends[-1][-1] + np.cumsum([len(piece_ids) for piece_ids in encoded])
            )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(ends)
        return cache_indices

    def _encode_each(self, pieces: list[str]) -> list[Iterable[int]]:
        """Encode each piece. Plain words go directly to the model, since normalization and
        pre-tokenization would double the run time."""
        if not self.cuts_texts:
            return [self._encode_whole(piece) for piece in pieces]
        letters = "".join(chr(code) for code in self._spelling if code != ord(" "))
        is_plain_word = re.compile(f" ?[{letters}]+").fullmatch
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        get_id = attrgetter("id")
        return [
            (
                tuple(map(get_id, tokenize(piece.translate(char_map))))
                if is_plain_word(piece)
                else self._encode_whole(piece)
            )
            for piece in pieces
        ]

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell_letters(self) -> dict[int, str]:
        """Map the leading space and each Latin letter to its normalized, pre-tokenized form.

        The mapping is empty if there is no pre-tokenizer or splitting could break an added token.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or not all(map(_is_never_split, added_tokens)):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        probes = {
            code: pre_tokenize(f"a{chr(code)}a")
            for code in range(0x250)
            if chr(code).isalpha()
        }
        letters = {
            code: words[0][1:-1] for code, words in probes.items() if len(words) == 1
        }
        return letters | {ord(" "): "".join(pre_tokenize(" a"))[:-1]}

    def _keep_first(self, count: int) -> None:
        self._pieces, self._offsets = self._pieces[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]


def _is_never_split(token) -> bool:
    return bool(re.fullmatch(r"<[^ .,]*", token.content)) and not (
        token.lstrip or token.rstrip
    )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of safe split points in UTF-8 text: before each byte, and after the last."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # 0xC3-0xDF are the lead bytes of two-byte characters above U+00BF, none of which is whitespace.
    is_word_start = is_letter | (data - np.uint8(0xC3) <= 0xDF - 0xC3)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    return is_boundary
