"""Tokenizer adapters that expose each token's bytes, so its offset in a text can be computed."""

import json
from array import array
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from feedmill.llm.batches import binary_array, flat_bytes
from feedmill.llm.tokens import CachingEncoder

# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Later fields override earlier ones.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
_SPACE_MARK = "▁"
_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_LENGTH = 64
# Synthetic text used to check that piecewise encoding matches whole-text encoding.
_PROBE_TEXT = " It's  so,\n\n  ça va: 12.5 \tOK ﬁ é 　日本語 "


class TokenizerAdapter(Protocol):
    """A tokenizer whose `spelling` maps each token ID to its bytes."""

    spelling: pa.BinaryArray

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that start with a space into a flat array of IDs and per-text offsets."""


def load_tokenizer_adapter(definition: bytes) -> TokenizerAdapter:
    """Load an adapter from the contents of a byte-level `tokenizers` file or SentencePiece model."""
    return (
        ByteLevelAdapter(definition)
        if definition.startswith(b"{")
        else SentencePieceAdapter(definition)
    )


class ByteLevelAdapter:
    """Adapter for a byte-level `tokenizers` file. Special token strings are encoded as plain text."""

    def __init__(self, definition: bytes):
        config = json.loads(definition) | {"added_tokens": []}
        self.encode = CachingEncoder(json.dumps(config)).encode
        # Printable Latin-1 bytes map to themselves, and the rest to code points starting at U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), 0x100))
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        decoded = (
            id_to_token.get(token_id, "").translate(byte_decoder)
            for token_id in range(max(id_to_token) + 1)
        )
        self.spelling = pa.array(
            [token.encode("latin-1", "replace") for token in decoded]
        )


class SentencePieceAdapter:
    """Adapter for a SentencePiece model that caches the encoding of each distinct word.

    No token can span two bytes that are never adjacent in the vocabulary, so texts are split between
    all such pairs. A model that normalises text fails the probe check and encodes whole texts instead.
    """

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._parts = SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX_PROTO)
        self.spelling = pa.array(
            map(self._bytes_of, range(self._whole.vocab_size())), pa.binary()
        )
        data, offsets = flat_bytes(self.spelling)
        inner_offsets = np.setdiff1d(np.arange(len(data)), offsets)
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[data[inner_offsets - 1], data[inner_offsets]] = self._may_cut[
            :, 0x80:0xC0
        ] = False
        self._known: dict[bytes, bytes] = {}
        self.cuts_texts = True
        piecewise_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        self.cuts_texts = piecewise_ids.tolist() == self._whole.encode(_PROBE_TEXT[1:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(pc.replace_substring(texts, _SPACE_MARK, " "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts_texts and self._may_cut[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = binary_array(data, boundaries).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        if self.cuts_texts:
            packed_ids = [
                self._known.get(piece) or self._learn(piece) for piece in unique_pieces
            ]
        else:
            packed_ids = [
                array("I", self._whole.encode(text[1:])).tobytes()
                for text in unique_pieces
            ]
        ids, starts = flat_bytes(
            pa.array(packed_ids, pa.large_binary()).take(pieces.indices)
        )
        return ids.view(np.uint32), starts[np.searchsorted(boundaries, offsets)] // 4

    def _learn(self, piece: bytes) -> bytes:
        """Encode `piece` and cache it if it fits. Frequent words appear early, so nothing is evicted."""
        ids = array("I", self._parts.encode(piece)).tobytes()
        if len(self._known) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_LENGTH:
            self._known[piece] = ids
        return ids

    def _bytes_of(self, token_id: int) -> bytes:
        piece = self._whole.id_to_piece(token_id)
        if self._whole.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARK, " ").encode()
