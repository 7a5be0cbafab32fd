"""Hash word prefixes, suffixes and whole words into 64-bit features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.batches import flat_bytes

# Affix lengths in bytes, including the adjacent space when the word is one byte shorter.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_SUFFIXES = (4, 6)

# An odd multiplier with good bit mixing: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maps every non-alphanumeric ASCII character to a space.
_WORD_BYTE_TABLE = np.array(
    [c if c > 127 or chr(c).isalnum() else 32 for c in range(256)], np.uint8
)


def extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features of all lowercased words, their text indices, and per-text word counts."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    padded = np.pad(
        np.insert(_WORD_BYTE_TABLE[data], offsets[1:], 32), 8, constant_values=32
    )
    boundaries = np.flatnonzero(np.diff(padded != 32)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_words = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)) + 8))
    word_to_text = np.arange(len(texts)).repeat(n_words)
    lengths = ends - starts

    byte_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    prefixes = byte_windows[starts]
    suffixes = byte_windows[ends - 8]
    groups = [(prefixes << (64 - 8 * size), size) for size in _PREFIX_LENGTHS]
    groups += [(suffixes >> (64 - 8 * size), size) for size in _SUFFIXES]
    groups.append(
        (prefixes * _HASH_MULTIPLIER + suffixes + lengths.astype(np.uint64), 9)
    )
    features = np.concatenate([values[lengths >= size - 1] for values, size in groups])
    text_indices = np.concatenate(
        [word_to_text[lengths >= size - 1] for _, size in groups]
    )
    hashes = (features ^ features >> 32) * _HASH_MULTIPLIER
    return hashes.view(np.int64), text_indices, n_words


def count_features_per_text(
    codes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return `(text_indices, codes, counts)` for distinct text-feature pairs, sorted by text."""
    pairs, counts = np.unique(text_indices << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & (2**32 - 1), counts
