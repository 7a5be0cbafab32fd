"""Static range asymmetric numeral systems (Duda, 2013), interleaved as in Giesen (2014).

Symbol i belongs to lane i mod lanes. Each lane has a 63-bit state, all lanes share one stream of
32-bit words, and one vectorized NumPy step advances all of them.
"""

from functools import cached_property

import numpy as np

PRECISION = 20
_MIN_STATE = 2**31


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to 2 ** `PRECISION`, giving every observed symbol at least 1."""
    is_observed = counts > 0
    remaining_slots = 2**PRECISION - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"more than {2**PRECISION} different symbols")
    scaled_counts = counts * (remaining_slots / max(int(counts.sum()), 1))
    frequencies = scaled_counts.astype(np.int64) + is_observed
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies.astype("<u4")


class RansCoder:
    def __init__(self, frequencies: np.ndarray):
        self._widths = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._widths) - self._widths

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        alphabet_size = len(self._widths)
        return np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)).repeat(
            self._widths
        )

    def encode(self, symbols: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode `symbols` and return the decoder's initial states and word stream."""
        states = np.full(lanes, _MIN_STATE, np.int64)
        words = []
        for start in reversed(range(0, len(symbols), lanes)):
            batch = symbols[start : start + lanes].astype(np.intp)
            state = states[: len(batch)]
            widths = self._widths[batch]
            overflow_lanes = np.flatnonzero(state >> (63 - PRECISION) >= widths)
            words.append(state[overflow_lanes].astype("<u4"))
            state[overflow_lanes] >>= 32
            quotients, remainders = np.divmod(state, widths)
            state[:] = (quotients << PRECISION) + remainders + self._starts[batch]
        return states, np.concatenate([np.zeros(0, "<u4"), *reversed(words)])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode `count` symbols. Every lane must end in the encoder's initial state."""
        symbols = np.empty(count, "<u4")
        states = states.astype(np.int64)
        words_read = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slots = state & (2**PRECISION - 1)
            batch = self._symbol_at[slots].astype(np.intp)
            symbols[start : start + len(state)] = batch
            state[:] = (
                self._widths[batch] * (state >> PRECISION) + slots - self._starts[batch]
            )
            underflow = np.flatnonzero(state < _MIN_STATE)
            state[underflow] = (
                state[underflow] << 32 | words[words_read : words_read + len(underflow)]
            )
            words_read += len(underflow)
        if words_read != len(words) or (states != _MIN_STATE).any():
            raise ValueError("the code does not belong to these frequencies")
        return symbols
