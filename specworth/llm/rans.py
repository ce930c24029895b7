"""Static range asymmetric numeral system (rANS) coder with interleaved lanes.

See Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). IDs
are assigned to lanes round-robin. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so a single vectorized operation codes one ID per lane.
"""

from functools import cached_property

import numpy as np

# Frequencies sum to 2 ** PRECISION.
# States stay between _STATE_LOWER_BOUND and _STATE_LOWER_BOUND * 2 ** 32.
PRECISION = 20
_STATE_LOWER_BOUND = 2**31

_IDS_PER_LANE = 512


class RansCoder:
    """Encodes and decodes independent blocks of IDs using shared ``frequencies`` indexed by ID."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self.frequencies) - self.frequencies

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "RansCoder":
        """Build a coder from per-ID counts, giving every observed ID a nonzero frequency."""
        free_slots = 2**PRECISION - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"at most {2**PRECISION} different ids can be coded")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode IDs, returning the lane state checkpoint to decode from and the word stream."""
        n_lanes = len(ids) // _IDS_PER_LANE + 1
        states = np.full(n_lanes, _STATE_LOWER_BOUND, np.uint64)
        words = []
        frequencies = self.frequencies[ids]
        starts = self._starts[ids]
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        for offset in reversed(range(0, len(ids), n_lanes)):
            freq = frequencies[offset : offset + n_lanes]
            start = starts[offset : offset + n_lanes]
            state = states[: len(freq)]
            renorm_lanes = np.flatnonzero(state >= freq << (63 - PRECISION))
            words.append(state[renorm_lanes].astype("<u4").tobytes())
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, freq)
            state[:] = (quotient << PRECISION) + remainder + start
        return states.astype("<u8").tobytes(), b"".join(reversed(words))

    def decode(self, checkpoint: bytes, stream: bytes, count: int) -> np.ndarray:
        """Decode ``count`` IDs from the output of ``encode`` as little-endian 32-bit integers."""
        states = np.frombuffer(checkpoint, "<u8").copy()
        words = np.frombuffer(stream, "<u4")
        ids, pos = np.empty(count, "<u4"), 0
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & (2**PRECISION - 1)
            symbol = self._id_of_slot[slot.view(np.int64)].astype(np.intp)
            ids[offset : offset + len(state)] = symbol
            state[:] = (
                self.frequencies[symbol] * (state >> PRECISION)
                + slot
                - self._starts[symbol]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[pos : pos + len(renorm_lanes)]
            )
            pos += len(renorm_lanes)
        if pos != len(words) or (states != _STATE_LOWER_BOUND).any():
            raise ValueError(
                "the stream does not fit its checkpoint or the frequency table"
            )
        return ids

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))
