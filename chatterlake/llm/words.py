"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatterlake.llm.arrays import (
    lengths_to_bounds,
    byte_strings,
    mix64,
    parent_indices,
    concat_ranges,
    reduce_segments,
    string_bytes,
)

# Fibonacci hashing multiplier.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def build_byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the byte values matching `pattern`."""
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Byte classes for word characters. Both include all non-ASCII bytes.
NOT_SPACE = build_byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def find_byte_runs(
    data: np.ndarray, byte_class: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of bytes in `byte_class`."""
    mask = np.frombuffer(b"\0" + data.tobytes().translate(byte_class) + b"\0", bool)
    edges = np.flatnonzero(mask[1:] != mask[:-1])
    return edges[::2], edges[1::2]


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in the UTF-8 buffer `data`. Text i contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def strings(self) -> pa.Array:
        return byte_strings(
            self.data[concat_ranges(self.starts, self.lengths)],
            lengths_to_bounds(self.lengths),
            pa.string(),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunk_bounds = lengths_to_bounds((self.lengths + 7) >> 3)
        word_indices = parent_indices(chunk_bounds)
        byte_offsets = (np.arange(len(word_indices)) - chunk_bounds[word_indices]) << 3
        remaining_bytes = self.lengths[word_indices] - byte_offsets
        values = _read_bytes(
            self.data,
            self.starts[word_indices] + byte_offsets,
            np.minimum(remaining_bytes, 8),
        )
        return reduce_segments(
            mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_RATIO), chunk_bounds
        )

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first `size` bytes (at most 8) of each word, packed into an integer."""
        return _read_bytes(self.data, self.starts, np.minimum(self.lengths, size))


def split_words(texts: pa.Array, byte_class: bytes) -> Words:
    """Split texts into runs of `byte_class` bytes, lowercasing ASCII letters. `texts` must not contain nulls."""
    data, offsets = string_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    )
    starts, ends = find_byte_runs(data, byte_class)
    return Words(data, starts, ends - starts, np.searchsorted(starts, offsets))


def split_unicode_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
    )
    return split_words(normalized, ALPHANUMERIC)


def _read_bytes(data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Read `counts[i]` bytes (at most 8) at each offset `starts[i]` as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return (
        np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[starts]
        & _BYTE_MASKS[counts]
    )
