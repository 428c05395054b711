"""Tokenize a batch of texts into arrays of byte offsets and 64-bit hashes."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from postroom.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

# Lookup tables of the bytes that can be part of a token. Both include all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """Word tokens, indexed consecutively across a batch of texts. A null text has no tokens.

    ``data`` holds the concatenated, newline-terminated texts, and ``offsets`` the start of each text.
    ``starts`` and ``ends`` give each token's byte range, and ``bounds`` the index of each text's first token.
    """

    def __init__(
        self, texts: pa.Array, token_byte_table: bytes = NON_SPACE, lower: bool = False
    ):
        data, offsets = flatten_bytes(texts)
        joined = np.insert(data, offsets[1:], ord("\n")).tobytes()
        self.text = joined.lower() if lower else joined
        self.data = np.frombuffer(self.text, np.uint8)
        self.offsets = offsets + np.arange(len(offsets))
        token_boundaries = np.flatnonzero(
            np.diff(self.flags(token_byte_table), prepend=False)
        )
        self.starts = token_boundaries[0::2].copy()
        self.ends = token_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask over ``data`` using a lookup table of 256 zeros and ones."""
        return np.frombuffer(self.text.translate(lookup_table), bool)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return counts_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_ranges(self.text, self.starts, self.ends)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the first token index of every window of ``size`` tokens within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first token index and hash of every shingle of ``size`` tokens within a single text."""
        num_windows = max(len(self.starts) - size + 1, 0)
        window_hashes = self.hashes[:num_windows]
        for offset in range(1, size):
            window_hashes = (
                window_hashes * HASH_MULTIPLIER
                + self.hashes[offset : offset + num_windows]
            )
        starts = self.window_starts(size)
        return starts, mix64(window_hashes[starts])


def hash_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range ``[start, end)`` of ``text``, reading it in 8-byte blocks."""
    blocks = np.ndarray(len(text) + 1, "<u8", text + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * HASH_MULTIPLIER
    )
    multi_block_idx = np.flatnonzero(lengths > 8)
    if len(multi_block_idx):
        tail_counts = (lengths[multi_block_idx] - 1) // 8
        block_idx = concat_ranges(1, tail_counts)
        block_offsets = np.repeat(starts[multi_block_idx], tail_counts) + 8 * block_idx
        tail_blocks = (
            blocks[block_offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(
                    np.repeat(ends[multi_block_idx], tail_counts) - block_offsets, 8
                )
            ]
        )
        hashes[multi_block_idx] += np.add.reduceat(
            mix64(mix64(tail_blocks) + block_idx.astype(np.uint64) * HASH_MULTIPLIER),
            counts_to_offsets(tail_counts)[:-1],
        )
    return mix64(hashes)
