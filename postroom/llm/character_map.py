"""The character map of a SentencePiece normaliser, such as NFKC: a transducer from bytes to their replacements.

A model file stores it as the size of a double-array trie, followed by the trie's 32-bit units and the
null-terminated replacement strings.
"""

import numpy as np
import pyarrow as pa

from postroom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)

# Trie unit flags: a key ends here; the offset is in blocks of 256; the unit is a value rather than an arc.
_ACCEPTS = 1 << 8
_FAR = 1 << 9
_IS_VALUE = 1 << 31


def _arc_targets(units: np.ndarray, arcs: np.ndarray) -> np.ndarray:
    return arcs ^ ((units[arcs] >> 10) * np.where(units[arcs] & _FAR, 256, 1))


def _find_longest_matches(
    units: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, end and replacement offset of the longest key matching at each character, if any."""
    starts = np.flatnonzero(data >> 6 != 0b10)
    text_ends = offsets[offsets.searchsorted(starts, "right")]
    ends, replacement_offsets = np.zeros((2, len(starts)), np.int64)
    active = np.arange(len(starts))
    positions = starts
    states = _arc_targets(units, np.zeros_like(starts))
    while len(active):
        arcs = states ^ data[positions]
        has_arc = units[arcs] & (_IS_VALUE | 0xFF) == data[positions]
        active = active[has_arc]
        positions = positions[has_arc] + 1
        arcs = arcs[has_arc]
        states = _arc_targets(units, arcs)
        is_match = units[arcs] & _ACCEPTS > 0
        ends[active[is_match]], replacement_offsets[active[is_match]] = positions[
            is_match
        ], units[states[is_match]] & (_IS_VALUE - 1)
        in_bounds = positions < text_ends[active]
        active = active[in_bounds]
        positions = positions[in_bounds]
        states = states[in_bounds]
    return starts[ends > 0], ends[ends > 0], replacement_offsets[ends > 0]


def map_characters(texts: pa.Array, character_map: bytes) -> pa.Array:
    """Apply the character map to each text using leftmost-longest matching. Nulls are treated as empty."""
    trie_size = int.from_bytes(character_map[:4], "little")
    units = np.frombuffer(character_map, "<u4", trie_size // 4, 4)
    replacements = np.frombuffer(character_map, "u1", -1, 4 + trie_size)
    data, offsets = flatten_bytes(texts)
    starts, ends, replacement_offsets = _find_longest_matches(units, data, offsets)

    is_selected = np.ones(len(starts), bool)
    for i in np.flatnonzero(ends[:-1] > starts[1:]):
        if is_selected[i]:
            is_selected[i + 1 : starts.searchsorted(ends[i])] = False
    starts = starts[is_selected]
    ends = ends[is_selected]
    replacement_offsets = replacement_offsets[is_selected]

    source_offsets = np.arange(len(data))
    lengths = np.ones(len(data), np.int64)
    terminators = np.flatnonzero(replacements == 0)
    lengths[concat_ranges(starts, ends - starts)] = 0
    source_offsets[starts], lengths[starts] = (
        len(data) + replacement_offsets,
        terminators[terminators.searchsorted(replacement_offsets)]
        - replacement_offsets,
    )
    mapped = np.concatenate([data, replacements])[
        concat_ranges(source_offsets, lengths)
    ]
    return to_binary_array(mapped, counts_to_offsets(lengths)[offsets]).cast(
        pa.string()
    )
