"""Sliding windows over benchmark items, and their prefix-filtered join to documents when both sides are large.

A fixed-size Bloom filter first discards most corpus shingles that appear in no window. It has no false
negatives and only reduces shuffle volume; the downstream joins determine the actual matches.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftright,
    struct,
)

from postroom.llm.arrays import (
    SPANS_TYPE,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)
from postroom.llm.frames import WorkingTables, skew_join, map_texts
from postroom.llm.words import ALPHANUMERIC, TokenizedTexts

SHINGLE_WORDS = 3
# Each slot holds 64 bits, so a Bloom filter takes 16 MiB.
BLOOM_FILTER_SLOTS = 2**21

ShingleFilter = Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray]]


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(texts, ALPHANUMERIC, lower=True)


def hash_shingles(
    words: TokenizedTexts, sizes: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and hash of every shingle of the given sizes."""
    return tuple(
        np.concatenate(parts)
        for parts in zip(*map(words.shingles, sizes or [SHINGLE_WORDS]))
    )


class ItemWindows:
    """Sliding windows over a batch of items, with item indices in ``owners`` and starting word indices in ``starts``.

    ``item_lengths`` and ``item_sizes`` hold each item's window length and shingle size, in words.
    """

    def __init__(self, texts: pa.Array, window: int):
        self.words = words = tokenize_words(texts)
        windows_per_item = np.where(
            words.counts > 0, np.maximum(words.counts - window + 1, 1), 0
        )
        self.owners = counts_to_group_ids(windows_per_item)
        self.starts = concat_ranges(words.bounds[:-1], windows_per_item)
        self.item_lengths = np.minimum(words.counts, window)
        self.item_sizes = np.minimum(self.item_lengths, SHINGLE_WORDS)

    def hashes_at_words(self, sizes: np.ndarray) -> np.ndarray:
        """Hash the n-gram starting at each word, with n given per item by ``sizes``; 0 if too few words remain."""
        hashes = np.zeros(len(self.words.starts), np.uint64)
        for size in np.unique(sizes[sizes > 0]):
            positions, shingle_hashes = self.words.shingles(size)
            matches_size = sizes[self.words.owners[positions]] == size
            hashes[positions[matches_size]] = shingle_hashes[matches_size]
        return hashes


def _slice_hashes(
    hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        counts_to_offsets(counts).astype(np.int32),
        hashes.view(np.int64)[concat_ranges(starts, counts)],
    )


def _extract_item_windows(batch: pa.RecordBatch, window: int) -> dict:
    windows = ItemWindows(batch["text"], window)
    lengths = windows.item_lengths[windows.owners]
    sizes = windows.item_sizes[windows.owners]
    return {
        "item_id": batch["item_id"].take(windows.owners),
        "words": _slice_hashes(windows.words.hashes, windows.starts, lengths),
        "shingles": _slice_hashes(
            windows.hashes_at_words(windows.item_sizes),
            windows.starts,
            lengths - sizes + 1,
        ),
    }


def _build_shingle_filter(shingles: DataFrame, sizes: list[int]) -> ShingleFilter:
    """Wrap ``hash_shingles`` in a Bloom filter that passes only these shingles and a few false positives."""
    slots = shingles.groupBy(
        shiftright("shingle", 6).bitwiseAND(BLOOM_FILTER_SLOTS - 1)
    )
    slot_masks = slots.agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))")).toArrow()
    bitmap = np.zeros(BLOOM_FILTER_SLOTS, np.int64)
    bitmap[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
    broadcast_bitmap = shingles.sparkSession.sparkContext.broadcast(bitmap)

    def filter_shingles(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        starts, hashes = hash_shingles(words, sizes)
        hashes = hashes.view(np.int64)
        candidates = np.flatnonzero(
            (
                broadcast_bitmap.value[(hashes >> 6) % BLOOM_FILTER_SLOTS]
                >> (hashes & 63)
            )
            & 1
        )
        return starts[candidates], hashes[candidates]

    return filter_shingles


def _count_shingles(batch: pa.RecordBatch, sieve: ShingleFilter) -> dict:
    shingles, counts = np.unique(
        sieve(tokenize_words(batch["text"]))[1], return_counts=True
    )
    return {"shingle": shingles, "count": counts}


def _build_postings(batch: pa.RecordBatch, sieve: ShingleFilter, window: int) -> dict:
    """Build a posting for each shingle occurrence that passes the filter.

    ``place`` is its word position in the document, ``around`` holds the context words that a window could cover,
    and ``before`` is the number of those words that precede the shingle.
    """
    words = tokenize_words(batch["text"])
    positions, shingles = sieve(words)
    row_ids = words.owners[positions]
    context_starts = np.maximum(positions - window + 1, words.bounds[row_ids])
    context_ends = np.minimum(positions + window, words.bounds[row_ids + 1])
    return {
        "digest": batch["digest"].take(row_ids),
        "shingle": shingles,
        "place": positions - words.bounds[row_ids],
        "before": positions - context_starts,
        "around": _slice_hashes(
            words.hashes, context_starts, context_ends - context_starts
        ),
    }


def _select_prefix_shingles(
    tables: WorkingTables, texts: DataFrame, windows: DataFrame, sizes: list[int]
) -> DataFrame:
    """Return the ``words``, rarest ``shingle`` and shingle ``offset`` of each window that could occur in the corpus."""
    shingles = windows.select(
        "words", posexplode("shingles").alias("offset", "shingle")
    )
    counts = map_texts(
        texts,
        partial(_count_shingles, sieve=_build_shingle_filter(shingles, sizes)),
        "shingle bigint, count bigint",
    )
    counts = tables.store(counts.groupBy("shingle").agg(F.sum("count").alias("count")))
    with_counts = skew_join(shingles, counts, ["shingle"], "left").fillna({"count": 0})
    rarest = with_counts.groupBy("words").agg(
        F.min(struct("count", "offset", "shingle")).alias("rarest")
    )
    return tables.store(rarest.select("words", "rarest.*").filter(col("count") > 0))


def find_contained_windows(
    tables: WorkingTables, texts: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return all matching ``spans`` and their ``items`` for each ``digest`` whose ``text`` contains a window."""
    schema = "item_id string, words array<bigint>, shingles array<bigint>"
    windows = tables.store(
        map_texts(items, partial(_extract_item_windows, window=window), schema)
    )
    sizes = [
        size
        for (size,) in windows.select(least(F.size("words"), lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]
    prefixes = _select_prefix_shingles(tables, texts.select("text"), windows, sizes)

    # A prefix has few distinct (offset, length) pairs however many windows share it, which bounds the join fan-out.
    alignments = tables.store(
        prefixes.select("shingle", "offset", F.size("words").alias("length")).distinct()
    )
    schema = (
        "digest binary, shingle bigint, place bigint, before int, around array<bigint>"
    )
    postings = map_texts(
        texts,
        partial(
            _build_postings,
            sieve=_build_shingle_filter(alignments, sizes),
            window=window,
        ),
        schema,
    )
    context_offset = col("before") - col("offset")
    length = col("length")
    aligned_postings = skew_join(postings, alignments, ["shingle"]).filter(
        (context_offset >= 0) & (context_offset + length <= F.size("around"))
    )
    start = col("place") - col("offset")
    span = struct(start.alias("start"), (start + length).alias("end")).alias("span")
    # Spark may evaluate the slice before the bounds filter, and rejects a start index of 0.
    words = F.slice("around", greatest(context_offset + 1, lit(1)), length)
    candidates = aligned_postings.select("digest", span, words.alias("words"))
    matches = tables.store(
        skew_join(
            candidates, prefixes.select("words"), ["words"], "left_semi"
        ).distinct()
    )

    matched_items = skew_join(
        matches.select("digest", "words").distinct(),
        windows.select("words", "item_id"),
        ["words"],
    )
    by_digest = matches.unionByName(matched_items, allowMissingColumns=True).groupBy(
        "digest"
    )
    return by_digest.agg(
        collect_set("span").cast(SPANS_TYPE).alias("spans"),
        collect_set("item_id").alias("items"),
    )
