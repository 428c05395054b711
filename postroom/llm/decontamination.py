"""Benchmark contamination detection using a prefix-filtered containment join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document that
contains the window contains all of them, so the prefix only needs the single rarest shingle. Documents are
joined to those prefixes only. The shingle's position determines the window's candidate span; if that span
is within the document bounds, it is verified word by word.

The index of a small benchmark is broadcast. A large one runs the same steps as shuffle joins; see ``containment``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from postroom.llm.arrays import (
    SPANS_TYPE,
    to_list_array,
    merge_spans,
    counts_to_offsets,
    concat_ranges,
    chunk_slices,
    to_struct_array,
)
from postroom.llm.containment import (
    ItemWindows,
    hash_shingles,
    find_contained_windows,
    tokenize_words,
)
from postroom.llm.frames import (
    WorkingTables,
    skew_join,
    map_texts,
    batched_text_udf,
    broadcast_model,
    text_digest,
    unpack_row,
    pack_row,
)
from postroom.llm.stretches import merge_span_lists
from postroom.llm.words import TokenizedTexts

BROADCAST_BYTES = 4 * 2**20
CANDIDATES_PER_BATCH = 2**20
_HITS_SCHEMA = f"n_words bigint, hits {SPANS_TYPE}"


def _find_occurrences(
    words: TokenizedTexts, sizes: list[int], shingles: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index of each shingle occurrence and its index in ``shingles``."""
    starts, hashes = hash_shingles(words, sizes)
    shingle_ids = shingles.get_indexer(hashes)
    return starts[shingle_ids >= 0], shingle_ids[shingle_ids >= 0]


def _count_corpus_shingles(
    texts: DataFrame, sizes: list[int], shingles: np.ndarray
) -> np.ndarray:
    """Count the occurrences of each shingle across all texts."""
    broadcast_shingles = texts.sparkSession.sparkContext.broadcast(pd.Index(shingles))

    def count_batch(batch: pa.RecordBatch) -> dict:
        shingle_ids, counts = np.unique(
            _find_occurrences(
                tokenize_words(batch["text"]), sizes, broadcast_shingles.value
            )[1],
            return_counts=True,
        )
        return {"shingle": shingle_ids, "count": counts}

    totals = (
        map_texts(texts, count_batch, "shingle bigint, count bigint")
        .groupBy("shingle")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(len(shingles), np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


@dataclass(frozen=True)
class _PrefixIndex:
    """Index of distinct benchmark windows, sorted by prefix shingle.

    ``starts`` and ``lengths`` locate each window in ``words``; ``offsets`` gives the prefix's word offset within it.
    """

    sizes: list[int]
    prefixes: pd.Index
    prefix_bounds: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array

    def matches(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of starting word indices and window ids, covering every window occurrence in the texts."""
        prefix_positions, prefix_ids = _find_occurrences(
            words, self.sizes, self.prefixes
        )
        counts = self.prefix_bounds[prefix_ids + 1] - self.prefix_bounds[prefix_ids]
        for chunk in chunk_slices(counts, CANDIDATES_PER_BATCH):
            window_ids = concat_ranges(
                self.prefix_bounds[prefix_ids[chunk]], counts[chunk]
            )
            positions = np.repeat(prefix_positions[chunk], counts[chunk])
            row_ids = words.owners[positions]
            positions = positions - self.offsets[window_ids]
            in_bounds = (positions >= words.bounds[row_ids]) & (
                positions + self.lengths[window_ids] <= words.bounds[row_ids + 1]
            )
            positions = positions[in_bounds]
            window_ids = window_ids[in_bounds]
            for i in range(self.lengths[window_ids].max(initial=0)):
                word_offsets = np.minimum(i, self.lengths[window_ids] - 1)
                is_match = (
                    words.hashes[positions + word_offsets]
                    == self.words[self.starts[window_ids] + word_offsets]
                )
                positions = positions[is_match]
                window_ids = window_ids[is_match]
            yield positions, window_ids

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = tokenize_words(texts)
        positions, window_ids = np.concatenate(
            [np.empty((2, 0), np.int64), *self.matches(words)], axis=1
        )
        row_ids = words.owners[positions]
        positions = positions - words.bounds[row_ids]
        hit_row_ids, starts, ends = merge_spans(
            row_ids, positions, positions + self.lengths[window_ids]
        )

        row_ids, window_ids = np.unique([row_ids, window_ids], axis=1)
        counts = self.item_bounds[window_ids + 1] - self.item_bounds[window_ids]
        item_indices = self.items[concat_ranges(self.item_bounds[window_ids], counts)]
        row_ids, item_indices = np.unique(
            [np.repeat(row_ids, counts), item_indices], axis=1
        )
        return to_struct_array(
            n_words=words.counts,
            hits=to_list_array(
                hit_row_ids, to_struct_array(start=starts, end=ends), len(texts)
            ),
            items=to_list_array(row_ids, self.item_ids.take(item_indices), len(texts)),
        )


def _build_index(items: pa.Table, texts: DataFrame, window: int) -> _PrefixIndex:
    windows = ItemWindows(items["text"].combine_chunks(), window)
    item_indices = windows.owners
    starts = windows.starts
    item_lengths = windows.item_lengths
    item_sizes = windows.item_sizes
    sizes = np.unique(item_sizes[item_sizes > 0]).tolist()
    shingles, shingle_ids = np.unique(
        windows.hashes_at_words(item_sizes), return_inverse=True
    )
    frequency = _count_corpus_shingles(texts, sizes, shingles)[shingle_ids]
    offsets = np.zeros(len(starts), np.int64)
    max_offsets = (item_lengths - item_sizes)[item_indices]
    for i in range(1, window):
        candidate_offsets = np.minimum(i, max_offsets)
        offsets = np.where(
            frequency[starts + candidate_offsets] < frequency[starts + offsets],
            candidate_offsets,
            offsets,
        )

    # Prune windows whose rarest shingle appears in no document, since they cannot match.
    candidates = np.flatnonzero(frequency[starts + offsets] > 0)
    keys = np.stack(
        [
            shingles[shingle_ids[starts + offsets]],
            windows.hashes_at_words(item_lengths)[starts],
        ]
    )
    keys, first_indices, window_ids = np.unique(
        keys[:, candidates], axis=1, return_index=True, return_inverse=True
    )
    prefixes, windows_per_prefix = np.unique(keys[0], return_counts=True)
    distinct_windows = candidates[first_indices]
    return _PrefixIndex(
        sizes=sizes,
        prefixes=pd.Index(prefixes),
        prefix_bounds=counts_to_offsets(windows_per_prefix),
        words=windows.words.hashes,
        starts=starts[distinct_windows],
        lengths=item_lengths[item_indices[distinct_windows]],
        offsets=offsets[distinct_windows],
        items=item_indices[candidates[np.argsort(window_ids)]],
        item_bounds=counts_to_offsets(np.bincount(window_ids)),
        item_ids=items["item_id"].combine_chunks(),
    )


def _match_by_broadcast(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    get_index = broadcast_model(
        docs.sparkSession, _build_index(items.toArrow(), docs.select("text"), window)
    )
    search_udf = batched_text_udf(
        lambda texts: get_index().search(texts), f"{_HITS_SCHEMA}, items array<string>"
    )
    return docs.select(pack_row(), search_udf("text").alias("found")).select(
        "row", "found.*"
    )


def _summarise_hits(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    row_ids, starts, ends = merge_span_lists(spans)
    return to_struct_array(
        n_words=tokenize_words(texts).counts,
        hits=to_list_array(
            row_ids, to_struct_array(start=starts, end=ends), len(texts)
        ),
    )


def _match_by_shuffle(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    with WorkingTables(docs.sparkSession) as tables:
        matches = tables.keep(
            find_contained_windows(
                tables, docs.select(text_digest(), "text"), items, window
            )
        )
    joined = skew_join(
        docs.select(pack_row(), text_digest()), matches, ["digest"], "left"
    )
    hit_summary = batched_text_udf(_summarise_hits, _HITS_SCHEMA)(
        "row.text", "spans"
    ).alias("found")
    return joined.select(
        "row", hit_summary, coalesce("items", array()).alias("items")
    ).select("row", "found.*", "items")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hits``, ``n_hit``, ``items`` and ``contaminated`` to each document.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased; they are
    compared by 64-bit hash. Each item in ``benchmark`` (``item_id``, ``text``) yields sliding windows of
    ``window`` words, or a single window if it is shorter. ``hits`` are the end-exclusive word spans
    covered by matching windows; ``items`` are the sorted ids of those windows' items, as strings.

    Null and empty texts have no words, so they never match on either side. Duplicate item ids are listed
    once, and an item with a null id matches but is not listed. Every row is searched, including duplicates.
    The corpus is not shuffled if the benchmark is at most ``broadcast_bytes``. A larger benchmark of any size
    gives the same result in three passes over the corpus. An empty benchmark matches nothing.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(col("text").isNotNull())
        .distinct()
    )
    benchmark_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    match_fn = (
        _match_by_broadcast if benchmark_bytes <= broadcast_bytes else _match_by_shuffle
    )
    return unpack_row(
        match_fn(docs, items, window),
        n_words=col("n_words"),
        hits=col("hits"),
        n_hit=aggregate(
            "hits",
            lit(0).cast("bigint"),
            lambda total, span: total + span["end"] - span["start"],
        ),
        items=sort_array(array_distinct(array_compact("items"))),
        contaminated=size("hits") > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    annotated = find_contamination(
        docs.select(struct("*").alias("document"), "text"), benchmark, window
    )
    return annotated.filter(~col("contaminated")).select("document.*")
