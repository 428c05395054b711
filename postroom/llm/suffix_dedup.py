"""Remove all occurrences of long repeated byte strings, found by comparing adjacent suffix array entries.

The corpus is too large for one array, so suffixes are partitioned into shards by the minimiser of their first
``length`` bytes. Suffixes sharing a prefix of that length go to the same shard, whose array is built blockwise
from a difference-cover sample. Identical segments are deduplicated and counted before sharding. A minimiser
too frequent for one shard is repartitioned by longer minimisers, and finally by the whole window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_set,
    get,
    greatest,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from postroom.llm.arrays import (
    SPANS_TYPE,
    byte_lengths,
    flatten_bytes,
    change_mask,
    to_list_array,
    merge_spans,
    counts_to_group_ids,
    concat_ranges,
    to_struct_array,
)
from postroom.llm.frames import (
    DOCUMENT_KEY,
    WorkingTables,
    document_key,
    skew_join,
    map_texts,
    batched_text_udf,
    unpack_row,
)
from postroom.llm.stretches import (
    SEGMENT_SCHEMA,
    group_by_document,
    extract_segment_texts,
    merge_runs,
    merge_span_lists,
    filter_repeated_anchors,
    with_spans,
    remove_spans,
)
from postroom.llm.suffix_array import SuffixSorter
from postroom.llm.words import hash_ranges

SHARD_BYTES = 2**20
WINDOWS_PER_BATCH = 2**15


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts for repeatedly combining an array with itself until each entry covers ``width`` input entries."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]


def _find_minimisers(
    data: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts where the minimiser (leftmost lowest-hash substring) changes, and its new positions."""
    changes = [np.empty((2, 0), np.int64)]
    for batch_offset in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        hashes = data[
            batch_offset : batch_offset + WINDOWS_PER_BATCH + length - 1
        ].astype(np.uint32)
        for shift in _doubling_shifts(anchor_bytes):
            mixed = hashes[:-shift] * np.uint32(0x9E3779B1)
            hashes = (mixed ^ (mixed >> np.uint32(15))) + hashes[shift:] * np.uint32(
                0x85EBCA6B
            )
        minimisers = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        for shift in _doubling_shifts(length - anchor_bytes + 1):
            minimisers = np.minimum(minimisers[:-shift], minimisers[shift:])
        change_points = np.flatnonzero(change_mask(minimisers))
        changes.append(
            batch_offset + np.stack([change_points, minimisers[change_points] % 2**31])
        )
    return tuple(np.concatenate(changes, axis=1))


def _build_segments(batch: pa.RecordBatch, length: int, anchor_bytes: int) -> dict:
    data, offsets = flatten_bytes(batch["text"])
    change_points, anchor_positions = _find_minimisers(data, length, anchor_bytes)
    starts = np.sort(np.concatenate([change_points, offsets[:-1]]))
    row_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[row_indices + 1] - length + 1
    )
    row_indices, starts, ends = (
        column[starts < ends] for column in (row_indices, starts, ends)
    )
    anchor_positions = anchor_positions[
        np.searchsorted(change_points, starts, "right") - 1
    ]
    anchors = hash_ranges(
        data.tobytes(), anchor_positions, anchor_positions + anchor_bytes
    )
    row_indices, starts, ends, anchors, weights = merge_runs(
        row_indices, starts, ends, anchors, anchor_positions, gap=0
    )
    return {
        **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
        "anchor": anchors,
        "weight": weights * batch["copies"].to_numpy()[row_indices],
        "first_byte": starts - offsets[row_indices],
        "bytes": ends - starts + length - 1,
    }


def _find_duplicates_in_shard(shard: pa.Table, length: int) -> pa.Table:
    data, offsets = flatten_bytes(shard["text"].combine_chunks())
    window_counts = np.diff(offsets) - length + 1
    row_indices, suffixes = counts_to_group_ids(window_counts), concat_ranges(
        offsets[:-1], window_counts
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = shard["copies"].to_numpy()[row_indices] > 1

    sorter = SuffixSorter(data)
    previous_suffix = suffixes[:0]
    for bucket in sorter.sorted_buckets(suffixes):
        sorted_suffixes = np.concatenate([previous_suffix, bucket])
        previous_suffix = bucket[-1:]
        matches = sorter.agree(sorted_suffixes[:-1], sorted_suffixes[1:], length)
        is_duplicate[sorted_suffixes[matches]] = is_duplicate[
            sorted_suffixes[matches + 1]
        ] = True

    row_indices, starts = (
        row_indices[is_duplicate[suffixes]],
        (suffixes - offsets[row_indices])[is_duplicate[suffixes]],
    )
    row_indices, starts, ends = merge_spans(row_indices, starts, starts + length)
    return pa.table(
        {
            **{name: shard[name].take(row_indices) for name in DOCUMENT_KEY},
            "start": starts,
            "end": ends,
        }
    )


def _merge_document_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Return one row per segment, keyed by ``DOCUMENT_KEY``, with its adjacent or overlapping ``spans`` merged."""

    def merge_or_append(spans: Column, span: Column) -> Column:
        last_span = get(spans, size(spans) - 1)
        extended_span = last_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        merged_spans = array_append(F.slice(spans, 1, size(spans) - 1), extended_span)
        return when(span["start"] <= last_span["end"], merged_spans).otherwise(
            array_append(spans, span)
        )

    spans_by_segment = duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).cast(SPANS_TYPE).alias("spans")
    )
    return spans_by_segment.withColumn(
        "spans", aggregate("spans", F.slice("spans", 1, 1), merge_or_append)
    )


def _find_duplicate_spans(
    tables: WorkingTables,
    texts: DataFrame,
    length: int,
    anchor_sizes: list[int],
    shard_bytes: int,
) -> DataFrame:
    """Find duplicate byte spans (``DOCUMENT_KEY``, ``start``, ``end``) in (``DOCUMENT_KEY``, ``text``, ``copies``) rows."""
    anchor_bytes, *remaining_anchor_sizes = anchor_sizes
    segments = tables.store(
        map_texts(
            texts,
            partial(_build_segments, length=length, anchor_bytes=anchor_bytes),
            SEGMENT_SCHEMA,
        )
    )
    segments_by_doc = tables.store(
        group_by_document(filter_repeated_anchors(tables, segments).drop("weight"))
    )
    tables.release(segments)
    segment_texts = tables.store(
        extract_segment_texts(texts, segments_by_doc).withColumn(
            "name", xxhash64("text")
        )
    )

    # Treat each distinct segment as a document, keyed by its anchor and hash.
    distinct_segments = segment_texts.groupBy(
        col("anchor").alias("id"), col("name").alias("tie"), "text"
    )
    distinct_segments = tables.store(
        distinct_segments.agg(
            F.sum("copies").alias("copies"), F.max("bytes").alias("bytes")
        )
    )
    n_shards = (
        distinct_segments.agg(F.sum("bytes")).first()[0] or 0
    ) // shard_bytes + 1
    bytes_per_anchor = distinct_segments.groupBy("id").agg(
        F.sum("bytes").alias("bytes")
    )
    hot_keys = tables.store(
        bytes_per_anchor.filter(col("bytes") > shard_bytes).select("id")
    )

    def search_shards(df: DataFrame) -> DataFrame:
        return df.groupBy(pmod("id", lit(n_shards))).applyInArrow(
            lambda shard: _find_duplicates_in_shard(shard, length),
            "id bigint, tie bigint, start bigint, end bigint",
        )

    if hot_keys.isEmpty() or not remaining_anchor_sizes:
        duplicate_spans = search_shards(distinct_segments)
    else:
        skewed_segments = tables.store(
            skew_join(distinct_segments, hot_keys, ["id"], "left_semi").drop("bytes")
        )
        duplicate_spans = search_shards(
            skew_join(distinct_segments, hot_keys, ["id"], "left_anti")
        )
        duplicate_spans = duplicate_spans.union(
            _find_duplicate_spans(
                tables, skewed_segments, length, remaining_anchor_sizes, shard_bytes
            )
        )
    # A repartitioned segment can yield one span per window. Merge them first to limit fan-out when joining to its copies.
    duplicate_spans = tables.store(
        _merge_document_spans(duplicate_spans).toDF("anchor", "name", "spans")
    )
    tables.release(segments_by_doc, distinct_segments)
    segment_spans = skew_join(
        segment_texts, duplicate_spans, ["anchor", "name"]
    ).select(*DOCUMENT_KEY, "first_byte", inline("spans"))
    return segment_spans.select(
        *DOCUMENT_KEY,
        *((col("first_byte") + col(name)).alias(name) for name in ("start", "end")),
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    row_indices, starts, ends = merge_span_lists(spans)
    return to_struct_array(
        n_bytes=byte_lengths(texts),
        removed=to_list_array(
            row_indices, to_struct_array(start=starts, end=ends), len(texts)
        ),
        kept=remove_spans(texts, row_indices, starts, ends),
    )


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated byte strings from the UTF-8 encoded ``text``, adding ``n_bytes``, ``removed`` and ``kept``.

    A byte is removed if it is part of a ``length``-byte string that also occurs at another position in any document.
    This includes first and overlapping occurrences. ``removed`` lists the merged spans (end exclusive). ``kept``
    holds the remaining bytes, and is binary because a span boundary may split a character.

    Null text is treated as empty. Every row is a separate document regardless of ``doc_id``, so identical rows count
    as duplicates of each other. Empty input returns no rows. Each task sorts about ``shard_bytes`` of text at a time.
    """
    with WorkingTables(docs.sparkSession) as tables:
        texts = docs.select(*document_key(), "text", lit(1).alias("copies"))
        anchor_sizes = sorted({length - length // 2, length - length // 8, length})
        df = with_spans(
            tables,
            docs,
            _find_duplicate_spans(tables, texts, length, anchor_sizes, shard_bytes),
        )
    remove_spans_udf = batched_text_udf(
        _remove_byte_spans, f"n_bytes bigint, removed {SPANS_TYPE}, kept binary"
    )
    df = df.select("row", remove_spans_udf("row.text", "spans").alias("cut"))
    return unpack_row(
        df, **{name: col("cut")[name] for name in ("n_bytes", "removed", "kept")}
    )
