"""Prune the search for duplicate windows to the text segments that could contain one.

An operator selects an *anchor* in every window: a substring determined only by the window's content.
Identical windows have identical anchors, so a window whose anchor occurs once in the corpus is unique.
Adjacent windows usually share an anchor and are processed together as one *segment*.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct

from postroom.llm.arrays import (
    SPANS_TYPE,
    to_binary_array,
    flatten_bytes,
    change_mask,
    merge_spans,
    counts_to_offsets,
)
from postroom.llm.frames import (
    DOCUMENT_KEY,
    WorkingTables,
    document_key,
    skew_join,
    pack_row,
)

# ``weight`` is the number of occurrences of the anchor in the segment.
SEGMENT_SCHEMA = (
    "id bigint, tie bigint, anchor bigint, weight bigint, first_byte int, bytes int"
)
MAX_WINDOWS = 4096


def merge_runs(
    row_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchors: np.ndarray,
    anchor_positions: np.ndarray,
    gap: int,
) -> tuple[np.ndarray, ...]:
    """Merge runs of windows into segments when they share an anchor and are at most ``gap`` apart.

    The runs must be in text order, with their anchors at ``anchor_positions``. Return the row index,
    start, end, anchor and weight of each segment.
    """
    order = np.argsort(anchors, kind="stable")
    row_indices, starts, ends, anchors, anchor_positions = (
        column[order]
        for column in (row_indices, starts, ends, anchors, anchor_positions)
    )
    is_segment_start = change_mask(row_indices, anchors) | (
        starts > np.roll(ends, 1) + gap
    )
    is_segment_start |= change_mask(
        (starts - starts[is_segment_start][np.cumsum(is_segment_start) - 1])
        // MAX_WINDOWS
    )
    first_runs = np.flatnonzero(is_segment_start)
    last_runs = np.flatnonzero(np.roll(is_segment_start, -1))
    cumulative_counts = counts_to_offsets(
        is_segment_start | change_mask(anchor_positions)
    )
    order = np.argsort(starts[first_runs])
    first_runs = first_runs[order]
    last_runs = last_runs[order]
    return (
        row_indices[first_runs],
        starts[first_runs],
        ends[last_runs],
        anchors[first_runs].view(np.int64),
        cumulative_counts[last_runs + 1] - cumulative_counts[first_runs],
    )


def filter_repeated_anchors(tables: WorkingTables, segments: DataFrame) -> DataFrame:
    """Filter the materialised ``segments`` to those whose anchor occurs more than once."""
    anchor_counts = segments.groupBy("anchor").agg(F.sum("weight").alias("total"))
    return skew_join(
        segments,
        tables.store(anchor_counts.filter(col("total") > 1).select("anchor")),
        ["anchor"],
        "left_semi",
    )


def group_by_document(segments: DataFrame) -> DataFrame:
    return segments.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct(*segments.drop(*DOCUMENT_KEY).columns)).alias("stretches")
    )


def extract_segment_texts(texts: DataFrame, segments_by_doc: DataFrame) -> DataFrame:
    """Return one row per segment, with its bytes as ``text``, given the materialised result of ``group_by_document``."""
    segments = skew_join(texts, segments_by_doc, DOCUMENT_KEY).select(
        *texts.columns, inline("stretches")
    )
    return segments.withColumn(
        "text", col("text").cast("binary").substr(col("first_byte") + 1, col("bytes"))
    )


def with_spans(tables: WorkingTables, docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Pack each document as ``row`` and attach its ``spans``, collected from (``DOCUMENT_KEY``, ``start``, ``end``) rows."""
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).cast(SPANS_TYPE).alias("spans")
    )
    return skew_join(
        docs.select(pack_row(), *document_key()),
        tables.keep(spans_by_doc),
        DOCUMENT_KEY,
        "left",
    )


def merge_span_lists(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's overlapping or adjacent spans and return their row indices, starts and ends."""
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    return merge_spans(spans.value_parent_indices().to_numpy(), starts, ends)


def remove_spans(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts as binary with the given byte spans removed. The spans must be sorted and disjoint."""
    data, offsets = flatten_bytes(texts)
    boundaries = np.column_stack([starts, ends]) + offsets[row_indices, None]
    lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
    removed_counts = np.bincount(row_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return to_binary_array(
        data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)],
        offsets - counts_to_offsets(removed_counts),
    )
