"""Deduplicate long word sequences by recompression, keeping first occurrences (Jeż, "Recompression").

Each round replaces runs of one symbol, and pairs of a left and a right symbol, with new symbols. A symbol's
id and side (left or right) are hashes of its content, so all tasks assign the same ids without a shared
dictionary. Boundary symbols that could merge with the surrounding text are trimmed from each word window;
the remaining interior is parsed identically wherever the window occurs.

The first Spark pass uses the longest interior symbol of each window as its anchor, and repeated anchors identify
candidate duplicates. The second pass verifies the candidates using all the symbols in the window.
"""

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from postroom.llm.arrays import (
    HASH_MULTIPLIER,
    SPANS_TYPE,
    change_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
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
from postroom.llm.words import TokenizedTexts, hash_ranges

STEPS_PER_ROUND = 6
WINDOWS_PER_BATCH = 2**14
_LENGTH_BITS = np.uint64(8)


def _recompress(
    symbols: np.ndarray, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return each window's longest symbol, that symbol's offset in the window, and the window's signature.

    The signature hashes all symbols trimmed from a window along with their offsets, so it identifies the window.
    """
    results = np.zeros((3, len(window_starts)), np.uint64)
    active = np.arange(len(window_starts))
    low = window_starts
    high = window_starts + window
    longest, offset, signature = results.copy()
    word_offsets = np.arange(len(symbols) + 1)
    for step in count():
        if not len(active):
            return results
        if step % STEPS_PER_ROUND == 0:
            is_group_start = change_mask(symbols)
        else:
            is_right = mix64(symbols + np.uint64(step)).view(np.int64) < 0
            is_group_start = np.append(True, is_right[:-1] | ~is_right[1:])
        group_starts = np.append(np.flatnonzero(is_group_start), len(symbols))
        groups_before = counts_to_offsets(is_group_start)
        if step % STEPS_PER_ROUND == 0:
            inner_low = np.minimum(group_starts[groups_before[low + 1]], high)
            inner_high = group_starts[groups_before[high] - 1]
        else:
            inner_low = low + is_right[low]
            inner_high = high - 1 + is_right[high - 1]
        inner_high = np.maximum(inner_high, inner_low)

        for start, end in ((low, inner_low), (inner_high, high)):
            length = (word_offsets[end] - word_offsets[start]).view(np.uint64)
            symbol_offset = (word_offsets[start] - window_starts).view(np.uint64)
            symbol_hash = symbols[end - 1] * length
            signature += mix64(
                symbol_hash
                * (symbol_offset * HASH_MULTIPLIER * np.uint64(2) + np.uint64(1))
            )
            rank_key = (
                length << (np.uint64(64) - _LENGTH_BITS) | symbol_hash >> _LENGTH_BITS
            )
            offset += (symbol_offset - offset) * (rank_key > longest)
            longest = np.maximum(longest, rank_key)

        sizes = np.diff(group_starts).view(np.uint64)
        left = symbols[group_starts[:-1]]
        right = symbols[group_starts[1:] - 1]
        symbols = np.where(
            sizes > 1, mix64(left * HASH_MULTIPLIER + right + sizes), left
        )
        word_offsets = word_offsets[group_starts]
        low = groups_before[inner_low]
        high = groups_before[inner_high]
        if len(finished := np.flatnonzero(inner_low == inner_high)):
            results[:, active[finished]] = (
                longest[finished],
                offset[finished],
                signature[finished],
            )
            remaining = np.flatnonzero(inner_low < inner_high)
            active = active[remaining]
            window_starts = window_starts[remaining]
            low = low[remaining]
            high = high[remaining]
            longest = longest[remaining]
            offset = offset[remaining]
            signature = signature[remaining]


def _parse_windows(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the index of each window's first word, followed by the three outputs of ``_recompress``."""
    starts = words.window_starts(window)
    results = [np.empty((3, 0), np.uint64)]
    for batch_offset in range(0, len(starts), WINDOWS_PER_BATCH):
        batch_starts = starts[batch_offset : batch_offset + WINDOWS_PER_BATCH]
        results.append(
            _recompress(
                words.hashes[batch_starts[0] : batch_starts[-1] + window],
                batch_starts - batch_starts[0],
                window,
            )
        )
    return starts, *np.concatenate(results, axis=1).view(np.int64)


def _build_segments(batch: pa.RecordBatch, window: int) -> dict:
    words = TokenizedTexts(batch["text"])
    starts, anchors, offsets, _ = _parse_windows(words, window)
    is_run_start = change_mask(anchors, starts + offsets)
    runs = (
        starts[is_run_start],
        starts[np.roll(is_run_start, -1)] + 1,
        anchors[is_run_start],
        (starts + offsets)[is_run_start],
    )
    row_indices, starts, ends, anchors, weights = merge_runs(
        words.owners[runs[0]], *runs, gap=window
    )
    start_bytes = words.starts[starts]
    end_bytes = words.ends[ends + window - 2]
    return {
        **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY},
        "anchor": anchors,
        "weight": weights,
        "first_byte": start_bytes - words.offsets[row_indices],
        "bytes": end_bytes - start_bytes,
        "name": hash_ranges(words.text, start_bytes, end_bytes).view(np.int64),
        "start": starts - words.bounds[row_indices],
        "words": ends - starts + window - 1,
    }


def _extract_anchored_windows(batch: pa.RecordBatch, window: int) -> dict:
    """Return the windows in each segment whose anchor matches the segment's anchor."""
    words = TokenizedTexts(batch["text"])
    starts, anchors, _, signatures = _parse_windows(words, window)
    matches_anchor = anchors == batch["anchor"].to_numpy()[words.owners[starts]]
    starts, row_indices = starts[matches_anchor], words.owners[starts[matches_anchor]]
    return {
        **{name: batch[name].take(row_indices) for name in (*DOCUMENT_KEY, "anchor")},
        "name": signatures[matches_anchor],
        "start": batch["start"].to_numpy()[row_indices]
        + starts
        - words.bounds[row_indices],
    }


def _flag_duplicates(tables: WorkingTables, df: DataFrame) -> DataFrame:
    """Add a ``later`` flag to the materialised ``df``, true for all but the first occurrence per ``anchor`` and ``name``."""
    position = struct(*DOCUMENT_KEY, "start")
    first_occurrences = df.groupBy("name", "anchor").agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    first_occurrences = tables.store(
        first_occurrences.filter(col("copies") > 1).drop("copies")
    )
    joined = skew_join(df, first_occurrences, ["name", "anchor"], "left")
    return joined.withColumn(
        "later", coalesce(col("first") < position, lit(False))
    ).drop("first")


def _find_duplicate_spans(
    tables: WorkingTables, texts: DataFrame, window: int
) -> DataFrame:
    schema = f"{SEGMENT_SCHEMA}, name bigint, start int, words int"
    segments = tables.store(
        map_texts(texts, partial(_build_segments, window=window), schema)
    )
    candidates = tables.store(filter_repeated_anchors(tables, segments))
    tables.release(segments)

    # A duplicate of a whole segment needs no verification: none of its windows can be a first occurrence.
    flagged_segments = tables.store(_flag_duplicates(tables, candidates))
    unverified_segments = filter_repeated_anchors(
        tables, flagged_segments.filter(~col("later"))
    )
    segments_by_doc = tables.store(
        group_by_document(
            unverified_segments.select(
                *DOCUMENT_KEY, "anchor", "start", "first_byte", "bytes"
            )
        )
    )
    tables.release(candidates)
    schema = "id bigint, tie bigint, anchor bigint, name bigint, start int"
    windows = tables.store(
        map_texts(
            extract_segment_texts(texts, segments_by_doc),
            partial(_extract_anchored_windows, window=window),
            schema,
        )
    )

    def select_duplicate_spans(df: DataFrame) -> DataFrame:
        return df.filter("later").select(
            *DOCUMENT_KEY, "start", (col("start") + col("words")).alias("end")
        )

    return select_duplicate_spans(flagged_segments).union(
        select_duplicate_spans(
            _flag_duplicates(tables, windows).withColumn("words", lit(window))
        )
    )


def _remove_word_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts)
    row_indices, starts, ends = merge_span_lists(spans)
    word_starts = np.append(words.starts, len(words.data))
    text_starts = words.offsets[row_indices]
    start_bytes = word_starts[words.bounds[row_indices] + starts]
    end_bytes = np.minimum(
        word_starts[words.bounds[row_indices] + ends],
        words.offsets[row_indices + 1] - 1,
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.bincount(row_indices, ends - starts, len(texts)),
        removed=to_list_array(
            row_indices, to_struct_array(start=starts, end=ends), len(texts)
        ),
        kept=remove_spans(
            texts, row_indices, start_bytes - text_starts, end_bytes - text_starts
        ),
    )


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate word sequences in ``text``, adding ``n_words``, ``n_removed``, ``removed`` and ``kept``.

    Words are split on ASCII whitespace. A word is removed if it is part of a sequence of ``window`` words that also
    starts earlier, either in a document with a smaller ``doc_id`` or in the same document. ``removed`` lists the
    merged word spans (end exclusive); ``kept`` is the text without those spans and their trailing whitespace.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are ordered by hash. Rows
    with the same id and text count as one document and all get the same result. Empty input returns no rows.
    """
    with WorkingTables(docs.sparkSession) as tables:
        df = with_spans(
            tables,
            docs,
            _find_duplicate_spans(tables, docs.select(*document_key(), "text"), window),
        )
    remove_spans_udf = batched_text_udf(
        _remove_word_spans,
        f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept binary",
    )
    df = df.select("row", remove_spans_udf("row.text", "spans").alias("cut"))
    result_columns = {
        name: col("cut")[name] for name in ("n_words", "n_removed", "removed")
    }
    return unpack_row(df, **result_columns, kept=col("cut.kept").cast("string"))
