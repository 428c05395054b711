"""Quality filtering using fixed thresholds on document statistics, followed by an isolation forest.

Random splits isolate an anomalous document in few steps (Liu, Ting and Zhou, "Isolation forest"). The
forest is unsupervised; labels are only used to calibrate the rejection threshold.
"""

from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, floor, struct, xxhash64

from postroom.llm.arrays import HASH_MULTIPLIER, change_mask, to_struct_array
from postroom.llm.frames import WorkingTables, add_fields, skew_join, batched_text_udf
from postroom.llm.words import NON_SPACE, TokenizedTexts, hash_ranges

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3
SCORE_STEPS = 1000
POINTS_PER_BATCH = 256

BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
COUNT_COLUMNS = [*BASE_COUNT_COLUMNS, "n_capitals", "n_punctuation", "n_short_words"]
# Convert counts to ratios so that document length alone is not treated as an anomaly.
# Duplicate lines are excluded because their words already count as repeated.
RATIO_DENOMINATORS = {
    "word_chars": "n_words",
    "n_symbols": "n_words",
    "n_repeat_words": "n_words",
    "n_capitals": "word_chars",
    "n_punctuation": "word_chars",
    "n_short_words": "n_words",
}

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_BYTE_CLASSES = {
    "word_chars": bytes(NON_SPACE[byte] and byte >> 6 != 0b10 for byte in range(256)),
    "n_symbols": bytes(chr(byte) in "#*$%&|<>" for byte in range(256)),
    "n_capitals": bytes(chr(byte) in ascii_uppercase for byte in range(256)),
    "n_punctuation": bytes(chr(byte) in punctuation for byte in range(256)),
}


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts(texts)
    doc_indices = words.owners

    def count_per_document(selection: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices[selection], minlength=len(texts))

    def sort_and_flag_duplicates(
        positions: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = hashes + doc_indices[positions].astype(np.uint64) * HASH_MULTIPLIER
        order = np.argsort(keys)
        return positions[order], ~change_mask(keys[order])

    shingle_starts, is_dup_shingle = sort_and_flag_duplicates(
        *words.shingles(REPEAT_WINDOW)
    )
    is_repeated = np.zeros(len(doc_indices), bool)
    is_repeated[
        shingle_starts[is_dup_shingle | np.roll(is_dup_shingle, -1), None]
        + np.arange(REPEAT_WINDOW)
    ] = True

    line_ends = np.flatnonzero(words.data == ord("\n"))
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    first_words = np.searchsorted(words.starts, line_starts)
    has_words = first_words < np.searchsorted(words.starts, line_ends)
    line_hashes = hash_ranges(words.text, line_starts[has_words], line_ends[has_words])
    sorted_first_words, is_dup_line = sort_and_flag_duplicates(
        first_words[has_words], line_hashes
    )

    counts = {
        name: np.add.reduceat(
            words.flags(lookup_table), words.offsets[:-1], dtype=np.int32
        )
        for name, lookup_table in _BYTE_CLASSES.items()
    }
    counts.update(
        n_words=words.counts,
        n_dup_lines=count_per_document(sorted_first_words[is_dup_line]),
        n_repeat_words=count_per_document(is_repeated),
        n_short_words=count_per_document(words.ends - words.starts <= SHORT_WORD_BYTES),
    )
    return to_struct_array(**{name: counts[name] for name in COUNT_COLUMNS})


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _build_feature_matrix(counts: pa.StructArray) -> np.ndarray:
    columns = {name: counts.field(name).to_numpy() for name in COUNT_COLUMNS}
    return np.column_stack(
        [
            columns[numerator] / np.maximum(columns[denominator], 1)
            for numerator, denominator in RATIO_DENOMINATORS.items()
        ]
    )


def _average_path_length(size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``size`` points."""
    return (
        2 * (np.log(size - 1) + np.euler_gamma - (size - 1) / size)
        if size > 2
        else max(size - 1, 0)
    )


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as one complete binary tree per row; node ``i`` has children ``2i`` and ``2i + 1``.

    Branches that terminate early are padded with infinite ``cuts``, which route to the leaf storing their path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_rows: int, seed: int = 0
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(tree_rows, len(points))
        max_depth = max(sample_size - 1, 1).bit_length()
        shape = (trees, 2**max_depth)
        features = np.zeros(shape, np.intp)
        thresholds = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        for tree in range(trees):
            stack = [(1, 0, rng.choice(points, sample_size, replace=False))]
            while stack:
                node, depth, samples = stack.pop()
                candidate_features = np.flatnonzero(
                    (samples != samples[:1]).any(axis=0)
                )
                if depth == max_depth or not len(candidate_features):
                    path_lengths[tree, (node << max_depth - depth) - 2**max_depth] = (
                        depth + _average_path_length(len(samples))
                    )
                    continue
                features[tree, node] = candidate_features[
                    rng.integers(len(candidate_features))
                ]
                values = samples[:, features[tree, node]]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                right_mask = values > thresholds[tree, node]
                stack += [
                    (2 * node, depth + 1, samples[~right_mask]),
                    (2 * node + 1, depth + 1, samples[right_mask]),
                ]
        return cls(
            features,
            thresholds,
            path_lengths,
            max(_average_path_length(sample_size), 1),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for outliers, and 0.5 or less for inliers."""
        (n_trees, n_leaves), mean_path_lengths = self.cuts.shape, np.empty(len(points))
        tree_offsets = np.arange(n_trees) * n_leaves
        for start in range(0, len(points), POINTS_PER_BATCH):
            batch = points[start : start + POINTS_PER_BATCH]
            nodes = np.ones((len(batch), n_trees), np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                values = np.take_along_axis(
                    batch, self.features.take(tree_offsets + nodes), axis=1
                )
                nodes = 2 * nodes + (values > self.cuts.take(tree_offsets + nodes))
            mean_path_lengths[start : start + len(batch)] = self.path_lengths.take(
                tree_offsets + nodes - n_leaves
            ).mean(axis=1)
        return 2 ** (-mean_path_lengths / self.usual_length)


def _anomaly_score(forest: IsolationForest) -> Column:
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_build_feature_matrix(counts)))

    return arrow_udf(score, "double").asNondeterministic()(struct(*COUNT_COLUMNS))


def _calibrate_threshold(
    tables: WorkingTables, scored_df: DataFrame, labels_df: DataFrame
) -> float:
    """Return the rejection threshold that minimises classification errors across all labelled documents."""
    doc_gains = labels_df.filter(col("doc_id").isNotNull()).groupBy("doc_id")
    doc_gains = doc_gains.agg(avg(1 - 2 * col("quality").cast("int")).alias("gain"))
    binned_df = scored_df.select(
        "doc_id", floor(col("anomaly") * SCORE_STEPS).alias("step")
    )
    histogram_df = (
        skew_join(binned_df, tables.store(doc_gains), ["doc_id"])
        .groupBy("step")
        .agg(F.sum("gain"))
    )
    gains = np.zeros(SCORE_STEPS + 1)
    for score_bin, gain in histogram_df.dropna().collect():
        gains[: score_bin + 1] += gain
    if gains.max() <= 0:
        return np.inf
    best_bins = np.flatnonzero(gains == gains.max())
    return best_bins[len(best_bins) // 2] / SCORE_STEPS


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        trees: int = 300,
        tree_rows: int = 64,
    ) -> "QualityModel":
        """Fit the forest and calibrate its threshold on all of ``labels_df`` (``doc_id``, and ``quality`` 1 or 0).

        Each tree is fitted on ``tree_rows`` documents from a hash-based sample of at most ``trees * tree_rows``
        distinct texts that pass the base rules. In larger trees, similar low-quality documents would mask each other.

        Labels containing nulls are ignored, duplicates count once and conflicting labels cancel out. If no
        threshold reduces errors, or either table is empty, the forest rejects nothing.
        """
        with WorkingTables(docs.sparkSession) as tables:
            hashed_df = docs.select("doc_id", xxhash64("text").alias("hash"), "text")
            stats_df = add_fields(
                hashed_df,
                batched_text_udf(_compute_text_statistics, _COUNTS_SCHEMA)("text"),
            )
            valid_df = tables.store(stats_df.filter(~_fails_base_rules()).drop("text"))
            sample = (
                valid_df.select("hash", *COUNT_COLUMNS)
                .distinct()
                .orderBy("hash")
                .limit(trees * tree_rows)
            )
            sample = sample.toArrow().sort_by("hash")
            points = _build_feature_matrix(
                to_struct_array(
                    **{name: sample[name].combine_chunks() for name in COUNT_COLUMNS}
                )
            )
            forest = IsolationForest.grow(points, trees, tree_rows)
            return cls(
                forest,
                float(
                    _calibrate_threshold(
                        tables,
                        valid_df.withColumn("anomaly", _anomaly_score(forest)),
                        labels_df,
                    )
                ),
            )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each ``text``, adding ``COUNT_COLUMNS``, ``anomaly``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in trigrams that occur more than once. Texts that are too short or too
    repetitive fail the base rules; the model classifies the rest.

    Null or empty text has zero counts and fails. Rows are scored independently, including duplicates, with
    no shuffle.
    """
    forest = model.forest

    def score_batch(texts: pa.Array) -> pa.StructArray:
        counts = _compute_text_statistics(texts)
        return to_struct_array(
            **dict(zip(COUNT_COLUMNS, counts.flatten())),
            anomaly=forest.scores(_build_feature_matrix(counts)),
        )

    scored_df = add_fields(
        docs, batched_text_udf(score_batch, f"{_COUNTS_SCHEMA}, anomaly double")("text")
    )
    is_inlier = col("anomaly") < model.threshold
    return scored_df.withColumns(
        {"base_failed": _fails_base_rules(), "kept": ~_fails_base_rules() & is_inlier}
    )


def drop_low_quality_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, unchanged."""
    scored_df = score_quality(docs.select(struct("*").alias("document"), "text"), model)
    return scored_df.filter("kept").select("document.*")
