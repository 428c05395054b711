"""Corpus operators configured with production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as ``<table>.parquet``. The byte
and word deduplication plans report a digest of the rewritten text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from postroom.llm.decontamination import find_contamination
from postroom.llm.frames import read_table
from postroom.llm.html_extraction import extract_main_text, fit_labeller
from postroom.llm.identifiers import KINDS
from postroom.llm.jaccard_join import similarity_components
from postroom.llm.line_dedup import remove_repeated_lines
from postroom.llm.piece_transducer import Transducer, encode_texts
from postroom.llm.quality import BASE_COUNT_COLUMNS, QualityModel, score_quality
from postroom.llm.sanitisation import sanitise
from postroom.llm.substring_dedup import remove_repeated_words
from postroom.llm.suffix_dedup import remove_repeated_bytes


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the base rules and the isolation forest."""
    docs = _texts(spark, data_dir)
    scored_df = score_quality(
        docs, QualityModel.fit(docs, read_table(spark, data_dir, "labels"))
    )
    return scored_df.select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept", "anomaly"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        _texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return counts and a digest of each document's remaining text."""
    return remove_repeated_bytes(_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return counts and a digest of each document's remaining text."""
    normalised_text = trim(regexp_replace("kept", r"[\t-\r]\s*| \s+", " "))
    deduped_df = remove_repeated_words(_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    deduped_df = remove_repeated_lines(_texts(spark, data_dir))
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("removed").cast("bigint").alias("n_runs"),
        col("kept").alias("text"),
    )


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components using three-word shingles and a Jaccard threshold of 0.9."""
    components_df = similarity_components(
        _texts(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether decoding them restores its text."""
    return encode_texts(_texts(spark, data_dir), Transducer.load()).drop("text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal identifier counts by kind, plus the spans of identifiers and sensitive terms."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(_texts(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_labeller(pages_df)).select(
        "page_id", "url", "text", "n_chars"
    )
