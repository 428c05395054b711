"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate and tokenize.

``sf_dir`` contains ``documents``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Every stage except the last
preserves its input columns, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from postroom.llm.decontamination import drop_contaminated
from postroom.llm.frames import WorkingTables, read_table
from postroom.llm.jaccard_join import drop_near_duplicates
from postroom.llm.line_dedup import remove_repeated_lines
from postroom.llm.piece_transducer import Transducer, encode_texts
from postroom.llm.quality import QualityModel, drop_low_quality_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or anomalous, including all with null or empty text."""
    return drop_low_quality_documents(
        docs, QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line sequence, update ``n_chars``, and drop documents that become blank.

    Texts that were already null or blank pass through unchanged, and duplicate rows all get the same edits.
    """
    cleaned = remove_repeated_lines(
        docs.select(struct("*").alias("document"), "doc_id", "text")
    )
    updated_doc = col("document").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField("n_chars", length("kept").cast("bigint"))
    retained = cleaned.filter((size("removed") == 0) | col("kept").rlike(r"\S"))
    return retained.select(updated_doc.alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (Jaccard >= 0.8 on five-word shingles). Texts without words never match."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` to every row. Null and empty texts have no tokens."""
    return encode_texts(docs, Transducer.load())


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the checkpoint directory."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    tables, checkpoints = WorkingTables(spark), []
    for _, stage in remaining_stages:
        checkpoints, stale_checkpoints = [tables.store(docs)], checkpoints
        tables.release(*stale_checkpoints)
        docs = stage(spark, checkpoints[0], sf_dir)
    return docs
