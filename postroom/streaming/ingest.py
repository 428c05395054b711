"""Streaming ingestion of log files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, unix_micros, when

from postroom.operators.log_lines import FRAME_FIELDS, parse_lines
from postroom.session import run_concurrently
from postroom.sources.tables import TableStore
from postroom.streaming.runner import CATCH_UP, Pace, follow


def run_log_ingest(
    spark: SparkSession, source: str, output: str, state: str, pace: Pace = CATCH_UP
) -> None:
    """Append valid frames from incoming JSON Lines files, dropping duplicates however late they arrive.

    The deduplication state stores only a hash of each frame. Output tables: ``frames`` and ``rejected_lines``.
    """
    tables = TableStore(spark, output)
    frames_table = tables.by_date("frames", "ts")
    rejected_table = tables["rejected_lines"]
    raw_df = spark.readStream.options(**pace.source_options).text(source, lineSep="\n")
    parsed_df = parse_lines(
        raw_df.select(
            col("_metadata.file_name").alias("log_file"), col("value").alias("line")
        )
    )

    is_valid = col("reason").isNull()
    parsed_df = parsed_df.withColumns(
        {name: when(~is_valid, col(name)) for name in ("log_file", "line")}
    )
    hash_input = struct(
        *(name for name in parsed_df.columns if name != "ts"), unix_micros("ts")
    )
    deduped_df = parsed_df.withColumn(
        "digest", unhex(sha2(to_json(hash_input), 256))
    ).dropDuplicates(["digest"])

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        run_concurrently(
            spark,
            lambda: frames_table.append(
                batch_df.filter(is_valid).select(*FRAME_FIELDS), batch_label
            ),
            lambda: rejected_table.append(
                batch_df.filter(~is_valid).select("log_file", "reason", "line"),
                batch_label,
            ),
        )

    follow(deduped_df, state, pace, process_batch)
