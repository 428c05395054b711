"""Backfill streaming jobs from historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, percentile_approx, size, unix_micros, when

from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import PARQUET_CODEC, materialize, new_scratch_path

BACKFILL_CHUNKS_SETTING = "spark.postroom.backfillInstallments"


def backfill(
    df: DataFrame,
    order_col: Column,
    job: Callable[..., None],
    file_format: str = "parquet",
) -> dict[str, str]:
    """Run a streaming job over a DataFrame in chunks, ordered by the integer column ``order_col``.

    The job runs to completion on each chunk, so a long backfill checkpoints its progress and
    micro-batches stay in order. Returns the paths of the new ``output`` and ``state`` directories.
    """
    boundaries = _compute_chunk_boundaries(df, order_col)
    chunks = []
    for lower, upper in zip([None, *boundaries], [*boundaries, None]):
        chunk_df = df if lower is None else df.filter(order_col > lower)
        chunks.append(
            chunk_df if upper is None else chunk_df.filter(order_col <= upper)
        )
    return _process_chunks(chunks, job, file_format)


def backfill_by_event_time(
    frames_df: DataFrame, job: Callable[..., None]
) -> dict[str, str]:
    """Like ``backfill``, but chunk frames by each relay's running maximum of ``ts`` in ``seq`` order.

    The running maximum crosses a chunk boundary at the relay's first frame whose ``ts`` exceeds it,
    so the log does not need to be sorted.
    """
    event_time = unix_micros("ts")
    seq = col("seq")
    boundaries = _compute_chunk_boundaries(frames_df, event_time)
    start_seqs = array(
        *(F.min(when(event_time > boundary, seq)) for boundary in boundaries)
    ).cast("array<bigint>")
    joined_df = broadcast_or_salted_join(
        frames_df,
        materialize(frames_df.groupBy("relay_id").agg(start_seqs.alias("_firsts"))),
        ["relay_id"],
    )
    chunk_index = size(F.filter("_firsts", lambda start_seq: start_seq <= seq))
    return _process_chunks(
        [
            joined_df.filter(chunk_index == i).drop("_firsts")
            for i in range(len(boundaries) + 1)
        ],
        job,
        "parquet",
    )


def _compute_chunk_boundaries(df: DataFrame, order_col: Column) -> list[int]:
    num_chunks = int(df.sparkSession.conf.get(BACKFILL_CHUNKS_SETTING, "2"))
    probabilities = [i / num_chunks for i in range(1, num_chunks + 1)]
    quantiles = df.agg(percentile_approx(order_col, probabilities)).first()[0] or []
    return sorted(set(quantiles[:-1]))


def _process_chunks(
    chunks: list[DataFrame], job: Callable[..., None], file_format: str
) -> dict[str, str]:
    spark = chunks[0].sparkSession
    root = new_scratch_path(spark, "backfill")
    source = f"{root}/source"
    job_paths = {"output": f"{root}/output", "state": f"{root}/state"}
    options = {"compression": PARQUET_CODEC} if file_format == "parquet" else {}
    for chunk_df in chunks:
        chunk_df.write.mode("append").format(file_format).save(source, **options)
        job(spark, source=source, **job_paths)
    return job_paths
