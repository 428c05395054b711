"""Jobs that load, decode and index the relay logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    current_timestamp,
    explode,
    lit,
    map_keys,
    sha2,
    sort_array,
    when,
)

from postroom.operators.attachments import (
    FILE_METADATA_COLUMNS,
    bad_files,
    is_valid_file,
    get_relayed_files,
)
from postroom.operators.buffer import PARCEL_KEY
from postroom.operators.envelopes import (
    FRAME_KEY,
    decode,
    decode_messages,
    get_malformed_frames,
)
from postroom.operators.log_lines import FRAME_FIELDS, classify_lines, parse_lines
from postroom.operators.relay import RelayLog
from postroom.scratch import materialize
from postroom.session import run_concurrently
from postroom.sources.inputs import FRAMES, LOG_LINES
from postroom.sources.tables import TableStore


def ingest_lines(
    spark: SparkSession, log_lines: str, frames: str, output: str
) -> DataFrame:
    """Validate a batch of JSON log lines and merge its new frames into the archive.

    A new archive is seeded from ``frames``. Writes ``archive``, ``rejected_lines`` and
    ``last_shipment`` (the status of each line). Returns ``last_shipment``.
    """
    tables = TableStore(spark, output)
    archive = tables.by_date("archive", "ts")
    lines, _ = run_concurrently(
        spark,
        lambda: materialize(parse_lines(LOG_LINES.read(spark, log_lines, output))),
        lambda: archive.append(
            FRAMES.read(spark, frames, output).distinct(), label="start"
        ),
    )
    classified_lines = (
        tables["last_shipment"].replace(classify_lines(lines, archive.read())).read()
    )

    inserted = classified_lines.filter(col("status") == "inserted").select(
        *FRAME_FIELDS
    )
    rejected = lines.dropna(subset="reason").select(
        "log_file", "line_id", "reason", "line"
    )
    run_concurrently(
        spark,
        lambda: archive.append(inserted.withColumn("logged_at", current_timestamp())),
        lambda: tables["rejected_lines"].append_new(rejected, ["log_file", "line_id"]),
    )
    return classified_lines


def decode_log(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Deduplicate frames and decode their envelopes into typed columns, keeping ``raw`` for unknown keys.

    Writes and returns ``decoded``. Reports can read it instead of the raw frames to skip parsing.
    """
    decoded = decode(FRAMES.read(spark, frames, output).distinct())
    with_key_names = decoded.withColumn("key_names", sort_array(map_keys("key_types")))
    return TableStore(spark, output)["decoded"].replace(with_key_names).read()


def quarantine_malformed(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Quarantine malformed messages with their error reasons. Writes and returns ``malformed``."""
    malformed = get_malformed_frames(
        decode_messages(FRAMES.read(spark, frames, output))
    ).distinct()
    return TableStore(spark, output)["malformed"].replace(malformed).read()


def write_audit_trail(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Record relay events: 'opened', 'received', 'malformed', 'bound', 'sent_live' and 'closed'.

    Writes and returns ``audit``.
    """
    log = RelayLog.of(FRAMES.read(spark, frames, output)).stored()
    kind = col("kind")
    events = array(
        when(kind == "open", "opened")
        .when(kind == "message", "received")
        .when(kind == "close", "closed"),
        when(col("error").isNotNull(), "malformed").when(col("is_identify"), "bound"),
    )
    user_name = when(col("event") == "bound", col("sender")).alias("user_name")
    frame_events = log.frames.withColumn("event", explode(events)).dropna(
        subset="event"
    )
    sent_events = log.live.select(
        *PARCEL_KEY, lit("sent_live"), "to_conn_id", "ts", "recipient"
    )
    audit_trail = frame_events.select(
        *FRAME_KEY, "event", "conn_id", "ts", user_name
    ).union(sent_events)
    return TableStore(spark, output)["audit"].replace(audit_trail).read()


def extract_files(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Decode every file that passed through the relays.

    Writes ``files`` (including content), ``bad_files`` and ``attachments`` (metadata for both valid
    and invalid files). Returns ``attachments``.
    """
    files = materialize(get_relayed_files(FRAMES.read(spark, frames, output)))
    tables = TableStore(spark, output)
    tables.replace(
        attachments=files.select(*PARCEL_KEY, "id", *FILE_METADATA_COLUMNS),
        files=files.filter(is_valid_file()).select(
            *PARCEL_KEY, "id", "safe_name", "content"
        ),
        bad_files=bad_files(files, PARCEL_KEY),
    )
    return tables["attachments"].read()


def store_files_once(spark: SparkSession, frames: str, output: str) -> DataFrame:
    """Deduplicate file contents and store them keyed by SHA-256.

    Writes ``contents`` (the file bytes), ``content_index`` (maps parcels to content hashes) and
    ``savings`` (usage statistics per hash). Returns ``savings``.
    """
    valid_files = get_relayed_files(FRAMES.read(spark, frames, output), "ts").filter(
        is_valid_file()
    )
    digest = sha2("content", 256).alias("content_sha256")
    files = materialize(
        valid_files.select(
            *PARCEL_KEY, "id", "ts", "safe_name", "byte_count", "content", digest
        )
    )
    savings = files.groupBy("content_sha256", "byte_count").agg(
        count("*").alias("copies"),
        count_distinct("id").alias("id_count"),
        count_distinct("safe_name").alias("name_count"),
        F.min("ts").alias("first_seen"),
        (col("byte_count") * (count("*") - 1)).alias("bytes_saved"),
    )
    tables = TableStore(spark, output)
    tables.replace(
        contents=files.select("content_sha256", "content").dropDuplicates(
            ["content_sha256"]
        ),
        content_index=files.select(*PARCEL_KEY, "content_sha256"),
        savings=savings,
    )
    return tables["savings"].read()
