"""Jobs that reconstruct the messages clients receive from their captured socket traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, struct, when

from postroom.operators.attachments import (
    FILE_METADATA_COLUMNS,
    decode_files,
    has_file,
    is_valid_file,
)
from postroom.operators.client_output import texts_and_files, without_files
from postroom.operators.deafness import (
    find_stalled_connections,
    is_read_before_stall,
    with_failure_cause,
)
from postroom.operators.inbox import (
    ARRIVAL_KEY,
    CLIENT_CONNECTION_KEY,
    CLIENT_MESSAGE_KEY,
    LISTEN,
    POLL,
    get_accepted_messages,
    decode_client_messages,
    decode_listener_messages,
    get_malformed_receipts,
)
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize
from postroom.sources.inputs import CLIENT_RUNS, RECEIPTS
from postroom.sources.tables import TableStore


def _run_receive_job(
    spark: SparkSession, receipts: str, runs: str, output: str, mode: str
) -> DataFrame:
    messages = decode_client_messages(
        RECEIPTS.read(spark, receipts, output),
        CLIENT_RUNS.read(spark, runs, output),
        [mode],
    )
    inbox = materialize(get_accepted_messages(messages, count_copies=mode == LISTEN))
    tables = TableStore(spark, output)
    client_outputs = texts_and_files(inbox, ARRIVAL_KEY)
    tables.replace(
        inbox=without_files(inbox),
        malformed=get_malformed_receipts(messages),
        **client_outputs,
    )
    return tables["inbox"].read()


def poll(spark: SparkSession, receipts: str, runs: str, output: str) -> DataFrame:
    """Process receipts for one-shot clients: read each connection up to its sentinel and deduplicate by message ID.

    Writes ``inbox``, ``texts``, ``files``, ``bad_files`` and ``malformed``. Returns ``inbox``.
    """
    return _run_receive_job(spark, receipts, runs, output, POLL)


def listen(spark: SparkSession, receipts: str, runs: str, output: str) -> DataFrame:
    """Process receipts for listeners: read all messages from all relays and deduplicate by message ID.

    Writes ``inbox``, ``texts``, ``files``, ``bad_files`` and ``malformed``. Returns ``inbox``.
    """
    return _run_receive_job(spark, receipts, runs, output, LISTEN)


def recover_files(
    spark: SparkSession, receipts: str, runs: str, output: str
) -> DataFrame:
    """Find the next valid copy of each file whose accepted copy was corrupt, whether or not the client read it.

    Writes and returns ``recovered_files``, which includes the content.
    """
    messages = decode_client_messages(
        RECEIPTS.read(spark, receipts, output), CLIENT_RUNS.read(spark, runs, output)
    )
    failure_cols = [*CLIENT_MESSAGE_KEY, "bad_event_no", "fault"]
    corrupt_files = materialize(
        get_accepted_messages(messages)
        .dropna(subset="error")
        .select(*CLIENT_MESSAGE_KEY, "event_no", "error")
        .toDF(*failure_cols)
    )
    copies = broadcast_or_salted_join(
        messages.filter(has_file()).select(*ARRIVAL_KEY, "id", "file", "filename"),
        corrupt_files,
        CLIENT_MESSAGE_KEY,
    )
    valid_copies = decode_files(
        copies.filter(col("event_no") > col("bad_event_no"))
    ).filter(is_valid_file())

    copy_struct = struct(
        "event_no", "relay_id", "safe_name", "byte_count", "content_md5", "content"
    )
    recovered = (
        valid_copies.groupBy(*failure_cols)
        .agg(min_by(copy_struct, "event_no").alias("copy"))
        .select(*failure_cols, "copy.*")
    )
    column_renames = {
        "fault": "error",
        "event_no": "good_event_no",
        "relay_id": "good_relay_id",
    }
    return (
        TableStore(spark, output)["recovered_files"]
        .replace(recovered.withColumnsRenamed(column_renames))
        .read()
    )


def recover_unheard(
    spark: SparkSession, receipts: str, runs: str, output: str
) -> DataFrame:
    """Recover messages that listeners without error handling miss after a poison message stalls their connection.

    Writes ``deaf_connections`` (the poison message and failure cause); the recovered ``texts``, ``files`` and
    ``bad_files``; and ``recovered`` (metadata for the first copy of each missed ID). Returns ``recovered``.
    """
    listener_messages = decode_listener_messages(
        RECEIPTS.read(spark, receipts, output), CLIENT_RUNS.read(spark, runs, output)
    )
    payload_cols = ("line", *FILE_METADATA_COLUMNS, "content", "filename", "file")
    raw = when(col("hazard").isNotNull(), col("raw")).alias("raw")
    messages = materialize(
        with_failure_cause(listener_messages).select(
            *ARRIVAL_KEY, "conn_no", "id", "hazard", raw, *payload_cols
        )
    )
    with_stall_info = broadcast_or_salted_join(
        messages, find_stalled_connections(messages), CLIENT_CONNECTION_KEY, "left"
    )

    by_message = with_stall_info.dropna(subset="id").groupBy(*CLIENT_MESSAGE_KEY)
    missed = by_message.agg(
        F.min("event_no").alias("event_no"),
        bool_or(is_read_before_stall()).alias("heard"),
    ).filter(~col("heard"))
    first_copies = with_stall_info.filter(~is_read_before_stall()).join(
        missed, ["client_id", "event_no"], "left_semi"
    )
    recovered = materialize(
        first_copies.select(
            *ARRIVAL_KEY, "id", "deaf_event_no", "cause", *payload_cols
        ).distinct()
    )
    poison_messages = with_stall_info.filter(col("event_no") == col("deaf_event_no"))
    tables = TableStore(spark, output)
    tables.replace(
        deaf_connections=poison_messages.select(
            *CLIENT_CONNECTION_KEY, "relay_id", "deaf_event_no", "cause", "raw"
        ).distinct(),
        recovered=without_files(recovered),
        **texts_and_files(recovered, ARRIVAL_KEY),
    )
    return tables["recovered"].read()
