"""Jobs that write envelopes for the relays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2

from postroom.functions.files import byte_count
from postroom.operators.compose import (
    envelope_struct,
    is_unreadable,
    build_outgoing_copies,
    rejected_requests,
    unpack_envelope,
    with_envelope,
)
from postroom.session import run_concurrently
from postroom.sources.folders import read_files
from postroom.sources.inputs import RELAYS, REQUESTS
from postroom.sources.tables import Table, TableStore


def send_requests(
    spark: SparkSession, requests: str, relays: str, output: str
) -> DataFrame:
    """Write a copy of each queued request's envelope for every reachable relay that it lists.

    Appends to ``envelopes`` and ``rejected_requests``. Existing copies are skipped, so the job can be
    rerun incrementally as the queue grows. Returns the stored copies for this queue's requests.
    """
    queue = REQUESTS.read(spark, requests, output)
    tables = TableStore(spark, output)
    request_key = ["request_id"]
    copies = build_outgoing_copies(
        queue.filter(~is_unreadable()).dropDuplicates(request_key),
        RELAYS.read(spark, relays, output),
    )
    outbox = tables.by_relay("envelopes")
    is_first_run = not outbox.exists()
    run_concurrently(
        spark,
        lambda: outbox.append_new(copies, [*request_key, "url_no"]),
        lambda: tables["rejected_requests"].append_new(
            rejected_requests(queue).distinct(), request_key
        ),
    )
    written = (
        outbox.read()
        if is_first_run
        else outbox.read().join(queue.select(*request_key), request_key, "left_semi")
    )
    return unpack_envelope(written)


def send_folder(
    spark: SparkSession, folder: str, sender: str, recipient: str, output: str
) -> DataFrame:
    """Write one envelope for each file under a folder, including empty and hidden files.

    Each id is derived from the file's path and content, the sender and the recipient, so recipients
    deduplicate files that are resent unchanged. Writes and returns ``envelopes``.
    """
    files = read_files(spark, folder).withColumns(
        {
            "sender": lit(sender),
            "recipient": lit(recipient),
            "text": lit(None).cast("string"),
            "byte_count": byte_count("content"),
        }
    )
    parcels = with_envelope(files, "sender", "recipient", "path", sha2("content", 256))
    outbox = Table(spark, f"{output}/envelopes", file_format="json")
    return unpack_envelope(
        outbox.replace(parcels.select("byte_count", envelope_struct())).read()
    )
