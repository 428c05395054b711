"""Jobs that maintain client download folders, where a received file overwrites any file of the same name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    sha2,
    struct,
    when,
)

from postroom.functions.files import byte_count
from postroom.functions.times import utc_date
from postroom.operators.attachments import bad_files, is_valid_file
from postroom.operators.inbox import (
    ARRIVAL_KEY,
    get_accepted_messages,
    decode_client_messages,
)
from postroom.operators.ordered import (
    following,
    previous,
    add_running_aggregates,
    total,
)
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize
from postroom.session import run_concurrently
from postroom.sources.inputs import CLIENT_RUNS, RECEIPTS, SAVED_FILES
from postroom.sources.ledgers import MergeOnReadTable
from postroom.sources.tables import Table

FILE_KEY = ["client_id", "file_name"]
UNKNOWN_RUN_DATE = "unknown"


class DownloadFolders:
    """A merge-on-read table with the current content of each client's files.

    The table is partitioned by client start date. A folder changes only while its client is running, so an
    upsert looks up file names in a few recent partitions and writes content only for the incoming files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, split_by=("started", col("started_on")))
        self._ledger = MergeOnReadTable(
            self.table, [*FILE_KEY, "started_on"], payload=["content"]
        )

    def start_with(self, saved_files: DataFrame, runs: DataFrame) -> None:
        """Seed a new table with previously saved files. Does nothing if the table already exists."""
        if not self.table.exists():
            defaults = {
                "id": lit(None).cast("string"),
                "event_no": lit(None).cast("bigint"),
                "writes": lit(0).cast("bigint"),
                "was_saved": lit(True),
            }
            files = _with_start_date(
                saved_files.select(*FILE_KEY, "content").withColumns(defaults), runs
            )
            self._ledger.change(None, _with_file_metadata(files))

    def apply(
        self, inbox: DataFrame, runs: DataFrame, keep_history: bool = True
    ) -> None:
        """Upsert valid files from materialized, decoded parcels, skipping events up to each file's last applied write.

        If ``keep_history`` is false, partitions with a replaced file are compacted to one row per file.
        """
        files = _with_start_date(received_files(inbox), runs)
        replaced = None
        if self.table.exists():
            entries = self.table.read(self.table.parts_of(files) | {UNKNOWN_RUN_DATE})
            matched = broadcast_or_salted_join(
                entries,
                materialize(files.select(*FILE_KEY).distinct()),
                FILE_KEY,
                "left_semi",
            )
            existing = materialize(self._ledger.current(matched))
            previous_state = existing.select(
                *FILE_KEY, col("event_no").alias("applied"), "writes", "was_saved"
            )
            is_new = isnull("applied") | (col("event_no") > col("applied"))
            files = broadcast_or_salted_join(
                files, previous_state, FILE_KEY, "left"
            ).filter(is_new)
            if files.isEmpty():
                return
            replaced = existing.join(
                files.select(*FILE_KEY).distinct(), FILE_KEY, "left_semi"
            )
        else:
            files = files.withColumns({"writes": lit(0), "was_saved": lit(False)})
        latest = files.groupBy(*FILE_KEY, "started_on").agg(
            max_by(struct("content", "id", "event_no"), "event_no").alias("latest"),
            (count("*") + coalesce(F.max("writes"), lit(0))).alias("writes"),
            coalesce(F.max("was_saved"), lit(False)).alias("was_saved"),
        )
        upserts = _with_file_metadata(
            latest.select(*FILE_KEY, "latest.*", "writes", "was_saved", "started_on")
        )
        self._ledger.change(replaced, upserts)
        if replaced is not None and not keep_history:
            self._ledger.drop_history(self.table.parts_of(replaced))

    def listing(self) -> DataFrame:
        """List each file with its size, checksum and action: 'kept', 'inserted' or 'replaced'."""
        action = (
            when(col("writes") == 0, "kept")
            .when(col("was_saved"), "replaced")
            .otherwise("inserted")
        )
        return self._ledger.read().withColumn("action", action)


def _with_file_metadata(files: DataFrame) -> DataFrame:
    return files.withColumns(
        {"byte_count": byte_count("content"), "content_md5": md5("content")}
    )


def _with_start_date(files: DataFrame, runs: DataFrame) -> DataFrame:
    start_dates = runs.select(
        "client_id", utc_date("started_at").cast("string").alias("started_on")
    )
    return broadcast_or_salted_join(files, start_dates, ["client_id"], "left").fillna(
        {"started_on": UNKNOWN_RUN_DATE}
    )


def received_files(inbox: DataFrame) -> DataFrame:
    """Extract the valid files that clients write to their folders from decoded parcels."""
    files = inbox.filter(is_valid_file()).withColumnRenamed("safe_name", "file_name")
    return files.select(*FILE_KEY, "id", "event_no", "content")


def _load_inbox(
    spark: SparkSession, receipts: str, runs: str, output: str
) -> DataFrame:
    return get_accepted_messages(
        decode_client_messages(
            RECEIPTS.read(spark, receipts, output),
            CLIENT_RUNS.read(spark, runs, output),
        )
    )


def update_folders(
    spark: SparkSession, saved_files: str, receipts: str, runs: str, output: str
) -> DataFrame:
    """Upsert the files that clients accept into their download folders.

    Writes ``folders`` (one row per file, including content) and ``bad_files``. Reprocessing
    receipts is idempotent. Returns the listing of all folders.
    """
    folders = DownloadFolders(spark, f"{output}/folders")
    client_runs = CLIENT_RUNS.read(spark, runs, output)
    inbox, _ = run_concurrently(
        spark,
        lambda: materialize(
            _load_inbox(spark, receipts, runs, output)
            .filter(col("safe_name").isNotNull())
            .drop("line")
        ),
        lambda: folders.start_with(
            SAVED_FILES.read(spark, saved_files, output), client_runs
        ),
    )
    run_concurrently(
        spark,
        lambda: folders.apply(inbox, client_runs, keep_history=False),
        lambda: Table(spark, f"{output}/bad_files").append_new(
            bad_files(inbox, ARRIVAL_KEY), ["client_id", "event_no"]
        ),
    )
    return folders.listing()


def keep_versions(
    spark: SparkSession, saved_files: str, receipts: str, runs: str, output: str
) -> DataFrame:
    """Build the version history (SCD Type 2) of each downloaded file so overwritten content can be recovered.

    A write creates a new version only if it changes the content. Writes and returns
    ``file_versions``, which includes the content.
    """
    existing_files = SAVED_FILES.read(spark, saved_files, output).select(
        *FILE_KEY, "content"
    )
    writes = received_files(_load_inbox(spark, receipts, runs, output)).unionByName(
        existing_files, allowMissingColumns=True
    )
    writes = materialize(
        writes.withColumns(
            {"digest": sha2("content", 256), "write": monotonically_increasing_id()}
        )
    )
    is_changed = ~col("digest").eqNullSafe(col("digest_before"))
    # Previously saved files have a null event_no, so they sort first.
    versioned_writes = add_running_aggregates(
        writes.drop("content"),
        FILE_KEY,
        ["event_no"],
        {"digest_before": previous("digest")},
        {
            "version_no": total(is_changed.cast("int")),
            "to_event_no": following(when(is_changed, col("event_no"))),
        },
        stored=True,
    )
    with_content = writes.select("write", "content").join(
        versioned_writes.filter(is_changed).hint("shuffle_hash"), "write"
    )
    validity_cols = col("event_no").alias("from_event_no"), "to_event_no"
    versions = _with_file_metadata(with_content).select(
        *FILE_KEY,
        col("version_no").cast("int"),
        "id",
        *validity_cols,
        "byte_count",
        "content_md5",
        "content",
    )
    return Table(spark, f"{output}/file_versions").replace(versions).read()
