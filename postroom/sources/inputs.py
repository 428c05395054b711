"""Input table definitions, with explicit schemas to avoid schema inference."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    exists,
    from_json,
    isnotnull,
    isnull,
    trim,
    when,
)

from postroom.functions.hints import with_pushdown_barrier
from postroom.scratch import materialize
from postroom.sources.tables import STRICT_JSON_OPTIONS, Table

CORRUPT_RECORD_COLUMN = "torn_line"


@dataclass(frozen=True)
class Input:
    """An input table definition. Rows with the same ``key`` are duplicates."""

    name: str
    schema: str
    key: tuple[str, ...]
    holds_json: bool = False

    def path_in(self, data_dir: str) -> str:
        """Return this table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(
        self, spark: SparkSession, path: str, output: str | None = None
    ) -> DataFrame:
        """Read the table from Parquet, or from JSON Lines if the path ends in .json or .jsonl.

        Lines that are corrupt or missing their key are quarantined in ``torn_<name>`` under the job's ``output``
        directory; without ``output``, a corrupt line is an error. A table that holds JSON in only a few
        partitions is repartitioned across all cores, because parsing costs more than the shuffle.
        """
        if output and _infer_format(path) == "json":
            parsed = materialize(self._parse(spark.read.text(path)))
            self.torn_lines(spark, output).append_new(
                parsed.select(CORRUPT_RECORD_COLUMN).dropna().distinct(),
                [CORRUPT_RECORD_COLUMN],
            )
            df = parsed.filter(isnull(CORRUPT_RECORD_COLUMN))
        else:
            df = (
                spark.read.schema(self.schema)
                .options(**STRICT_JSON_OPTIONS)
                .format(_infer_format(path))
                .load(path)
            )
        df = df.select(*(field.split()[0] for field in self.schema.split(",")))
        parallelism = spark.sparkContext.defaultParallelism
        if self.holds_json and 2 * df.rdd.getNumPartitions() < parallelism:
            return df.repartition(parallelism, *self.key)
        return df

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def watch(
        self, spark: SparkSession, folder: str, options: dict[str, int]
    ) -> DataFrame:
        """Read the files that arrive in ``folder`` as a stream.

        JSON input gets an extra ``CORRUPT_RECORD_COLUMN``, holding the raw line if it is corrupt or missing its key.
        """
        reader = spark.readStream.options(**options)
        if _infer_format(folder) == "json":
            return self._parse(reader.text(folder))
        return reader.schema(self.schema).parquet(folder)

    def torn_lines(self, spark: SparkSession, output: str) -> Table:
        """Return the quarantine table for this input's corrupt records."""
        return Table(spark, f"{output}/torn_{self.name}")

    def _parse(self, lines: DataFrame) -> DataFrame:
        record = from_json(
            "value",
            f"{self.schema}, _corrupt_record string",
            STRICT_JSON_OPTIONS | {"mode": "PERMISSIVE"},
        )
        parsed = lines.filter(trim("value") != "").select(
            "value", with_pushdown_barrier(record).alias("row")
        )
        has_null_key = exists(
            array(*(isnull(f"row.{name}") for name in self.key)),
            lambda is_null: is_null,
        )
        corrupt_record = when(
            has_null_key | isnotnull("row._corrupt_record"), col("value")
        )
        return parsed.select("row.*", corrupt_record.alias(CORRUPT_RECORD_COLUMN))


def _infer_format(path: str) -> str:
    return "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


FRAMES = Input(
    "frames",
    "relay_id string, seq bigint, ts timestamp, conn_id string, client_id string, kind string, "
    "raw string, logged_at timestamp",
    ("relay_id", "seq"),
    holds_json=True,
)
LOG_LINES = Input(
    "log_lines",
    "line_id bigint, log_file string, line string",
    ("line_id",),
    holds_json=True,
)
FAILURES = Input(
    "failures",
    "relay_id string, seq bigint, conn_id string",
    ("relay_id", "seq", "conn_id"),
)
RELAYS = Input(
    "relays", "relay_id string, url string, reachable boolean", ("relay_id",)
)
REQUESTS = Input(
    "requests",
    "request_id bigint, sender string, recipient string, text string, path string, content binary, "
    "urls string, queued_at timestamp",
    ("request_id",),
)
CLIENT_RUNS = Input(
    "client_runs",
    "client_id string, run_mode string, user_name string, urls string, started_at timestamp",
    ("client_id",),
)
RECEIPTS = Input(
    "receipts",
    "client_id string, event_no bigint, ts timestamp, relay_id string, conn_no bigint, kind string, raw string",
    ("client_id", "event_no"),
    holds_json=True,
)
SAVED_FILES = Input(
    "saved_files",
    "file_id bigint, client_id string, file_name string, content binary, modified_at timestamp",
    ("file_id",),
)
