"""Validate shipped JSON log lines against the frame schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from postroom.functions.hints import with_pushdown_barrier
from postroom.functions.json import StrictJson
from postroom.operators.envelopes import FRAME_KEY
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize

FRAME_FIELDS = ("relay_id", "seq", "ts", "conn_id", "client_id", "kind", "raw")
FRAME_KINDS = ("open", "message", "close")

# An ISO 8601 timestamp with a time zone, in extended (all separators) or basic (no separators) format.
ISO_TIME = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
ISO_EXTENDED_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d(:\d\d)+([.,]\d+)?(Z|[+-]\d\d(:\d\d)?)\z"
BASIC_ISO_TIMESTAMP_PATTERN = r"\A\d{8}T[^:]+\z"


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no time zone.

    A plain cast would also accept date-only strings and timestamps without a time zone.
    """
    seconds = lpad(regexp_extract(text, ISO_TIME, 6), 2, "0")
    replacement = concat(lit("$1-$2-$3T$4:$5:"), seconds, lit(".$7"), lit(r"\0$8"))
    is_iso = text.rlike(ISO_TIME) & (
        text.rlike(ISO_EXTENDED_PATTERN) | text.rlike(BASIC_ISO_TIMESTAMP_PATTERN)
    )
    return when(
        is_iso, regexp_replace(text, lit(ISO_TIME), replacement).try_cast("timestamp")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column of a batch or streaming DataFrame and add the frame fields.

    Invalid lines get a rejection ``reason`` and null for every frame field. Unknown keys are
    ignored, and the content of ``raw`` is not validated.
    """
    line, record = col("line"), StrictJson("line")
    fields = {name: record.text(name) for name in FRAME_FIELDS} | {
        "seq": record.integer("seq"),
        "ts": col("ts"),
    }
    checks = {
        "relay_id": record.holds_text("relay_id"),
        "seq": fields["seq"].isNotNull(),
        "ts": fields["ts"].isNotNull(),
        "conn_id": record.holds_text("conn_id"),
        "client_id": record.holds_text("client_id", or_null=True, or_absent=True),
        "kind": record.holds_text("kind") & fields["kind"].isin(*FRAME_KINDS),
        "raw": record.holds_text("raw", or_null=True, or_absent=True),
    }
    parse_error = (
        when(line.isNull() | (trim(line) == ""), "blank")
        .when(record.is_valid(), "not_object")
        .otherwise("invalid_json")
    )
    reason = when(~record.is_object(), parse_error)
    for name, is_valid in checks.items():
        reason = reason.when(~is_valid, f"bad_{name}")

    steps = {
        **record.steps(),
        "_time": with_pushdown_barrier(record.text("ts")),
        "ts": with_pushdown_barrier(iso_instant(col("_time"))),
        "reason": with_pushdown_barrier(reason),
    }
    parsed = lines
    for name, expr in steps.items():
        parsed = parsed.withColumn(name, expr)
    validated_fields = (
        when(isnull("reason"), expr).alias(name) for name, expr in fields.items()
    )
    return parsed.select(*lines.columns, *validated_fields, "reason")


def classify_lines(lines: DataFrame, archive: DataFrame) -> DataFrame:
    """Classify each parsed line as 'rejected', 'known' (already archived), 'repeated' (duplicate) or 'inserted'."""
    valid_lines = lines.filter(isnull("reason"))
    # Log batches are incremental, so filtering on this seq range lets the scan skip most of the archive.
    min_seq, max_seq = valid_lines.agg(F.min("seq"), F.max("seq")).first()
    archived_keys = archive.filter(col("seq").between(min_seq, max_seq)).select(
        *FRAME_KEY, lit(True).alias("is_known")
    )
    frames = (
        valid_lines.groupBy(*FRAME_KEY)
        .agg(F.min("line_id").alias("first_line"))
        .join(archived_keys, FRAME_KEY, "left")
    )
    is_duplicate = col("line_id") > col("first_line")
    status = (
        when(col("is_known"), "known")
        .when(is_duplicate, "repeated")
        .otherwise("inserted")
    )
    classified = broadcast_or_salted_join(
        valid_lines, materialize(frames), FRAME_KEY
    ).select("line_id", status.alias("status"), *FRAME_FIELDS)
    return classified.union(
        lines.dropna(subset="reason").select("line_id", lit("rejected"), *FRAME_FIELDS)
    )
