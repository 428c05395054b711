"""Data quality checks for logs, envelopes, requests and names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    map_entries,
    struct,
    trim,
    when,
)

from postroom.functions.files import safe_name
from postroom.functions.times import micros_between, utc_date
from postroom.operators.compose import is_unreadable, explode_urls
from postroom.operators.envelopes import ENVELOPE_COLUMNS, decode_messages
from postroom.operators.ordered import (
    least_after,
    previous,
    add_running_aggregates,
    total,
)
from postroom.operators.skew import broadcast_or_salted_join, has_hot_key
from postroom.operators.spelling import find_closest_known_words
from postroom.scratch import materialize


def check_log_integrity(frames: DataFrame) -> DataFrame:
    """Count duplicate rows, missing open and close frames, backward clock steps and late rows per relay."""
    unique_frames = frames.groupBy(
        "relay_id", "seq", "ts", "conn_id", "kind", "logged_at"
    ).count()
    aggregates = {
        "ts_before": previous("ts"),
        "soonest_after": least_after("logged_at"),
    }
    with_aggregates = add_running_aggregates(
        unique_frames,
        ["relay_id"],
        ["seq"],
        aggregates,
        skewed=has_hot_key(frames, ["relay_id"]),
    )
    connections = with_aggregates.groupBy("relay_id", "conn_id").agg(
        count("*").alias("frame_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        bool_and(col("kind") != "open").alias("without_open"),
        bool_and(col("kind") != "close").alias("without_close"),
        count_if(col("ts") < col("ts_before")).alias("clock_steps"),
        count_if(col("soonest_after") < col("logged_at")).alias("overtaken"),
        F.max(micros_between("ts", "logged_at")).alias("max_delay_us"),
    )
    return connections.groupBy("relay_id").agg(
        *(F.sum(name).alias(name) for name in ("frame_count", "repeated_rows")),
        count("*").alias("connections"),
        *(count_if(name).alias(name) for name in ("without_open", "without_close")),
        *(F.sum(name).alias(name) for name in ("clock_steps", "overtaken")),
        F.max("max_delay_us").alias("max_delay_us"),
    )


def detect_schema_drift(frames: DataFrame) -> DataFrame:
    """Count top-level keys by JSON type and day, flagging new key/type pairs and unknown keys."""
    envelopes = decode_messages(frames).select(
        "relay_id",
        "seq",
        utc_date("ts").alias("log_date"),
        map_entries("key_types").alias("shape"),
    )
    schema_counts = (
        envelopes.distinct().groupBy("relay_id", "log_date", "shape").count()
    )
    key_counts = schema_counts.select(
        "relay_id", "log_date", "count", inline("shape").alias("key_name", "json_type")
    )
    daily_counts = key_counts.groupBy("log_date", "key_name", "json_type").agg(
        F.sum("count").alias("envelopes"),
        count_distinct("relay_id").alias("relay_count"),
    )
    first_date = F.min("log_date").over(Window.partitionBy("key_name", "json_type"))
    is_known = col("key_name").isin(*ENVELOPE_COLUMNS)
    return daily_counts.withColumns(
        {"is_known": is_known, "is_new": col("log_date") == first_date}
    )


def summarize_file_names(requests: DataFrame) -> DataFrame:
    """Return each distinct path's sanitized file name and the number of paths that share that name."""
    paths = (
        requests.dropna(subset="path")
        .groupBy("path")
        .agg(count_distinct("request_id").alias("uses"))
    )
    sanitized = materialize(paths.withColumn("safe_name", safe_name("path")))
    collisions = sanitized.groupBy("safe_name").agg(count("*").alias("same_name_paths"))
    is_empty = (col("safe_name") == "").alias("is_empty")
    return broadcast_or_salted_join(sanitized, collisions, ["safe_name"]).select(
        "path", "safe_name", is_empty, "uses", "same_name_paths"
    )


def find_unsent_requests(requests: DataFrame, relays: DataFrame) -> DataFrame:
    """Return requests that would not reach any relay, with the first applicable failure reason."""
    unique_requests = requests.select(
        "request_id", "sender", "urls", is_unreadable().alias("is_unreadable")
    ).distinct()
    request_urls = broadcast_or_salted_join(
        explode_urls(unique_requests), relays, ["url"], "left"
    )
    reason = (
        when(bool_or("is_unreadable"), "unreadable_file")
        .when(count("relay_id") == 0, "unknown_relays")
        .when(count_if("reachable") == 0, "unreachable")
    )
    classified = request_urls.groupBy("request_id", "sender").agg(
        reason.alias("reason"),
        count("*").cast("int").alias("entries"),
        count("relay_id").cast("int").alias("known_entries"),
    )
    return classified.dropna(subset="reason")


def find_misaddressed_recipients(frames: DataFrame) -> DataFrame:
    """Return unknown recipients, suggesting a known user within edit distance 1 where one exists.

    Matching ignores case and surrounding spaces. Ties go to the lexicographically smallest name.
    """
    parcel = when(col("is_parcel"), struct("relay_id", "seq", "recipient")).alias(
        "parcel"
    )
    roles = array(
        struct(col("sender").alias("name"), lit(True).alias("is_known")),
        struct(col("parcel.recipient").alias("name"), lit(False).alias("is_known")),
    )
    names = (
        decode_messages(frames)
        .select("sender", parcel)
        .distinct()
        .select(inline(roles))
        .filter(col("name") != "")
        .groupBy("name")
        .agg(
            bool_or("is_known").alias("is_known"),
            count_if(~col("is_known")).alias("parcels"),
        )
    )
    names = materialize(
        add_running_aggregates(
            names.withColumn("all", lit(0)),
            ["all"],
            ["name"],
            {"word_no": total(lit(1))},
        )
    )

    matches = find_closest_known_words(
        names.select("word_no", lower(trim("name")).alias("word"), "is_known")
    )
    known_users = (
        names.filter("is_known")
        .select("word_no", "name")
        .toDF("match_no", "suggestion")
    )
    suggestions = names.filter(~col("is_known")).join(
        broadcast_or_salted_join(matches, known_users, ["match_no"]), "word_no", "left"
    )
    return suggestions.select(
        col("name").alias("recipient"), "parcels", "suggestion", "distance"
    )
