"""Reports based on client-side socket events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from postroom.functions.times import micros_between
from postroom.operators.compose import explode_urls
from postroom.operators.inbox import (
    CLIENT_MESSAGE_KEY,
    LISTEN,
    POLL,
    decode_client_messages,
    get_first_copies,
    filter_by_run_mode,
)
from postroom.operators.ordered import (
    following,
    previous,
    suffix_sum,
    add_running_aggregates,
    total,
)
from postroom.operators.skew import broadcast_or_salted_join
from postroom.scratch import materialize

SUBSCRIPTION_KEY = ["client_id", "relay_id"]


def _select_events(receipts: DataFrame, *kinds: str) -> DataFrame:
    return (
        receipts.filter(col("kind").isin(*kinds))
        .select(*SUBSCRIPTION_KEY, "event_no", "ts", "kind")
        .distinct()
    )


def get_subscriptions(
    runs: DataFrame, relays: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Report whether each listener ever connected to each of its configured relay URLs."""
    attempts = _select_events(receipts, "open", "refused").groupBy(*SUBSCRIPTION_KEY)
    attempts = attempts.agg(
        count_if(col("kind") == "open").alias("opens"),
        count_if(col("kind") == "refused").alias("refusals"),
    )
    listener_urls = explode_urls(
        runs.filter(col("run_mode") == LISTEN).select("client_id", "urls")
    )
    state = (
        when(col("relay_id").isNull(), "unknown_url")
        .when(col("opens") > 0, "connected")
        .when(col("refusals") > 0, "refused")
        .otherwise("silent")
    )
    subscriptions = broadcast_or_salted_join(
        listener_urls, relays.select("url", "relay_id"), ["url"], "left"
    ).join(attempts, SUBSCRIPTION_KEY, "left")
    return subscriptions.fillna(0).select(
        "client_id",
        "url_no",
        "url",
        "relay_id",
        "opens",
        "refusals",
        state.alias("state"),
    )


def find_outages(receipts: DataFrame) -> DataFrame:
    """Find relay outages, defined as runs of consecutive refused connection attempts across all clients."""
    is_refusal = col("kind") == "refused"
    attempts = add_running_aggregates(
        _select_events(receipts, "open", "refused"),
        ["relay_id"],
        ["ts", "client_id", "event_no"],
        {
            "was_down": previous(is_refusal),
            "recovered_at": following(when(~is_refusal, col("ts"))),
        },
        {
            "outage_no": total(
                (is_refusal & ~col("was_down").eqNullSafe(True)).cast("int")
            )
        },
    )
    return (
        attempts.filter(is_refusal)
        .groupBy("relay_id", "outage_no")
        .agg(
            F.min("ts").alias("first_refused"),
            F.max("ts").alias("last_refused"),
            count("*").alias("refusals"),
            count_distinct("client_id").alias("client_count"),
            F.max("recovered_at").alias("recovered_at"),
        )
    )


def compute_reconnect_gaps(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the time to reconnect and the number of refused attempts after each listener disconnect."""
    kind = col("kind")
    events = add_running_aggregates(
        _select_events(
            filter_by_run_mode(receipts, runs, LISTEN), "open", "refused", "close"
        ),
        SUBSCRIPTION_KEY,
        ["event_no"],
        {"refusals_left": suffix_sum((kind == "refused").cast("int"))},
        {
            "reopen": following(
                when(kind == "open", struct("event_no", "ts", "refusals_left"))
            )
        },
    )
    return events.filter(kind == "close").select(
        "client_id",
        "event_no",
        "relay_id",
        col("reopen.event_no").alias("reopen_event_no"),
        micros_between("ts", "reopen.ts").alias("gap_us"),
        (col("refusals_left") - coalesce("reopen.refusals_left", lit(0))).alias(
            "refusals"
        ),
    )


def find_unread_parcels(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Find parcels that polling clients leave unread after a sentinel, and flag whether they read another copy."""
    detail_cols = ("client_id", "event_no", "relay_id", "sender", "id", "stop_event_no")
    messages = decode_client_messages(receipts, runs, [POLL], payloads=False)
    messages = materialize(
        messages.select(*detail_cols, "is_parcel", "is_read").distinct()
    )
    read_keys = (
        messages.filter("is_read")
        .select(*CLIENT_MESSAGE_KEY, lit(True).alias("recovered"))
        .dropna()
        .distinct()
    )
    unread = messages.filter(col("is_parcel") & ~col("is_read"))
    return (
        broadcast_or_salted_join(unread, read_keys, CLIENT_MESSAGE_KEY, "left")
        .select(*detail_cols, "recovered")
        .fillna({"recovered": False})
    )


def find_duplicate_deliveries(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Find messages delivered to a user through multiple clients, since ids are only deduplicated per client."""
    read_messages = decode_client_messages(receipts, runs, payloads=False).filter(
        "is_read"
    )
    first_copies = get_first_copies(read_messages, ["event_no"], "relay_id", "ts")
    by_user_message = broadcast_or_salted_join(
        first_copies, runs.select("client_id", "user_name").dropna(), ["client_id"]
    ).groupBy("user_name", "id")
    delivery_stats = by_user_message.agg(
        count("*").alias("client_count"),
        count_distinct("relay_id").alias("relay_count"),
        F.min("ts").alias("first_at"),
        F.max("ts").alias("last_at"),
        F.min(struct("ts", "client_id"))["client_id"].alias("first_client_id"),
    )
    return delivery_stats.filter(col("client_count") > 1)


def compare_relay_arrivals(receipts: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute how often each relay's copy reaches a listener first, and its lag behind the first copy otherwise."""
    parcels = (
        decode_client_messages(receipts, runs, [LISTEN], payloads=False)
        .filter("is_parcel")
        .dropna(subset="id")
    )
    arrivals = parcels.groupBy(*CLIENT_MESSAGE_KEY, "relay_id").agg(
        F.min("event_no").alias("event_no"), min_by("ts", "event_no").alias("ts")
    )
    # Each window partition has at most one row per relay.
    message_window = Window.partitionBy(*CLIENT_MESSAGE_KEY)
    is_first = col("event_no") == F.min("event_no").over(message_window)
    lag = when(
        ~is_first, micros_between(min_by("ts", "event_no").over(message_window), "ts")
    )
    comparisons = arrivals.withColumns(
        {"won": is_first, "lag": lag, "field": count("*").over(message_window)}
    )
    return (
        comparisons.filter(col("field") > 1)
        .groupBy("relay_id")
        .agg(
            count("*").alias("races"),
            count_if("won").alias("wins"),
            (count_if("won") / count("*")).alias("win_share"),
            avg("lag").alias("mean_lag_us"),
            F.max("lag").alias("max_lag_us"),
        )
    )
