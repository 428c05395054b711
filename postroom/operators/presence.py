"""Track the user name bound to each connection over time.

An open frame binds the empty name, an identify binds the sender's name, and a close removes the
binding. These three are the binding frames; other messages leave the state unchanged.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from postroom.operators.ordered import (
    following,
    least_after,
    previous,
    suffix_sum,
    add_running_aggregates,
)

CONNECTION_KEY = ["relay_id", "conn_id"]

# Listeners identify every 20 seconds, so a gap longer than this means a missed keep-alive.
KEEP_ALIVE_TIMEOUT = timedelta(seconds=40)


def is_binding_frame() -> Column:
    return col("is_identify") | col("kind").isin("open", "close")


def bound_user_name() -> Column:
    return when(col("kind") == "open", "").when(col("is_identify"), col("sender"))


def track_connection_state(
    decoded: DataFrame, skewed: bool = True, failures: DataFrame | None = None
) -> DataFrame:
    """Deduplicate decoded frames and add the user name each one binds, with its validity range.

    An open or identify binds ``user_name`` until ``to_seq``, the connection's next binding frame, or
    indefinitely if that is null. Duplicates are adjacent in the window order, so dropping them needs
    no extra shuffle. Neither does applying ``failures``: an identify listed there still binds its
    name, but ``is_identify`` is set to false because it gets no reply.
    """
    seq, df, order_by = col("seq"), decoded, ["seq"]
    lookaheads = {
        "_next_seq": least_after(seq),
        "to_seq": least_after(when(is_binding_frame(), seq)),
    }
    state_columns = {"user_name": bound_user_name()}
    if failures is not None:
        failure_markers = failures.select(
            *CONNECTION_KEY, "seq", seq.alias("_failed_seq")
        )
        df = decoded.unionByName(failure_markers, allowMissingColumns=True)
        order_by = ["seq", "_failed_seq"]
        lookaheads |= {
            "_next_seq": least_after(when(isnull("_failed_seq"), seq)),
            "_fails": least_after("_failed_seq"),
        }
        state_columns["is_identify"] = col("is_identify") & ~seq.eqNullSafe(
            col("_fails")
        )
    frames = add_running_aggregates(
        df, CONNECTION_KEY, order_by, lookaheads, skewed=skewed
    ).filter(~seq.eqNullSafe(col("_next_seq")))
    if failures is not None:
        frames = frames.filter(isnull("_failed_seq"))
    return frames.withColumns(state_columns).drop("_next_seq", "_failed_seq", "_fails")


def get_name_changes(frames: DataFrame, skewed: bool = True) -> DataFrame:
    """Return the rows of ``track_connection_state`` where the name changes from ``old_name`` to ``user_name``.

    Either may be null, meaning unbound. ``to_seq`` and ``to_ts`` refer to the next change, and
    ``identifies`` counts the connection's identify frames until then. Skewed input should be materialized.
    """
    is_name_change = ~col("user_name").eqNullSafe(col("_before.user_name"))
    windowed = add_running_aggregates(
        frames.filter(is_binding_frame()).select(
            *CONNECTION_KEY, "seq", "ts", "is_identify", "user_name"
        ),
        CONNECTION_KEY,
        ["seq"],
        {
            "_before": previous(struct("user_name")),
            "_left": suffix_sum(col("is_identify").cast("int")),
        },
        {"_next": following(when(is_name_change, struct("seq", "ts", "_left")))},
        skewed=skewed,
        stored=True,
    )
    return windowed.filter(is_name_change).select(
        *CONNECTION_KEY,
        col("_before.user_name").alias("old_name"),
        "user_name",
        col("seq").alias("from_seq"),
        col("ts").alias("from_ts"),
        col("_next.seq").alias("to_seq"),
        col("_next.ts").alias("to_ts"),
        (col("_left") - coalesce("_next._left", lit(0))).alias("identifies"),
    )


def to_binding_events(changes: DataFrame) -> DataFrame:
    """Unpivot name changes into an 'unbind' event for the old name and a 'bind' event for the new one."""
    names = changes.select(
        "relay_id", "from_seq", "conn_id", "from_ts", "old_name", "user_name"
    )
    id_columns = ["relay_id", "seq", "conn_id", "ts"]
    events = names.toDF(*id_columns, "unbind", "bind").unpivot(
        id_columns, ["unbind", "bind"], "change", "user_name"
    )
    return events.dropna(subset="user_name").select(
        "relay_id", "seq", "change", "conn_id", "user_name", "ts"
    )


def get_open_connections(decoded: DataFrame) -> DataFrame:
    """Return the latest binding frame of each connection still bound to a name at the end of the log."""
    latest_binding = max_by(
        struct(bound_user_name().alias("user_name"), "client_id", "seq", "ts"), "seq"
    )
    connections = (
        decoded.filter(is_binding_frame())
        .groupBy(*CONNECTION_KEY)
        .agg(latest_binding.alias("latest"))
    )
    return connections.select(*CONNECTION_KEY, "latest.*").dropna(subset="user_name")
