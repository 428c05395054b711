"""Replay inbound relay logs to derive routing, buffering and delivery results."""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    octet_length,
    row_number,
    when,
)

from postroom.operators.buffer import CAPACITY, PARCEL_KEY, simulate_shared_buffer
from postroom.operators.envelopes import (
    FRAME_KEY,
    SENTINEL,
    decode,
    get_candidate_parcels,
)
from postroom.operators.presence import CONNECTION_KEY, track_connection_state
from postroom.operators.routing import (
    PARCEL_DETAIL_COLUMNS,
    RECEIVER_DETAIL_COLUMNS,
    join_live_deliveries,
    build_mailbox_timelines,
    get_receiver_intervals,
    get_routed_parcels,
    select_existing_columns,
)
from postroom.operators.skew import (
    SALT,
    SHARD,
    Salter,
    split_by_key_membership,
    repartition_by_key_size,
    has_hot_key,
    salted_join,
    split_by_bloom_filter,
)
from postroom.scratch import materialize
from postroom.session import run_concurrently

WRITE_KEY = ["relay_id", "seq", "conn_id"]
_LIVE_WRITE_KEY = [*PARCEL_KEY, "to_conn_id"]
# Approximate in-memory size of a write row, excluding its payload.
_WRITE_BYTES = 200


def decode_for_routing(frames: DataFrame, *extra_columns: Column) -> DataFrame:
    """Decode raw frames and select the columns needed for routing. Only malformed messages keep their ``raw`` text."""
    envelope_columns = (
        "sender",
        "recipient",
        "id",
        "is_parcel",
        "is_identify",
        "error",
        col("malformed_raw").alias("raw"),
    )
    return decode(frames).select(
        *WRITE_KEY, "ts", "client_id", "kind", *envelope_columns, *extra_columns
    )


@dataclass(eq=False)
class RelayLog:
    """Relay logs and the DataFrames derived from them.

    For each frame, a relay first sends the parcel to every connection identified as its recipient, or
    buffers it if there is none. Then, if the frame has a sender, its connection is bound to that user
    name and drains the parcels buffered for that user.

    ``followed`` is the output of ``track_connection_state`` for ``decoded``. ``texts`` holds the parcel payloads,
    which are not shuffled until ``with_payload`` joins them. ``skewed`` indicates that a relay is too large
    for one task, and ``hot_connection`` that a single connection may be.
    Results are computed on first access and cached.
    """

    followed: DataFrame
    texts: DataFrame | None = None
    capacity: int = CAPACITY
    skewed: bool = True
    of_parcels: Sequence[str] = PARCEL_DETAIL_COLUMNS
    of_receivers: Sequence[str] = RECEIVER_DETAIL_COLUMNS
    decoded: DataFrame | None = None
    hot_connection: bool = True

    @cached_property
    def frames(self) -> DataFrame:
        """Frames with connection state, materialized if skewed because hot key detection and slicing rescan them."""
        return materialize(self.followed) if self.skewed else self.followed

    @classmethod
    def of(cls, frames: DataFrame, capacity: int = CAPACITY) -> "RelayLog":
        """Build a log from raw frames."""
        return cls.of_decoded(decode_for_routing(frames), frames, capacity)

    @classmethod
    def of_decoded(
        cls, decoded: DataFrame, frames: DataFrame, capacity: int = CAPACITY
    ) -> "RelayLog":
        """Build a log from the output of ``decode_for_routing`` and the corresponding raw frames."""
        skewed = has_hot_key(frames, ["relay_id"])
        hot_connection = skewed and has_hot_key(frames, CONNECTION_KEY)
        tracked_frames = track_connection_state(decoded, hot_connection)
        return cls(
            tracked_frames,
            get_candidate_parcels(frames),
            capacity,
            skewed,
            decoded=decoded,
            hot_connection=hot_connection,
        )

    def stored(self) -> "RelayLog":
        """Return this log with its frames materialized, for callers that read both the frames and the results."""
        frames = materialize(self.frames)
        return self if frames is self.followed else replace(self, followed=frames)

    def carrying(
        self, *of_parcels: str, of_receivers: Sequence[str] = ()
    ) -> "RelayLog":
        """Return a copy whose results keep only these detail columns. Spark cannot prune the rest when materializing."""
        return replace(self, of_parcels=of_parcels, of_receivers=of_receivers)

    def for_deliveries(self) -> "RelayLog":
        """Return a copy with only the columns ``deliveries`` needs. Use with ``stored``, as receiver lookups rescan the frames."""
        return self.carrying("ts", "id")

    def despite(self, failures: DataFrame) -> "FailingRelayLog":
        """Return a materialized copy in which all writes fail for each frame and connection listed in ``failures``."""
        failed_writes = failures.select(
            *WRITE_KEY, lit(True).alias("failed")
        ).distinct()
        decoded = self.frames if self.decoded is None else self.decoded
        tracked_frames = materialize(
            track_connection_state(decoded, self.hot_connection, failures)
        )
        field_values = {
            field.name: getattr(self, field.name) for field in fields(RelayLog)
        }
        return FailingRelayLog(
            **field_values | {"followed": tracked_frames, "failed": failed_writes}
        )

    @cached_property
    def _timelines(self) -> DataFrame:
        return materialize(
            build_mailbox_timelines(
                self.frames, self.skewed, self.of_parcels, self.of_receivers
            )
        )

    @cached_property
    def routed(self) -> DataFrame:
        """All parcels with their routing columns; see ``routing.get_routed_parcels``."""
        return get_routed_parcels(self._timelines)

    @cached_property
    def live(self) -> DataFrame:
        """One row per live delivery, with its parcel and receiver interval."""
        return self._live_attempts()

    def _live_attempts(self) -> DataFrame:
        parcels = select_existing_columns(
            get_routed_parcels(self._timelines).filter("is_live"),
            *PARCEL_KEY,
            "ts",
            "recipient",
            "id",
        )
        intervals = get_receiver_intervals(self._timelines)
        if not self.of_receivers:
            intervals = materialize(
                self._with_receiver(
                    intervals, "from_seq", "from_ts", "to_conn_id", "to_client_id"
                )
            )
        return join_live_deliveries(parcels, intervals, self.skewed)

    def _with_receiver(
        self, df: DataFrame, seq_column: str, *aliases: str
    ) -> DataFrame:
        """Join the details of the frame at ``seq_column`` as ``aliases``. Most frames have no match, so prefilter to avoid shuffling them."""
        join_keys = ["relay_id", seq_column]
        receiver_details, _ = split_by_bloom_filter(
            self.frames.select(*FRAME_KEY, *RECEIVER_DETAIL_COLUMNS).toDF(
                *join_keys, *aliases
            ),
            df,
            join_keys,
        )
        return df.join(receiver_details, join_keys)

    @cached_property
    def queued(self) -> DataFrame:
        """Parcels that were not delivered live."""
        return self.routed.filter(~col("is_live"))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Queued parcels with their ``status`` and ``end_seq``."""
        return materialize(
            simulate_shared_buffer(self.queued, self.capacity, self.skewed)
        )

    @cached_property
    def pending(self) -> DataFrame:
        """Parcels that are still buffered after the last frame."""
        pending_parcels = self.outcomes.filter(col("status") == "pending")
        return select_existing_columns(
            pending_parcels, *PARCEL_KEY, "ts", "conn_id", "sender", "recipient", "id"
        )

    @cached_property
    def drained(self) -> DataFrame:
        """Drained parcels, each with the identify frame that drained it."""
        drained_parcels = self.outcomes.filter(col("status") == "drained")
        if self.of_receivers:
            return drained_parcels
        return self._with_receiver(
            drained_parcels, "drain_seq", "drain_ts", "drain_conn_id", "drain_client_id"
        )

    @cached_property
    def fates(self) -> DataFrame:
        """All parcels with their ``status`` and ``end_seq``."""
        return get_live_outcomes(self.routed).unionByName(self.outcomes)

    @cached_property
    def deliveries(self) -> DataFrame:
        """One row per parcel written to a connection, ``via`` 'live' or 'drain', with the frame that triggered it.

        ``ord`` is its position among that frame's writes to that connection. A live parcel comes first
        and is followed by a sentinel, so parcels drained in the same frame are flagged ``after_sentinel``.
        """
        column_names = (*PARCEL_KEY, "id", "via", "seq", "ts", "conn_id", "client_id")
        live_deliveries = self.live.select(
            *PARCEL_KEY,
            "id",
            lit("live"),
            "parcel_seq",
            "ts",
            "to_conn_id",
            "to_client_id",
        )
        live_deliveries = live_deliveries.toDF(*column_names).withColumns(
            {"after_sentinel": lit(False), "ord": lit(1)}
        )
        drain_key = ["relay_id", "drain_seq"]
        drained = self.drained.join(
            self._echoes().toDF(*drain_key).withColumn("echo", lit(True)),
            drain_key,
            "left",
        )
        # Window partitions are bounded: one frame drains at most the buffer's capacity.
        position = row_number().over(
            Window.partitionBy(*drain_key).orderBy("parcel_seq")
        )
        after_sentinel = isnotnull("echo")
        drain_columns = (
            *PARCEL_KEY,
            "id",
            lit("drain"),
            "drain_seq",
            "drain_ts",
            "drain_conn_id",
            "drain_client_id",
        )
        return live_deliveries.union(
            drained.select(
                *drain_columns,
                after_sentinel,
                position + 2 * after_sentinel.cast("int"),
            )
        )

    def _echoes(self) -> DataFrame:
        """Return the keys of identify frames whose parcel loops back because it targets the connection's previous user name."""
        parcels = (
            get_routed_parcels(self._timelines)
            .filter("is_live")
            .select(*PARCEL_KEY, "recipient")
        )
        interval_ends = (
            get_receiver_intervals(self._timelines)
            .select("relay_id", "to_seq", "user_name")
            .toDF(*parcels.columns)
        )
        return parcels.join(interval_ends, parcels.columns, "left_semi").select(
            *PARCEL_KEY
        )

    def sent_and_buffered(self, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all outbound messages, given ``deliveries``, and the pending parcels, both with ``raw`` payloads.

        A sentinel follows each live delivery, and another ends the response to each identify frame. Outbound
        messages are partitioned by relay, ready to be written to one directory per relay.
        """
        parcels = self.frames.filter("is_parcel").withColumnRenamed("seq", "parcel_seq")
        pending_parcels, _ = split_by_key_membership(parcels, self.pending, PARCEL_KEY)
        buffered = self.with_payload(
            pending_parcels.select(
                *PARCEL_KEY, "ts", "conn_id", "sender", "recipient", "id"
            )
        )
        return self._sent(materialize(deliveries)), buffered

    def _sent(self, deliveries: DataFrame) -> DataFrame:
        """Build outbound messages. One shuffle sorts each payload before its deliveries, and a frame's last write before its closing sentinel."""
        is_live = col("via") == "live"
        is_parcel = col("is_parcel")
        salter = Salter(deliveries, PARCEL_KEY, self.skewed)
        # Each delivery gets a second row: its sentinel if it is live, otherwise a placeholder marking its ord as used.
        exploded = salter.spread(deliveries).withColumn(
            "is_parcel", explode(array(lit(True), lit(False)))
        )
        writes = exploded.select(
            *WRITE_KEY,
            (col("ord") + (is_live & ~is_parcel).cast("int")).alias("ord"),
            when(is_parcel, col("via")).when(is_live, "sentinel").alias("via"),
            *(
                when(is_parcel, col(column)).alias(column)
                for column in ("parcel_seq", "id", SALT)
            ),
        )
        identify_sentinels = self.frames.filter("is_identify").select(
            *WRITE_KEY, lit("sentinel").alias("via")
        )
        payloads = salter.copy(
            split_by_bloom_filter(self.texts, deliveries, PARCEL_KEY)[0]
        )
        combined = writes.unionByName(
            identify_sentinels, allowMissingColumns=True
        ).unionByName(payloads, allowMissingColumns=True)

        subkeys = [
            "parcel_seq",
            SALT,
            *(when(isnull("parcel_seq"), col(column)) for column in ("seq", "conn_id")),
        ]
        combined = repartition_by_key_size(
            combined,
            "relay_id",
            subkeys,
            coalesce(octet_length("raw"), lit(0)) + _WRITE_BYTES,
        )
        window = Window.partitionBy("relay_id", SHARD, *subkeys).orderBy(
            isnull("raw"), desc_nulls_last("ord")
        )
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        filled_columns = {
            "ord": coalesce("ord", first("ord").over(running_window) + 1, lit(1)),
            "raw": when(isnull("parcel_seq"), SENTINEL).otherwise(
                first("raw").over(running_window)
            ),
        }
        return (
            combined.withColumns(filled_columns)
            .dropna(subset="via")
            .select(*WRITE_KEY, "ord", "via", "parcel_seq", "id", "raw")
        )

    def with_payload(self, df: DataFrame) -> DataFrame:
        """Join the ``raw`` payload on the parcel key. Deduplicating the frames reuses the join's shuffle."""
        df = materialize(df)
        payloads, _ = split_by_bloom_filter(self.texts, df, PARCEL_KEY)
        return self.with_facts(df, payloads.dropDuplicates(PARCEL_KEY))

    def with_payloads(self, *dfs: DataFrame) -> list[DataFrame]:
        """Run ``with_payload`` on several DataFrames concurrently. Each shuffles only the payloads it references."""
        return run_concurrently(
            self.texts.sparkSession, *(partial(self.with_payload, df) for df in dfs)
        )

    def with_facts(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join ``df`` many-to-one to ``lookup_df`` on the parcel key, salting hot keys if the log is skewed."""
        return (
            salted_join(materialize(df), lookup_df, PARCEL_KEY)
            if self.skewed
            else df.join(lookup_df, PARCEL_KEY)
        )


@dataclass(eq=False)
class FailingRelayLog(RelayLog):
    """A relay log with write failures.

    A parcel is buffered if all its live writes fail. An identify frame whose writes fail only sets its
    connection's user name.
    """

    failed: DataFrame | None = None

    @cached_property
    def _attempts(self) -> DataFrame:
        return materialize(
            self._live_attempts().join(
                self.failed.toDF(*_LIVE_WRITE_KEY, "failed"), _LIVE_WRITE_KEY, "left"
            )
        )

    @cached_property
    def live(self) -> DataFrame:
        return self._attempts.filter(isnull("failed")).drop("failed")

    @cached_property
    def routed(self) -> DataFrame:
        """All parcels with their ``live_writes`` and ``failed_live_writes`` counts."""
        count_exprs = {
            "live_writes": count_if(isnull("failed")),
            "failed_live_writes": count("failed"),
        }
        write_counts = self._attempts.groupBy(*PARCEL_KEY).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        parcels = get_routed_parcels(self._timelines)
        attempted = (
            parcels.filter("is_live")
            .join(write_counts, PARCEL_KEY, "left")
            .fillna(0, list(count_exprs))
        )
        unattempted = parcels.filter(~col("is_live")).withColumns(
            dict.fromkeys(count_exprs, lit(0))
        )
        return materialize(
            attempted.withColumn("is_live", col("live_writes") > 0)
        ).unionByName(unattempted)


def get_live_outcomes(routed: DataFrame) -> DataFrame:
    """Return the parcels that were never buffered, with status 'live' and ``end_seq`` set to ``parcel_seq``."""
    return routed.filter("is_live").withColumns(
        {"status": lit("live"), "end_seq": col("parcel_seq")}
    )
