"""Reference implementations for frame decoding, log ingestion, connection tracking and traffic metrics."""

import hashlib
from bisect import bisect_right
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from types import SimpleNamespace

from tests.brute_force.messages import (
    KEYS,
    copies_by_id,
    count,
    count_distinct,
    frames,
    group_rows,
    parcels,
    sum_raw_bytes,
    parse_strict_json,
)
from tests.brute_force.relays import cuts, get_name_after_frame, overtaken, run
from tests.rows import HOUR, MINUTE, SECOND, timestamp_to_date, read_table

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def expect_decode_frames(folder):
    for f in frames(folder):
        body_keys = None if f.body is None else tuple(sorted(f.body))
        is_sentinel = f.kind == "message" and f.raw == "{}"
        yield (
            f.relay_id,
            f.seq,
            f.kind,
            *(getattr(f, key) for key in KEYS),
            body_keys,
            f.is_parcel,
            f.is_identify,
            is_sentinel,
            f.error,
        )


def expect_quarantine_frames(folder):
    return (
        (f.relay_id, f.seq, f.conn_id, f.ts, f.error, f.raw)
        for f in frames(folder)
        if f.error
    )


def expect_extract_attachments(folder):
    return (
        (p.relay_id, p.seq, p.id, *p.file_facts)
        for p in parcels(folder)
        if p.safe_name is not None
    )


def expect_attachment_store(folder):
    for content, copies in group_rows(
        (p for p in parcels(folder) if p.content is not None), "content"
    ).items():
        counts = (
            len(copies),
            count_distinct(copies, "id"),
            count_distinct(copies, "safe_name"),
        )
        yield (
            hashlib.sha256(content).hexdigest(),
            len(content),
            *counts,
            min(p.ts for p in copies),
            len(content) * (len(copies) - 1),
        )


def expect_envelope_key_drift(folder):
    occurrences = (
        (timestamp_to_date(f.ts), key, JSON_TYPES.get(type(value), "null"), f.relay_id)
        for f in frames(folder)
        for key, value in (f.body or {}).items()
    )
    daily_groups = group_rows(occurrences, lambda occurrence: occurrence[:3])
    for key, daily_occurrences in daily_groups.items():
        is_new = not any(
            other_key[1:] == key[1:] and other_key < key for other_key in daily_groups
        )
        yield *key, len(daily_occurrences), len(set(daily_occurrences)), key[
            1
        ] in KEYS, is_new


def parse_log_line(line):
    try:
        fields = parse_strict_json(line)
        ts = datetime.fromisoformat(fields["ts"]) - datetime(
            1970, 1, 1, tzinfo=timezone.utc
        )
        frame = tuple(
            map(fields.get, ("relay_id", "seq", "conn_id", "client_id", "kind", "raw"))
        )
    except (ValueError, TypeError, KeyError):
        return None
    relay_id, seq, conn_id, client_id, kind, raw = frame
    has_valid_strings = all(
        isinstance(value, str) for value in (relay_id, conn_id)
    ) and all(isinstance(value, str | None) for value in (client_id, raw))
    if (
        has_valid_strings
        and type(seq) is int
        and -(2**63) <= seq < 2**63
        and kind in ("open", "message", "close")
    ):
        return relay_id, seq, ts // timedelta(microseconds=1), *frame[2:]
    return None


def expect_log_ingest_job(folder):
    statuses = {(frame.relay_id, frame.seq): "known" for frame in frames(folder)}
    for row in sorted(read_table(folder, "log_lines"), key=lambda row: row.line_id):
        if frame := parse_log_line(row.line):
            yield row.line_id, statuses.get(frame[:2], "inserted"), *frame
            statuses.setdefault(frame[:2], "repeated")
        else:
            yield row.line_id, "rejected", *[None] * 7


def expect_stream_log_ingest(folder):
    return {parse_log_line(row.line) for row in read_table(folder, "log_lines")} - {
        None
    }


def expect_log_integrity_report(folder):
    row_counts = Counter(row.relay_id for row in read_table(folder, "frames"))
    for relay_id, relay_frames in group_rows(frames(folder), "relay_id").items():
        kinds_per_conn = [
            {frame.kind for frame in conn_frames}
            for conn_frames in group_rows(relay_frames, "conn_id").values()
        ]
        missing_counts = [
            sum(kind not in conn_kinds for conn_kinds in kinds_per_conn)
            for kind in ("open", "close")
        ]
        clock_regressions = sum(
            curr.ts < prev.ts for prev, curr in pairwise(relay_frames)
        )
        yield (
            relay_id,
            len(relay_frames),
            row_counts[relay_id] - len(relay_frames),
            len(kinds_per_conn),
            *missing_counts,
            clock_regressions,
            len(overtaken(relay_frames)),
            max(f.logged_at - f.ts for f in relay_frames),
        )


def connections(folder):
    return group_rows(frames(folder), "relay_id", "conn_id")


def spans(folder):
    intervals = []
    for conn_frames in connections(folder).values():
        span = SimpleNamespace(name=None, identifies=0)
        for frame in conn_frames:
            if (name := get_name_after_frame(frame, span.name)) != span.name:
                span.end = frame
                span = SimpleNamespace(
                    name=name,
                    old_name=span.name,
                    start=frame,
                    end=None,
                    identifies=0,
                    log=conn_frames,
                )
                intervals.append(span)
            span.identifies += frame.is_identify
    return [span for span in intervals if span.name is not None]


def expect_presence_intervals(folder):
    for s in spans(folder):
        yield (
            s.start.relay_id,
            s.start.seq,
            s.start.conn_id,
            s.name,
            s.end and s.end.seq,
            s.start.ts,
            s.end and s.end.ts,
            s.identifies,
        )


def expect_stream_presence(folder):
    for s in spans(folder):
        yield from (
            (f.relay_id, f.seq, change, f.conn_id, s.name, f.ts)
            for change, f in (("bind", s.start), ("unbind", s.end))
            if f
        )


def expect_connection_registry(folder):
    cutoff_seqs = cuts(folder)
    for key, conn_frames in connections(folder).items():
        presence_events = [
            f
            for f in conn_frames
            if key[0] in cutoff_seqs
            and f.seq <= cutoff_seqs[key[0]]
            and (f.is_identify or f.kind != "message")
        ]
        if presence_events and (latest := presence_events[-1]).kind != "close":
            yield *key, latest.sender or "", latest.client_id, latest.seq, latest.ts


def expect_connection_sessions(folder):
    for key, conn_frames in connections(folder).items():
        opened_at = next((f.ts for f in conn_frames if f.kind == "open"), None)
        closed_at = next(
            (f.ts for f in reversed(conn_frames) if f.kind == "close"), None
        )
        predicates = (
            lambda f: f.kind == "message",
            "is_parcel",
            lambda f: f.is_identify and not f.is_parcel,
            "error",
        )
        last_user = next(
            (f.sender for f in reversed(conn_frames) if f.is_identify), None
        )
        yield (
            *key,
            opened_at,
            closed_at,
            opened_at and closed_at and closed_at - opened_at,
            *(count(conn_frames, predicate) for predicate in predicates),
            sum_raw_bytes(conn_frames),
            last_user,
        )


def expect_user_online_time(folder):
    for name, user_spans in group_rows(
        (span for span in spans(folder) if span.name), "name"
    ).items():
        periods = []
        for start, end in sorted(
            (s.start.ts, s.end.ts if s.end else max(f.ts for f in s.log))
            for s in user_spans
        ):
            if end > start and periods and start <= periods[-1][1]:
                periods[-1][1] = max(periods[-1][1], end)
            elif end > start:
                periods.append([start, end])
        if durations := [end - start for start, end in periods]:
            yield name, len(periods), sum(durations), max(durations), periods[0][
                0
            ], periods[-1][1]


def expect_peak_connections(folder):
    for relay_id, relay_frames in group_rows(frames(folder), "relay_id").items():
        names_by_conn, snapshots = {}, []
        for frame in relay_frames:
            if (
                name := get_name_after_frame(
                    frame, names_by_conn.pop(frame.conn_id, None)
                )
            ) is not None:
                names_by_conn[frame.conn_id] = name
            snapshots.append(
                SimpleNamespace(
                    day=timestamp_to_date(frame.ts),
                    seq=frame.seq,
                    open=len(names_by_conn),
                    users=len(set(names_by_conn.values()) - {""}),
                )
            )
        for day, daily_snapshots in group_rows(snapshots, "day").items():
            peak = max(daily_snapshots, key=lambda snapshot: snapshot.open)
            yield relay_id, day, peak.open, peak.seq, max(
                snapshot.users for snapshot in daily_snapshots
            )


def expect_keep_alive_stalls(folder):
    for conn_frames in connections(folder).values():
        for prev, curr in pairwise(
            frame
            for frame in conn_frames
            if frame.is_identify or frame.kind != "message"
        ):
            if (
                curr.is_identify
                and curr.sender == prev.sender
                and curr.ts - prev.ts > 40 * SECOND
            ):
                yield curr.relay_id, prev.seq, curr.conn_id, curr.sender, curr.seq, curr.ts - prev.ts


def expect_name_takeovers(folder):
    deliveries = group_rows(run(folder).sent, "cause.relay_id", "to.conn_id", "via")
    for s in spans(folder):
        if s.name and s.old_name:
            relay_id, seq, conn_id = s.start.relay_id, s.start.seq, s.start.conn_id
            drained_count = sum(
                d.cause.seq == seq for d in deliveries[relay_id, conn_id, "drain"]
            )
            live_count = sum(
                seq < d.cause.seq and (not s.end or d.cause.seq <= s.end.seq)
                for d in deliveries[relay_id, conn_id, "live"]
            )
            yield relay_id, seq, conn_id, s.old_name, s.name, drained_count, live_count


def expect_heartbeat_sessions(folder):
    for key, heartbeats in group_rows(
        (frame for frame in frames(folder) if frame.is_identify), "relay_id", "sender"
    ).items():
        sessions = []
        for heartbeat in sorted(heartbeats, key=lambda frame: frame.ts):
            if not sessions or heartbeat.ts - sessions[-1][-1].ts > 40 * SECOND:
                sessions.append([])
            sessions[-1].append(heartbeat)
        yield from (
            (*key, s[0].ts, s[-1].ts, len(s), count_distinct(s, "conn_id"))
            for s in sessions
        )


def expect_stream_traffic_windows(folder):
    on_time_frames = (
        frame for frame in frames(folder) if frame.logged_at - frame.ts <= 10 * MINUTE
    )
    for key, window_frames in group_rows(
        on_time_frames, lambda f: (f.relay_id, f.ts - f.ts % (5 * MINUTE))
    ).items():
        kind_counts = Counter(frame.kind for frame in window_frames)
        yield (
            *key,
            kind_counts["open"],
            kind_counts["close"],
            kind_counts["message"],
            count(window_frames, "is_parcel"),
            count(window_frames, "error"),
            sum_raw_bytes(window_frames),
        )


def expect_hourly_traffic_upsert(folder):
    for key, hourly_frames in group_rows(
        frames(folder), lambda f: (f.relay_id, f.ts - f.ts % HOUR)
    ).items():
        users = {frame.sender for frame in hourly_frames if frame.sender}
        yield (
            *key,
            len(hourly_frames),
            count(hourly_frames, "is_parcel"),
            count(hourly_frames, "error"),
            count_distinct(hourly_frames, "conn_id"),
            len(users),
            sum_raw_bytes(hourly_frames),
        )


def expect_stream_unreplicated_parcels(folder):
    for copies in copies_by_id(folder).values():
        for p in copies:
            if not any(
                other.relay_id != p.relay_id and abs(other.ts - p.ts) <= MINUTE
                for other in copies
            ):
                yield p.relay_id, p.seq, p.id, p.ts, p.sender


def expect_replica_conflicts(folder):
    for message_id, copies in copies_by_id(folder).items():
        variants = Counter(
            (p.sender, p.recipient, p.string, p.file, p.filename) for p in copies
        )
        conflict_type = (
            "address" if len({variant[:2] for variant in variants}) > 1 else "payload"
        )
        if len(variants) > 1:
            yield message_id, len(copies), len(variants), count_distinct(
                copies, "relay_id"
            ), conflict_type, max(variants.values())


def expect_retain_newest(folder):
    for relay_id, relay_parcels in group_rows(parcels(folder), "relay_id").items():
        yield from (
            (relay_id, p.seq, recency, p.ts, p.sender, p.recipient, p.id)
            for recency, p in enumerate(relay_parcels[::-1][:100], 1)
        )


def expect_sender_floods(folder):
    for key, sender_parcels in group_rows(
        (p for p in parcels(folder) if p.is_identify), "relay_id", "sender"
    ).items():
        timestamps = sorted(p.ts for p in sender_parcels)
        rolling_counts = [
            (
                bisect_right(timestamps, ts)
                - bisect_right(timestamps, ts - 5 * MINUTE),
                ts,
            )
            for ts in timestamps
        ]
        if violations := [entry for entry in rolling_counts if entry[0] > 100]:
            yield *key, *max(violations, key=lambda entry: entry[0]), violations[0][
                1
            ], len(violations)
