"""Sequential relay simulation and the expected results derived from it."""

from collections import defaultdict
from functools import cache
from itertools import accumulate
from types import SimpleNamespace

from tests.brute_force.messages import (
    copies_by_id,
    count,
    count_distinct,
    frames,
    group_rows,
    sum_raw_bytes,
)
from tests.rows import DAY, HOUR, MINUTE, SECOND, START, timestamp_to_date, read_table

SNAPSHOT_TIME = START + DAY + 12 * HOUR
UNLIMITED = 10**9


def get_name_after_frame(frame, name):
    return {"open": "", "close": None}.get(
        frame.kind, frame.sender if frame.is_identify else name
    )


def simulate_relays(log, capacity=100, failures=frozenset(), per_recipient=False):
    """Replay the log and return parcel outcomes, connection writes and the buffer size after each frame."""
    fates, writes, buffer_sizes = [], [], {}
    for relay, relay_frames in group_rows(log, "relay_id").items():
        bindings, buffer = {}, []
        for frame in relay_frames:
            if frame.is_parcel:
                targets = [
                    conn
                    for conn in bindings.values()
                    if get_name_after_frame(conn, None) == frame.recipient
                ]
                reached = [
                    conn
                    for conn in targets
                    if (relay, frame.seq, conn.conn_id) not in failures
                ]
                outcome = SimpleNamespace(
                    **vars(frame),
                    status="live",
                    end=frame,
                    reached=reached,
                    tried=len(targets),
                )
                fates.append(outcome)
                for conn in reached:
                    writes += [
                        (frame, conn, "live", frame),
                        (frame, conn, "sentinel", None),
                    ]
                if not reached:
                    outcome.status, outcome.end = "pending", None
                    buffer.append(outcome)
                    queue = (
                        [
                            other
                            for other in buffer
                            if other.recipient == frame.recipient
                        ]
                        if per_recipient
                        else buffer
                    )
                    outcome.crowd = len(queue)
                    if len(queue) > capacity:
                        queue[0].status, queue[0].end = "evicted", frame
                        buffer = [other for other in buffer if other.end is None]
            if frame.kind == "close":
                bindings.pop(frame.conn_id, None)
            elif frame.kind == "open" or frame.is_identify:
                bindings[frame.conn_id] = frame
            if frame.is_identify and (relay, frame.seq, frame.conn_id) not in failures:
                for outcome in (
                    other for other in buffer if other.recipient == frame.sender
                ):
                    outcome.status, outcome.end = "drained", frame
                    writes.append((frame, frame, "drain", outcome))
                buffer = [other for other in buffer if other.end is None]
                writes.append((frame, frame, "sentinel", None))
            buffer_sizes[relay, frame.seq] = len(buffer)

    for outcome in fates:
        outcome.key, outcome.end_seq = (
            outcome.relay_id,
            outcome.seq,
        ), outcome.end and outcome.end.seq
    sent = [
        SimpleNamespace(cause=cause, to=target, via=via, parcel=parcel, ord=ordinal)
        for batch in group_rows(
            writes, lambda write: (write[0].relay_id, write[0].seq, write[1].conn_id)
        ).values()
        for ordinal, (cause, target, via, parcel) in enumerate(batch, 1)
    ]
    return SimpleNamespace(
        fates=fates,
        queued=[outcome for outcome in fates if not outcome.reached],
        sent=sent,
        sizes=buffer_sizes,
    )


@cache
def run(folder, capacity=100):
    return simulate_relays(frames(folder), capacity)


@cache
def next_identify(folder):
    return {outcome.key: outcome.end for outcome in run(folder, UNLIMITED).queued}


def failed(folder):
    return {
        (row.relay_id, row.seq, row.conn_id) for row in read_table(folder, "failures")
    }


def cuts(folder):
    return {
        frame.relay_id: frame.seq
        for frame in frames(folder)
        if frame.ts <= SNAPSHOT_TIME
    }


def overtaken(relay_frames):
    suffix_minima = list(
        accumulate((frame.logged_at for frame in reversed(relay_frames)), min)
    )[::-1]
    return [
        frame
        for frame, min_logged_at in zip(relay_frames, suffix_minima)
        if min_logged_at < frame.logged_at
    ]


def expect_route_live(folder):
    return (
        (*p.key, conn.conn_id, p.ts, p.recipient, p.id)
        for p in run(folder).fates
        for conn in p.reached
    )


def expect_match_drains(folder):
    for p in run(folder, UNLIMITED).queued:
        yield *p.key, p.recipient, p.id, p.end_seq, p.end and p.end.conn_id, p.end and p.end.ts - p.ts


def expect_buffer_outcomes(folder):
    return (
        (*p.key, p.recipient, p.id, p.status, p.end_seq) for p in run(folder).queued
    )


def expect_relay_replay_job(folder):
    for w in run(folder).sent:
        parcel_fields = (
            (w.parcel.seq, w.parcel.id, w.parcel.raw)
            if w.parcel
            else (None, None, "{}")
        )
        yield w.cause.relay_id, w.cause.seq, w.to.conn_id, w.ord, w.via, *parcel_fields


def deliveries(folder):
    client_writes = (
        w
        for w in run(folder).sent
        if w.parcel and w.parcel.id is not None and w.to.client_id is not None
    )
    return group_rows(client_writes, "to.client_id", "parcel.id")


def expect_relay_to_inbox_job(folder):
    for key, copies in deliveries(folder).items():
        w = min(
            copies,
            key=lambda w: (
                w.cause.ts,
                w.cause.relay_id,
                w.cause.seq,
                w.ord,
                w.to.conn_id,
            ),
        )
        parcel = w.parcel
        yield (
            *key,
            w.cause.ts,
            parcel.relay_id,
            w.cause.seq,
            parcel.seq,
            w.via,
            parcel.sender,
            parcel.string,
            parcel.safe_name is not None,
            len(copies),
        )


def expect_relay_daily_increment_job(folder):
    load_dates = {}
    for relay, log in group_rows(frames(folder), "relay_id").items():
        load_dates |= zip(
            ((relay, frame.seq) for frame in log),
            accumulate((timestamp_to_date(frame.ts) for frame in log), max),
        )
    for p in run(folder).fates:
        yield *p.key, p.status, p.end_seq, load_dates[p.key], load_dates[
            p.relay_id, (p.end or p).seq
        ]


def expect_relay_stream_job(folder, capacity=100):
    for p in run(folder, capacity).fates:
        events = [("live", conn.conn_id, p.seq) for conn in p.reached] or [
            ("queued", p.conn_id, p.seq)
        ]
        if p.status in ("drained", "evicted"):
            events.append(
                (p.status, (p.end if p.status == "drained" else p).conn_id, p.end_seq)
            )
        yield from ((*p.key, *event, p.id, p.recipient) for event in events)


def expect_stream_route_per_recipient(folder, capacity=100):
    for p in simulate_relays(frames(folder), capacity, per_recipient=True).fates:
        yield *p.key, p.recipient, *(
            ("unaddressed", None) if p.recipient is None else (p.status, p.end_seq)
        )


def expect_stream_route_late_frames(folder):
    late_keys = {
        (f.relay_id, f.seq)
        for log in group_rows(frames(folder), "relay_id").values()
        for f in overtaken(log)
    }
    simulation = simulate_relays(
        [
            frame
            for frame in frames(folder)
            if (frame.relay_id, frame.seq) not in late_keys
        ]
    )
    return [(*key, "late", None) for key in late_keys] + [
        (*p.key, p.status, p.end_seq) for p in simulation.fates
    ]


def expect_stream_overdue_alerts(folder):
    drains = next_identify(folder)
    for relay, log in group_rows(frames(folder), "relay_id").items():
        for index, p in enumerate(log):
            if (relay, p.seq) in drains and p.recipient is not None:
                later_frames = (log[position] for position in range(index, len(log)))
                alert = next(
                    (f for f in later_frames if f.ts > p.ts + 10 * MINUTE), None
                )
                drain = drains[relay, p.seq]
                if alert and (not drain or drain.seq >= alert.seq):
                    yield relay, p.seq, p.recipient, p.id, alert.seq, alert.ts


def expect_buffer_snapshot(folder):
    queued = group_rows(run(folder).queued, "relay_id")
    for relay, cutoff_seq in cuts(folder).items():
        buffered = [
            p
            for p in queued[relay]
            if p.seq <= cutoff_seq and (p.end is None or p.end_seq > cutoff_seq)
        ]
        yield from (
            (*p.key, slot, p.sender, p.recipient, p.id, SNAPSHOT_TIME - p.ts)
            for slot, p in enumerate(buffered, 1)
        )


def expect_failed_write_outcomes(folder):
    for p in simulate_relays(frames(folder), failures=failed(folder)).fates:
        yield *p.key, p.status, p.end_seq, len(p.reached), p.tried - len(p.reached)


def expect_write_failure_rates(folder):
    attempts = {(w.cause.relay_id, w.cause.seq, w.to.conn_id) for w in run(folder).sent}
    failures = failed(folder)
    for relay, writes in group_rows(
        attempts | failures, lambda write: write[0]
    ).items():
        relay_attempts = attempts.intersection(writes)
        yield (
            relay,
            len(relay_attempts),
            len(relay_attempts & failures),
            len(writes) - len(relay_attempts),
            (
                len(relay_attempts & failures) / len(relay_attempts)
                if relay_attempts
                else None
            ),
        )


def expect_audit_trail(folder):
    for frame in frames(folder):
        events = [
            (
                {"open": "opened", "close": "closed", "message": "received"}[
                    frame.kind
                ],
                None,
            )
        ]
        events += [("malformed", None)] * bool(frame.error) + [
            ("bound", frame.sender)
        ] * frame.is_identify
        yield from (
            (frame.relay_id, frame.seq, event, frame.conn_id, frame.ts, name)
            for event, name in events
        )
    for relay, seq, conn_id, ts, recipient, _ in expect_route_live(folder):
        yield relay, seq, "sent_live", conn_id, ts, recipient


def expect_message_fates(folder):
    outcomes_by_id = group_rows(run(folder).fates, "id")
    for message_id, (first_copy, *_) in copies_by_id(folder).items():
        copies = outcomes_by_id[message_id]
        delivery_times = [p.end.ts for p in copies if p.status in ("live", "drained")]
        status = (
            "delivered"
            if delivery_times
            else "pending" if any(p.end is None for p in copies) else "lost"
        )
        yield (
            message_id,
            first_copy.sender,
            first_copy.recipient,
            first_copy.ts,
            len(copies),
            count_distinct(copies, "relay_id"),
            status,
            min(delivery_times, default=None),
        )


def expect_out_of_order_deliveries(folder):
    delivered = [
        (*row[:4], row[7]) for row in expect_message_fates(folder) if None not in row
    ]
    for pair_rows in group_rows(delivered, lambda row: row[1:3]).values():
        for row in pair_rows:
            if earlier_delivery_times := [
                other[4]
                for other in pair_rows
                if other[3] > row[3] and other[4] < row[4]
            ]:
                yield *row, row[4] - min(earlier_delivery_times)


def count_by_status(fates, *statuses):
    return [sum(p.status == status for p in fates) for status in statuses]


def expect_delivery_latency(folder):
    for key, outcomes in group_rows(
        run(folder).fates, lambda p: (p.relay_id, timestamp_to_date(p.ts))
    ).items():
        latencies = sorted(p.end.ts - p.ts for p in outcomes if p.status == "drained")
        percentiles = [
            latencies[-(-pct * len(latencies) // 100) - 1] if latencies else None
            for pct in (50, 95, 100)
        ]
        yield *key, len(outcomes), *count_by_status(
            outcomes, "live", "drained", "evicted", "pending"
        ), *percentiles


def expect_buffer_occupancy(folder):
    def get_hour_key(frame):
        return frame.relay_id, frame.ts // HOUR * HOUR

    queued = group_rows(run(folder).queued, get_hour_key)
    dequeued = group_rows(
        (p for p in run(folder).queued if p.end), lambda p: get_hour_key(p.end)
    )
    for key, log in group_rows(frames(folder), get_hour_key).items():
        sizes = [run(folder).sizes[frame.relay_id, frame.seq] for frame in log]
        yield *key, len(queued[key]), *count_by_status(
            dequeued[key], "drained", "evicted"
        ), max(sizes), sizes[-1]


def expect_buffer_memory_peaks(folder):
    for relay, queued in group_rows(run(folder).queued, "relay_id").items():
        buffered, usage_samples = [], []
        for parcel in queued:
            buffered = [
                p
                for p in [*buffered, parcel]
                if p.end is None or p.end_seq > parcel.seq
            ]
            usage_samples.append((sum_raw_bytes(buffered), parcel.seq, len(buffered)))
        yield relay, *max(usage_samples, key=lambda sample: sample[0])


def expect_resend_lost_messages(folder):
    reachable = {
        relay.relay_id for relay in read_table(folder, "relays") if relay.reachable
    }
    identifies = group_rows(
        (f for f in frames(folder) if f.is_identify and f.relay_id in reachable),
        "sender",
    )
    copies = copies_by_id(folder)
    for message_id, _, recipient, sent_at, *_, status, _ in expect_message_fates(
        folder
    ):
        if status == "lost":
            last_seen, relay = max(
                ((frame.ts, frame.relay_id) for frame in identifies[recipient]),
                default=(None, None),
            )
            reason = (
                "no_recipient"
                if recipient is None
                else None if relay else "recipient_not_seen"
            )
            yield message_id, recipient, sent_at, relay, last_seen, reason, copies[
                message_id
            ][0].raw


def accepted_writes(sent, get_timestamp):
    """Deduplicate writes by client and message ID, returning the first of each in arrival order."""
    first_writes = {}
    for w in sorted(
        sent,
        key=lambda w: (
            get_timestamp(w.cause),
            w.cause.relay_id,
            w.cause.seq,
            w.ord,
            w.to.conn_id,
        ),
    ):
        if w.parcel and w.parcel.id is not None and w.to.client_id is not None:
            first_writes.setdefault((w.to.client_id, w.parcel.id), w)
    return list(first_writes.values())


def expect_failed_write_delivery_job(folder):
    sent = simulate_relays(frames(folder), failures=failed(folder)).sent
    accepted = set(map(id, accepted_writes(sent, lambda frame: frame.ts)))
    for w, p in ((w, w.parcel) for w in sent):
        parcel_fields = (p.seq, p.id, w.to.client_id) if p else [None] * 3
        output = (
            (p.line, p.safe_name, *p.file_facts[2:])
            if id(w) in accepted
            else [None] * 4
        )
        yield w.cause.relay_id, w.cause.seq, w.to.conn_id, w.ord, w.via, *parcel_fields, id(
            w
        ) in accepted, *output


def expect_relay_to_files_stream_job(folder):
    running_max_ts = {
        (frame.relay_id, frame.seq): max_ts
        for log in group_rows(frames(folder), "relay_id").values()
        for frame, max_ts in zip(log, accumulate((frame.ts for frame in log), max))
    }
    accepted = accepted_writes(
        run(folder).sent, lambda frame: running_max_ts[frame.relay_id, frame.seq]
    )
    for client, writes in group_rows(accepted, "to.client_id").items():
        parcels = list(enumerate((w.parcel for w in writes), 1))
        latest = {
            p.safe_name: ordinal for ordinal, p in parcels if p.content is not None
        }
        for ordinal, p in parcels:
            yield client, p.id, p.relay_id, p.seq, ordinal, p.line, *p.file_facts, latest.get(
                p.safe_name
            ) == ordinal


def expect_log_compaction_job(folder):
    outcomes = simulate_relays(frames(folder), failures=failed(folder)).fates
    drain_keys = {(p.relay_id, p.end_seq) for p in outcomes if p.status == "drained"}
    for log in group_rows(frames(folder), "relay_id", "conn_id").values():
        name, compacted = None, []
        for f in log:
            if f.body == {"sender": name} and (f.relay_id, f.seq) not in drain_keys:
                compacted[-1][-2:] = compacted[-1][-2] + 1, f.ts
            else:
                compacted.append(
                    [
                        f.relay_id,
                        f.seq,
                        f.ts,
                        f.conn_id,
                        f.client_id,
                        f.kind,
                        f.raw,
                        f.logged_at,
                        0,
                        None,
                    ]
                )
            name = get_name_after_frame(f, name)
        yield from map(tuple, compacted)


def expect_late_frame_repair_job(folder):
    previous = {
        (relay, seq): (status, end)
        for relay, seq, status, end in expect_stream_route_late_frames(folder)
    }
    for p in run(folder).fates:
        if previous[p.key][0] == "late":
            yield *p.key, p.id, "inserted", None, None, p.status, p.end_seq
        elif previous[p.key] != (p.status, p.end_seq):
            yield *p.key, p.id, "updated", *previous[p.key], p.status, p.end_seq


def expect_restart_exposure(folder):
    delivered = group_rows(
        (p for p in run(folder).fates if p.status in ("live", "drained")), "id"
    )
    queued = group_rows(run(folder).queued, "relay_id")
    for relay, log in group_rows(frames(folder), "relay_id").items():
        last_frame_by_hour, name_by_conn, rows = (
            {frame.ts // HOUR: frame for frame in log},
            {},
            [],
        )
        for f in log:
            name_by_conn[f.conn_id] = get_name_after_frame(
                f, name_by_conn.get(f.conn_id)
            )
            if last_frame_by_hour[f.ts // HOUR] is f:
                buffered = {
                    p.key: p
                    for p in queued[relay]
                    if p.seq <= f.seq and (p.end is None or p.end_seq > f.seq)
                }
                at_risk_ids = [p.id for p in buffered.values() if p.status == "drained"]
                n_lost = sum(
                    all(copy.key in buffered for copy in delivered[message_id])
                    for message_id in set(at_risk_ids) - {None}
                )
                n_connections = sum(name is not None for name in name_by_conn.values())
                rows.append(
                    (
                        relay,
                        f.ts // HOUR * HOUR,
                        f.seq,
                        n_connections,
                        len(buffered),
                        len(at_risk_ids),
                        n_lost,
                    )
                )
        for day_rows in group_rows(rows, lambda row: row[1] // DAY).values():
            yield from (
                (*row, row is min(day_rows, key=lambda row: (row[6], row[3], row[1])))
                for row in day_rows
            )


def expect_buffer_capacity_sweep(folder):
    for capacity in (10, 100, 1000):
        for relay, queued in group_rows(
            run(folder, capacity).queued, "relay_id"
        ).items():
            n_missed = count(
                queued, lambda p: p.status == "evicted" and next_identify(folder)[p.key]
            )
            yield relay, capacity, *count_by_status(
                queued, "drained", "evicted", "pending"
            ), n_missed


def expect_lossless_capacity(folder):
    logs = group_rows(frames(folder), "relay_id")
    for relay, queued in group_rows(run(folder, UNLIMITED).queued, "relay_id").items():
        max_drained = count_by_status(queued, "drained")
        peak_size = max(p.crowd for p in queued)
        low, high = 1, peak_size
        while low < high:
            mid = (low + high) // 2
            is_lossless = (
                count_by_status(simulate_relays(logs[relay], mid).queued, "drained")
                == max_drained
            )
            low, high = (low, mid) if is_lossless else (mid + 1, high)
        yield relay, *max_drained, low, peak_size


def expect_eviction_blame(folder):
    evicted = [p for p in run(folder).queued if p.status == "evicted"]
    for (relay, sender), evictions in group_rows(
        evicted, lambda p: (p.relay_id, p.end.sender or "")
    ).items():
        n_from_other_senders = sum((p.sender or "") != sender for p in evictions)
        yield (
            relay,
            sender,
            len(evictions),
            n_from_other_senders,
            count(evictions, lambda p: next_identify(folder)[p.key]),
            count_distinct(evictions, "recipient"),
        )


def expect_dead_letters(folder):
    identifies = group_rows(
        (frame for frame in frames(folder) if frame.is_identify), "sender"
    )
    for p in run(folder, UNLIMITED).queued:
        if p.end is None:
            relays = {frame.relay_id for frame in identifies[p.recipient]}
            reason = (
                "not_back"
                if p.relay_id in relays
                else "other_relay" if relays else "unknown_name"
            )
            last_seen = max(
                (frame.ts for frame in identifies[p.recipient]), default=None
            )
            yield *p.key, p.sender, p.recipient, p.id, (
                "no_recipient" if p.recipient is None else reason
            ), last_seen


def expect_relay_loss_impact(folder):
    receiving_relays = defaultdict(set)
    delivering_relays = defaultdict(set)
    parcels_with_id = [p for p in run(folder).fates if p.id is not None]
    for p in parcels_with_id:
        receiving_relays[p.id].add(p.relay_id)
        delivering_relays[p.id] |= (
            {p.relay_id} if p.status in ("live", "drained") else set()
        )
    for relay, relay_parcels in group_rows(parcels_with_id, "relay_id").items():
        ids = {p.id for p in relay_parcels}
        sole_delivery_ids = [
            message_id for message_id in ids if delivering_relays[message_id] == {relay}
        ]
        yield (
            relay,
            len(ids),
            sum(relay in delivering_relays[m] for m in ids),
            len(sole_delivery_ids),
            sum(len(receiving_relays[m]) > 1 for m in sole_delivery_ids),
        )


def expect_stale_connection_deliveries(folder):
    for p in run(folder).fates:
        idle_times = [p.ts - conn.ts for conn in p.reached]
        if idle_times and min(idle_times) > 40 * SECOND:
            yield *p.key, p.recipient, p.id, len(idle_times), min(idle_times)
