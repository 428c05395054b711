"""Reference implementations of the client jobs, processing receipts sequentially."""

from functools import cache
from itertools import groupby

from tests.brute_force.messages import (
    count_distinct,
    group_rows,
    md5,
    receipts,
    parse_strict_json,
)
from tests.rows import read_table


def runs(folder):
    return {run.client_id: run for run in read_table(folder, "client_runs")}


def get_receipts_by_mode(folder, mode):
    client_ids = {
        client_id for client_id, run in runs(folder).items() if run.run_mode == mode
    }
    return [row for row in receipts(folder) if row.client_id in client_ids]


def find_first_sentinels(folder):
    sentinels = (
        row
        for row in get_receipts_by_mode(folder, "poll")
        if row.kind == "message" and row.raw == "{}"
    )
    return {
        key: rows[0].event_no
        for key, rows in group_rows(sentinels, "client_id", "conn_no").items()
    }


def group_by_message(rows):
    return group_rows((row for row in rows if row.id is not None), "client_id", "id")


@cache
def read_copies(folder, mode):
    first_sentinels = find_first_sentinels(folder)
    return dict(
        group_by_message(
            r
            for r in get_receipts_by_mode(folder, mode)
            if r.event_no <= first_sentinels.get((r.client_id, r.conn_no), r.event_no)
        )
    )


def accepted(folder, modes=("poll", "listen")):
    return [
        copies[0] for mode in modes for copies in read_copies(folder, mode).values()
    ]


def expect_poll_client_job(folder):
    return (
        (r.client_id, r.id, r.event_no, r.relay_id, r.line, *r.file_facts)
        for r in accepted(folder, ["poll"])
    )


def expect_deaf_listener_recovery_job(folder):
    messages = [
        r for r in get_receipts_by_mode(folder, "listen") if r.kind == "message"
    ]
    failures_by_conn = {}
    seen_keys = set()
    for r in (r for r in messages if (r.client_id, r.conn_no) not in failures_by_conn):
        if (
            r.error == "invalid_json"
            or r.error
            and not isinstance(parse_strict_json(r.raw), str | list | dict)
        ):
            failures_by_conn[r.client_id, r.conn_no] = r.event_no, "bad_message"
        elif r.id is not None and (r.client_id, r.id) not in seen_keys:
            seen_keys.add((r.client_id, r.id))
            if r.body.get("string", "") is None:
                failures_by_conn[r.client_id, r.conn_no] = r.event_no, "bad_text"
            elif {"file", "filename"} <= set(r.body) and r.content is None:
                failures_by_conn[r.client_id, r.conn_no] = r.event_no, "bad_file"
    for key, (r, *_) in group_by_message(messages).items():
        if key not in seen_keys:
            yield *key, r.event_no, r.relay_id, *failures_by_conn[
                r.client_id, r.conn_no
            ], r.line, r.safe_name, *r.file_facts[2:]


def expect_listener_job(folder):
    for key, (r, *duplicates) in read_copies(folder, "listen").items():
        yield *key, r.event_no, r.relay_id, 1 + len(duplicates), r.line, *r.file_facts


def expect_listener_stream_job(folder):
    for r in accepted(folder, ["listen"]):
        yield r.client_id, r.id, r.event_no, r.relay_id, r.line, r.safe_name, md5(
            r.content
        ), r.file_error


def get_file_writes(folder, modes=("poll", "listen"), with_saved=True):
    writes = [
        (f.client_id, f.file_name, None, None, f.content)
        for f in read_table(folder, "saved_files")
        if with_saved
    ]
    writes += [
        (r.client_id, r.safe_name, r.id, r.event_no, r.content)
        for r in accepted(folder, modes)
        if r.content is not None
    ]
    return {
        key: [write[2:] for write in file_writes]
        for key, file_writes in group_rows(writes, lambda write: write[:2]).items()
    }


def expect_download_folder_upsert(folder):
    for key, writes in get_file_writes(folder).items():
        received_count, (message_id, _, content) = (
            sum(write[0] is not None for write in writes),
            writes[-1],
        )
        action = (
            "kept"
            if not received_count
            else "inserted" if received_count == len(writes) else "replaced"
        )
        yield *key, action, received_count, message_id, len(content), md5(content)


def expect_stream_download_folder(folder):
    for key, writes in get_file_writes(folder, ["listen"], with_saved=False).items():
        message_id, event_no, content = writes[-1]
        yield *key, message_id, event_no, len(content), md5(content), len(writes)


def expect_file_version_history(folder):
    for key, writes in get_file_writes(folder).items():
        versions = [
            next(identical_writes)
            for _, identical_writes in groupby(writes, lambda write: write[2])
        ]
        for version_no, (message_id, event_no, content) in enumerate(versions, 1):
            valid_to = versions[version_no][1] if version_no < len(versions) else None
            yield *key, version_no, message_id, event_no, valid_to, len(content), md5(
                content
            )


def expect_recover_shadowed_files(folder):
    valid_copies = group_by_message(
        row for row in receipts(folder) if row.content is not None
    )
    for first_copy in accepted(folder):
        replacements = [
            row
            for row in valid_copies[first_copy.client_id, first_copy.id]
            if row.event_no > first_copy.event_no
        ]
        if first_copy.file_error and replacements:
            yield (
                first_copy.client_id,
                first_copy.id,
                first_copy.event_no,
                first_copy.file_error,
                replacements[0].event_no,
                replacements[0].relay_id,
                *replacements[0].file_facts[:3],
            )


def expect_poll_unread_parcels(folder):
    first_sentinels = find_first_sentinels(folder)
    for r in get_receipts_by_mode(folder, "poll"):
        if r.is_parcel and r.event_no > (
            sentinel_event_no := first_sentinels.get(
                (r.client_id, r.conn_no), r.event_no
            )
        ):
            yield (
                r.client_id,
                r.event_no,
                r.relay_id,
                r.sender,
                r.id,
                sentinel_event_no,
                (r.client_id, r.id) in read_copies(folder, "poll"),
            )


def expect_repeat_deliveries(folder):
    runs_by_client = runs(folder)
    for key, rows in group_rows(
        accepted(folder), lambda r: (runs_by_client[r.client_id].user_name, r.id)
    ).items():
        if key[0] is not None and len(rows) > 1:
            first_ts, first_client_id = min((r.ts, r.client_id) for r in rows)
            yield *key, len(rows), count_distinct(rows, "relay_id"), first_ts, max(
                r.ts for r in rows
            ), first_client_id


def expect_relay_race(folder):
    results = []
    for copies in group_by_message(
        row for row in get_receipts_by_mode(folder, "listen") if row.is_parcel
    ).values():
        first_copy, *later_copies = (
            rows[0] for rows in group_rows(copies, "relay_id").values()
        )
        results += [(first_copy.relay_id, None)] * bool(later_copies) + [
            (r.relay_id, r.ts - first_copy.ts) for r in later_copies
        ]
    for relay_id, races in group_rows(results, lambda result: result[0]).items():
        lags = [lag for _, lag in races if lag is not None]
        wins = len(races) - len(lags)
        yield (
            relay_id,
            len(races),
            wins,
            wins / len(races),
            sum(lags) / len(lags) if lags else None,
            max(lags, default=None),
        )


def expect_listener_subscriptions(folder):
    relay_id_by_url = {
        relay.url: relay.relay_id for relay in read_table(folder, "relays")
    }
    events = group_rows(receipts(folder), "client_id", "relay_id", "kind")
    for client_id, run in runs(folder).items():
        for url_no, url in enumerate(
            run.urls.split(",") if run.run_mode == "listen" else [], 1
        ):
            relay_id = relay_id_by_url.get(url)
            opens, refusals = (
                len(events[client_id, relay_id, kind]) for kind in ("open", "refused")
            )
            state = (
                "unknown_url"
                if relay_id is None
                else "connected" if opens else "refused" if refusals else "silent"
            )
            yield client_id, url_no, url, relay_id, opens, refusals, state


def expect_relay_outages(folder):
    attempts = sorted(
        (r for r in receipts(folder) if r.kind in ("open", "refused")),
        key=lambda r: (r.ts, r.client_id, r.event_no),
    )
    for relay_id, relay_attempts in group_rows(attempts, "relay_id").items():
        streaks = [
            list(streak) for _, streak in groupby(relay_attempts, lambda r: r.kind)
        ]
        outages = [
            (streak, next_streak)
            for streak, next_streak in zip(streaks, [*streaks[1:], None])
            if streak[0].kind == "refused"
        ]
        for outage_no, (streak, next_streak) in enumerate(outages, 1):
            yield (
                relay_id,
                outage_no,
                streak[0].ts,
                streak[-1].ts,
                len(streak),
                count_distinct(streak, "client_id"),
                next_streak and next_streak[0].ts,
            )


def expect_reconnect_gaps(folder):
    for (client_id, relay_id), events in group_rows(
        get_receipts_by_mode(folder, "listen"), "client_id", "relay_id"
    ).items():
        for close in (event for event in events if event.kind == "close"):
            later_events = [
                event for event in events if event.event_no > close.event_no
            ]
            reconnect = next(
                (event for event in later_events if event.kind == "open"), None
            )
            refusals = sum(
                event.kind == "refused"
                and (not reconnect or event.event_no < reconnect.event_no)
                for event in later_events
            )
            yield client_id, close.event_no, relay_id, reconnect and reconnect.event_no, reconnect and reconnect.ts - close.ts, refusals
