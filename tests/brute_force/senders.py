"""Reference implementations that process send requests sequentially."""

import base64
import json
from collections import Counter
from itertools import takewhile
from types import SimpleNamespace

from tests.brute_force.messages import clean, decoded, group_rows, md5, deduplicate
from tests.brute_force.relays import simulate_relays
from tests.rows import read_table


def requests(folder):
    return deduplicate(read_table(folder, "requests"), "request_id")


def copies(folder):
    """Yield each message copy sent to a reachable relay, using the request ID as the message ID."""
    relay_id_by_url = {
        relay.url: relay.relay_id
        for relay in read_table(folder, "relays")
        if relay.reachable
    }
    for request in requests(folder):
        if request.path and request.content is None:
            continue
        payload = {
            "sender": request.sender,
            "recipient": request.recipient if request.sender else None,
            "string": request.text or None,
            "file": (
                base64.b64encode(request.content).decode() if request.path else None
            ),
            "filename": clean(request.path) if request.path else None,
            "id": str(request.request_id) if request.text or request.path else None,
        }
        for url_no, url in enumerate(request.urls.split(","), 1):
            if url in relay_id_by_url:
                yield SimpleNamespace(
                    request=request,
                    url_no=url_no,
                    relay_id=relay_id_by_url[url],
                    values=payload,
                )


def expect_send_stream_job(folder):
    for relay, sent in group_rows(copies(folder), "relay_id").items():
        message_ids = [copy.values["id"] for copy in sent if copy.values["id"]]
        text_bytes = sum(len((copy.request.text or "").encode()) for copy in sent)
        yield (
            relay,
            len(sent),
            len(message_ids),
            len(set(message_ids)),
            text_bytes,
            sum(len(copy.request.content) for copy in sent if copy.request.path),
        )


def expect_unsent_requests(folder):
    known_urls = {relay.url for relay in read_table(folder, "relays")}
    sent_ids = {copy.request.request_id for copy in copies(folder)}
    for request in requests(folder):
        if request.request_id not in sent_ids:
            url_matches = [url in known_urls for url in request.urls.split(",")]
            reason = (
                "unreadable_file"
                if request.path and request.content is None
                else "unreachable" if any(url_matches) else "unknown_relays"
            )
            yield request.request_id, request.sender, reason, len(url_matches), sum(
                url_matches
            )


def expect_normalize_filenames(folder):
    path_counts = Counter(
        request.path for request in requests(folder) if request.path is not None
    )
    name_counts = Counter(map(clean, path_counts))
    return (
        (path, clean(path), not clean(path), count, name_counts[clean(path)])
        for path, count in path_counts.items()
    )


def expect_end_to_end_exchange_job(folder):
    log = []
    for copy in sorted(
        copies(folder),
        key=lambda c: (c.request.queued_at, c.request.request_id, c.url_no),
    ):
        raw = json.dumps(
            {key: value for key, value in copy.values.items() if value is not None}
        )
        for kind in ("open", "message", "close"):
            conn_id = (copy.request.request_id, copy.url_no)
            log.append(
                decoded(
                    SimpleNamespace(
                        relay_id=copy.relay_id,
                        seq=len(log),
                        conn_id=conn_id,
                        kind=kind,
                        raw=raw,
                    )
                )
            )
    inbox = {}
    for (reader_id, _), writes in sorted(
        group_rows(simulate_relays(log).sent, "to.conn_id").items()
    ):
        for w in takewhile(lambda write: write.parcel, writes):
            p = w.parcel
            inbox.setdefault(
                (reader_id, int(p.id)),
                (p.relay_id, w.via, p.line, p.filename, md5(p.content)),
            )
    return ((*key, *row) for key, row in inbox.items())
