"""Generators for small input tables that cover edge cases.

All names, messages, paths and malformed payloads are synthetic test data.
"""

import base64
import json
import random
from datetime import datetime, timedelta, timezone

from tests.rows import DAY, HOUR, MINUTE, SECOND, START

USERS = ["ann", "bob", "Bob", "cy", "dee", "", "zoë", "😀", "ﬁn", "a b", "eve", "flo"]
RECIPIENTS = [
    *USERS,
    "ann",
    "ann",
    "bob",
    " Ann ",
    "bo",
    "bobb",
    "bxb",
    "zoë",
    "nobody",
    " ",
    None,
]
RELAYS = ["r0", "r1", "r/2", "007"]
CONTENTS = [b"", b"a", b"hello", b"\x00\xff" * 60, b"report"]
PATHS = [
    "a.txt",
    "A.txt",
    "../x/.a.txt.",
    "dir/sub/",
    "...",
    "",
    "..\\w\\x",
    "é/_b c",
    "a/..",
]
MALFORMED_BASE64 = [
    "aGk",
    "a===",
    "aG=k",
    "aGk=aGk=",
    "aG\r\nk=",
    " a-G_k= ",
    "====",
    "!!",
]

INVALID_JSON = [
    None,
    "",
    " ",
    "{bad",
    "{'string': 'x'}",
    '{"string": "x"} junk',
    '{"string": "x"}]',
    '{"string": "x"}] junk',
    '{"string": "x"}}',
    '{"string": "x"}, {"string": "y"}',
    '{"string": "]"}, 1',
    '{"string": "]"}, "more": 1',
    '{"sender": "ann"}{"sender": "ann"}',
    '{"sender": "ann",}',
    '{"sender": "a\\kb"}',
    '{"sender": "a\tb"}',
    '{"sender": "ann", "load": NaN}',
    '{"sender": "ann", "load": 01}',
    '{"id": "a", "id": "b"}',
    '{"id": "a", "\\u0069d": "b"}',
    '{"sender": "ann", "meta": {"k": 1, "k": 2}}',
    '﻿{"sender": "ann"}',
]
NON_OBJECT_JSON = [
    '["file"]',
    '"string"',
    "5",
    "null",
    "true",
    "[]",
    '"{}"',
    '[{"sender": "ann"}]',
]
BAD_TYPES = [
    '{"string": 5}',
    '{"sender": null}',
    '{"string": "x", "id": null}',
    '{"file": "", "recipient": ["bob"]}',
]
EDGE_CASE_MESSAGES = [
    "{}",
    "{ }",
    ' {"sender":"ann"}\n',
    '{"\\u0073ender": "b\\u006fb"}',
    '{"String": "x", "Sender": "ann"}',
    '{"string": null}',
    '{"file": null, "recipient": "bob", "id": "m1"}',
    '{"id": "m2"}',
    '{"sender": "cy", "recipient": "ann"}',
    '{"string": "]", "tags": [1, {"a": null}], "n": 1e3, "big": 123456789012345678901234567890, "ok": true, "": 0.5}',
    '{"meta": {"sender": "ann", "string": "nested"}}',
]
MALFORMED_AND_EDGE_CASE_MESSAGES = [
    *INVALID_JSON,
    *NON_OBJECT_JSON,
    *BAD_TYPES,
    *EDGE_CASE_MESSAGES,
]
TIME_GAPS = [
    0,
    0,
    1,
    SECOND,
    20 * SECOND,
    40 * SECOND,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + 1,
    50 * MINUTE,
]


def parcel(rng: random.Random, index: int) -> dict:
    envelope = {
        "sender": rng.choice(USERS[: rng.choice([2, 12])]),
        "id": f"m{rng.choice([index] * 6 + [1, index - 1])}",
    }
    envelope["recipient"] = rng.choice(RECIPIENTS[: rng.choice([2, 23, 23])])
    if rng.random() < 0.7:
        envelope["string"] = rng.choice(["hi", "", "línea\n😀", None])
    if "string" not in envelope or rng.random() < 0.4:
        envelope["file"] = base64.b64encode(rng.choice(CONTENTS)).decode()
        envelope["filename"] = rng.choice([*PATHS, None])
    return {
        key: value
        for key, value in envelope.items()
        if key in ("string", "file") or rng.random() < 0.95
    }


def serialize_envelope(rng: random.Random, envelope: dict) -> str:
    if "file" in envelope and rng.random() < 0.2:
        envelope = {**envelope, "file": rng.choice(MALFORMED_BASE64)}
    return json.dumps(
        envelope, ensure_ascii=rng.random() < 0.5, sort_keys=rng.random() < 0.2
    )


def add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def frames(rng: random.Random, num_steps: int = 650) -> list[tuple]:
    rows, now, seq_by_relay = [], START, dict.fromkeys(RELAYS, -20)

    def append_frame(relay: str, conn: int, kind: str, raw: str | None) -> None:
        seq_by_relay[relay] += rng.choice([1, 1, 7, 10**9])
        ts = now + rng.choice([0] * 60 + [-SECOND, -25 * MINUTE, 2 * HOUR])
        logged_at = now + rng.choice(
            [0] * 20 + [SECOND, 10 * MINUTE, 11 * MINUTE, 9 * HOUR]
        )
        rows.append(
            (
                relay,
                seq_by_relay[relay],
                ts,
                f"c{conn}",
                rng.choice([f"k{conn % 4}"] * 9 + [None]),
                kind,
                raw,
                logged_at,
            )
        )

    for step in range(num_steps):
        now += rng.choice(TIME_GAPS)
        relay, conn, random_value = (
            rng.choice(RELAYS[:1] + RELAYS),
            step // 60 + rng.randrange(4),
            rng.random(),
        )
        if step % 250 == 100:
            for index in range(130):
                now += rng.choice([0, 3 * SECOND])
                burst_envelope = {
                    "sender": "flo",
                    "recipient": ["away", "rare"][step % 500 > 100],
                    "string": "",
                    "id": f"f{index}",
                }
                append_frame("r0", conn, "message", json.dumps(burst_envelope))
        elif random_value < 0.25:
            append_frame(relay, conn, rng.choice(["open", "close", "close"]), None)
        elif random_value < 0.4:
            append_frame(
                relay,
                conn,
                "message",
                json.dumps(
                    {"sender": rng.choice([*USERS, "rare"])}, ensure_ascii=False
                ),
            )
        else:
            envelope = parcel(rng, step)
            for target_relay in [relay, *rng.sample(RELAYS, rng.randrange(3))]:
                now += rng.choice([0, 0, 1, MINUTE, MINUTE + 1])
                append_frame(
                    target_relay, conn, "message", serialize_envelope(rng, envelope)
                )
        if step % 10 == 0:
            append_frame(
                relay,
                conn,
                "message",
                MALFORMED_AND_EDGE_CASE_MESSAGES[
                    step // 10 % len(MALFORMED_AND_EDGE_CASE_MESSAGES)
                ],
            )
    return add_duplicates(rng, rows)


def urls(rng: random.Random) -> str:
    candidate_urls = [
        "ws://0",
        "ws://0",
        "ws://0",
        "ws://1",
        "ws://2",
        "ws://3",
        "ws://4",
        " ws://1",
        "WS://0",
        "",
    ]
    return ",".join(rng.choices(candidate_urls, k=rng.randint(1, 4)))


def generate_requests(rng: random.Random) -> list[tuple]:
    rows = [
        (
            index * 3 - 30,
            rng.choice(USERS[: rng.choice([3, 12])]),
            rng.choice(RECIPIENTS),
            rng.choice(["hi", "", " ", "línea\n😀", None]),
            rng.choice([*PATHS, *[None] * 6]),
            rng.choice([*CONTENTS, None]),
            urls(rng),
            START + rng.randrange(50) * MINUTE,
        )
        for index in range(350)
    ]
    return add_duplicates(rng, rows)


def receipts(rng: random.Random) -> list[tuple]:
    rows = []
    envelopes = [parcel(rng, index) for index in range(30)]
    for client in range(14):
        now = START + client // 4 * DAY
        for event_index in range(150 if client < 2 else 40):
            now += rng.choice(TIME_GAPS[:9])
            conn = event_index // 12 + rng.randrange(3)
            kind = rng.choice(["open", "refused", "refused", "close", *["message"] * 8])
            raw = rng.choice(
                [
                    "{}",
                    rng.choice(MALFORMED_AND_EDGE_CASE_MESSAGES),
                    *[serialize_envelope(rng, rng.choice(envelopes))] * 5,
                ]
            )
            rows.append(
                (
                    f"k{client}",
                    2 * event_index - 9,
                    now,
                    RELAYS[conn % 4],
                    conn,
                    kind,
                    raw if kind == "message" else None,
                )
            )
    return add_duplicates(rng, rows)


def make_log_line(
    frame: tuple, utc_offset: timedelta = timedelta(0), **overrides
) -> str:
    fields = dict(
        zip(("relay_id", "seq", "ts", "conn_id", "client_id", "kind", "raw"), frame)
    )
    event_time = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        microseconds=fields["ts"]
    )
    fields["ts"] = (
        event_time.astimezone(timezone(utc_offset)).isoformat().replace("+00:00", "Z")
    )
    return json.dumps(
        {key: value for key, value in (fields | overrides).items() if value is not ...}
    )


def log_lines(rng: random.Random, archived_frames: list[tuple]) -> list[tuple]:
    new_frames = [
        (frame[0], 10**15 + index % 25, *frame[2:])
        for index, frame in enumerate(archived_frames[:40])
    ]
    lines = [
        make_log_line(frame, timedelta(minutes=rng.choice([0, 120, -210])))
        for frame in archived_frames[:20] + new_frames + new_frames[:10]
    ]
    overrides = {
        "relay_id": [None, 5, ..., ""],
        "seq": ["5", 1.5, 2.0, 2**63, -(2**63), True, None],
        "ts": [
            "2025-02-30T10:00:00Z",
            "2025-03-13T25:00:00Z",
            "2025-03-13T10:00:00",
            "2025-03-13",
            "now",
            1741860000,
        ],
        "conn_id": [..., []],
        "client_id": [..., 7],
        "kind": ["Open", "ping", None],
        "raw": [..., {}],
        "shipper": ["north"],
    }
    lines += [
        make_log_line(rng.choice(new_frames), **{key: value})
        for key, values in overrides.items()
        for value in values
    ]
    lines += [None, "", "  ", "[]", lines[0][:30], lines[0] + "x", lines[0] + lines[0]]
    rng.shuffle(lines)
    return [(index, f"log{index % 3}", line) for index, line in enumerate(lines)]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    frame_rows = frames(rng)
    saved_file_keys = [
        (f"k{client}", name)
        for client in (0, 1, 2, 13, 99)
        for name in ("a.txt", "A.txt", ".hidden", "sub")
    ]
    return {
        "frames": frame_rows,
        "log_lines": log_lines(rng, frame_rows),
        "failures": add_duplicates(
            rng,
            [
                (
                    frame[0],
                    frame[1],
                    f"c{int(frame[3][1:]) + rng.choice([0, 0, 1, -1])}",
                )
                for frame in frame_rows[::3]
            ]
            + [("idle", 1, "c0")],
        ),
        "relays": list(
            zip(
                [*RELAYS, "idle"],
                (f"ws://{n}" for n in range(5)),
                [True, True, True, None, False],
            )
        ),
        "requests": generate_requests(rng),
        "client_runs": [
            (
                f"k{client}",
                ["listen", "poll"][client % 2],
                rng.choice(["ann", "ann", "", None]),
                urls(rng),
                START + client // 4 * DAY,
            )
            for client in [*range(13), 20, 21]
        ],
        "receipts": receipts(rng),
        "saved_files": [
            (index, *file_key, rng.choice(CONTENTS))
            for index, file_key in enumerate(saved_file_keys)
        ],
    }
