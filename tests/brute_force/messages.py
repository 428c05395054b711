"""Message parsing, attachment decoding and aggregation helpers for the reference implementations."""

import base64
import hashlib
import json
import re
from collections import defaultdict
from functools import cache
from operator import attrgetter
from types import SimpleNamespace

from tests.rows import read_table

KEYS = ("sender", "recipient", "id", "string", "file", "filename")


def group_rows(rows, *key):
    key = attrgetter(*key) if isinstance(key[0], str) else key[0]
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_strict_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    value = json.loads(
        text or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
    )
    if re.search("[\ud800-\udfff]", json.dumps(value, ensure_ascii=False)):
        raise ValueError("lone surrogate")
    return value


def validate_envelope(raw):
    try:
        body = parse_strict_json(raw)
    except ValueError:
        return None, "invalid_json"
    if not isinstance(body, dict):
        return None, "not_object"
    for key in set(KEYS) & set(body):
        if not isinstance(body[key], str) and (
            body[key] is not None or key in ("sender", "id")
        ):
            return None, "bad_type"
    return body, None


def clean(path):
    segments = [segment for segment in path.split("/") if set(segment) - {"."}]
    return segments[-1].strip(".") if segments else ""


def md5(content):
    return None if content is None else hashlib.md5(content).hexdigest()


def decoded(row):
    body, error = validate_envelope(row.raw) if row.kind == "message" else (None, None)
    row = SimpleNamespace(
        **vars(row),
        **{key: (body or {}).get(key) for key in KEYS},
        body=body,
        error=error
    )
    row.is_parcel = bool({"string", "file"} & set(body or ()))
    row.is_identify = row.sender is not None
    row.line = None if row.string is None else "Got string: " + row.string

    row.safe_name = row.content = row.file_error = None
    if row.file is not None and row.filename is not None:
        row.safe_name = clean(row.filename)
        base64_chars = "".join(re.findall("[A-Za-z0-9+/=]", row.file))
        if not row.safe_name:
            row.file_error = "empty_name"
        elif len(base64_chars) % 4 or "=" in base64_chars.removesuffix(
            "="
        ).removesuffix("="):
            row.file_error = "bad_base64"
        else:
            row.content = base64.b64decode(base64_chars)
    row.byte_count = None if row.content is None else len(row.content)
    row.file_facts = (row.safe_name, row.byte_count, md5(row.content), row.file_error)
    return row


def deduplicate(rows, *key):
    return [copies[0] for _, copies in sorted(group_rows(rows, *key).items())]


@cache
def frames(folder):
    return [
        decoded(row)
        for row in deduplicate(read_table(folder, "frames"), "relay_id", "seq")
    ]


@cache
def receipts(folder):
    return [
        decoded(row)
        for row in deduplicate(read_table(folder, "receipts"), "client_id", "event_no")
    ]


def parcels(folder):
    return [frame for frame in frames(folder) if frame.is_parcel]


def copies_by_id(folder):
    sorted_parcels = sorted(parcels(folder), key=attrgetter("ts", "relay_id", "seq"))
    return group_rows(
        (parcel for parcel in sorted_parcels if parcel.id is not None), "id"
    )


def count(rows, predicate):
    return sum(
        1
        for row in rows
        if (getattr(row, predicate) if isinstance(predicate, str) else predicate(row))
    )


def count_distinct(rows, field):
    return len({getattr(row, field) for row in rows} - {None})


def sum_raw_bytes(rows):
    return sum(len((row.raw or "").encode()) for row in rows if row.kind == "message")
