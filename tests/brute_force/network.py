"""Brute-force reference implementations of the sender-recipient graph queries."""

from collections import Counter
from itertools import pairwise

from tests.brute_force.messages import copies_by_id, frames, group_rows, md5, parcels
from tests.rows import MINUTE


def users(folder):
    return {frame.sender for frame in frames(folder) if frame.sender}


def is_between_two(parcel):
    return parcel.sender and parcel.recipient and parcel.sender != parcel.recipient


def group_by_user_pair(folder):
    first_copies = sorted(
        (copies[0] for copies in copies_by_id(folder).values()),
        key=lambda p: (p.ts, p.id),
    )
    return group_rows(
        filter(is_between_two, first_copies),
        lambda p: tuple(sorted((p.sender, p.recipient))),
    )


def weights(folder):
    edges = {
        (p.sender, p.recipient, p.id)
        for p in parcels(folder)
        if p.id is not None and is_between_two(p)
    }
    return Counter(edge[:2] for edge in edges)


def expect_conversation_pairs(folder):
    for pair, messages in group_by_user_pair(folder).items():
        sent_counts = (sum(p.sender == name for p in messages) for name in pair)
        turns = sum(
            previous.sender != current.sender
            for previous, current in pairwise(messages)
        )
        yield *pair, *sent_counts, sum(
            p.file is not None for p in messages
        ), turns, messages[0].ts, messages[-1].ts


def expect_reply_threads(folder):
    for messages in group_by_user_pair(folder).values():
        root_and_depth = {}
        for p in messages:
            candidates = [
                other
                for other in messages
                if other.sender != p.sender and 0 < p.ts - other.ts <= 10 * MINUTE
            ]
            parent = candidates[-1] if candidates else None
            root_and_depth[p.id] = (
                (root_and_depth[parent.id][0], root_and_depth[parent.id][1] + 1)
                if parent
                else (p.id, 0)
            )
            yield p.id, parent and parent.id, parent and p.ts - parent.ts, *root_and_depth[
                p.id
            ]


def expect_correspondent_groups(folder):
    edges = {(p.sender, p.recipient) for p in parcels(folder) if is_between_two(p)}
    mutual_edges = group_rows(
        (pair for pair in edges if pair[::-1] in edges), lambda pair: pair[0]
    )
    unvisited = users(folder)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = unvisited & {other for _, other in mutual_edges[member]}
            component += neighbors
            unvisited -= neighbors
        yield from (
            (member, min(component), len(component), len(mutual_edges[member]))
            for member in component
        )


def expect_user_rank(folder):
    edge_weights = weights(folder)
    sent = Counter()
    received = Counter()
    for (sender, recipient), weight in edge_weights.items():
        sent[sender] += weight
        received[recipient] += weight
    names = set(sent) | set(received)
    scores = {name: 1 / len(names) for name in names}
    for _ in range(20):
        teleport_mass = 0.15 + 0.85 * sum(
            scores[name] for name in names if not sent[name]
        )
        next_scores = {name: teleport_mass / len(names) for name in names}
        for (sender, recipient), weight in edge_weights.items():
            next_scores[recipient] += 0.85 * scores[sender] * weight / sent[sender]
        scores = next_scores
    return ((name, scores[name], sent[name], received[name]) for name in names)


def expect_file_spread(folder):
    for content, transfers in group_rows(
        (p for p in parcels(folder) if p.content and p.sender and p.recipient),
        "content",
    ).items():
        origin = min(transfers, key=lambda p: (p.ts, p.relay_id, p.seq)).sender
        frontier, hops, paths = (
            {(p.recipient, p.ts) for p in transfers if p.sender == origin},
            1,
            [],
        )
        while frontier:
            paths += [(name, hops, ts) for name, ts in frontier if name != origin]
            frontier, hops = (
                {
                    (p.recipient, p.ts)
                    for p in transfers
                    for name, ts in frontier
                    if p.sender == name and p.ts > ts
                },
                hops + 1,
            )
        for name, user_paths in group_rows(paths, lambda path: path[0]).items():
            yield md5(content), name, origin, min(path[1] for path in user_paths), min(
                path[2] for path in user_paths
            )


def edits(a, b):
    """Return the Levenshtein distance between two strings, capped at 2."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return 0 if a == b else 1 if a[1:] == b[1:] or a[1:] == b or a == b[1:] else 2


def expect_misaddressed_recipients(folder):
    known_users = users(folder)
    for recipient, parcel_count in Counter(
        p.recipient
        for p in parcels(folder)
        if p.recipient and p.recipient not in known_users
    ).items():
        distances = (
            (edits(recipient.strip(" ").lower(), user.strip(" ").lower()), user)
            for user in known_users
        )
        distance, user = min(
            (entry for entry in distances if entry[0] < 2), default=(None, None)
        )
        yield recipient, parcel_count, user, distance
