"""Small input tables full of edge cases: ties, boundary values, nulls, duplicates and near-identical keys.

All data is synthetic, including the deliberately malformed message payloads.
"""

import json
import random
from datetime import timedelta, timezone

from tests.support import at

# The gateway is a hot key that accounts for a third of the rows.
USER_IDS = ["gateway"] * 6 + [
    "u1",
    "U1",
    " u1",
    "u2",
    "u3",
    "u4",
    "u5",
    "u6",
    "",
    "stranger",
    "null",
    None,
]
ANTENNAS = ["a1", "a1", "a1", "a2", "a2", "a3", "A1", "", "Ａ", "\U0001f4e1", None]
APPS = [
    "video",
    "video",
    "Video",
    "chat",
    "",
    "null",
    'say "hi"\t\\',
    "café",
    "café",
    "x" * 5000,
    None,
]
BYTE_COUNTS = [0, 1, 10, 10, 20, 30, 50, 50, 100, -10, -60, None]
QUOTAS = [None, -1, 0, 10, 50, 50, 60, 100, 100, 150, 400, 2**40, 2**40 + 20]
EMAILS = [
    "a@example.com",
    " A@example.com ",
    "b@example.com",
    "c@example.com",
    "d@example.com",
    "",
    "  ",
    None,
]
INVALID_CALENDAR_HOURS = [
    (2024, 2, 30, 1),
    (2023, 2, 29, 0),
    (2024, 13, 1, 0),
    (2024, 2, 20, 24),
    (2024, 2, 20, -1),
    (2024, 2, 0, 5),
    (2024, 2, 21, None),
    (None, 2, 29, 19),
    (None, None, None, None),
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"restart",
    b"null",
    b"7",
    b'[{"id":"u1"}]',
    b'{"id":"u1"} x',
    b"\xff\xfe",
    b"{'id':'u1'}",
]
EDGE_CASE_PAYLOADS = [
    b"{}",
    b' {"id": 7, "app": true, "antenna_id": {"a":[1]}, "bytes": 1.0} ',
    b'{"timestamp":"2024-03-11","id":"u1","bytes":"5","Bytes":5,"extra":[1e3],"extra":"7"}',
    b'{"timestamp":"not set","id":"u2","bytes":1e3,"":null,"sig\\u006eal":-3,"nested":{"id":"u3"}}',
    b'{"timestamp":1710183600.5,"id":"u2","bytes":9223372036854775808}',
    b'{"timestamp":"2024-03-11T19:00:00Z","id":"u\xff","bytes":5}',
]
# A cluster spanning the antimeridian with two co-located antennas, a cluster at the pole, and invalid sites.
SITES = [
    ("a1", 10.0, 179.995, 200),
    ("a2", 10.0, -179.995, 300),
    ("spare", 10.02, 180.0, 150),
    ("Spare", 10.02, 180.0, 100),
    ("unrated", 10.0, 179.996, 0),
    ("a3", 89.995, 0.0, 50),
    ("", 89.995, 180.0, 120),
    ("A1", 179.0, 10.0, 50),
    ("Ａ", None, 10.0, None),
]


def generate_edge_case_tables(seed):
    """Generate rows for each input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "usage_archive": _generate_archive(rng),
        "usage_events": _generate_events(
            rng, ["2024-03-03 23:00", "2024-03-06 18:30", "2024-03-10 06:00"], 900
        ),
        "device_messages": _generate_messages(rng),
        "user_metadata": _generate_users(rng),
        "user_updates": _generate_updates(rng),
        "relay_events": _generate_events(rng, ["2024-03-06 18:30"], 100),
        "antenna_sites": [(asset_id, *site) for asset_id, site in enumerate(SITES)],
    }


def _generate_traffic(rng):
    byte_count = 2**40 if rng.random() < 0.01 else rng.choice(BYTE_COUNTS)
    return rng.choice(USER_IDS), rng.choice(ANTENNAS), byte_count, rng.choice(APPS)


def _add_jitter(rng, timestamp):
    return timestamp + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 30_000_000]))


def _generate_archive(rng):
    days = [at("2024-02-23") + timedelta(days=day) for day in range(11)]
    hours = [
        (day.year, day.month, day.day, hour) for day in days for hour in (0, 19, 23)
    ]
    rows = [(*_generate_traffic(rng), *rng.choice(hours)) for _ in range(1200)]
    rows += [
        (*_generate_traffic(rng), *hour)
        for hour in [*INVALID_CALENDAR_HOURS, (2000, 1, 1, 0), (2024, 2, 20, 3)] * 2
    ]
    rows += [
        ("closed", "a1", 5, "chat", *hour)
        for hour in [(2024, 2, 22, 4), (2024, None, 1, 1), hours[0]]
    ]
    return rows + rng.sample(rows, 60)


def _generate_events(rng, start_times, count):
    rows = []
    for _ in range(count):
        received_at = _add_jitter(
            rng, at(rng.choice(start_times)) + timedelta(minutes=rng.randrange(130))
        )
        lateness = timedelta(
            minutes=rng.choice(
                [0] * 8 + [1, 2, 6, 7, 20, 70, 400, 3000, 7 * 1440, -2, -5, -6]
            )
        )
        event_time = rng.choices(
            [received_at - lateness, None, at("2000-01-01"), at("1969-12-31 23:00")],
            [95, 3, 1, 1],
        )[0]
        rows.append((event_time, *_generate_traffic(rng), received_at))
    duplicates = [
        (*row[:-1], row[-1] + timedelta(hours=rng.choice([0, 0, 1])))
        for row in rng.sample(rows, count // 10)
    ]
    return rows + duplicates


def _generate_messages(rng):
    timestamp_formatters = [
        lambda timestamp: timestamp.isoformat().replace("+00:00", "Z"),
        lambda timestamp: timestamp.astimezone(
            timezone(timedelta(hours=-3.5))
        ).isoformat(),
        lambda timestamp: timestamp.strftime("%Y-%m-%d %H:%M:%S"),
        lambda timestamp: int(timestamp.timestamp()),
    ]
    messages = []
    for event_time, *traffic, received_at in _generate_events(
        rng, ["2024-03-11 18:00", "2024-03-12 11:00"], 400
    ):
        values = [event_time and rng.choice(timestamp_formatters)(event_time), *traffic]
        fields = list(
            zip(["timestamp", "id", "antenna_id", "bytes", "app"], values, strict=True)
        )
        record = {
            name: value
            for name, value in rng.sample(fields, 5)
            if value is not None or rng.random() < 0.5
        }
        payload = json.dumps(
            record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        ).encode()
        messages.append(
            (
                received_at,
                (
                    payload[: rng.randrange(len(payload))]
                    if rng.random() < 0.05
                    else payload
                ),
            )
        )
    messages += [
        (at("2024-03-11 19:02:30"), payload)
        for payload in MALFORMED_PAYLOADS + EDGE_CASE_PAYLOADS
    ]

    offsets = {0: 1000, 1: 65_500, 2: -3}
    rows = []
    for received_at, payload in sorted(messages, key=lambda message: message[0]):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 1024, 200_000], [94, 3, 2, 1])[0]
        rows.append((partition, offsets[partition], received_at, payload))
    return rows


def _generate_users(rng):
    user_ids = [
        "gateway",
        "u1",
        "u1",
        "U1",
        "u2",
        "u3",
        "u3",
        "u3",
        "u4",
        "u5",
        "u6",
        "",
        "idle",
        "closed",
        None,
        None,
    ]
    rows = [
        (user_id, rng.choice(["Zoë", "", None]), rng.choice(EMAILS), rng.choice(QUOTAS))
        for user_id in user_ids
    ]
    return rows + rng.sample(rows, 3)


def _generate_updates(rng):
    rows = []
    for update_id in range(70):
        user_id = rng.choice([*USER_IDS[4:-4], "newcomer", None])
        changed_at = _add_jitter(
            rng, at("2024-02-24 19:00") + timedelta(days=rng.randrange(0, 9, 2))
        )
        is_deleted = rng.random() < 0.25
        attributes = (
            (None, None, None)
            if is_deleted
            else (f"name {update_id}", rng.choice(EMAILS), rng.choice(QUOTAS[:6]))
        )
        rows.append((update_id * 3, changed_at, is_deleted, user_id, *attributes))
    return [
        *rows,
        (500, at("2024-03-01"), True, "closed", None, None, None),
        *rng.sample(rows, 8),
    ]
