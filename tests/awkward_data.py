"""Generate small input tables full of edge cases: ties, nulls, duplicates and boundary values.

All names, addresses and corrupted payloads are synthetic test data.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from cellmeter import schemas
from tests.support import create_arrow_table, at

DEVICES = (
    ["hub"] * 8
    + [f"d{n}" for n in range(10)]
    + ["D1", "d1 ", "", "é", "\U0001f4f1", None]
)
ANTENNAS = (
    ["a0"] * 4 + [f"a{n}" for n in range(1, 7)] + ["A1", "", "Ａ", "\U0001f4e1", None]
)
APPS = ["web", "web", "Web", "web ", "", "café", "café", 'say "hi"', "Ａ", None]
SIZES = [None, 0, 0, 1, 5, 5, 10, 10, 50, 100, -5, -60, 3_000_000_000]
EMAILS = [f"u{n}@example.com" for n in range(6)] + ["U1@example.com", "", "  ", None]
QUOTAS = [10, 10, 50, 100, 0, -1, 10**12, None]
CLOCK_SKEW_SECONDS = {"d1": 35, "d2": 365 * 86_400, "d3": -7200}
LOCATIONS = [
    "40.01, -3.71",
    "40.0,-3.7",
    "40.0, -3.7",
    "40.05,-3.70",
    " 41.3 ,  2.1 ",
    "-0.01, -0.0",
    "-33.3, 151",
    "90, 180.000",
    "-90.0001, 10",
    "040.1, 0.30",
    "40,5, 3,1",
    "1e1, 2",
    "40.0, 3.7\n",
    "unknown",
    None,
]


def write_tables(output_dir: Path, size: int = 1500, seed: int = 7) -> str:
    """Write the input tables, with about `size` rows per event table, and return their directory."""
    rng = random.Random(seed)

    def make_with_duplicates(make_row, count):
        rows = [make_row(rng) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    updates = [
        (*_make_user(rng), n, _random_archive_time(rng), rng.random() < 0.25)
        for n in range(size // 60)
    ]
    updates += [
        (row[0], *_make_user(rng)[1:], -1 - row[4], row[5], False)
        for row in updates[::3]
    ]
    tariffs = [
        _make_tariff(random.Random(tariff_id), tariff_id)
        for tariff_id in range(size // 50)
    ]
    tables = {
        "traffic_archive": (
            make_with_duplicates(_make_event, size),
            schemas.EVENT_SCHEMA,
        ),
        "device_messages": (_make_messages(rng, size), schemas.MESSAGE_SCHEMA),
        "user_metadata": (
            make_with_duplicates(_make_user, size // 75),
            schemas.USER_SCHEMA,
        ),
        "user_updates": (updates + updates[::4], schemas.USER_UPDATE_SCHEMA),
        "antenna_metadata": (
            make_with_duplicates(_make_antenna, size // 75),
            schemas.ANTENNA_SCHEMA,
        ),
        "antenna_metrics": (
            make_with_duplicates(_make_reading, size),
            schemas.READING_SCHEMA,
        ),
        "wrong_clock_messages": (
            _make_messages(rng, size, CLOCK_SKEW_SECONDS),
            schemas.MESSAGE_SCHEMA,
        ),
        "tariffs": (tariffs + tariffs[::4], schemas.TARIFF_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        rng.shuffle(rows)
        pq.write_table(create_arrow_table(rows, schema), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_boundary_time(rng, start, hours):
    """Return a random timestamp on or near a 30-second window boundary."""
    boundary = start + timedelta(seconds=30 * rng.randrange(120 * hours))
    return boundary + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 10_000_000]))


def _random_archive_time(rng):
    if rng.random() < 0.02:
        return _random_boundary_time(rng, datetime(1969, 12, 31, 23, tzinfo=UTC), 2)
    starts = [
        at("12:00"),
        at("12:00"),
        at("12:00", -1),
        at("22:00", -8),
        at("22:00", -2),
    ]
    return _random_boundary_time(rng, rng.choice(starts), 4)


def _make_event(rng):
    timestamp = None if rng.random() < 0.03 else _random_archive_time(rng)
    event = (timestamp, *map(rng.choice, (DEVICES, ANTENNAS, SIZES, APPS)))
    return (None,) * 5 if rng.random() < 0.01 else event


def _make_user(rng):
    ids = [*DEVICES[6:], "silent"]
    return tuple(map(rng.choice, (ids, ["Ana", "Zoë", "", None], EMAILS, QUOTAS)))


def _make_antenna(rng):
    return tuple(
        map(rng.choice, (ANTENNAS, ["m1", "M1", None], ["1.0", "2.0", None], LOCATIONS))
    )


def _make_reading(rng):
    timestamp = (
        None if rng.random() < 0.03 else _random_boundary_time(rng, at("12:00"), 10)
    )
    timestamp = _maybe_pre_epoch(rng, timestamp)
    metric = rng.choice(["status"] * 5 + ["devices_count"] * 3 + ["STATUS", None])
    return (
        timestamp,
        rng.choice(ANTENNAS),
        metric,
        rng.choice([1, 1, 1, 1, 0, 2, 9, -7, None]),
    )


def _maybe_pre_epoch(rng, timestamp):
    pre_epoch_time = _random_boundary_time(
        rng, datetime(1969, 12, 31, 22, tzinfo=UTC), 1
    )
    return pre_epoch_time if rng.random() < 0.08 else timestamp


def _make_tariff(rng, tariff_id):
    valid_from = _random_archive_time(rng) if tariff_id % 3 else at("00:00", -37)
    prices = rng.choice([0, 999, 999, None]), rng.choice([0, 7, 400_000, -3, 10**10])
    return (
        tariff_id,
        valid_from,
        rng.choice([10, 10, 50, 100, 4_000_000_000, None]),
        *prices,
    )


def _make_messages(rng, count, clock_skews=None):
    offsets = dict.fromkeys(range(3), 65_000)
    messages = []
    for _ in range(count):
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 20 + [2, 7, 200_000])
        arrived_at = _random_boundary_time(rng, at("18:00"), 4)
        resent_payloads = [
            row[3]
            for row in messages[-9:]
            if row[2] <= arrived_at and rng.random() < 0.02
        ]
        payload = (
            resent_payloads[0]
            if resent_payloads
            else _make_payload(rng, arrived_at, clock_skews or {})
        )
        messages.append((partition, offsets[partition], arrived_at, payload))
    return messages


def _make_payload(rng, arrived_at, clock_skews):
    device_id = rng.choice([*DEVICES, 17])
    timestamp = arrived_at - timedelta(
        seconds=rng.choice([0, 0, 0, 0, 10, 30, 60, 300, 3600, 90_000])
    )
    timestamp = _maybe_pre_epoch(
        rng, timestamp + timedelta(seconds=clock_skews.get(device_id, 0))
    )
    serialized_timestamps = [
        int(timestamp.timestamp()),
        timestamp.isoformat().replace("+00:00", "Z"),
        timestamp.astimezone(timezone(timedelta(hours=-3, minutes=-30))).isoformat(),
        timestamp.replace(tzinfo=None).isoformat(),
    ]
    fields = {
        "timestamp": rng.choice(
            serialized_timestamps * 9
            + ["unset", "2022-02-30T10:00:00Z", 1.5, False, None]
        ),
        "id": device_id,
        "antenna_id": rng.choice(ANTENNAS),
        "bytes": rng.choice([*SIZES, *SIZES, "5", 5.5, True, 2**63]),
        "app": rng.choice([*APPS, True]),
        "extra": {"id": "nested", "bytes": 1},
    }
    sampled_fields = rng.sample(list(fields.items()), rng.choice([5, 6, 6, 6, 6, 6]))
    payload = json.dumps(dict(sampled_fields), ensure_ascii=rng.random() < 0.5).encode()
    malformed_payloads = [
        None,
        b"",
        b"null",
        b"[1]",
        b"ping",
        b"\x1f\x8b\xff",
        payload[:-1],
        payload[:40],
    ]
    return rng.choice(malformed_payloads) if rng.random() < 0.05 else payload
