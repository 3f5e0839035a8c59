"""Tests for message decoding. The malformed payloads are synthetic."""

from datetime import UTC, datetime

from cellmeter.operators.decode import (
    decode_complete_events,
    decode_messages,
    find_rejected_messages,
)
from cellmeter.schemas import EVENT_COLUMNS, MESSAGE_SCHEMA
from tests.support import (
    at,
    create_df,
    make_payload,
    get_physical_plan,
    collect_sorted_rows,
)

VALID_PAYLOAD = make_payload(at("10:00"), "d1", "a1", 7, "web")
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"5",
    b"ping",
    b"\xff\xfe",
    VALID_PAYLOAD[:-1],
    b"[" + VALID_PAYLOAD + b"]",
]


def messages(spark, payloads):
    return create_df(
        spark,
        [(0, offset, at("10:00"), payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def decode_field(spark, field_name, json_literals):
    """Map each JSON literal to its decoded `field_name` value, asserting adjacent fields are intact."""
    payloads = [
        f'{{"id": "d1", "{field_name}": {literal}, "antenna_id": "a1"}}'.encode()
        for literal in json_literals
    ]
    events_df = decode_messages(messages(spark, payloads))
    assert collect_sorted_rows(events_df.select("id", "antenna_id").distinct()) == [
        ("d1", "a1")
    ]
    decoded_values = [
        value
        for _, value in collect_sorted_rows(events_df.select("msg_offset", field_name))
    ]
    return dict(zip(json_literals, decoded_values, strict=True))


def test_parses_epoch_seconds_and_iso_timestamps_regardless_of_session_timezone(
    spark, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    expected = {
        "1670493600": at("10:00"),
        "-1": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        '"2022-12-08T10:00:05Z"': at("10:00:05"),
        '"2022-12-08T10:59:59.123456Z"': at("10:59:59.123456"),
        '"2022-12-08T11:30:00.5+01:30"': at("10:00:00.5"),
        '"2022-12-08T10:00:05"': at("10:00:05"),
        '"2022-12-08T10:25Z"': at("10:25"),
        '"2022-12-08T10:25"': at("10:25"),
    }
    assert decode_field(spark, "timestamp", expected) == expected


def test_invalid_timestamps_decode_to_null(spark):
    invalid_literals = [
        '"1670493600"',
        '"18:00"',
        '"2022-02-30T10:00:00Z"',
        '""',
        "1.5",
        "true",
        "null",
        "{}",
    ]
    out_of_range_epochs = [str(1670493600 * 10**exponent) for exponent in (3, 6, 9, 12)]
    assert set(
        decode_field(
            spark, "timestamp", invalid_literals + out_of_range_epochs
        ).values()
    ) == {None}


def test_bytes_field_accepts_only_64_bit_json_integers(spark):
    valid_cases = {
        str(number): number for number in (0, -5, 2**31, 2**63 - 1, -(2**63))
    }
    invalid_cases = dict.fromkeys(
        [str(2**63), '"188"', '"zz"', "1.0", "1e3", "true", "null", "[1]"]
    )
    assert (
        decode_field(spark, "bytes", valid_cases | invalid_cases)
        == valid_cases | invalid_cases
    )


def test_strings_are_unescaped_and_otherwise_unchanged(spark):
    expected = {
        '" Web "': " Web ",
        '""': "",
        r'"café \"x\""': 'café "x"',
        "17": "17",
        "true": "true",
        "null": None,
    }
    assert decode_field(spark, "app", expected) == expected


def test_decodes_only_top_level_fields_case_sensitively(spark):
    payload = b'{"extra": {"id": "nested"}, "ID": "upper",\n "bytes" : 3}'
    events_df = decode_messages(messages(spark, [payload])).select(*EVENT_COLUMNS)
    assert collect_sorted_rows(events_df) == [(None, None, None, 3, None)]


def test_malformed_message_decodes_to_all_null_fields(spark):
    events_df = decode_messages(messages(spark, MALFORMED_PAYLOADS)).select(
        *EVENT_COLUMNS
    )
    assert collect_sorted_rows(events_df) == [(None,) * 5] * len(MALFORMED_PAYLOADS)


def test_every_message_is_complete_or_rejected_with_reason(spark):
    edge_case_payload = make_payload(at("10:00"), "", "", -1, "")
    incomplete_payload = b'{"id": "d1", "bytes": "7", "app": "web"}'
    messages_df = messages(
        spark,
        [
            VALID_PAYLOAD,
            edge_case_payload,
            incomplete_payload,
            b"{}",
            *MALFORMED_PAYLOADS,
        ],
    )
    all_fields = ",".join(EVENT_COLUMNS)

    assert collect_sorted_rows(
        decode_complete_events(messages_df).select("msg_offset")
    ) == [(0,), (1,)]
    assert collect_sorted_rows(
        find_rejected_messages(messages_df).drop("msg_partition", "arrived_at")
    ) == [
        (2, incomplete_payload, "incomplete", "timestamp,antenna_id,bytes"),
        (3, b"{}", "incomplete", all_fields),
        *(
            (offset, payload, "unreadable", all_fields)
            for offset, payload in enumerate(MALFORMED_PAYLOADS, 4)
        ),
    ]


def test_filters_do_not_duplicate_json_parsing(spark):
    assert (
        get_physical_plan(
            decode_complete_events(messages(spark, [VALID_PAYLOAD]))
        ).count("from_json")
        == 1
    )
