"""Test parsing and serialization of player messages. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random

import pytest

from chartlake import schemas
from chartlake.jobs.listening import live_events_replay
from chartlake.jobs.live import live_ingest_stream
from chartlake.jobs.registry import get_reference_sql
from chartlake.sources.messages import parse_messages
from tests.support import assert_same_rows, query, collect_sorted_rows

REQUIRED_FIELDS = {
    "event_id": "e",
    "track_id": "t",
    "event_timestamp": "2025-07-08T10:00:00Z",
}


def payload(**fields) -> str:
    return json.dumps(REQUIRED_FIELDS | fields)


@pytest.fixture
def parse(frame):
    def parse_column(payloads, column):
        messages_df = frame("message_id bigint, payload string", enumerate(payloads))
        return [
            value
            for _, value in collect_sorted_rows(
                parse_messages(messages_df), "message_id", column
            )
        ]

    return parse_column


def test_payload_must_be_single_valid_json_object(parse):
    valid = payload()
    malformed = [
        None,
        "",
        "null",
        "7",
        valid[:-1],
        valid + "x",
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid},null]",
        f'{valid},{{"event_id":0}}]',
        valid.replace('"', "'"),
        payload(extra=float("nan")),
    ]
    assert (
        parse([valid, f" {valid}\r\n", payload(extra={"a": [1]})], "problem")
        == [None] * 3
    )
    assert parse(malformed, "problem") == ["not a JSON object"] * len(malformed)


def test_invalid_messages_report_rejection_reason(parse):
    expected_errors = {
        "{}": "no event_id",
        payload(event_id=5): "no event_id",
        payload(track_id=""): "no track_id",
        payload(event_timestamp="2025-07-08 10:00:00"): "bad event_timestamp",
        payload(event_timestamp="2025-06-31T10:00:00Z"): "bad event_timestamp",
    }
    assert parse(expected_errors, "problem") == [*expected_errors.values()]


@pytest.mark.parametrize(
    ("member", "sent", "read"),
    [
        (
            "region",
            ["\N{MUSICAL NOTE}\n", "", 5, ["a"], None],
            ["\N{MUSICAL NOTE}\n", ""],
        ),
        (
            "stream_duration_sec",
            [-(2**31), 7, 2**31, 10**50, 7.0, "7", True],
            [-(2**31), 7],
        ),
        ("completed", [True, 1, False, 0, 2, 1.0, "true"], [True, True, False, False]),
    ],
)
def test_optional_fields_with_wrong_type_become_null(parse, member, sent, read):
    payloads = [payload(**{member: value}) for value in sent]
    assert parse(payloads, member) == read + [None] * (len(sent) - len(read))
    assert parse(payloads, "problem") == [None] * len(sent)


def test_parses_payload_with_oversized_numbers(parse):
    digits = "9" * 1200
    payloads = [
        payload(extra=int(digits), stream_duration_sec=int(digits), region=f'"{digits}')
    ]
    assert (
        parse(payloads, "problem") == parse(payloads, "stream_duration_sec") == [None]
    )
    assert parse(payloads, "region") == [f'"{digits}']


@pytest.mark.parametrize("depth", [998, 999, 1100, 100_000])
def test_parses_deeply_nested_payload(parse, depth):
    nested_values = [
        "[" * depth + "9" * 1200 + "]" * depth,
        '{"region":' * depth + '"]"' + "}" * depth,
    ]
    template = payload(extra="NEST", platform="NEST", region='}"[')
    payloads = [f" {template}\n".replace('"NEST"', value) for value in nested_values]
    assert parse(payloads, "problem") == parse(payloads, "platform") == [None, None]
    assert parse(payloads, "region") == ['}"['] * 2


def test_validation_result_is_independent_of_nesting_depth(parse):
    rng = random.Random(1)
    valid = payload(a=[1, {"b": "NEST", "c": [[], {}]}, "[\\"], d={"e": -2})
    fuzzed_payloads = [
        valid + suffix for suffix in ("", "x", ",5", "{}", f",{valid}", ' "}', "]")
    ]
    for offset in rng.choices(range(len(valid)), k=300):
        token = rng.choice(["", "[]", "{}", "][", "},{", *'[]{},:"\\ 0'])
        fuzzed_payloads.append(
            valid[:offset] + token + valid[offset + rng.randrange(2) :]
        )
    nested_payloads = [
        text.replace('"NEST"', "[" * 1001 + '"NEST"' + "]" * 1001)
        for text in fuzzed_payloads
    ]
    errors = parse(fuzzed_payloads, "problem")
    assert {None, "not a JSON object", "no event_id"} <= set(errors)
    assert parse(nested_payloads, "problem") == errors


def test_every_message_is_ingested_or_quarantined_with_payload(spark, lake, awkward):
    accepted = collect_sorted_rows(
        live_ingest_stream(spark, awkward, lakehouse=lake), "message_id"
    )
    rejected = collect_sorted_rows(
        lake.read("rejected_messages"), "message_id", "payload"
    )
    queued = collect_sorted_rows(
        query(awkward, "SELECT message_id, payload FROM live_messages")
    )
    assert rejected == [message for message in queued if message[:1] not in accepted]
    assert len(accepted) + len(rejected) == len(queued)


def test_events_round_trip_through_replay_and_ingest(spark, delivery, deliver):
    messages = live_events_replay(spark, delivery).toArrow()
    assert_same_rows(messages, live_events_replay(spark, delivery))
    assert messages.column_names == list(schemas.MESSAGE)
    assert messages["received_at"].null_count == 0

    ingested_df = live_ingest_stream(spark, deliver(live_messages=messages.to_pylist()))
    assert collect_sorted_rows(ingested_df, "message_id") == [
        (n + 1,) for n in range(len(messages))
    ]
    truncated_timestamp = "date_trunc('second', event_timestamp) AS event_timestamp"
    expected_sql = f"SELECT * REPLACE ({truncated_timestamp}) FROM ({get_reference_sql('player_events')})"
    assert_same_rows(ingested_df.drop("message_id"), query(delivery, expected_sql))
