"""Boundary and edge-case tests for column expressions and business rules."""

from __future__ import annotations

import sys
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from chartlake.functions import dates, numbers, rules, text
from tests.support import collect_sorted_rows


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression against ``(*inputs, expected)`` test cases."""

    def assert_expression(schema, expression, cases):
        input_df = frame(
            f"n int, {schema}", [(n, *case[:-1]) for n, case in enumerate(cases)]
        )
        results = [
            result
            for _, result in collect_sorted_rows(input_df.select("n", expression))
        ]
        assert [
            (*case[:-1], actual) for case, actual in zip(cases, results, strict=True)
        ] == cases

    return assert_expression


def test_parse_date_requires_valid_date_in_exact_format(check):
    invalid_dates = [
        "2025-02-29",
        "2025-7-7",
        " 2025-07-07",
        "2025-07-07\n",
        "2025-07-07T00",
        "",
        None,
    ]
    cases = [
        ("2024-02-29", date(2024, 2, 29)),
        *((value, None) for value in invalid_dates),
    ]
    check("x string", dates.parse_date(F.col("x")), cases)


def test_parse_utc_time_ignores_session_time_zone(check):
    cases = [
        ("2025-07-07 23:59:59", datetime(2025, 7, 7, 23, 59, 59)),
        # This time falls in a daylight saving gap in the session time zone.
        ("2024-09-29 03:00:00", datetime(2024, 9, 29, 3)),
        ("2025-07-07 24:00:00", None),
        ("2025-07-07 12:00:60", None),
        ("2025-07-07 12:00:00.5", None),
        ("2025-07-07T12:00:00", None),
    ]
    check("x string", dates.parse_utc_time(F.col("x")), cases)


def test_iso_instants_round_trip(check):
    instants = ["2025-07-07T00:00:00Z", "1969-12-31T23:59:59Z", "2024-09-29T03:00:00Z"]
    round_trip_expr = dates.format_iso_instant(dates.parse_iso_instant(F.col("x")))
    check(
        "x string",
        round_trip_expr,
        [*zip(instants, instants), ("2025-07-07T00:00:00+00:00", None)],
    )


def test_utc_date_and_hour_handle_pre_epoch_timestamps(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    check(
        "x timestamp",
        dates.utc_date("x"),
        [(pre_epoch, date(1969, 12, 31)), (None, None)],
    )
    check("x timestamp", dates.utc_hour("x"), [(pre_epoch, 23), (None, None)])


def test_percentage_rounds_half_up(check):
    def compute_expected(part, total):
        return float(
            (Decimal(100 * part) / total).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )

    pairs = [
        (part, total) for total in (1, 3, 16, 80, 2000) for part in range(total + 1)
    ]
    cases = [(*pair, compute_expected(*pair)) for pair in pairs]
    check("a bigint, b bigint", numbers.percentage(F.col("a"), F.col("b")), cases)


def test_divide_half_up_rounds_ties_away_from_zero(check):
    cases = [
        (300, 1),
        (299, 0),
        (-300, -1),
        (-299, 0),
        (2**63 - 1, 2**63 // 600),
        (None, None),
    ]
    check("x bigint", numbers.divide_half_up(F.col("x"), 600), cases)


def test_white_space_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - separators


def test_artist_credits_preserve_empty_and_duplicate_elements(check):
    padded = "\N{NO-BREAK SPACE}A B\t;;A B;"
    check(
        "x string",
        text.split_artist_credits("x"),
        [(padded, ["A B", "", "A B", ""]), (None, None)],
    )
    check(
        "x string",
        text.extract_lead_artist("x"),
        [(padded, "A B"), (" ;B", ""), (None, None)],
    )


def test_artist_ids_are_zero_padded_without_truncation(check):
    check(
        "x bigint",
        text.format_artist_id(F.col("x")),
        [(7, "A0007"), (12_345, "A12345")],
    )
    check(
        "x string",
        text.parse_artist_id("x"),
        [("A0007", 7), ("A7b", None), ("B0007", None)],
    )


def test_listener_count_at_threshold_gets_lower_tier(check):
    cases = [
        (10_000_001, "Mega"),
        (10_000_000, "Major"),
        (1_000_000, "Mid"),
        (100_000, "Indie"),
        (None, "Indie"),
    ]
    check("monthly_listeners bigint", F.expr(rules.LISTENER_TIER), cases)


def test_energy_at_threshold_gets_lower_level(check):
    cases = [(0.71, "High"), (0.7, "Medium"), (0.4, "Low"), (None, "Low")]
    check("energy double", F.expr(rules.ENERGY_LEVEL), cases)


def test_mood_defaults_to_melancholic(check):
    cases = [
        (0.61, 0.61, "Happy"),
        (0.39, 0.61, "Intense"),
        (0.61, 0.39, "Peaceful"),
        (0.9, 0.6, "Melancholic"),
        (0.9, 0.4, "Melancholic"),
        (0.4, 0.9, "Melancholic"),
        (None, 0.9, "Melancholic"),
    ]
    check("valence double, energy double", F.expr(rules.MOOD), cases)
