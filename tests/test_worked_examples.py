"""Test jobs on small inputs with results computed by hand, independently of the reference SQL."""

from __future__ import annotations

from datetime import date, timedelta

from chartlake.jobs import business, catalog, charts, model, quality
from tests.awkward import RUN_DAY
from tests.support import collect_sorted_rows

INACTIVE_RELEASE_FIELDS = {"latest_release_year": 2020, "latest_release_month": 1}


def entry(
    track_id: str, week_date: str, rank: int, region: str = "Spain", **overrides
) -> dict:
    row = {"track_id": track_id, "region": region, "week_date": week_date, "rank": rank}
    return row | {"streams": 10, "trend": "MOVE_UP"} | overrides


def stream(event_id: str, track_id: str, days_ago: float, **overrides) -> dict:
    event = {
        "event_id": event_id,
        "track_id": track_id,
        "region": "Spain",
        "event_type": "stream",
    }
    return event | {"event_timestamp": RUN_DAY - timedelta(days_ago)} | overrides


def test_artist_filter_excludes_other_artists_with_the_same_name(spark, deliver):
    source = deliver(
        artists=[
            {
                "artist_id": "A1",
                "artist_name": "Twin",
                "monthly_listeners": 10**8,
                **INACTIVE_RELEASE_FIELDS,
            },
            {
                "artist_id": "A2",
                "artist_name": "Twin",
                "monthly_listeners": 10**4,
                **INACTIVE_RELEASE_FIELDS,
            },
        ],
        tracks=[
            {"track_id": "slow", "artist_id": "A1", "danceability": 0.1},
            {"track_id": "rising", "artist_id": "A2", "danceability": 0.9},
        ],
        chart_history=[
            entry("slow", "2025-07-07", 9),
            *[entry("rising", "2025-07-07", 1)] * 3,
        ],
        live_events=[stream("e", "rising", 0)],
    )
    assert collect_sorted_rows(model.filter_from_artists(spark, source)) == []
    assert collect_sorted_rows(model.filter_back_to_artists(spark, source)) == [
        ("Spain", "A2", "Twin", 1, 30)
    ]


def test_invalid_values_are_counted_per_column(spark, deliver):
    releases = [(99, 5), (None, 5), (2020, 13), (0, None)]
    source = deliver(
        artists=[
            dict(zip(INACTIVE_RELEASE_FIELDS, release, strict=True))
            for release in releases
        ],
        tracks=[{"liveness": 7.0, "tempo": -1.0}, {"liveness": 1.0, "tempo": 120.0}],
    )
    violations_df = quality.value_rule_check(spark, source).filter("bad_values > 0")
    assert collect_sorted_rows(
        violations_df, "column_name", "row_count", "missing_values", "bad_values"
    ) == [
        ("latest_release_month", 4, 1, 1),
        ("latest_release_year", 4, 1, 2),
        ("liveness", 2, 0, 1),
        ("tempo", 2, 0, 1),
    ]


def test_region_jobs_handle_many_markets(spark, lake, deliver):
    entries = [("R000", "2025-06-30"), ("R599", "2025-07-07"), ("R600", "2025-07-07")]
    source = deliver(
        markets=[{"region": f"R{i:03d}"} for i in range(600)],
        chart_history=[entry("T", week, 1, region) for region, week in entries],
    )
    pairs = collect_sorted_rows(charts.region_chart_overlap(spark, source))
    assert len(pairs) == 600 * 599 // 2
    assert [pair for pair in pairs if pair[2]] == [("R000", "R599", 1, 1.0, 1, 0)]

    quality.region_allow_list_check(spark, source, lakehouse=lake)
    assert collect_sorted_rows(
        lake.read("chart_history_screened"), "region", "verdict"
    ) == [
        ("R000", "allowed"),
        ("R599", "allowed"),
        ("R600", "quarantined"),
    ]


def test_region_briefing_reports_top_genre_tracks_and_date_ranges(spark, deliver):
    source = deliver(
        markets=[{"region": "Spain"}, {"region": "Norway"}],
        tracks=[
            {"track_id": "P", "track_genre": "pop"},
            {"track_id": "R", "track_genre": "rock"},
        ],
        chart_history=[
            entry("P", "2025-06-30", 1),
            entry("P", "2025-07-07", 1, trend="SAME_POSITION"),
            entry("R", "2025-07-07", 2, streams=15),
        ],
        live_events=[
            *[stream("a", "P", 0)] * 3,
            stream("b", "R", 6),
            stream("c", "R", 1),
        ]
        + [stream("too old", "P", 6.5)],
    )
    live_week = date(2025, 7, 1), date(2025, 7, 7)
    assert collect_sorted_rows(business.region_briefing(spark, source)) == [
        ("Norway", None, None, None, 0, None, *live_week, 0, None),
        (
            "Spain",
            date(2025, 6, 30),
            date(2025, 7, 7),
            "pop",
            1,
            "R",
            *live_week,
            3,
            "R",
        ),
    ]


def test_tier_changes_include_only_reports_that_cross_a_threshold(spark, deliver):
    estimates = [50_000, 100_000, 100_001, None, 2e7]
    reports = [
        {"report_id": day, "artist_name": " N ", "listener_estimate": estimate}
        | {"reported_at": RUN_DAY + timedelta(day)}
        for day, estimate in enumerate(estimates)
    ]
    changes_df = catalog.artist_tier_changes(spark, deliver(artist_reports=reports))
    assert collect_sorted_rows(
        changes_df, "artist_name", "previous_tier", "listener_tier"
    ) == [
        ("N", "Indie", "Mid"),
        ("N", "Mid", "Mega"),
    ]


def test_artist_distinct_weeks_counts_each_week_once(spark, deliver):
    source = deliver(
        artists=[{"artist_id": "A", "artist_name": "N"}],
        tracks=[{"track_id": track, "artist_id": "A"} for track in "ST"],
        chart_history=[
            entry("S", "2025-06-23", 50, trend="MOVE_DOWN"),
            entry("S", "2025-07-07", 1),
            entry("T", "2025-07-07", 2, "France"),
            entry("T", "soon", 2),
        ],
    )
    assert collect_sorted_rows(charts.artist_distinct_weeks(spark, source)) == [
        ("A", "N", 2, 1, 1, date(2025, 6, 23), date(2025, 7, 7))
    ]


def test_name_audit_counts_catalog_mismatches(spark, deliver):
    event_fields = [
        ("T", "Song", "N"),
        ("T", "song", "N"),
        ("T", "song", "N"),
        ("T", "Song", None),
    ]
    source = deliver(
        tracks=[{"track_id": "T", "track_name": "Song", "primary_artist": "N"}],
        live_events=[
            stream("e", track, 0, track_name=title, artist_name=artist)
            for track, title, artist in [*event_fields, ("unknown", "Other", "M")]
        ],
    )
    assert collect_sorted_rows(quality.live_name_audit(spark, source)) == [
        ("T", "Song", None, 1, "Song", "N"),
        ("T", "song", "N", 2, "Song", "N"),
    ]


def test_builds_weekly_charts_with_trends_from_live_events(spark, deliver):
    plays = [("A", 1), ("A", 2), ("B", 7), ("B", 0), ("B", 0), ("C", 0)]
    events = [stream(f"e{i}", *play) for i, play in enumerate(plays)]
    events += [events[-1], stream("skipped", "C", 0, event_type="skip")]
    source = deliver(markets=[{"region": "Spain"}], live_events=events)
    assert collect_sorted_rows(charts.chart_from_live_events(spark, source)) == [
        ("A", "Spain", "2025-06-30", 1, 2, "NEW_ENTRY"),
        ("B", "Spain", "2025-06-30", 2, 1, "NEW_ENTRY"),
        ("B", "Spain", "2025-07-07", 1, 2, "MOVE_UP"),
        ("C", "Spain", "2025-07-07", 2, 1, "NEW_ENTRY"),
    ]


def test_calendar_and_drilldown_filter_by_date_range_and_region(spark, deliver):
    source = deliver(
        live_events=[
            stream("first instant", "T", 0, completed=1),
            stream("last second", "T", -0.99999),
            stream("next day", "T", -1),
            stream("day before", "T", 0.00001),
            stream("abroad", "T", 0, region="France", event_type="skip"),
        ]
    )
    by_region_df = model.filter_from_calendar(spark, source)
    assert collect_sorted_rows(by_region_df) == [
        ("France", 1, 0, 0),
        ("Spain", 2, 2, 1),
    ]

    filters = {
        "regions": ["Spain"],
        "period_start": date(2025, 7, 6),
        "period_end": date(2025, 7, 7),
    }
    assert collect_sorted_rows(
        model.filter_from_calendar(spark, source, **filters)
    ) == [("Spain", 3, 3, 1)]
    daily_df = model.live_date_drilldown(spark, source, **filters).filter(
        "level = 'day'"
    )
    assert collect_sorted_rows(daily_df, "label", "total_events") == [
        ("6", 1),
        ("7", 2),
    ]


def test_artist_credits_use_the_most_popular_row(spark, deliver):
    rows = [(1, "X", 10), (2, " B ;A;;B", 90)]
    raw_tracks = [
        {
            "track_id": "T",
            "row_no": row_no,
            "artists": artists,
            "popularity": popularity,
        }
        for row_no, artists, popularity in rows
    ]
    credits_df = catalog.artist_credits(spark, deliver(raw_tracks=raw_tracks))
    assert collect_sorted_rows(credits_df) == [
        ("T", 1, "B"),
        ("T", 2, "A"),
        ("T", 3, ""),
        ("T", 4, "B"),
    ]
