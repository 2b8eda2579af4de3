"""A small edge-case dataset with ties, boundary values, nulls, duplicates and malformed values.

All data, including the corrupted lines and payloads, is synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from chartlake import schemas
from chartlake.sources.catalog_csv import HEADER

# The last two names sort in opposite order by code point and by UTF-16 code unit.
NAMES = [
    *(f"Act {i}" for i in range(14)),
    "act 1",
    "Ren\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Rene\N{COMBINING ACUTE ACCENT}",
    'The "Quotes", \\ Live',
    "\N{FULLWIDTH ASTERISK}Star",
    "\N{MUSICAL NOTE}Note",
]
PADDING = ["", "", "", " ", "\t", "\N{NO-BREAK SPACE}", " \N{IDEOGRAPHIC SPACE}"]
MARKETS = ["Germany", "France", "Spain", "Sweden", "Norway"]
REGIONS = [*MARKETS[:4] * 3, "germany", "France ", "Global"]
GENRES = ["pop", "pop", "Pop", "rock", "dance", "", None]
LEVELS = [0.0, 0.39, 0.4, 0.5, 0.6, 0.61, 0.7, 0.7, 0.71, 0.9, 1.0, None]
TRACK_IDS = [f"T{i:02d}" for i in range(40)] + ["t01", "T01 "]
TRENDS = [
    "MOVE_UP",
    "MOVE_UP",
    "NEW_ENTRY",
    "MOVE_DOWN",
    "SAME_POSITION",
    "move_up",
    None,
]
MONDAYS = [
    "2025-05-26",
    "2025-06-09",
    "2025-06-16",
    "2025-06-23",
    "2025-06-30",
    "2025-07-07",
]
TUESDAYS = ["2025-06-17", "2025-06-24"]
EDGE_CASE_DATES = [
    *TUESDAYS,
    "2025-09-31",
    "2025-7-7",
    "2025-07-07\n",
    "20250707",
    "",
    None,
]
PLAY_TIMES = [
    "2025-07-06 23:59:59",
    "2025-07-07 00:00:00",
    "2025-07-01 12:30:00",
    "2025-07-01 24:00:00",
    "2025-07-01 12:30:60",
    "2025-06-31 10:00:00",
    "2025-07-01T12:30:00Z",
    " 2025-07-01 12:30:00",
    None,
]
EDGE_CASE_LITERALS = [
    "1e-2",
    "+5",
    "4.5",
    " 1",
    "NaN",
    "1e999",
    "1d",
    "TRUE",
    "9" * 19,
    "",
]
EVENT_TYPES = [*["stream"] * 6, "skip", "share", "add_to_playlist", "Stream", None]
RUN_DAY = datetime(2025, 7, 7, tzinfo=UTC)


def make_message(event: dict, message_id: int) -> dict:
    """Serialize an event into a well-formed queue message."""
    payload = json.dumps(event, default=lambda ts: ts.strftime("%Y-%m-%dT%H:%M:%SZ"))
    return {"message_id": message_id, "received_at": RUN_DAY, "payload": payload}


def generate_edge_case_data(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every landing dataset, keyed by dataset name."""
    gen = _EdgeCaseGenerator(seed)
    events = [gen.event(i) for i in range(700)]
    raw_tracks = [gen.export_row(i) for i in range(90)]
    return {
        "markets": [
            {"region": name, "audience_weight": i / 2} for i, name in enumerate(MARKETS)
        ],
        "raw_tracks": raw_tracks,
        "catalog_lines": [gen.line(row) for row in raw_tracks],
        "artist_reports": [gen.report(i) for i in range(45)],
        "artists": [gen.artist(i, name) for i, name in enumerate(NAMES[:-3])],
        "tracks": [gen.track(track_id) for track_id in TRACK_IDS[:34]],
        "chart_history": gen.with_copies([gen.entry(MONDAYS) for _ in range(600)]),
        "chart_updates": gen.with_copies(
            [
                {"update_id": i, **gen.entry([*MONDAYS[3:], "2025-07-14"])}
                for i in range(150)
            ]
        ),
        "batch_events": gen.with_copies([gen.play_count(i) for i in range(200)]),
        "live_events": gen.with_copies(events),
        "live_messages": [gen.message(i) for i in range(160)],
    }


class _EdgeCaseGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(with_duplicates)
        return with_duplicates

    def padded_name(self) -> str:
        return self.choice(PADDING) + self.pick("", *NAMES) + self.choice(PADDING)

    def track_id(self) -> str:
        return self.pick("T01", self.choice(TRACK_IDS), self.choice(TRACK_IDS))

    def details(self) -> dict:
        return {
            "track_name": self.pick("NA", "null", " Padded ", 'A "B", C\\', "#1", None),
            "album_name": self.pick("Album", None),
            "track_genre": self.choice(GENRES),
            "popularity": self.pick(0, 50, 80, 80, 81, 100, None),
            "duration_ms": self.pick(0, 300, 60_300, -60_300, 2**40, 199_999, None),
            "explicit": self.pick(True, False, None),
            **{name: self.choice(LEVELS) for name in schemas.AUDIO_FEATURES},
        }

    def release(self) -> dict:
        return {
            "followers": self.pick(0, -1, 7, None),
            "latest_release_year": self.pick(
                *[2021, 2024] * 4, 2026, 1000, 999, 2**40, None
            ),
            "latest_release_month": self.pick(*[1, 7] * 3, 8, 12, 0, 13, None),
        }

    def export_row(self, index: int) -> dict:
        artist_names = ";".join(
            self.padded_name() for _ in range(self.pick(*[1] * 12, 2, 3, 4))
        )
        artists = None if self.random() < 0.1 else artist_names
        return {
            "row_no": -index,
            "track_id": self.track_id(),
            "artists": artists,
        } | self.details()

    def line(self, row: dict) -> dict:
        fields = [row[name] for name in schemas.CATALOG_RECORD]
        if self.random() < 0.4:
            literal = self.choice(EDGE_CASE_LITERALS)
            fields[self.randrange(len(fields))] = literal
        buffer = io.StringIO()
        quoting = self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
        text = buffer.getvalue()
        text = self.pick(
            *[text] * 12, text + ",", text[:-1], text[:20], HEADER, "", " "
        )
        return {
            "line_id": row["row_no"],
            "file_name": self.pick("a.csv", "b.csv"),
            "line": text,
        }

    def report(self, report_id: int) -> dict:
        return {
            "report_id": report_id,
            "artist_name": self.pick(None, *[self.padded_name()] * 9),
            "reported_at": RUN_DAY - timedelta(days=self.randrange(2)),
            "listener_estimate": self.pick(
                -1.0, 9_999.9, 10_000.9, 1_000_000.5, 1e30, None
            ),
            **self.release(),
        }

    def artist(self, index: int, name: str) -> dict:
        threshold = self.pick(100_000, 1_000_000, 10_000_000, 10_000_000)
        return {
            "artist_id": f"A{9_983 + index}" if index else "X99999",
            "artist_name": name,
            "primary_genre": self.choice(GENRES),
            "monthly_listeners": self.pick(
                threshold, threshold + 1, threshold + 1, None
            ),
            "is_verified": self.pick(True, False, None),
            "avg_popularity": self.pick(80.0, None),
            **self.release(),
        }

    def track(self, track_id: str) -> dict:
        return {
            "track_id": track_id,
            "primary_artist": self.pick(None, *NAMES),
            "artist_id": self.pick(
                None, "X99999", *(f"A{9_983 + i}" for i in range(18))
            ),
            **self.details(),
        }

    def entry(self, week_dates: list[str]) -> dict:
        return {
            "track_id": self.track_id(),
            "region": self.choice(REGIONS),
            "week_date": self.choice(week_dates * 5 + EDGE_CASE_DATES),
            "rank": self.pick(0, 1, 2, 3, 9, 10, 11, 40),
            "streams": self.pick(0, 5, 5, 1_000_000, 2**33, None),
            "trend": self.choice(TRENDS),
        }

    def play_count(self, index: int) -> dict:
        return {
            "event_id": f"EVT{index:06d}",
            "track_id": self.track_id(),
            "region": self.pick(None, *REGIONS),
            "timestamp": self.choice(PLAY_TIMES[:3] * 3 + PLAY_TIMES),
            "stream_count": self.pick(0, 1, 1, 2**33, None),
            "source": self.pick("mobile", "Mobile", "", None),
        }

    def event(self, index: int) -> dict:
        day_offset = self.pick(0, 0, 0, 1, -1, -6, -7, -8, -187, -188)
        return {
            "event_id": f"e{index}",
            "track_id": self.track_id(),
            "track_name": self.pick("Song", "Song", "song", None),
            "artist_name": self.pick(None, *NAMES[-4:]),
            "region": self.pick(None, *REGIONS),
            "event_type": self.choice(EVENT_TYPES),
            "platform": self.pick("mobile", "tablet", None),
            "event_timestamp": RUN_DAY
            + timedelta(day_offset, self.pick(0, 3600), self.pick(0, -1)),
            "stream_duration_sec": self.pick(-5, 0, 30, 200, 2**31 - 1, None),
            "completed": self.pick(0, 1, 1, 2, -1, None),
        }

    def message(self, message_id: int) -> dict:
        event = self.event(self.randrange(660, 760))
        event_ts = event["event_timestamp"].replace(microsecond=0)
        event["event_timestamp"] = event_ts.strftime("%Y-%m-%dT%H:%M:%SZ")
        field = self.choice(list(event))
        if self.random() < 0.5:
            event[field] = self.pick(
                "", None, 1, 1.0, "1", True, False, 2**31, ["x"], {"a": 1}
            )
        elif self.random() < 0.2:
            del event[field]
        text = json.dumps(
            event | {"app": {"build": 1}}, ensure_ascii=self.pick(True, False)
        )
        malformed = (
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
            text.replace('"', "'"),
        )
        return {
            "message_id": message_id,
            "received_at": event_ts
            + timedelta(seconds=self.pick(-0.000001, 0, 10, 10.000001, 300)),
            "payload": self.pick(
                *[text] * 24, f" {text}\n", *malformed, "null", "", None
            ),
        }
