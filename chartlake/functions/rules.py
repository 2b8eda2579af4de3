"""Business rules, each defined once as a Spark SQL expression.

They can be passed to ``where``, ``selectExpr`` and ``expr`` wherever the referenced columns exist.
Null inputs satisfy no comparison, so they fall through to a rule's ``ELSE`` branch.
"""

# Artist and track classifications.
LISTENER_TIER = """CASE
    WHEN monthly_listeners > 10000000 THEN 'Mega'
    WHEN monthly_listeners > 1000000 THEN 'Major'
    WHEN monthly_listeners > 100000 THEN 'Mid'
    ELSE 'Indie'
END"""

ENERGY_LEVEL = """CASE
    WHEN energy > 0.7 THEN 'High'
    WHEN energy > 0.4 THEN 'Medium'
    ELSE 'Low'
END"""

MOOD = """CASE
    WHEN valence > 0.6 AND energy > 0.6 THEN 'Happy'
    WHEN valence < 0.4 AND energy > 0.6 THEN 'Intense'
    WHEN valence > 0.6 AND energy < 0.4 THEN 'Peaceful'
    ELSE 'Melancholic'
END"""

# The first day of an artist's latest release month; null if the year or month is invalid.
IS_RELEASE_YEAR = "latest_release_year BETWEEN 1000 AND 9999"
IS_RELEASE_MONTH = "latest_release_month BETWEEN 1 AND 12"
RELEASE_DATE = f"""CASE
    WHEN {IS_RELEASE_YEAR} AND {IS_RELEASE_MONTH}
    THEN make_date(latest_release_year, latest_release_month, 1)
END"""

# Predicates on artists, tracks and chart entries.
IS_VERIFIED = "coalesce(avg_popularity > 80, false)"
IS_INACTIVE = "months_since_release >= 12"
IS_DANCEABLE = "danceability >= 0.7"
IS_TOP10 = "rank <= 10"
IS_RISING = "trend IN ('MOVE_UP', 'NEW_ENTRY')"
HAS_MOMENTUM = "momentum_score > 50"
IS_TRENDING = f"is_rising OR {HAS_MOMENTUM}"

# The expected trend label, derived from an entry's current rank and the previous week's rank.
EXPECTED_TREND = """CASE
    WHEN previous_rank IS NULL THEN 'NEW_ENTRY'
    WHEN rank < previous_rank THEN 'MOVE_UP'
    WHEN rank > previous_rank THEN 'MOVE_DOWN'
    ELSE 'SAME_POSITION'
END"""

# Predicates on player events.
IS_STREAM = "event_type = 'stream'"
IS_COMPLETED_STREAM = f"{IS_STREAM} AND completed"

# Expected values for categorical columns in chart and player data.
TRENDS = ("MOVE_UP", "MOVE_DOWN", "SAME_POSITION", "NEW_ENTRY")
EVENT_TYPES = ("stream", "skip", "add_to_playlist", "share")
PLATFORMS = ("mobile", "desktop", "tablet")
PLAY_SOURCES = ("mobile", "desktop", "smart_speaker")

# Thresholds and constants used by the business rules.
MIN_MONTHLY_LISTENERS = 10_000
DAYS_PER_MONTH = 30
TREND_WEEKS = 4
MIN_RISING_ENTRIES = 3
POPULAR_QUANTILE = 0.75
FRESH_WITHIN_SECONDS = 10
