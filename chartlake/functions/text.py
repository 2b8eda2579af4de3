"""String expressions for artist names, credit lists and artist IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

CREDIT_SEPARATOR = ";"

# An artist ID is this prefix plus a number zero-padded to at least this width, such as A0042.
ARTIST_ID_PREFIX = "A"
ARTIST_ID_DIGITS = 4


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_artist_credits(credit_list: Column | str) -> Column:
    """Split a credit list into trimmed names, preserving order, empty strings and duplicates."""
    return F.transform(F.split(credit_list, CREDIT_SEPARATOR), strip)


def extract_lead_artist(credit_list: Column | str) -> Column:
    """Return the first artist name in a credit list, trimmed."""
    return strip(F.substring_index(credit_list, CREDIT_SEPARATOR, 1))


def format_artist_id(number: Column) -> Column:
    """Format a number as a zero-padded artist ID without truncating longer numbers."""
    digits = number.cast("string")
    width = F.greatest(F.length(digits), F.lit(ARTIST_ID_DIGITS))
    return F.concat(F.lit(ARTIST_ID_PREFIX), F.lpad(digits, width, "0"))


def parse_artist_id(artist_id: Column | str) -> Column:
    """Extract the numeric part of an artist ID; null if the ID does not match the format."""
    digits = F.regexp_extract(artist_id, rf"\A{ARTIST_ID_PREFIX}([0-9]+)\z", 1)
    return digits.try_cast("decimal(38, 0)")
