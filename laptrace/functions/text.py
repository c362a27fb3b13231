"""Parsing and formatting of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_ws(col: Column) -> Column:
    """Trim every kind of surrounding white space (tabs too, not only spaces)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def lap_time_seconds(text: Column) -> Column:
    """Lap time text to seconds.

    ``M:SS.mmm`` (one colon, integer minutes, decimal seconds) gives
    60 M + S; a bare decimal number is seconds; anything else is null.
    """
    t = strip_ws(text)
    parts = F.split(t, ":")
    minutes = strip_ws(F.get(parts, 0))
    seconds = strip_ws(F.get(parts, 1))
    two_part = (F.size(parts) == 2) & minutes.rlike(INTEGER_TEXT) & seconds.rlike(DECIMAL_TEXT)
    one_part = (F.size(parts) == 1) & t.rlike(DECIMAL_TEXT)
    return (F.when(two_part, minutes.try_cast("long").cast("double") * F.lit(60.0) + seconds.try_cast("double"))
            .when(one_part, t.try_cast("double")))


def session_key(track: Column, event_code: Column, race: Column) -> Column:
    """Lower-case track with spaces as ``_``, then event and race, joined by ``_``."""
    return F.concat_ws("_", F.replace(F.lower(track), F.lit(" "), F.lit("_")), F.lower(event_code), F.lower(race))


def fixed(col: Column, places: int = 6) -> Column:
    """A number as text with exactly ``places`` decimals (half-even rounding first)."""
    return F.when(col.isNotNull(), F.format_string(f"%.{places}f", F.bround(col, places)))
