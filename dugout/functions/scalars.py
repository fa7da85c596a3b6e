"""Column expressions shared by the jobs: ids, dates, flags, rates, buckets.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Division never raises: a zero or NULL denominator gives NULL.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from dugout.functions import codes


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_set(flag: str | Column) -> Column:
    """A text flag counts as set only when it is exactly 'T' (NULL is unset)."""
    return F.coalesce(col(flag) == F.lit("T"), F.lit(False))


def game_date(game_id: str | Column = "game_id") -> Column:
    """Date from characters 4-11 of a game id (``TTTYYYYMMDDG``)."""
    return F.try_to_date(F.substring(col(game_id), 4, 8), "yyyyMMdd")


def game_key(game_id: str | Column = "game_id") -> Column:
    """Characters 4-12 of a game id: date plus game number, the chronological key."""
    return F.substring(col(game_id), 4, 9)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def play_team_code(team: str | Column) -> Column:
    """Tracking abbreviation to play-by-play team code; unknown codes pass through."""
    c = col(team)
    return F.coalesce(F.try_element_at(map_literal(codes.TRACKING_TO_PLAY_TEAM), c), c)


def stadium(home_team_id: str | Column = "home_team_id") -> Column:
    """Park name of a home team code, "0" for unknown codes (NULL stays NULL)."""
    c = col(home_team_id)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_element_at(map_literal(codes.STADIUM_BY_HOME_TEAM), c), F.lit("0")))


def temp_bucket(temp: str | Column = "temp_park_ct") -> Column:
    """20-89 degrees to its decade, any other non-null value to 90, NULL stays NULL."""
    t = col(temp)
    return (F.when(t.between(20, 89), (F.floor(t / 10) * 10).cast("int"))
            .when(t.isNotNull(), F.lit(90)))


def hot_cold(temp: str | Column = "temp_park_ct", threshold: int = 70) -> Column:
    """'hot' at the threshold or above, 'cold' below, NULL when unknown."""
    t = col(temp)
    return F.when(t >= threshold, F.lit("hot")).when(t < threshold, F.lit("cold"))


def strip_units(text: str | Column, unit: str) -> Column:
    """Remove a unit such as 'mph' or '%', trim and read an integer (NULL if not one)."""
    cleaned = F.regexp_replace(F.replace(col(text), F.lit(unit), F.lit("")), "^[\\s\\u00A0]+|[\\s\\u00A0]+$", "")
    return cleaned.try_cast("int")


def woba(ubb: Column, ibb: Column, singles: Column, doubles: Column, triples: Column,
         hr: Column, pa: Column) -> Column:
    """Weighted on-base average with the project's fixed weights."""
    num = 0.7 * (ubb + ibb) + 0.9 * singles + 1.25 * doubles + 1.6 * triples + 2.0 * hr
    return safe_div(num, pa)


def iso(doubles: Column, triples: Column, hr: Column, ab: Column) -> Column:
    """Extra-base hits per at-bat (the project's unweighted isolated power)."""
    return safe_div(doubles + triples + hr, ab)


def clamp_negative(c: Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
