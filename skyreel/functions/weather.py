"""Column expressions over daily weather-station summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value codes of the daily summary format.
MISSING_TEMP = 9999.9
MISSING_PRCP = 99.99

# Missing-value code of each numeric observation column; columns without one are absent.
MISSING_CODES = {
    "elevation": -999.9,
    "temp": 9999.9,
    "dewp": 9999.9,
    "visib": 999.9,
    "wdsp": 999.9,
    "max_temp": 9999.9,
    "min_temp": 9999.9,
    "prcp": 99.99,
    "sndp": 999.9,
}

# The six event flags, in their character order within the six-character flag text.
EVENT_NAMES = ("fog", "rain", "snow", "hail", "thunder", "tornado")

# Season names in calendar order of their first month, plus the label for an unknown month.
SEASONS = ("Spring", "Summer", "Autumn", "Winter", "Unknown")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(temp: Column | str) -> Column:
    """Degrees Fahrenheit to Celsius: subtract 32, multiply by 5, divide by 9. NULL stays NULL."""
    return (_col(temp) - F.lit(32)) * F.lit(5) / F.lit(9)


def masked(value: Column | str, code: float) -> Column:
    """The value, or NULL when it equals its missing-value code."""
    v = _col(value)
    return F.when(v != F.lit(code), v)


def celsius_or_null(temp: Column | str, mask_missing: bool = True) -> Column:
    """Celsius temperature; with ``mask_missing`` the code 9999.9 becomes NULL first."""
    t = masked(temp, MISSING_TEMP) if mask_missing else _col(temp)
    return fahrenheit_to_celsius(t)


def observation_month(date: Column | str) -> Column:
    """Month 1 to 12 of a date (or of date text); NULL when missing or unreadable."""
    return F.month(_col(date).try_cast("date"))


def season_of_month(month: Column | str) -> Column:
    """Northern-hemisphere season of a month number; anything else, NULL included, is Unknown."""
    m = _col(month)
    return (
        F.when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Autumn"))
        .when(m.isin(12, 1, 2), F.lit("Winter"))
        .otherwise(F.lit("Unknown"))
    )


def event_flag(flags: Column | str, position: int, pad: bool = True) -> Column:
    """True when character ``position`` (1-based) of the flag text is '1'.

    With ``pad`` the text is first left-padded with '0' to six characters, which restores
    flags that lost their leading zeros ('10000' is rain). Without it the stored text is read
    as is and a text shorter than ``position`` has no character there. NULL text gives NULL.
    """
    text = F.lpad(_col(flags), 6, "0") if pad else _col(flags)
    return F.substring(text, position, 1) == F.lit("1")


def flags_from_number(flags: Column | str) -> Column:
    """Flag text from a flag read as a number (10000, 10000.0 or '10000.0'): the integer digits,
    left-padded to six characters, so flags that lost their leading zeros are restored."""
    digits = _col(flags).cast("string").try_cast("double").cast("bigint").cast("string")
    return F.lpad(digits, 6, "0")


def decode_event_flags(flags: Column | str, pad: bool = True) -> Column:
    """Struct of six booleans (fog, rain, snow, hail, thunder, tornado) from the flag text."""
    return F.struct(*[event_flag(flags, i + 1, pad).alias(n) for i, n in enumerate(EVENT_NAMES)])
