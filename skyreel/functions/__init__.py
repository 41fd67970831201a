"""Column expressions shared by the operators. All are built-in Spark expressions."""

from skyreel.functions.weather import (
    EVENT_NAMES,
    MISSING_CODES,
    MISSING_PRCP,
    MISSING_TEMP,
    SEASONS,
    celsius_or_null,
    decode_event_flags,
    event_flag,
    fahrenheit_to_celsius,
    flags_from_number,
    masked,
    observation_month,
    season_of_month,
)
from skyreel.functions.geo import REGION_BOXES, region_of_coordinates, relabel_regions
from skyreel.functions.films import genre_tokens, rating_value, release_year, VALID_RATINGS

__all__ = [
    "EVENT_NAMES",
    "MISSING_CODES",
    "MISSING_PRCP",
    "MISSING_TEMP",
    "SEASONS",
    "REGION_BOXES",
    "VALID_RATINGS",
    "celsius_or_null",
    "decode_event_flags",
    "event_flag",
    "fahrenheit_to_celsius",
    "flags_from_number",
    "genre_tokens",
    "masked",
    "observation_month",
    "rating_value",
    "region_of_coordinates",
    "relabel_regions",
    "release_year",
    "season_of_month",
]
