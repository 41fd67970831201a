"""Column expressions over film catalogues and rating events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating value is plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# The rating scale: half steps from 0.5 to 5.0.
VALID_RATINGS = tuple(x / 2 for x in range(1, 11))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_value(rating: Column | str) -> Column:
    """Numeric value of rating text: trimmed of spaces and read as a finite decimal number.

    NULL, empty text, 'NaN', '4,5', 'five' and other text have no value (NULL). Out-of-range
    numbers such as '0', '6' or '-1' are values.
    """
    text = F.trim(_col(rating))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def genre_tokens(genres: Column | str) -> Column:
    """Array of the pipe-separated genre tokens, kept exactly (no trimming, empty tokens kept)."""
    return F.split(_col(genres), "[|]", -1)


def release_year(title: Column | str) -> Column:
    """Four-digit year inside a final '(dddd)' of the title after trailing spaces; else NULL."""
    digits = F.regexp_extract(F.rtrim(_col(title)), r"\(([0-9]{4})\)\z", 1)
    return F.when(digits != F.lit(""), digits.cast("int"))
