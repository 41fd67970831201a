"""Continental region of a coordinate pair, and the distance between two of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven continental boxes, tested in this order; bounds are inclusive degrees:
# (region, latitude min, latitude max, longitude min, longitude max).
REGION_BOXES = (
    ("North America", 24.396308, 49.384358, -125.0, -66.93457),
    ("Antarctica", -90.0, -60.0, -180.0, 180.0),
    ("Europe", 35.0, 71.0, -10.0, 60.0),
    ("Africa", -35.0, 35.0, -18.0, 52.0),
    ("South America", -56.0, 13.0, -81.0, -35.0),
    ("Oceania", -50.0, 10.0, 110.0, 180.0),
    ("Asia", -10.0, 80.0, 60.0, 180.0),
)

UNKNOWN_REGION = "Unknown"

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Kilometres between two places given in degrees, along a sphere of radius 6371 km."""
    lat, lon, lat2, lon2 = (F.radians(c) for c in (latitude, longitude, other_latitude, other_longitude))
    across = F.cos(lat) * F.cos(lat2) * F.pow(F.sin((lon2 - lon) / 2), F.lit(2))
    half_chord = F.sqrt(F.pow(F.sin((lat2 - lat) / 2), F.lit(2)) + across)
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))


def relabel_regions(labels, boxes=REGION_BOXES) -> tuple:
    """The boxes with new names, given in box order (seven names, or eight with the name for
    Unknown last); returns (boxes, unknown label)."""
    labels = list(labels)
    if len(labels) not in (len(boxes), len(boxes) + 1):
        raise ValueError(f"expected {len(boxes)} or {len(boxes) + 1} labels, got {len(labels)}")
    renamed = tuple((label,) + tuple(box[1:]) for label, box in zip(labels, boxes))
    return renamed, (labels[len(boxes)] if len(labels) > len(boxes) else UNKNOWN_REGION)


def region_of_coordinates(
    latitude: Column | str, longitude: Column | str, boxes=REGION_BOXES, unknown: str = UNKNOWN_REGION
) -> Column:
    """Name of the first box holding the point, else ``unknown``; NULL when either coordinate is
    NULL.

    NaN lies in no box, so it is unknown. ``boxes`` (see :func:`relabel_regions`) can replace
    the labels or the boxes.
    """
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    lon = F.col(longitude) if isinstance(longitude, str) else longitude
    chain = None
    for label, lat_min, lat_max, lon_min, lon_max in boxes:
        inside = lat.between(F.lit(lat_min), F.lit(lat_max)) & lon.between(F.lit(lon_min), F.lit(lon_max))
        chain = F.when(inside, F.lit(label)) if chain is None else chain.when(inside, F.lit(label))
    return F.when(lat.isNull() | lon.isNull(), F.lit(None).cast("string")).otherwise(
        chain.otherwise(F.lit(unknown))
    )
