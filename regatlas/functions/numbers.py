"""Text renderings of coordinates: stored location strings and GeoJSON points.

``format_number`` with a pattern keeps the digits of the shortest decimal that
reads back as the same double and never switches to exponent notation, unlike
a cast to string (which gives ``5.0E-4``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough for the shortest decimal of any double down to 1e-320.
_FRACTION = "#" * 340
# At least one fractional digit: 74.0, 0.0005.
DECIMAL_WITH_FRACTION = "0.0" + _FRACTION[1:]
# Whole numbers without a fractional part: 74, -78.45.
PLAIN_DECIMAL = "0." + _FRACTION


def decimal_text(x: Column) -> Column:
    """Shortest round-trip decimal with at least one fractional digit."""
    return F.call_function("format_number", x, F.lit(DECIMAL_WITH_FRACTION))


def plain_number(x: Column) -> Column:
    """Shortest round-trip decimal, no exponent, no trailing '.0'."""
    return F.call_function("format_number", x, F.lit(PLAIN_DECIMAL))


def location_text(lat: Column, lon: Column) -> Column:
    """'<lat>,<lon>' with no space; null when either is null."""
    return F.concat(decimal_text(lat), F.lit(","), decimal_text(lon))


def geojson_point(lat: Column, lon: Column) -> Column:
    """GeoJSON Point Feature text, longitude first, empty properties; null when either is null."""
    return F.concat(
        F.lit('{"type": "Feature", "geometry": {"type": "Point", "coordinates": ['),
        plain_number(lon), F.lit(", "), plain_number(lat),
        F.lit(']}, "properties": {}}'))


def usable(lat: Column, lon: Column) -> Column:
    """Both coordinates present and not NaN."""
    return lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
