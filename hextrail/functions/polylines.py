"""Parsing and formatting of polyline strings of the form ``[[lon,lat],[lon,lat],...]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
EMPTY = "empty"
INVALID = "invalid"

# Indices of the longitude and latitude within a coordinate pair.
AXIS_ORDERS = {"lonlat": (0, 1), "latlon": (1, 0)}

# ``from_json`` is strict about numbers and commas, but accepts nulls, NaN, unpaired values and trailing
# text. This pattern rejects those. Its quantifiers are possessive, so matching takes linear time
# and constant stack space regardless of trip length.
_SPACE = r" \t\n\r"
_NUMERIC = rf"-+.0123456789eE{_SPACE}"
_POINT = rf"\[[{_NUMERIC}]*+,[{_NUMERIC},]*+\]"
_POLYLINE = rf"\A[{_SPACE}]*+\[(?:[{_SPACE},]*+{_POINT})++[{_SPACE}]*+\][{_SPACE}]*+\z"
_ONLY_BRACKETS = r"\A[\[\]]*+\z"


def is_on_earth(lon: Column, lat: Column) -> Column:
    """Check whether both coordinates are in range. NaN is out of range; null input yields null or false."""
    return (F.abs(lon) <= 180.0) & (F.abs(lat) <= 90.0)


def parse_polyline(polyline: Column, axis_order: str = "lonlat") -> Column:
    """Parse a polyline into an array of ``(lon, lat)`` structs, or null if it is empty or invalid.

    A valid polyline is strict JSON with one or more points, all in range. Altitudes are ignored.
    """
    if axis_order not in AXIS_ORDERS:
        raise ValueError(
            f"Unknown axis order {axis_order!r}; choose from {sorted(AXIS_ORDERS)}"
        )
    lon_idx, lat_idx = AXIS_ORDERS[axis_order]
    coords = F.from_json(
        F.when(polyline.rlike(_POLYLINE), polyline), "array<array<double>>"
    )
    points = F.transform(
        coords,
        lambda pair: F.struct(pair[lon_idx].alias("lon"), pair[lat_idx].alias("lat")),
    )
    validated = F.filter(
        F.array(points),
        lambda parsed: F.forall(
            parsed, lambda point: is_on_earth(point["lon"], point["lat"])
        ),
    )
    return F.get(validated, 0)


def polyline_status(polyline: Column, points: Column) -> Column:
    """Classify a polyline as ``valid``, ``empty`` (brackets only) or ``invalid`` from its text and parsed points."""
    return (
        F.when(points.isNotNull(), VALID)
        .when(polyline.rlike(_ONLY_BRACKETS), EMPTY)
        .otherwise(INVALID)
    )


def format_point(lon: Column, lat: Column) -> Column:
    """Format a point as ``[lon,lat]``. The doubles round-trip without loss of precision."""
    return F.concat(
        F.lit("["), lon.cast("string"), F.lit(","), lat.cast("string"), F.lit("]")
    )
