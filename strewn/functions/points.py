"""Point expressions: validity, parsing location text, great-circle distance.

Two notions of a record's place are used throughout:

* its *point*: the ``lat`` and ``lon`` columns when both are present, finite
  and in range (latitude -90..90, longitude -180..180);
* its *parsed point*: the ``location`` text ``"lat,lon"`` read as numbers,
  accepting blanks on either side of its single comma.

Both are plain column expressions, so they stay inside whole-stage codegen and
range predicates on ``lat`` / ``lon`` reach the Parquet scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Mean earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Length of one unit in km for the distance units a search may name.
DISTANCE_UNITS_KM = {"km": 1.0, "m": 0.001, "mi": 1.609344}

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_point(lat="lat", lon="lon") -> Column:
    """True when both coordinates are present, finite and in range.

    NaN compares above every number in Spark and the infinities fall outside
    the ranges, so the two range tests also reject non-finite values.  The
    null tests make the result false (never null) for a missing coordinate,
    and every term is a plain comparison that reaches the Parquet scan.
    """
    lat, lon = _col(lat), _col(lon)
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def read_decimal(text) -> Column:
    """The double value of a plain decimal text (blanks trimmed), else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


# A location text: optional blanks, a plain decimal, blanks, one comma,
# blanks, a plain decimal, blanks.  Group 1 is the latitude, group 2 the longitude.
LOCATION_PATTERN = (
    r"^ *([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)) *, *([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)) *$"
)


def parse_location(text="location") -> Column:
    """Parse ``"lat,lon"`` text into ``struct<lat double, lon double>``.

    The text, trimmed, must hold exactly one comma with a plain decimal on
    each side (blanks around the comma allowed) forming a valid point;
    anything else gives null.  One anchored pattern with two groups does the
    split and the number check together, so the expression stays cheap even
    where the optimizer copies it into a pushed-down filter.
    """
    t = _col(text)
    lat = F.regexp_extract(t, LOCATION_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract(t, LOCATION_PATTERN, 2).try_cast("double")
    return F.when(is_valid_point(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon")))


def location_point(df, name: str = "location") -> Column:
    """The point of a location column, whether stored as text or as a point.

    Text is parsed with ``parse_location``; a ``struct<lat, lon>`` (as in the
    conformed store) passes through when it is a valid point, else null.
    """
    if isinstance(df.schema[name].dataType, StructType):
        lat, lon = F.col(f"{name}.lat"), F.col(f"{name}.lon")
        return F.when(is_valid_point(lat, lon), F.struct(lat.alias("lat"), lon.alias("lon")))
    return parse_location(name)


def with_parsed_point(df, text="location", lat_name="point_lat", lon_name="point_lon"):
    """Add the parsed point of ``text`` as two double columns (null when none)."""
    p = parse_location(text)
    return df.withColumn("_pt", p).withColumn(lat_name, F.col("_pt.lat")).withColumn(
        lon_name, F.col("_pt.lon")
    ).drop("_pt")


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km; 0 at the same point, about 20015 at the antipode.

    The ``asin`` argument is clamped to 1 so that rounding near the antipode
    cannot give NaN.
    """
    lat1, lon1, lat2, lon2 = (_col(c) if not isinstance(c, (int, float)) else F.lit(float(c)) for c in (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def latitude_band_deg(distance_km: float, radius_km: float = EARTH_RADIUS_KM) -> float:
    """Half-height in degrees of the latitude band that holds a distance circle."""
    return math.degrees(distance_km / radius_km)
