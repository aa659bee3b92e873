"""Column expressions shared by the operators: points, distances, hashing, text."""

from strewn.functions.hashing import in_training_split, md5_bucket, md5_prefix
from strewn.functions.points import (
    EARTH_RADIUS_KM,
    haversine_km,
    is_valid_point,
    location_point,
    parse_location,
    read_decimal,
    with_parsed_point,
)
from strewn.functions.text import (
    characters,
    class_text,
    field_or_default,
    fixed_decimal,
    in_year_range,
    token_explode,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "characters",
    "class_text",
    "field_or_default",
    "fixed_decimal",
    "haversine_km",
    "in_training_split",
    "in_year_range",
    "is_valid_point",
    "location_point",
    "md5_bucket",
    "md5_prefix",
    "parse_location",
    "read_decimal",
    "token_explode",
    "with_parsed_point",
]
