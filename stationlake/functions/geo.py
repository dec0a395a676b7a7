"""Coordinate and distance expressions for a spherical Earth model. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, conv, cos, floor, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range, which excludes missing-value sentinels."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the haversine great-circle distance, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle)))


def cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centered x, y and z, which are continuous at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return {
        "x": EARTH_RADIUS_KM * cos(lat) * cos(lon),
        "y": EARTH_RADIUS_KM * cos(lat) * sin(lon),
        "z": EARTH_RADIUS_KM * sin(lat),
    }


def z_order(latitude: Column, longitude: Column) -> Column:
    """Compute a Z-order index at 2 cm resolution. Similar values usually mean nearby locations."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero between bits for interleaving.
        quantized = floor(degrees / 360 * (2**31 - 1))
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(latitude + 90) * 2 + spread_bits(longitude + 180)
