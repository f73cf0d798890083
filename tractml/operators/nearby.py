"""Pairs of places within a distance, found through a grid instead of comparing all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Distance on a sphere between two places in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    up, across = F.sin((a - b) / 2), F.sin((F.radians(lon_a) - F.radians(lon_b)) / 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), up * up + F.cos(a) * F.cos(b) * across * across)))


def pairs_within(places: DataFrame, key: str, km: float) -> DataFrame:
    """``key, other, km`` of all pairs of different places at most ``km`` apart, both ways.

    ``places`` has a unique ``key``, ``latitude`` and ``longitude``. Space is cut into cubes
    as wide as the distance, so the partners of a place on the sphere lie in its own cube or
    one next to it. That also holds at the poles and at the date line.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cell = [F.floor(c * EARTH_KM / km) for c in point]
    own = places.select(F.col(key).alias("other"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                        *(c.alias(f"_c{i}") for i, c in enumerate(cell)))
    around = places.select(key, "latitude", "longitude", *(c.alias(f"_c{i}") for i, c in enumerate(cell)))
    for i in range(3):
        around = around.withColumn(f"_c{i}", F.explode(F.sequence(F.col(f"_c{i}") - 1, F.col(f"_c{i}") + 1)))
    return (around.join(own, ["_c0", "_c1", "_c2"]).where(F.col(key) != F.col("other"))
            .withColumn("km", great_circle_km("latitude", "longitude", "_lat", "_lon"))
            .where(F.col("km") <= km).select(key, "other", "km"))
