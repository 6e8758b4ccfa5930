"""Places within a distance of each other on the earth's surface."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
NUMBER = r"[+-]?[0-9]+(?:\.[0-9]*)?"
# "(latitude, longitude)" at the end of a location text.
COORDINATES = rf"\(\s*({NUMBER})\s*,\s*({NUMBER})\s*\)\s*$"


def with_coordinates(df: DataFrame, location: str = "location") -> DataFrame:
    """Add ``latitude`` and ``longitude`` from the end of a location text; NULL where it has none."""
    return df.withColumns(
        {
            name: F.regexp_extract(location, COORDINATES, group).try_cast("double")
            for group, name in ((1, "latitude"), (2, "longitude"))
        }
    )


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    a, b = F.radians(lat1), F.radians(lat2)
    north, east = F.sin((b - a) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = north * north + F.cos(a) * F.cos(b) * east * east
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def _cell(km: float) -> list[Column]:
    """The cube of space, a little over ``km`` wide, that holds a place.

    Cubes need no special cases at the poles or the date line. Two places within
    ``km`` lie in the same cube or in neighbouring ones.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / (km * 1.000001))) for axis in axes]


def near_pairs(places: DataFrame, km: float) -> DataFrame:
    """Every place joined with those at most ``km`` away, itself included.

    ``places`` has the columns ``latitude`` and ``longitude``. The result has one
    row per pair: the structs ``place`` and ``other``. Places meet only those in
    their own and the neighbouring cells, by an equi-join on the cell.
    """
    whole = F.struct(*places.columns)
    around = F.array(*[F.struct(*[(c + F.lit(step)).alias(f"c{i}") for i, (c, step) in enumerate(zip(_cell(km), steps))]) for steps in product((-1, 0, 1), repeat=3)])
    asking = places.select(whole.alias("place"), F.explode(around).alias("_cell"))
    found = places.select(whole.alias("other"), F.struct(*[c.alias(f"c{i}") for i, c in enumerate(_cell(km))]).alias("_cell"))
    apart = distance_km(*[F.col(f"{side}.{c}") for side in ("place", "other") for c in ("latitude", "longitude")])
    return asking.join(found, "_cell").filter(apart <= km).select("place", "other")
