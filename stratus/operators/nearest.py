"""The nearest city of every place on the globe.

Positions are points on a unit sphere in space, where a straight line is shorter
exactly when the way over the ground is, also across the date line and the poles.
The cube around the sphere is cut into ever smaller cells. Each place goes down
from large cells to small ones and keeps only the cells that can hold its nearest
city: those whose box begins no farther away than some known city. So a place
meets a few cells and the cities in them, never all cities, however unevenly
they are spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.session import written

EARTH_RADIUS_KM = 6371.0
HALVINGS = (3, 6, 9, 12, 15)  # of the cube's edge at each step; the last cells are 400 m wide
AXES = ("x", "y", "z")


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two positions given in degrees."""
    half_way = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half_way(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_way(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def on_sphere(rows: DataFrame) -> DataFrame:
    """Rows with ``lat`` and ``lon`` in degrees, and their point on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return rows.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _cell(halvings: int) -> Column:
    """The number of the cell that a point lies in, after so many halvings of each edge."""
    last = (1 << halvings) - 1
    along = [F.least(F.floor((F.col(a) + 1) * (1 << halvings) / 2), F.lit(last)) for a in AXES]
    return (along[0] * (1 << 2 * halvings) + along[1] * (1 << halvings) + along[2]).cast("long")


def _cells_within(positions: DataFrame, inner: int, outer: int) -> DataFrame:
    """``cell, inside``: the non-empty cells inside each larger one, with their box and one city's point."""
    box = [F.struct(F.min(a).alias("low"), F.max(a).alias("high")).alias(a) for a in AXES]
    cells = positions.groupBy(_cell(outer).alias("cell"), _cell(inner).alias("number")).agg(*box, F.min(F.struct(*AXES)).alias("one"))
    return cells.groupBy("cell").agg(F.collect_list(F.struct("number", *AXES, "one")).alias("inside"))


def nearest_city(places: DataFrame, cities: DataFrame) -> DataFrame:
    """``point_id, city_key, distance_km`` for every place (``point_id, lat, lon``).

    ``cities`` has ``city_key, lat, lon``; a key stored several times counts with
    its nearest row, and of keys at one position the smallest is given. All
    coordinates must be valid. Without any city both columns are null.
    """
    positions = written(on_sphere(cities.groupBy("lat", "lon").agg(F.min("city_key").alias("city_key"))), "city-positions")
    places = on_sphere(places.select("point_id", "lat", "lon"))
    searching = places.withColumn("cell", F.lit(0).cast("long"))
    for outer, inner in zip((0, *HALVINGS), HALVINGS, strict=False):
        within = _cells_within(positions, inner, outer)
        if not outer:
            within = F.broadcast(within)  # a single row with at most 512 cells
        apart = lambda c: sum(F.pow(F.greatest(c[a]["low"] - F.col(a), F.col(a) - c[a]["high"], F.lit(0.0)), 2) for a in AXES)
        reach = lambda c: sum(F.pow(c["one"][a] - F.col(a), 2) for a in AXES)
        seen = F.transform("inside", lambda c: F.struct(c["number"].alias("cell"), apart(c).alias("least"), reach(c).alias("most")))
        looked = searching.join(within, "cell").select("point_id", "lat", "lon", *AXES, seen.alias("seen"))
        looked = looked.withColumn("bound", F.array_min(F.transform("seen", lambda c: c["most"])))
        bound = F.min("bound").over(Window.partitionBy("point_id"))
        possible = F.filter("seen", lambda c: c["least"] <= F.col("bound") * (1 + 1e-9) + 1e-15)
        searching = looked.withColumn("bound", bound).select("point_id", "lat", "lon", *AXES, F.explode(F.transform(possible, lambda c: c["cell"])).alias("cell"))
    there = positions.select(_cell(HALVINGS[-1]).alias("cell"), "city_key", *[F.col(c).alias(f"city_{c}") for c in ("lat", "lon", *AXES)])
    straight = sum(F.pow(F.col(a) - F.col(f"city_{a}"), 2) for a in AXES)
    way = distance_km(F.col("lat"), F.col("lon"), F.col("city_lat"), F.col("city_lon"))
    best = searching.join(there, "cell").groupBy("point_id").agg(F.min(F.struct(straight.alias("straight"), "city_key", way.alias("km"))).alias("best"))
    return places.select("point_id").join(best, "point_id", "left").select("point_id", "best.city_key", F.col("best.km").alias("distance_km"))
