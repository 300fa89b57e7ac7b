"""Which places to ask for, so that no two of them are near neighbours.

Places are taken by ascending id, and one is kept unless a kept one lies within the
distance. All places whose turn can't be spoilt any more are decided at once: the
cube around the earth is cut into cells so small that two places of one cell are
always near neighbours. At most the first open place of each cell can then be
kept next, and it is as soon as no open place before it lies near. What a kept place
covers leaves the search. A place meets the few cells around it, however many
places share them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.nearest import AXES, EARTH_RADIUS_KM, distance_km, nearest_city, on_sphere
from stratus.session import written

CELL = ["i", "j", "k"]
PLACE = ["point_id", "lat", "lon"]


def _around(places: DataFrame, name: str) -> DataFrame:
    """For each cell, the given places (one for each cell at most) of the cells that two near neighbours can lie in."""
    near = F.sequence(F.lit(-2), F.lit(2))
    spread = places.select(F.struct(*PLACE).alias("place"), *CELL)
    for axis in CELL:
        spread = spread.withColumn("_step", F.explode(near)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    return spread.groupBy(*CELL).agg(F.collect_list("place").alias(name))


def thinned(places: DataFrame, distance: float) -> DataFrame:
    """``point_id, kept, covered_by, distance_km`` for every place (``point_id, lat, lon``).

    No two kept places lie within ``distance`` kilometres over the ground, the limit
    included, and each of the others has a kept one within it; ``covered_by`` is the
    nearest, of equally near ones that with the smallest id. Ids are distinct
    and coordinates valid. Long chains of neighbours with ascending ids take a
    round for each kept place, scattered ids a few rounds in all.
    """
    if not distance > 0:
        raise ValueError("the distance has to be above 0")
    # a cell's diagonal is the straight line through the earth between places this far apart
    edge = 2 * math.sin(min(distance / (2 * EARTH_RADIUS_KM), math.pi / 2)) / math.sqrt(3) * (1 - 1e-9)
    in_cells = on_sphere(places.select(*PLACE)).select(*PLACE, *[F.floor(F.col(a) / edge).alias(c) for a, c in zip(AXES, CELL, strict=True)])

    def near(other: Column) -> Column:
        return distance_km(F.col("lat"), F.col("lon"), other["lat"], other["lon"]) <= distance

    open_places = written(in_cells, "open-places")
    kept = open_places.limit(0).select(*PLACE)
    while not open_places.isEmpty():
        first = open_places.groupBy(*CELL).agg(F.min(F.struct(*PLACE)).alias("place")).select("place.*", *CELL)
        later = F.filter("firsts", lambda p: (p["point_id"] > F.col("point_id")) & near(p))
        spoilt = open_places.join(_around(first, "firsts"), CELL).select(F.explode(later).alias("place")).select("place.point_id").distinct()
        chosen = written(first.join(spoilt, "point_id", "left_anti").select(*PLACE, *CELL), "chosen-places")
        kept = kept.unionByName(chosen.select(*PLACE))
        covered = F.coalesce(F.exists("chosen", near), F.lit(False))
        open_places = written(open_places.join(_around(chosen, "chosen"), CELL, "left").where(~covered).select(*PLACE, *CELL), "open-places")
    kept = written(kept, "kept-places")
    nearest = nearest_city(places, kept.select(F.col("point_id").alias("city_key"), "lat", "lon"))
    return nearest.select("point_id", (F.col("city_key") == F.col("point_id")).alias("kept"), F.col("city_key").alias("covered_by"), "distance_km")
