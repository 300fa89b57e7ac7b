"""A temperature for every city and day, also where none was measured.

The estimate for a day is a weighted mean of the city's other days. Days within
a few weeks count most, since the season and the weather last that long; all others
together keep the estimate steady where few days are near. A day's own value never
takes part, so the estimates of measured days show how good those of the others are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

NEAR_DAYS = (10, 20, 30)  # a day counts once for each of these reaches that it lies within
ANY_DAY = 0.05  # and with this weight wherever it lies
NOTHING_KNOWN = 15.0  # Celsius, about the mean of the earth's surface


def every_day(facts: DataFrame, cities: DataFrame) -> DataFrame:
    """``city_key, date, actual, estimate, plain`` for each of ``cities`` on every date of ``facts``.

    ``facts`` has ``city_key, date, temp``, each date once per city; ``cities`` has
    ``city_key``, each once. ``actual`` is null on days without a fact. ``plain`` is the mean
    of the city's other days, to compare with. A city without other days gets the
    mean of all other facts, and without any other fact :data:`NOTHING_KNOWN`. Temperatures
    that are not finite are shown, but nothing rests on them.
    """
    usable = F.when(F.abs("temp") < float("inf"), F.col("temp"))
    dates, total, n = facts.agg(F.collect_set("date"), F.sum(usable), F.count(usable)).first()  # as many dates as calendar days
    days = F.lit(dates) if dates else F.array().cast("array<date>")
    grid = cities.select("city_key", F.explode(days).alias("date")).join(facts, ["city_key", "date"], "left")
    grid = grid.select("city_key", "date", F.col("temp").alias("actual"), usable.alias("_known"), F.unix_date("date").alias("_day"))

    city = Window.partitionBy("city_key")
    sides = [w.rowsBetween(Window.unboundedPreceding, -1) for w in (city.orderBy("_day"), city.orderBy(F.desc("_day")))]
    near = [city.orderBy("_day").rangeBetween(*reach) for k in NEAR_DAYS for reach in ((-k, -1), (1, k))]

    def over(frames: list[WindowSpec], of: Callable[[str], Column]) -> Column:
        return sum((F.coalesce(of("_known").over(w).cast("double"), F.lit(0.0)) for w in frames), F.lit(0.0))

    seen = grid.select(
        "city_key", "date", "actual", "_known",
        over(sides, F.sum).alias("_sum"), over(sides, F.count).alias("_n"), over(near, F.sum).alias("_near_sum"), over(near, F.count).alias("_near_n"),
    )
    own = F.coalesce("_known", F.lit(0.0))
    others = n - F.when(F.col("_known").isNotNull(), 1).otherwise(0)
    elsewhere = F.when(others > 0, (F.lit(total or 0.0) - own) / others).otherwise(NOTHING_KNOWN)
    weighted = (F.col("_near_sum") + ANY_DAY * F.col("_sum")) / (F.col("_near_n") + ANY_DAY * F.col("_n"))
    alone = F.col("_n") == 0
    return seen.select(
        "city_key", "date", "actual", F.when(alone, elsewhere).otherwise(weighted).alias("estimate"),
        F.when(alone, elsewhere).otherwise(F.col("_sum") / F.col("_n")).alias("plain"),
    )


def errors(rows: DataFrame) -> dict[str, float | None]:
    """Root mean square errors of the estimate and of the plain mean over the measured days."""
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("actual") - F.col(guess), 2))).alias(guess)
    return rows.agg(rmse("estimate"), rmse("plain")).first().asDict()
