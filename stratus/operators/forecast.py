"""Next-day forecasts of every city's average temperature, from its own history.

A forecast starts from the mean of all earlier days of the city and is moved by
what the latest days were like. How far is learnt by least squares over all cities,
anew for every date and only from earlier ones. The sums that this takes are
gathered per date in Spark; what reaches the driver is one small matrix for each
date, however many cities there are.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FEATURES = ["one", "latest", "latest_fresh", "week", "others"]
MODEL = "date date, weights array<double>"
RIDGE = 1.0  # with little to learn from, forecasts stay near the city's mean


def history(facts: DataFrame, next_day: bool = True) -> DataFrame:
    """What was known of a city before each of its days: ``city_key, date, actual, naive, mean`` and the features.

    ``facts`` has ``city_key, date, temp``, each date once per city and never null. With ``next_day``,
    the day after the latest date is added for every city, without an actual value. Days
    before which a city has no fact are left out.
    """
    rows = facts
    if next_day:
        latest = facts.agg(F.date_add(F.max("date"), 1)).first()[0]
        rows = facts.unionByName(facts.select("city_key").distinct().select("city_key", F.lit(latest).cast("date").alias("date"), F.lit(None).cast("double").alias("temp")))
    in_order = Window.partitionBy("city_key").orderBy("date")
    before, week = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(-7, -1)
    # the mean of all cities until the day before; one row per date
    per_date = rows.groupBy("date").agg(F.sum("temp").alias("_sum"), F.count("temp").alias("_n"))
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = per_date.select("date", (F.sum("_sum").over(until) / F.sum("_n").over(until)).alias("everywhere"))
    known = rows.select(
        "city_key", "date", F.col("temp").alias("actual"), F.lag("temp").over(in_order).alias("naive"), F.avg("temp").over(before).alias("mean"),
        F.count("temp").over(before).alias("days"), F.avg("temp").over(week).alias("recent"), F.date_diff("date", F.lag("date").over(in_order)).alias("gap"),
    ).where("days > 0").join(F.broadcast(everywhere), "date")
    return known.select(
        "city_key", "date", "actual", "naive", "mean", F.lit(1.0).alias("one"), (F.col("naive") - F.col("mean")).alias("latest"),
        ((F.col("naive") - F.col("mean")) / F.col("gap")).alias("latest_fresh"), (F.col("recent") - F.col("mean")).alias("week"),
        ((F.col("everywhere") - F.col("mean")) / (F.col("days") + 1)).alias("others"),
    )


def fit(spark: SparkSession, known: DataFrame, last_days: int) -> DataFrame:
    """The model for each of the ``last_days`` latest dates of a :func:`history`: ``date, weights``.

    The weights of a date rest on earlier dates only. The frame can be written as
    Parquet and handed to :func:`forecasts` later.
    """
    target = [*FEATURES, "_off"]
    products = [F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in target]
    sums = known.withColumn("_off", F.col("actual") - F.col("mean")).groupBy("date").agg(*products).orderBy("date").collect()  # one row a date
    total, models = np.zeros((len(FEATURES), len(target))), []
    for date, *values in sums:
        weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(len(FEATURES)), total[:, -1])
        models.append((date, weights.tolist()))
        if values[-1] is not None:  # the day to come has no actual values
            total += np.array(values, float).reshape(total.shape)
    return spark.createDataFrame(models[-last_days:], MODEL)


def forecasts(known: DataFrame, model: DataFrame) -> DataFrame:
    """``city_key, date, actual, naive, forecast`` on the dates of the model."""
    moved = reduce(add, [F.col(name) * F.col("weights")[k] for k, name in enumerate(FEATURES)])
    return known.join(F.broadcast(model), "date").select("city_key", "date", "actual", "naive", (F.col("mean") + moved).alias("forecast"))


def errors(forecast: DataFrame) -> dict[str, float | None]:
    """Root mean square errors of the model and of repeating the latest value, where the actual one is known."""
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("actual") - F.col(guess), 2)))
    return forecast.agg(rmse("forecast").alias("model"), rmse("naive").alias("naive")).first().asDict()
