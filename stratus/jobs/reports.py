"""Analyst reports over the stored readings, and checks of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions import json_doc as J
from stratus.functions.calendar import calendar_parts, date_key, day_name, day_of_week, month_name
from stratus.functions.keys import casefold, city_key
from stratus.functions.stamps import iso_timestamp, read_iso_timestamp
from stratus.jobs import common as C
from stratus.operators import gold, identity, reports, silver
from stratus.session import written


def stored_silver_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.stored_readings(spark, tables_dir)


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_city_climate(C.stored_readings(spark, tables_dir))


def country_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.country_daily_summary(C.stored_readings(spark, tables_dir))


def hottest_city_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hottest_city_per_day(C.stored_readings(spark, tables_dir))


def windiest_days_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.windiest_days(C.stored_readings(spark, tables_dir), top=10)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_profile(C.stored_readings(spark, tables_dir))


def quarterly_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_country_rollup(C.stored_readings(spark, tables_dir))


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_temperature_range(C.stored_readings(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.temperature_anomalies(C.stored_readings(spark, tables_dir))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_over_day_change(C.stored_readings(spark, tables_dir))


def rolling_7day_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rolling_7day_average(C.stored_readings(spark, tables_dir), days=7)


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.observation_gaps(C.stored_readings(spark, tables_dir))


def city_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key collisions among all stored silver rows, default rows included."""
    return reports.city_key_collisions(C.read_table(spark, tables_dir, C.STORED_OBSERVATIONS))


def orphan_fact_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orphan_facts(
        C.stored_readings(spark, tables_dir),
        C.read_table(spark, tables_dir, C.STORED_CITIES),
        C.read_table(spark, tables_dir, C.STORED_DATES),
    )


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    cities = reports.duplicate_keys(C.read_table(spark, tables_dir, C.STORED_CITIES), "city_key", "city_dim")
    dates = reports.duplicate_keys(C.read_table(spark, tables_dir, C.STORED_DATES), "date_key", "date_dim")
    return cities.unionByName(dates)


def city_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key of every distinct (city, country) of the stored silver rows."""
    pairs = C.read_table(spark, tables_dir, C.STORED_OBSERVATIONS).select("city", "country").distinct()
    return pairs.select("city", "country", city_key("city", "country").alias("city_key"))


def _stored_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = C.read_table(spark, tables_dir, C.STORED_OBSERVATIONS)
    return obs.select("obs_date").where(F.col("obs_date").isNotNull()).distinct()


def date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_dates(spark, tables_dir).select("obs_date", date_key(F.col("obs_date")).alias("date_key"))


def calendar_parts_of_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = calendar_parts(F.col("obs_date"))
    return _stored_dates(spark, tables_dir).select(
        "obs_date", *[parts[p].alias(p) for p in ("year", "month", "day", "quarter")]
    )


def day_of_week_of_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_dates(spark, tables_dir).select(
        "obs_date", day_of_week(F.col("obs_date")).alias("day_of_week")
    )


def day_month_names_of_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_dates(spark, tables_dir).select(
        "obs_date",
        day_name(F.col("obs_date")).alias("day_name"),
        month_name(F.col("obs_date")).alias("month_name"),
    )


def iso_timestamp_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct stored instant written as zone-less ISO text and read back."""
    obs = C.read_table(spark, tables_dir, C.STORED_OBSERVATIONS)
    ts = obs.select("timestamp").where(F.col("timestamp").isNotNull()).distinct()
    text = ts.select("timestamp", iso_timestamp(F.col("timestamp")).alias("iso_text"))
    return text.select("timestamp", "iso_text", read_iso_timestamp(F.col("iso_text")).alias("parsed_back"))


def resolve_city_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed city keys denote one place, by shared position or equal name.

    Two keys are linked when readings of each share a position (coordinates
    rounded to 2 decimals) or have the same name (trimmed, ``_`` as space,
    case-folded) with the same country. The identity of a key is the smallest
    key of its connected group.
    """
    readings = C.landed_real_readings(spark, tables_dir).where(F.col("city") != "Unknown")
    places = readings.select(
        city_key("city", "country").alias("id"),
        F.round("latitude", 2).alias("lat2"),
        F.round("longitude", 2).alias("lon2"),
        casefold(F.replace(F.trim(F.col("city")), F.lit("_"), F.lit(" "))).alias("name"),
        "country",
    )
    keyed = written(places.distinct(), "city-places")  # read several times, the lines only once
    by_position = identity.star_edges(
        keyed.where(F.col("lat2").isNotNull() & F.col("lon2").isNotNull()), ["lat2", "lon2"], "id"
    )
    by_name = identity.star_edges(keyed.where(F.col("country").isNotNull()), ["name", "country"], "id")
    labels = identity.connected_components(keyed.select("id"), by_position.unionByName(by_name))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("city_key"), F.col("component").alias("identity"), "group_size"
    )



def identity_daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of the landed readings per resolved place instead of per raw city key.

    Spellings and country variants of one place (see :func:`resolve_city_identities`)
    share one row per day; ``city_keys`` counts the keys merged into it. Readings
    of city ``Unknown`` keep their own key as identity.
    """
    readings = C.landed_real_readings(spark, tables_dir)
    identities = resolve_city_identities(spark, tables_dir).select("city_key", "identity")
    keyed = gold.fact_prepare(readings).join(identities, "city_key", "left").select(
        "date_key",
        "city_key",
        F.coalesce("identity", "city_key").alias("identity"),
        "avg_temp_celsius",
        "avg_humidity",
        "avg_pressure",
        "avg_wind_speed",
    )
    return keyed.groupBy("date_key", "identity").agg(
        F.count_distinct("city_key").alias("city_keys"),
        F.count(F.lit(1)).alias("readings"),
        *gold.mean_measures(),
    )


def weather_days_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of each city and month with rain, snow, fog and every other kind of weather.

    All elements of a document's weather list count. Lines are reduced to one row
    per city, date and condition before anything is counted.
    """
    lines = silver.without_default(silver.flatten(C.bronze_lines(spark, tables_dir), keep=("value",)))
    kinds = F.transform(
        F.try_variant_get(J.parse_document(F.col("value")), "$.weather", "array<variant>"),
        lambda w: F.when(F.schema_of_variant(F.try_variant_get(w, "$.main", "variant")) == "STRING", F.try_variant_get(w, "$.main", "string")),
    )
    days = lines.select(city_key("city", "country").alias("city_key"), "obs_date", F.explode_outer(kinds).alias("condition")).distinct()
    month = F.trunc("obs_date", "month").alias("month")
    observed = days.groupBy("city_key", month).agg(F.count_distinct("obs_date").alias("observed_days"))
    counted = days.where("condition IS NOT NULL").groupBy("city_key", month, "condition").agg(F.count("*").alias("days"))
    return counted.join(observed, ["city_key", "month"]).select("city_key", "month", "condition", "days", "observed_days")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the reports above return. The city key lower-cases like Spark and Python do:
# a dotted capital I becomes "i" plus a combining dot above (U+0307).
CITY_KEY_SQL = (
    "lower(replace(replace(concat_ws('_', coalesce({city}, 'None'), coalesce({country}, 'None')), "
    "' ', '_'), 'İ', 'i' || chr(775)))"
)
STORED_READINGS_SQL = """
SELECT city, country, latitude, longitude, temp_celsius, temp_fahrenheit, humidity, pressure,
       wind_speed, description, timestamp, obs_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY city, timestamp
    ORDER BY country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST,
             temp_celsius ASC NULLS LAST, temp_fahrenheit ASC NULLS LAST, humidity ASC NULLS LAST,
             pressure ASC NULLS LAST, wind_speed ASC NULLS LAST, description ASC NULLS LAST,
             obs_date ASC NULLS LAST) AS rn
  FROM stored_observations
  WHERE timestamp IS NOT NULL
    AND NOT coalesce(city = 'Unknown' AND country = 'Unknown'
                     AND timestamp = TIMESTAMPTZ '1900-01-01 00:00:00+00', false)
) WHERE rn = 1
"""
WITH_STORED_READINGS_SQL = (
    f"WITH readings AS ({STORED_READINGS_SQL}), keyed AS (SELECT *, "
    f"{CITY_KEY_SQL.format(city='city', country='country')} AS city_key, "
    "CAST(strftime(obs_date, '%Y%m%d') AS BIGINT) AS date_key FROM readings) "
)
MONTHLY_CITY_CLIMATE_SQL = WITH_STORED_READINGS_SQL + """
SELECT city_key, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
       count(*) AS readings, avg(temp_celsius) AS avg_temp_celsius,
       min(temp_celsius) AS min_temp_celsius, max(temp_celsius) AS max_temp_celsius,
       avg(humidity) AS avg_humidity, avg(wind_speed) AS avg_wind_speed
FROM keyed GROUP BY 1, 2, 3
"""
COUNTRY_DAILY_SUMMARY_SQL = WITH_STORED_READINGS_SQL + """
SELECT country, obs_date, count(DISTINCT city_key) AS cities, count(*) AS readings,
       avg(temp_celsius) AS avg_temp_celsius
FROM keyed GROUP BY 1, 2
"""
DAILY_TEMPERATURE_RANGE_SQL = WITH_STORED_READINGS_SQL + """
SELECT date_key, city_key, count(*) AS readings, min(temp_celsius) AS min_temp_celsius,
       max(temp_celsius) AS max_temp_celsius, max(temp_celsius) - min(temp_celsius) AS range_celsius
FROM keyed GROUP BY 1, 2
"""
WEEKDAY_PROFILE_SQL = WITH_STORED_READINGS_SQL + """
SELECT city_key, CAST(isodow(obs_date) - 1 AS BIGINT) AS day_of_week, dayname(obs_date) AS day_name,
       count(*) AS readings, avg(temp_celsius) AS avg_temp_celsius
FROM keyed GROUP BY 1, 2, 3
"""
QUARTERLY_COUNTRY_ROLLUP_SQL = WITH_STORED_READINGS_SQL + """
SELECT 'country_quarter' AS level, country, CAST(year(obs_date) AS BIGINT) AS year,
       CAST(quarter(obs_date) AS BIGINT) AS quarter, count(*) AS readings, avg(temp_celsius) AS avg_temp_celsius
FROM keyed GROUP BY country, year(obs_date), quarter(obs_date)
UNION ALL
SELECT 'country', country, NULL, NULL, count(*), avg(temp_celsius) FROM keyed GROUP BY country
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), avg(temp_celsius) FROM keyed
"""
_STORED_DATES_SQL = "(SELECT DISTINCT obs_date FROM stored_observations WHERE obs_date IS NOT NULL)"
DATE_KEYS_SQL = f"""
SELECT obs_date, CAST(year(obs_date) * 10000 + month(obs_date) * 100 + day(obs_date) AS BIGINT) AS date_key
FROM {_STORED_DATES_SQL}
"""
CALENDAR_PARTS_SQL = f"""
SELECT obs_date, CAST(year(obs_date) AS BIGINT) AS year, CAST(month(obs_date) AS BIGINT) AS month,
       CAST(day(obs_date) AS BIGINT) AS day, CAST((month(obs_date) - 1) // 3 + 1 AS BIGINT) AS quarter
FROM {_STORED_DATES_SQL}
"""
DAY_OF_WEEK_SQL = f"SELECT obs_date, CAST(isodow(obs_date) - 1 AS BIGINT) AS day_of_week FROM {_STORED_DATES_SQL}"
DAY_MONTH_NAMES_SQL = (
    f"SELECT obs_date, dayname(obs_date) AS day_name, monthname(obs_date) AS month_name FROM {_STORED_DATES_SQL}"
)
ORPHAN_FACT_CHECK_SQL = WITH_STORED_READINGS_SQL + """
, facts AS (SELECT DISTINCT date_key, city_key FROM keyed)
SELECT f.date_key, f.city_key, c.city_key IS NULL AS missing_city, d.date_key IS NULL AS missing_date
FROM facts f
LEFT JOIN (SELECT DISTINCT city_key FROM stored_cities) c ON f.city_key = c.city_key
LEFT JOIN (SELECT DISTINCT date_key FROM stored_dates) d ON f.date_key = d.date_key
WHERE c.city_key IS NULL OR d.date_key IS NULL
"""
DIMENSION_KEY_AUDIT_SQL = """
SELECT 'city_dim' AS table_name, city_key AS key_value, count(*) AS rows,
       count(DISTINCT (city_key, city_name, country, latitude, longitude)) AS distinct_rows
FROM stored_cities GROUP BY city_key HAVING count(*) >= 2
UNION ALL
SELECT 'date_dim', CAST(date_key AS VARCHAR), count(*),
       count(DISTINCT (date_key, full_date, year, month, day, day_of_week, day_name, month_name, quarter))
FROM stored_dates GROUP BY date_key HAVING count(*) >= 2
"""
CITY_KEY_COLLISIONS_SQL = f"""
WITH pairs AS (SELECT DISTINCT city, country FROM stored_observations),
keyed AS (SELECT city, {CITY_KEY_SQL.format(city='city', country='country')} AS city_key FROM pairs)
SELECT city_key, count(*) AS spellings, list_sort(list_distinct(list(city))) AS examples
FROM keyed GROUP BY city_key HAVING count(*) >= 2
"""
OBSERVATION_GAPS_SQL = WITH_STORED_READINGS_SQL + """
, days AS (SELECT DISTINCT city_key, obs_date FROM keyed WHERE obs_date IS NOT NULL),
nxt AS (SELECT city_key, obs_date, lead(obs_date) OVER (PARTITION BY city_key ORDER BY obs_date) AS nx FROM days)
SELECT city_key, obs_date + 1 AS gap_start, nx - 1 AS gap_end, CAST(nx - obs_date - 1 AS INTEGER) AS days
FROM nxt WHERE nx - obs_date > 1
"""
TEMPERATURE_ANOMALIES_SQL = WITH_STORED_READINGS_SQL + """
, rows AS (SELECT * FROM keyed WHERE temp_celsius IS NOT NULL),
stats AS (SELECT city_key, year(obs_date) AS y, month(obs_date) AS m, avg(temp_celsius) AS group_mean,
                 stddev_pop(temp_celsius) AS sd FROM rows GROUP BY 1, 2, 3)
SELECT r.city, r.timestamp, r.city_key, r.temp_celsius, s.group_mean,
       (r.temp_celsius - s.group_mean) / s.sd AS z
FROM rows r JOIN stats s
  ON r.city_key = s.city_key AND year(r.obs_date) IS NOT DISTINCT FROM s.y AND month(r.obs_date) IS NOT DISTINCT FROM s.m
WHERE s.sd > 0 AND abs(r.temp_celsius - s.group_mean) / s.sd > 3
"""
DAY_OVER_DAY_CHANGE_SQL = WITH_STORED_READINGS_SQL + """
, daily AS (SELECT city_key, date_key, avg(temp_celsius) AS avg_temp_celsius FROM keyed GROUP BY 1, 2),
prev AS (SELECT *, lag(date_key) OVER w AS prev_date_key, lag(avg_temp_celsius) OVER w AS prev_avg
         FROM daily WINDOW w AS (PARTITION BY city_key, date_key IS NULL ORDER BY date_key))
SELECT city_key, date_key, avg_temp_celsius, prev_date_key, prev_avg, avg_temp_celsius - prev_avg AS change FROM prev
"""
ROLLING_7DAY_AVERAGE_SQL = WITH_STORED_READINGS_SQL + """
, daily AS (SELECT city_key, obs_date, date_key, avg(temp_celsius) AS a FROM keyed GROUP BY 1, 2, 3)
SELECT city_key, date_key,
       count(a) OVER w AS days_in_window, avg(a) OVER w AS rolling_avg
FROM daily
WINDOW w AS (PARTITION BY city_key ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""
# Means below are summed in whole units of the measure's precision (0.01 degC,
# 1e-6 m/s), as the jobs do, so equal means compare equal in both engines.
HOTTEST_CITY_PER_DAY_SQL = WITH_STORED_READINGS_SQL + """
, daily AS (
  SELECT date_key, city_key,
         CAST(sum(CAST(round(temp_celsius * 100) AS BIGINT)) AS DOUBLE)
           / (CAST(count(temp_celsius) AS DOUBLE) * 100.0) AS avg_temp_celsius
  FROM keyed GROUP BY 1, 2 HAVING count(temp_celsius) > 0),
top AS (SELECT *, max(avg_temp_celsius) OVER (PARTITION BY date_key) AS best FROM daily)
SELECT date_key, city_key, avg_temp_celsius FROM top
WHERE avg_temp_celsius >= best - 1e-9 * abs(best)
"""
WINDIEST_DAYS_TOP10_SQL = WITH_STORED_READINGS_SQL + """
, daily AS (
  SELECT city_key, date_key,
         CAST(sum(CAST(round(wind_speed * 1000000) AS BIGINT)) AS DOUBLE)
           / (CAST(count(wind_speed) AS DOUBLE) * 1000000.0) AS avg_wind_speed
  FROM keyed GROUP BY 1, 2 HAVING count(wind_speed) > 0),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_key ORDER BY avg_wind_speed DESC, date_key)
                          AS INTEGER) AS rank FROM daily)
SELECT city_key, date_key, avg_wind_speed, rank FROM ranked WHERE rank <= 10
"""
