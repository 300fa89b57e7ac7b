"""Loads against stored rows without a date, extreme measures, repeated lines and strict mode."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions.calendar import parse_iso_stamp
from stratus.operators import gold, reports, silver
from stratus.plans import daily
from stratus.session import run_dir
from stratus.sources import tables as TB

NOON = dt.datetime(2026, 10, 1, 12, tzinfo=dt.timezone.utc)


def _reading(city, wind=1.0, timestamp=NOON, obs_date=dt.date(2026, 10, 1), temp=10.0):
    values = {"city": city, "country": "XX", "temp_celsius": temp, "wind_speed": wind, "timestamp": timestamp, "obs_date": obs_date}
    return tuple(values.get(f.name) for f in S.SILVER.fields)


def test_a_stored_reading_without_a_date_is_not_loaded_again(spark):
    stored = spark.createDataFrame([_reading("Aa", obs_date=None), _reading("Bb")], S.SILVER)
    batch = spark.createDataFrame([_reading("Aa"), _reading("Bb"), _reading("Cc")], S.SILVER)
    assert [r.city for r in silver.new_readings(batch, stored).collect()] == ["Cc"]


@pytest.mark.parametrize(("winds", "mean"), [([1e-7, 3e-7], 2e-7), ([1e14, 3e14], 2e14), ([None, 4.0], 4.0), ([None], None)])
def test_means_keep_tiny_and_huge_values(spark, winds, mean):
    rows = [_reading("Aa", w, NOON + dt.timedelta(hours=k)) for k, w in enumerate(winds)]
    got = gold.daily_averages(spark.createDataFrame(rows, S.SILVER)).first().avg_wind_speed
    assert got == (None if mean is None else pytest.approx(mean, rel=1e-12))


def test_cities_with_equal_means_are_all_hottest(spark):
    parts = [0.1, 0.2, 0.3]
    rows = [_reading(city, 1.0, NOON + dt.timedelta(hours=k), temp=t) for city, own in (("Aa", parts), ("Bb", parts[::-1]), ("Cc", [0.1])) for k, t in enumerate(own)]
    got = reports.hottest_city_per_day(spark.createDataFrame(rows, S.SILVER).coalesce(1))
    assert sorted(r.city_key for r in got.collect()) == ["aa_xx", "bb_xx"]


def test_a_line_read_twice_is_one_reject(spark):
    lines = spark.createDataFrame([("ingest_date=2026-10-01/a.json", 1, "{cut")] * 2, "path string, line_no int, value string")
    counts = Observation("rejected")
    assert silver.quarantine(lines, counts=counts).count() == 1
    assert sum(counts.get.values()) == 1


def test_a_failed_strict_load_changes_no_table(spark):
    good = '{"name":"Aa","coord":{"lat":1.0,"lon":2.0},"weather":[{"description":"x"}],"main":{"temp":280.0,"humidity":1,"pressure":2},"wind":{"speed":1.0},"sys":{"country":"XX"},"timestamp":"2026-10-01T12:00:00"}'
    path = "ingest_date=2026-10-01/a.json"
    lines = spark.createDataFrame([(path, 1, good), (path, 2, "{cut")], "path string, line_no int, value string")
    lake = TB.Lakehouse(run_dir(spark, "strict"))
    with pytest.raises(Exception, match="rejected bronze line"):
        daily.load_lines(spark, lake, lines, strict=True)
    assert {t: TB.count_rows(spark, lake, t) for t in TB.REPORT_ORDER} == dict.fromkeys(TB.REPORT_ORDER, 0)
    report = daily.load_lines(spark, lake, lines, count=True)
    assert report.after[TB.SILVER] == 1 and sum(report.rejects_by_reason.values()) == 1


def test_stamps_may_have_any_number_of_fraction_digits(spark):
    got = spark.range(1).select(F.date_format(parse_iso_stamp(F.lit("2026-10-01T12:00:00.123456789012")), "HH:mm:ss.SSSSSS")).first()[0]
    assert got == "12:00:00.123456"


def test_anomalies_among_readings_without_a_date(spark):
    rows = [_reading("Aa", timestamp=NOON + dt.timedelta(hours=k), obs_date=None, temp=40.0 if k == 0 else 10.0 + k % 2) for k in range(30)]
    assert [r.temp_celsius for r in reports.temperature_anomalies(spark.createDataFrame(rows, S.SILVER)).collect()] == [40.0]
