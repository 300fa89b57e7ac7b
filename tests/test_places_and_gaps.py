"""Thinned places, completed temperatures and silver with details, against plain Python."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.jobs import  loads
from stratus.operators import gaps, thinning
from stratus.session import run_dir
from stratus.sources import tables as TB
from tests import brute
from tests.test_job_rows import SILVER, same


def way(a, b):
    (p, q), (x, y) = map(math.radians, a), map(math.radians, b)
    h = math.sin((x - p) / 2) ** 2 + math.cos(p) * math.cos(x) * math.sin((y - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def made_up_places():
    """Crowds around a town, both poles and the date line, a row of neighbours, and places far apart."""
    pick, places = random.Random(4), [(0.0, 0.7 * k) for k in range(12)]
    for lat, lon, width in ((48, 11, 2), (90, 0, 1), (-90, 0, 1), (10, 180, 1.5)):
        for _ in range(60):
            a, b = lat + pick.uniform(-width, width), lon + pick.uniform(-width, width) * (40 if abs(lat) == 90 else 1)
            places.append((max(-90.0, min(90.0, a)), (b + 180) % 360 - 180))
    places += [(math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for _ in range(60)]
    ids = pick.sample(range(1000), len(places))
    return dict(zip(ids, places, strict=True))


@pytest.mark.parametrize("distance", [100.0, 3000.0, 30000.0])
def test_thinned_places(spark, distance):
    places, kept = made_up_places(), []
    for k in sorted(places):
        if all(way(places[k], places[o]) > distance for o in kept):
            kept.append(k)
    frame = spark.createDataFrame([(k, *p) for k, p in places.items()], "point_id long, lat double, lon double")
    got = thinning.thinned(frame, distance).collect()
    assert sorted(r.point_id for r in got) == sorted(places)
    assert sorted(r.point_id for r in got if r.kept) == kept
    for r in got:
        least = min(way(places[r.point_id], places[o]) for o in kept)
        assert r.distance_km == pytest.approx(least, abs=1e-6) and r.distance_km <= distance
        assert r.covered_by in kept and way(places[r.point_id], places[r.covered_by]) == pytest.approx(least, abs=1e-6)
        assert not r.kept or (r.covered_by, r.distance_km) == (r.point_id, 0.0)


def test_completed_temperatures(spark):
    # Made-up facts: two cities with gaps, one with a single day, one without any, and a value that is no number.
    pick, start = random.Random(9), dt.date(2026, 7, 1)
    facts = {(c, start + dt.timedelta(days=d)): pick.uniform(-5, 30) for c in "ab" for d in range(80) if pick.random() < 0.6}
    facts |= {("c", start + dt.timedelta(days=3)): 12.0, ("b", start + dt.timedelta(days=81)): math.nan}

    def completed(facts):
        frame = spark.createDataFrame([(c, d, t) for (c, d), t in facts.items()], "city_key string, date date, temp double")
        rows = gaps.every_day(frame, spark.createDataFrame([(c,) for c in "abcd"], "city_key string")).collect()
        return {(r.city_key, r.date): r for r in rows}

    got = completed(facts)
    assert set(got) == {(c, d) for c in "abcd" for _, d in facts}
    for (city, date), r in got.items():
        others = {k: t for k, t in facts.items() if k != (city, date) and not math.isnan(t)}
        own = {abs((d - date).days): t for (c, d), t in others.items() if c == city}
        weights = [(sum(abs((d - date).days) <= k for k in gaps.NEAR_DAYS) + gaps.ANY_DAY, t) for (c, d), t in others.items() if c == city]
        plain = brute.mean(list(others.values())) if not own else brute.mean([t for _, t in weights])
        estimate = sum(w * t for w, t in weights) / sum(w for w, _ in weights) if own else plain
        assert r.estimate == pytest.approx(estimate) and r.plain == pytest.approx(plain)
        assert r.actual == pytest.approx(facts.get((city, date)), nan_ok=True) if (city, date) in facts else r.actual is None
    for key in (("a", min(d for c, d in facts if c == "a")), ("c", start + dt.timedelta(days=3))):
        assert completed(facts | {key: 1000.0})[key].estimate == pytest.approx(got[key].estimate)
    assert completed({("a", start): 7.0})["a", start].estimate == gaps.NOTHING_KNOWN


def details(value):
    doc = json.loads(value)
    numbers = [brute.get(doc, p) for p in (("main", "feels_like"), ("wind", "deg"), ("clouds", "all"), ("visibility",), ("rain", "1h"))]
    feels, *others = [float(x) if brute.is_num(x) else None for x in numbers]
    return [None if feels is None else round(feels - 273.15, 2) + 0.0, *others]


def test_later_loads_fill_details(spark):
    # Made-up documents, the second one without rain and with a visibility that is no number.
    doc = {
        "name": "Aa", "timestamp": "2026-10-01T12:00:00", "sys": {"country": "XX"}, "coord": {"lat": 1.0, "lon": 2.0}, "weather": [{"description": "x"}],
        "main": {"temp": 280.15, "humidity": 1, "pressure": 2, "feels_like": 278.15}, "wind": {"speed": 1.0, "deg": 90}, "rain": {"1h": 0.5}, "visibility": 9,
    }
    values = [json.dumps(doc), json.dumps(doc | {"name": "Bb", "rain": [1], "visibility": "9"})]
    lines = spark.createDataFrame([("ingest_date=2026-10-01/a.json", n, v) for n, v in enumerate(values, 1)], "path string, line_no int, value string")
    lake = TB.Lakehouse(run_dir(spark, "test-details"), details=True)
    loads.daily.load_lines(spark, lake, lines)
    loads.daily.load_lines(spark, lake, lines)
    got = TB.read(spark, lake, TB.SILVER).select("city", *S.DETAILS.names).orderBy("city")
    assert list(map(tuple, got.collect())) == [("Aa", 5.0, 90.0, None, 9.0, 0.5), ("Bb", 5.0, 90.0, None, None, None)]
    assert TB.read(spark, lake, TB.FACT).select(F.sum("avg_temp_celsius")).first()[0] == 14.0
