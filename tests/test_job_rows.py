"""The rows of each job over the odd tables, against plain Python over the same lines."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stratus.functions.keys import city_key
from stratus.jobs import  loads, reports
from stratus.jobs import common as C
from stratus.operators import forecast
from stratus.plans import daily
from stratus.sources import tables as TB
from tests import brute

SILVER = ["city", "country", "latitude", "longitude", "temp_celsius", "temp_fahrenheit", "humidity", "pressure", "wind_speed", "description", "timestamp", "obs_date"]
READING = ("city", "timestamp")
CITY = ["city_key", "city_name", "country", "latitude", "longitude"]
DAY = "2026-10-01"


def plain(value):
    """Floats to twelve digits (sums may meet in any order), instants without their zone."""
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return tuple(map(plain, value)) if isinstance(value, list | tuple) else value


def same(frame, expected):
    got, want = Counter(map(plain, map(tuple, frame.collect()))), Counter(plain(tuple(row)) for row in expected)
    assert want, "the tables hold nothing to compare"
    assert got == want, f"not expected: {list((got - want).items())[:3]}, missing: {list((want - got).items())[:3]}"


def of_dicts(rows, columns):
    return [[r[c] for c in columns] for r in rows]


def folder_date(path):
    return dt.date.fromisoformat(path.split("/")[0].removeprefix("ingest_date="))


def calendar(day):
    """Key, date, year, month, day, weekday, both names and quarter."""
    return [int(f"{day:%Y%m%d}"), day, day.year, day.month, day.day, day.weekday(), f"{day:%A}", f"{day:%B}", (day.month + 2) // 3]


def smallest(rows, columns):
    return min(rows, key=lambda r: [(r[c] is None, r[c] if r[c] is not None else 0) for c in columns])


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    folder = f"{data_dir}/odd"
    lines = {(r.path, r.line_no): r for r in C.bronze_lines(spark, folder).collect()}
    judged = {k: brute.classify(r.value) for k, r in lines.items()}
    flat = [{"path": k[0], "line_no": k[1], "landed_at": r.landed_at, **row} for k, r in lines.items() if (row := brute.silver_row(r.value))]
    aware = lambda r: r | {"timestamp": r["timestamp"] and r["timestamp"].replace(tzinfo=dt.timezone.utc)}
    stored = [aware(r.asDict()) for r in C.read_table(spark, folder, C.STORED_OBSERVATIONS).collect()]
    table = lambda name: [r.asDict() for r in C.read_table(spark, folder, name).collect()]
    pairs = sorted({(r["city"], r["country"]) for r in flat + stored}, key=repr)
    named = spark.createDataFrame(pairs, "city string, country string").select("*", city_key("city", "country").alias("key"))
    keys = {(r.city, r.country): r.key for r in named.collect()}
    for r in flat + stored:
        r["city_key"] = keys[r["city"], r["country"]]
    batch = brute.dedup(flat)
    return SimpleNamespace(
        folder=folder, lines=lines, judged=judged, flat=flat, batch=batch, real=[r for r in batch if not brute.is_default(r)], stored=stored,
        stored_readings=brute.dedup([r for r in stored if r["timestamp"] and not brute.is_default(r)]),
        cities=table(C.STORED_CITIES), dates=table(C.STORED_DATES), points=table(C.GEO_POINTS), replies=table(C.FETCH_REPLIES),
    )


def batch_cities(batch):
    rows = [r | {"city_name": r["city"]} for r in batch]
    return [smallest(group, CITY[1:]) for group in grouped(rows, lambda r: r["city_key"]).values()]


def test_city_keys(spark):
    rows = [("Port X", "DE", "port_x_de"), ("PORT_X", "DE", "port_x_de"), (" a b ", None, "_a_b__none"), ("Zürich", "CH", "zürich_ch"), ("Unknown", "Unknown", "unknown_unknown")]
    df = spark.createDataFrame(rows, "city string, country string, expected string")
    assert df.where(city_key("city", "country") != F.col("expected")).count() == 0


def new_readings(odd, stored):
    known = {tuple(r[c] for c in READING) for r in stored}
    return [r for r in odd if tuple(r[c] for c in READING) not in known]


def test_stamps_survive_their_text(spark, odd):
    stamps = {r["timestamp"].replace(tzinfo=None) for r in odd.stored if r["timestamp"]}
    same(reports.iso_timestamp_round_trip(spark, odd.folder), [(t, t.isoformat(), t) for t in stamps])


def test_loads_of_a_day(spark, odd):
    of_day = lambda path: path.startswith(f"ingest_date={DAY}/")
    batch = brute.dedup([r for r in odd.flat if of_day(r["path"])])
    real = [r for r in batch if not brute.is_default(r)]
    rejects = sum(of_day(k[0]) and reason is not None for k, (reason, *_) in odd.judged.items())
    cities = len({r["city_key"] for r in batch} - {r["city_key"] for r in odd.cities})
    dates, touched = {r["obs_date"] for r in batch}, {r["obs_date"] for r in real}
    before = {"silver": len(odd.stored), "rejects": 0, "fact": 0, "date_dim": len(odd.dates), "city_dim": len(odd.cities)}
    facts = lambda rows: len({(r["obs_date"], r["city_key"]) for r in rows if r["obs_date"] in touched})
    added = new_readings(batch, odd.stored)
    idempotent = {"silver": len(added), "rejects": rejects, "fact": facts(odd.stored_readings + new_readings(real, odd.stored)), "date_dim": len(dates - {r["full_date"] for r in odd.dates}), "city_dim": cities}
    append = {"silver": len(batch), "rejects": rejects, "fact": facts(real), "date_dim": len(dates), "city_dim": cities}
    report = lambda rows: [(t, before[t], n, before[t] + n) for t, n in rows.items()]
    same(loads.daily_load(spark, odd.folder, DAY), report(idempotent))
    same(loads.daily_load_append(spark, odd.folder, DAY), report(append))
    same(loads.rerun_day_idempotent(spark, odd.folder, DAY), [(t, before[t] + n, before[t] + n) for t, n in idempotent.items()])


def canonical(text):
    """Equal for equal JSON values, whatever their spacing, key order or way to write a number."""
    return None if text is None else json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def test_weather_days(spark, odd):
    with_condition, observed = defaultdict(set), defaultdict(set)
    for r in odd.flat:
        if not brute.is_default(r):
            month = (r["city_key"], r["obs_date"].replace(day=1))
            observed[month].add(r["obs_date"])
            for element in brute.parse(odd.lines[r["path"], r["line_no"]].value)["weather"]:
                if isinstance(element, dict) and isinstance(element.get("main"), str):
                    with_condition[(*month, element["main"])].add(r["obs_date"])
    same(reports.weather_days_monthly(spark, odd.folder), [(*k, len(days), len(observed[k[:2]])) for k, days in with_condition.items()])


def outcome(reply):
    if reply["status"] is None:
        return "timeout"
    return "http_error" if reply["status"] != 200 else "landed" if reply["body"] and brute.parse(reply["body"]) else "bad_body"


def valid(point):
    return None not in (point["lat"], point["lon"]) and abs(point["lat"]) <= 90 and abs(point["lon"]) <= 180


def daily_temperatures(odd):
    keys = {(r["city"], r["country"]): r["city_key"] for r in odd.stored}
    means = brute.daily_averages([r for r in odd.stored_readings if r["obs_date"]], keys)
    temps = defaultdict(dict)
    for (day, city), (temp, *_) in means.items():
        if temp is not None:
            temps[city][dt.datetime.strptime(str(day), "%Y%m%d").date()] = temp
    return temps


def runs_of_hot_days(temps):
    for city, days in temps.items():
        cooler = lambda t: sum(u < t and not math.isclose(u, t, rel_tol=1e-9) for u in days.values())
        hot, run = {d for d, t in days.items() if 10 * cooler(t) >= 9 * len(days)}, []
        for d in sorted(hot):
            run.append(d)
            if d + dt.timedelta(days=1) not in hot:
                if len(run) >= 3:
                    own = [days[d] for d in run]
                    yield city, run[0], run[-1], len(run), sum(own) / len(own), max(own)
                run = []


def test_forecasts_rest_on_earlier_days_only(spark, tmp_path):
    # Made-up temperatures; from the tenth day on they differ between the two tables.
    pick, start = random.Random(5), dt.date(2026, 7, 1)
    rows = [(c, start + dt.timedelta(days=d), pick.uniform(0, 30)) for c in "abcd" for d in range(20)]
    told = []
    for change in (0.0, 50.0):
        known = forecast.history(spark.createDataFrame([(c, d, t + change * (d >= dt.date(2026, 7, 10))) for c, d, t in rows], "city_key string, date date, temp double"))
        forecast.fit(spark, known, 20).write.parquet(f"{tmp_path}/{change}")
        saved = spark.read.parquet(f"{tmp_path}/{change}")
        told.append({(r.city_key, r.date): r.forecast for r in forecast.forecasts(known, saved).collect()})
    same_days = {k for k in told[0] if k[1] <= dt.date(2026, 7, 10)}
    assert len(same_days) == 4 * 9 and all(told[0][k] == pytest.approx(told[1][k]) for k in same_days)


def test_published_catalog(spark, odd, tmp_path):
    facts = [r.asDict() for r in loads.gold_rebuild_from_silver(spark, odd.folder).collect()]
    tables = {"silver": odd.stored, "date_dim": odd.dates, "city_dim": odd.cities, "fact": facts}
    for _ in range(2):
        entries = loads.publish_catalog(spark, odd.folder, str(tmp_path / "published"), "published").collect()
        assert all(r.comment.strip() for r in entries)
        got = {(r.table_name, r.column_name): (r.data_type, r.row_count, r.null_count) for r in entries}
        expected = {(t, f.name): (f.dataType.simpleString(), len(rows), sum(r[f.name] is None for r in rows)) for t, rows in tables.items() for f in TB.LAYOUT[t][0].fields}
        assert got == expected
        assert spark.sql("SELECT count(*) FROM published.fact JOIN published.date_dim USING (date_key)").first()[0] >= len(facts)
