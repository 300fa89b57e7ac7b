"""Merged corrections and withdrawn landing days, against plain Python over the odd tables."""

import datetime as dt
import re
from collections import defaultdict

from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.jobs import common as C
from stratus.jobs import loads
from stratus.operators import silver
from stratus.plans import corrections, daily
from stratus.session import run_dir, written
from stratus.sources import tables as TB
from tests import brute
from tests.test_job_rows import READING, odd, same, smallest

VALUES = [c for c in S.SILVER_COLUMNS if c not in READING]


def by_reading(rows):
    return {tuple(r[c] for c in READING): r for r in rows}


def grouped(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[c] for c in READING)].append(r)
    return groups.values()


def test_merged_corrections(spark, odd):
    real = [r for r in odd.flat if not brute.is_default(r)]
    newest = by_reading(max(rows, key=lambda r: (r["landed_at"], r["path"], r["line_no"])) for rows in grouped(real))
    old = by_reading(odd.stored_readings)
    expected = []
    for key, row in newest.items():
        values = [row[c] for c in VALUES]
        if key not in old or values != [old[key][c] for c in VALUES]:
            expected.append([*key, "updated" if key in old else "inserted", *values])
    lake = TB.Lakehouse(run_dir(spark, "test-merge"))
    TB.seed(spark, lake, {TB.SILVER: silver.each_reading_once(C.read_table(spark, odd.folder, C.STORED_OBSERVATIONS))})
    same(loads.merge_corrections(spark, odd.folder, lake), expected)

    merged = TB.read(spark, lake, TB.SILVER)
    same(silver.stored_readings(merged), [[r[c] for c in S.SILVER_COLUMNS] for r in (old | newest).values()])
    others = [r for r in odd.stored if r["timestamp"] is None or brute.is_default(r)]
    assert merged.count() == len(old | newest) + len(others)
    changed = {int(f"{r[-1]:%Y%m%d}") for r in expected}
    facts = {r.date_key for r in TB.read(spark, lake, TB.FACT).select("date_key").distinct().collect()}
    assert changed <= facts
    assert loads.merge_corrections(spark, odd.folder, lake).count() == 0


def test_withdrawn_day(spark, odd):
    day = "2026-10-05"
    stored = by_reading(odd.stored_readings)

    def readings(rows):
        landed = by_reading(smallest(own, ["landed_at", *brute.TIEBREAK]) for own in grouped([r for r in rows if not brute.is_default(r)]))
        return landed | stored

    before, after = readings(odd.flat), readings([r for r in odd.flat if not r["path"].startswith(f"ingest_date={day}/")])
    of_group = lambda r: (int(f"{r['obs_date']:%Y%m%d}"), r["city_key"])
    values = lambda r: None if r is None else [r[c] for c in S.SILVER_COLUMNS]
    changed = {of_group(r) for key in before for r in (before[key], after.get(key)) if r and values(before[key]) != values(after.get(key))}
    expected = []
    for group in changed:
        own = [[r for r in rows.values() if r["obs_date"] and of_group(r) == group] for rows in (before, after)]
        expected.append((*group, *map(len, own), *[brute.mean([r["temp_celsius"] for r in rows]) for rows in own]))
    same(loads.withdraw_landing_day(spark, odd.folder, day), expected)


def test_a_withdrawn_day_leaves_no_trace(spark):
    # Made-up lines: one reading only of the day, one that another day carries too, one reject, and a day of its own.
    text = '{{"name":"{}","coord":{{"lat":1.0,"lon":2.0}},"weather":[{{"description":"x"}}],"main":{{"temp":{},"humidity":1,"pressure":2}},"wind":{{"speed":1.0}},"sys":{{"country":"XX"}},"timestamp":"{}T12:00:00"}}'
    at = dt.datetime(2026, 10, 2)
    bad, good = "ingest_date=2026-10-02/a.json", "ingest_date=2026-10-03/b.json"
    rows = [
        (bad, 1, text.format("Aa", 280.15, "2026-10-01"), at), (bad, 2, text.format("Bb", 281.15, "2026-10-02"), at), (bad, 3, "{cut", at),
        (good, 1, text.format("Bb", 285.15, "2026-10-02"), at + dt.timedelta(days=1)), (good, 2, text.format("Cc", 290.15, "2026-10-03"), at + dt.timedelta(days=1)),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no int, value string, landed_at timestamp")
    lake = TB.Lakehouse(run_dir(spark, "test-withdraw"))
    loads.daily.load_lines(spark, lake, lines.where(F.col("path") == bad))
    loads.daily.load_lines(spark, lake, lines.where(F.col("path") == good))
    got = corrections.withdraw_landing_day(spark, lake, lines, TB.read(spark, lake, TB.SILVER).limit(0), "2026-10-02")
    assert sorted(map(tuple, got.collect())) == [(20261001, "aa_xx", 1, 0, 7.0, None), (20261002, "bb_xx", 1, 1, 8.0, 12.0)]
    assert sorted((r.city, r.temp_celsius) for r in TB.read(spark, lake, TB.SILVER).collect()) == [("Bb", 12.0), ("Cc", 17.0)]
    assert sorted((r.date_key, r.avg_temp_celsius) for r in TB.read(spark, lake, TB.FACT).collect()) == [(20261002, 12.0), (20261003, 17.0)]
    assert TB.count_rows(spark, lake, TB.REJECTS) == 0


def test_first_readings_of_lines_inspected_for_all_tables(spark, odd):
    lines = C.bronze_lines(spark, odd.folder)
    once = corrections.first_of_inspected(daily.inspected_once(lines, "landed_at"))
    assert once.exceptAll(corrections.first_landed(lines)).isEmpty()
    assert once.count() == corrections.first_landed(lines).count() > 0


def test_readings_are_taken_from_inspected_lines_without_parsing_them_again(spark):
    # Made-up lines: two readings, the first one sent again later.
    text = '{{"name":"{}","coord":{{"lat":1.0,"lon":2.0}},"weather":[{{"description":"x"}}],"main":{{"temp":{},"humidity":1,"pressure":2}},"wind":{{"speed":1.0}},"sys":{{"country":"XX"}},"timestamp":"2026-10-01T12:00:00"}}'
    at = dt.datetime(2026, 10, 2)
    rows = [("a.json", 1, text.format("Aa", 285.15), at), ("a.json", 2, text.format("Bb", 281.15), at), ("b.json", 1, text.format("Aa", 280.15), at + dt.timedelta(hours=1))]
    lines = spark.createDataFrame(rows, "path string, line_no int, value string, landed_at timestamp")
    inspected = written(daily.inspected_once(lines, "landed_at"), "test-inspected")
    landed = corrections.first_landed(inspected)
    assert "parse_json" not in landed._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.city, r.temp_celsius) for r in landed.collect()) == [("Aa", 12.0), ("Bb", 8.0)]
    some = corrections.first_landed(lines, among=landed.where("city = 'Aa'").select(*READING))
    assert [(r.city, r.temp_celsius) for r in some.collect()] == [("Aa", 12.0)]


def test_listed_dates_leave_other_partitions_unread(spark):
    dates = ["2026-10-01", "2026-10-02", "+10000-01-02", None]
    rows = spark.createDataFrame([(str(d), d) for d in dates], "city string, day string")
    lake = TB.Lakehouse(run_dir(spark, "test-listed"))
    stored = rows.select("city", *[F.lit(None).cast(f.dataType).alias(f.name) for f in S.SILVER.fields if f.name not in ("city", "obs_date")], F.col("day").cast("date").alias("obs_date"))
    TB.append(stored, lake, TB.SILVER)
    table = TB.read(spark, lake, TB.SILVER)
    for some in (dates[:1], dates[1:3], dates[2:], [None], []):
        frame = stored.where(F.col("city").isin([str(d) for d in some])).select("obs_date")
        got = silver.rows_of_dates(table, silver.listed(frame))
        assert sorted(r.city for r in got.select("city").collect()) == sorted(map(str, some))
    plan = silver.rows_of_dates(table, dates[:2])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*2026-10-01", plan)
