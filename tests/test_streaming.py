"""Streaming loads over small bronze folders written by the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.operators import silver
from stratus.operators.relational import keep_new
from stratus.sources import tables as TB
from stratus.sources.bronze import read_bronze_text
from stratus.streaming import bronze as B
from stratus.streaming import current


def _doc(city, stamp, temp, pressure=1000):
    # Made-up current-conditions replies for the test.
    return json.dumps(
        {
            "coord": {"lat": 1.5, "lon": 2.5},
            "weather": [{"description": "clear sky"}],
            "main": {"temp": temp, "humidity": 50, "pressure": pressure},
            "wind": {"speed": 3.0},
            "sys": {"country": "XX"},
            "name": city,
            "timestamp": stamp,
        }
    )


FILES = [
    ("ingest_date=2026-10-01/a.json", 1, [_doc("Alpha", "2026-10-01T01:00:00", 280.15), "{cut"]),
    ("ingest_date=2026-10-01/b.json", 2, [_doc("Beta", "2026-10-01T02:00:00", 281.15), ""]),
    ("ingest_date=2026-10-02/c.json", 3, [_doc("Alpha", "2026-10-01T01:00:00", 280.15, 990), '{"cod":429}']),
    ("ingest_date=2026-10-02/d.json", 4, [_doc("Gamma", "2026-09-20T05:00:00", 290.15), _doc("Alpha", "2026-10-02T01:00:00", 282.15)]),
]


def _write(root, files):
    base = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc).timestamp()
    for rel, hour, lines in files:
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write("".join(line + "\n" for line in lines))
        os.utime(path, (base + hour * 3600, base + hour * 3600))


def test_stream_silver_with_restart_adds_each_reading_once(spark, tmp_path):
    root, check = str(tmp_path / "bronze"), str(tmp_path / "check")
    lake = TB.Lakehouse(str(tmp_path / "lake"))
    _write(root, FILES[:2])
    B.stream_silver(spark, lake, root, check, files_per_batch=1)
    _write(root, FILES[2:])
    B.stream_silver(spark, lake, root, check, files_per_batch=1)
    got = TB.read(spark, lake, TB.SILVER)
    assert got.count() == got.select("city", "timestamp").distinct().count()
    expected = silver.silver_batch(read_bronze_text(spark, root))
    assert sorted(r.city for r in got.collect()) == sorted(r.city for r in expected.collect())
    # The earliest landed line of a reading wins: Alpha at 01:00 keeps pressure 1000.
    alpha = [r for r in got.collect() if r.city == "Alpha" and r.timestamp == dt.datetime(2026, 10, 1, 1)]
    assert [r.pressure for r in alpha] == [1000]


def test_stream_rejects_records_each_bad_line_once(spark, tmp_path):
    root, check = str(tmp_path / "bronze"), str(tmp_path / "check")
    lake = TB.Lakehouse(str(tmp_path / "lake"))
    _write(root, FILES)
    B.stream_rejects(spark, lake, root, check, files_per_batch=2)
    # A second run over the same checkpoint finds nothing new.
    B.stream_rejects(spark, lake, root, check, files_per_batch=2)
    got = sorted((r.path, r.line_no, r.reason) for r in TB.read(spark, lake, TB.REJECTS).collect())
    assert got == [
        ("ingest_date=2026-10-01/a.json", 2, "malformed_json"),
        ("ingest_date=2026-10-01/b.json", 2, "malformed_json"),
    ]


def test_incremental_load_keeps_late_days_current(spark, tmp_path):
    root, check = str(tmp_path / "bronze"), str(tmp_path / "check")
    lake = TB.Lakehouse(str(tmp_path / "lake"))
    _write(root, FILES)
    B.incremental_load(spark, lake, root, check, files_per_batch=1)
    fact = {(r.date_key, r.city_key): r.avg_temp_celsius for r in TB.read(spark, lake, TB.FACT).collect()}
    assert fact == {
        (20261001, "alpha_xx"): 7.0,
        (20261001, "beta_xx"): 8.0,
        (20260920, "gamma_xx"): 17.0,
        (20261002, "alpha_xx"): 9.0,
    }
    rejects = TB.read(spark, lake, TB.REJECTS).count()
    assert rejects == 2


def test_stream_daily_averages_counts_readings(spark, tmp_path):
    root, check = str(tmp_path / "bronze"), str(tmp_path / "check")
    lake = TB.Lakehouse(str(tmp_path / "lake"))
    _write(root, FILES)
    B.stream_daily_averages(spark, lake, root, check, files_per_batch=1)
    got = {(r.date_key, r.city_key): r.readings for r in B.read_daily_counts(spark, lake).collect()}
    assert got == {(20261001, "alpha_xx"): 1, (20261001, "beta_xx"): 1, (20260920, "gamma_xx"): 1, (20261002, "alpha_xx"): 1}


def test_new_rows_match_batch_anti_join(spark, tmp_path):
    root = str(tmp_path / "bronze")
    _write(root, FILES)
    lines = read_bronze_text(spark, root)
    batch = silver.silver_batch(lines)
    assert keep_new(batch, batch.limit(0), silver.READING_KEY).count() == batch.count()


def test_stream_late_alerts_flag_each_late_reading_once(spark, tmp_path):
    root, check, out = str(tmp_path / "bronze"), str(tmp_path / "check"), str(tmp_path / "late")
    edge = ("ingest_date=2026-10-01/e.json", 5, [
        _doc("Delta", "2026-09-30T05:00:00", 285.15),  # landed exactly one day later: not late
        _doc("Eps", "2026-09-30T04:59:59", 285.15),  # one second more: late
        _doc("Zeta", None, 285.15),  # no observation time
    ])
    _write(root, FILES[:2])
    B.stream_late_alerts(spark, root, out, check, files_per_batch=1)
    _write(root, FILES[2:] + [edge])
    B.stream_late_alerts(spark, root, out, check, files_per_batch=1)
    B.stream_late_alerts(spark, root, out, check, files_per_batch=1)
    alerts = spark.read.parquet(out)
    got = sorted((r.path, r.line_no, r.city, round(r.hours_late, 9)) for r in alerts.collect())
    assert got == [
        ("ingest_date=2026-10-01/e.json", 2, "Eps", round(24 + 1 / 3600, 9)),
        ("ingest_date=2026-10-02/d.json", 1, "Gamma", 11 * 24 - 1),
    ]
    batch = B.late_readings(read_bronze_text(spark, root))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, alerts.select(*batch.columns).collect()))


def test_bronze_text_numbers_lines_within_each_file(spark, tmp_path):
    root = str(tmp_path / "bronze")
    _write(root, FILES)
    got = sorted((r.path, r.line_no, r.value) for r in read_bronze_text(spark, root).collect())
    expected = sorted((rel, n, line) for rel, _, lines in FILES for n, line in enumerate(lines, 1))
    assert got == expected


def test_hourly_counts_close_an_hour_after_the_delay(spark, tmp_path):
    of = lambda city, *times: [_doc(city, f"2026-10-01T{t}:00", 280.15) for t in times]
    root, out = str(tmp_path / "bronze"), str(tmp_path / "hourly")
    _write(root, [
        ("ingest_date=2026-10-01/a.json", 1, of("Alpha", "00:10", "00:10", "00:50", "01:00") + of("Beta", "00:20")),
        ("ingest_date=2026-10-01/b.json", 6, of("Alpha", "05:30")),  # moves the watermark to 03:30
        ("ingest_date=2026-10-01/c.json", 7, of("Alpha", "05:40")),  # the next batch closes the hours before it
        ("ingest_date=2026-10-01/d.json", 8, of("Alpha", "00:30")),  # too late for its hour
    ])
    B.stream_hourly_city_counts(spark, root, out, str(tmp_path / "check"), files_per_batch=1)
    got = sorted((r.hour_start.hour, r.hour_end.hour, r.city, r.readings) for r in spark.read.parquet(out).collect())
    assert got == [(0, 1, "Alpha", 2), (0, 1, "Beta", 1), (1, 2, "Alpha", 1)]


def test_current_conditions_do_not_depend_on_the_order_of_files(spark, tmp_path):
    # Made-up files: a late one with an old reading, and equally late readings in two files.
    line = lambda city, hour, temp, **other: json.dumps(
        {"name": city, "coord": {"lat": 1.0, "lon": 2.0}, "weather": [{"description": "x"}], "main": {"temp": 273.15 + temp, "humidity": None, "pressure": 2},
         "wind": {"speed": 1.0}, "sys": {"country": "XX"}, "timestamp": f"2026-10-01T{hour:02}:00:00"} | other
    )
    files = {"a": (line("Alpha", 5, 10.0), line("Beta", 3, 1.0)), "b": (line("ALPHA", 5, 20.0), "{cut"), "c": (line("Alpha", 2, 30.0), line("Gamma", 1, 5.0))}
    noon = dt.datetime(2026, 10, 1, 12)
    stored = [("Beta", "XX", noon, 7.0), ("Delta", "XX", noon, 8.0), ("Gamma", "XX", noon.replace(hour=1), 9.0)]
    columns = "city string, country string, timestamp timestamp, temp_celsius double"
    rest = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in S.SILVER.fields}
    readings = spark.createDataFrame(stored, columns)
    readings = readings.select(*[c if c in readings.columns else rest[c] for c in S.SILVER_COLUMNS])
    for per_batch in (1, 3):
        base = tmp_path / str(per_batch)
        root, out, check = base / "bronze/ingest_date=2026-10-01", str(base / "out"), str(base / "check")
        root.mkdir(parents=True)
        for names in ("ab", "c"):
            for name in names:
                (root / f"{name}.json").write_text("\n".join(files[name]) + "\n")
                os.utime(root / f"{name}.json", (1.8e9 + ord(name), 1.8e9 + ord(name)))
            current.stream_current_conditions(spark, readings, str(base / "bronze"), out, check, per_batch)
        got = {r.city_key: (r.city, r.timestamp.hour, round(r.temp_celsius, 2), r.humidity) for r in current.read_current_conditions(spark, out).collect()}
        assert got == {"alpha_xx": ("ALPHA", 5, 20.0, None), "beta_xx": ("Beta", 12, 7.0, None), "delta_xx": ("Delta", 12, 8.0, None), "gamma_xx": ("Gamma", 1, 5.0, None)}


@pytest.fixture
def many_partitions(spark):
    """A session set to more shuffle partitions than its cores can use at once; gives twice the number of cores."""
    before, cores = spark.conf.get(B.PARTITIONS), spark.sparkContext.defaultParallelism
    spark.conf.set(B.PARTITIONS, 5 * cores)
    yield 2 * cores
    assert spark.conf.get(B.PARTITIONS) == str(5 * cores)  # the session keeps its own setting
    spark.conf.set(B.PARTITIONS, before)


def test_current_conditions_keep_state_in_few_partitions(spark, tmp_path, many_partitions):
    _write(tmp_path / "bronze", FILES)
    stored = spark.createDataFrame([], S.SILVER)
    current.stream_current_conditions(spark, stored, str(tmp_path / "bronze"), str(tmp_path / "out"), str(tmp_path / "cp"))
    assert len([p for p in os.listdir(tmp_path / "cp/state/0") if p.isdigit()]) == many_partitions
    assert current.read_current_conditions(spark, str(tmp_path / "out")).count() == 3


def test_hourly_counts_keep_state_in_few_partitions(spark, tmp_path, many_partitions):
    _write(tmp_path / "bronze", FILES)
    B.stream_hourly_city_counts(spark, str(tmp_path / "bronze"), str(tmp_path / "out"), str(tmp_path / "cp"))
    assert len([p for p in os.listdir(tmp_path / "cp/state/0") if p.isdigit()]) == many_partitions


def test_loads_shuffle_a_micro_batch_into_few_partitions(spark, tmp_path, many_partitions):
    _write(tmp_path / "bronze", FILES)
    seen = []
    B._run(spark, str(tmp_path / "bronze"), None, str(tmp_path / "cp"), lambda batch: seen.append(batch.sparkSession.conf.get(B.PARTITIONS)))
    assert seen == [str(many_partitions)]


def test_small_files_are_dealt_to_few_tasks(spark, tmp_path):
    _write(tmp_path / "bronze", FILES)
    names, seen = (B.OPEN_COST, B.LEAST_TASKS), []
    before = [spark.conf.get(n, None) for n in names]
    B._run(spark, str(tmp_path / "bronze"), None, str(tmp_path / "cp"), lambda batch: seen.append([spark.conf.get(n) for n in names]))
    assert seen == [[str(B.OPEN_COST_BYTES), str(4 * spark.sparkContext.defaultParallelism)]]
    assert [spark.conf.get(n, None) for n in names] == before  # the session keeps its own settings


def test_later_micro_batches_are_as_large_as_the_first(spark, tmp_path):
    folder = tmp_path / "bronze/ingest_date=2026-10-01"
    folder.mkdir(parents=True)
    for k in range(15_600):
        (folder / f"{k}.json").touch()
    seen = []
    B._run(spark, str(tmp_path / "bronze"), 5_200, str(tmp_path / "cp"), lambda batch: seen.append(len(batch.inputFiles())))
    assert len(seen) == 3


def test_whole_files_are_read_as_bytes(spark, tmp_path, capsys):
    _write(tmp_path / "bronze", FILES)
    B.bronze_stream(spark, str(tmp_path / "bronze")).explain(True)
    assert "binaryFile" in capsys.readouterr().out
