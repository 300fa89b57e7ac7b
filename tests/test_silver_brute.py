"""The silver and daily-fact operators against a row-by-row statement of the rules."""

import math
import re

import pytest
from pyspark.sql import functions as F

from stratus.functions.calendar import ISO_STAMP_PATTERN
from stratus.functions.keys import city_key
from stratus.operators import documents, gold, silver
from stratus.sources.bronze import read_lines_table
from tests import brute


def _lines(spark, data_dir, name):
    return read_lines_table(spark, f"{data_dir}/{name}/bronze_lines.parquet")


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reasons_match(spark, data_dir, name):
    lines = silver.distinct_lines(_lines(spark, data_dir, name))
    got = {
        (r.path, r.line_no): (r.reason, list(r.missing_paths or []))
        for r in documents.inspect_lines(lines).select("path", "line_no", "reason", "missing_paths").collect()
    }
    for r in lines.collect():
        reason, missing, _ = brute.classify(r.value)
        g_reason, g_missing = got[(r.path, r.line_no)]
        assert g_reason == reason, (r.value, g_reason, reason)
        if reason is None:
            assert g_missing == missing, r.value


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_silver_dedup_and_daily_match(spark, data_dir, name):
    lines = _lines(spark, data_dir, name)
    rows = [brute.silver_row(r.value) for r in lines.collect()]
    expected = brute.dedup([r for r in rows if r is not None])
    batch = silver.silver_batch(lines)
    got = {(r.city, r.timestamp): r.asDict() for r in batch.collect()}
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["city"], e["timestamp"].replace(tzinfo=None))]
        for c, v in e.items():
            if c == "timestamp":
                assert g[c] == v.replace(tzinfo=None)
            elif isinstance(v, float):
                assert _close(g[c], v), (c, g, e)
            else:
                assert g[c] == v, (c, g, e)
    daily = {(r.date_key, r.city_key): r for r in gold.daily_averages(silver.without_default(batch)).collect()}
    named = batch.select("city", "country", city_key("city", "country").alias("key")).distinct()
    want = brute.daily_averages(expected, {(r.city, r.country): r.key for r in named.collect()})
    assert set(daily) == set(want)
    for k, (t, h, p, w) in want.items():
        r = daily[k]
        assert _close(r.avg_temp_celsius, t) and _close(r.avg_humidity, h)
        assert _close(r.avg_pressure, p) and _close(r.avg_wind_speed, w)


def test_reasons_of_odd_shapes_match(spark):
    # Made-up lines with containers of the wrong JSON type, empty or extra elements.
    base = {
        "coord": {"lat": 1.0, "lon": 2.0},
        "weather": [{"description": "x"}],
        "main": {"temp": 280.0, "humidity": 50, "pressure": 1000},
        "wind": {"speed": 1.0},
        "sys": {"country": "XX"},
        "name": "A",
        "timestamp": "2026-10-01T00:00:00",
    }
    import json

    variants = [
        {**base, "main": 5},
        {**base, "main": [1]},
        {**base, "sys": []},
        {**base, "sys": None},
        {**base, "coord": "here"},
        {**base, "weather": {}},
        {**base, "weather": []},
        {**base, "weather": [{}]},
        {**base, "weather": [5]},
        {**base, "weather": [{"description": "y"}, {"description": "z"}]},
        {**base, "wind": None},
        {**base, "main": {"temp": {"v": 1}}},
        {**base, "name": {"first": "A"}},
        {**base, "name": True},
        base,
    ]
    lines = [(f"f{i}", 1, json.dumps(v)) for i, v in enumerate(variants)]
    df = spark.createDataFrame(lines, "path string, line_no int, value string")
    got = {
        r.path: (r.reason, list(r.missing_paths or []))
        for r in documents.inspect_lines(df).select("path", "reason", "missing_paths").collect()
    }
    for path, _, value in lines:
        reason, missing, _ = brute.classify(value)
        assert got[path][0] == reason, (value, got[path], reason)
        if reason is None:
            assert got[path][1] == missing, value


def test_the_code_that_inspects_lines_can_be_compiled(spark, capsys):
    """The JVM compiles methods of up to 8,000 bytes; longer ones run many times slower."""
    lines = spark.range(9).select(F.col("id").cast("string").alias("value"))
    documents.inspect_lines(lines).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_the_stamp_of_a_line_is_read_once(spark, capsys):
    lines = spark.range(9).select(F.col("id").cast("string").alias("value"))
    silver.without_default(silver.flatten(lines, keep=())).select("city", "timestamp").explain()
    assert capsys.readouterr().out.count(ISO_STAMP_PATTERN) == 1


def test_values_missing_from_a_container_of_another_kind(spark):
    """Documents made up for this test: the container is there, but isn't what holds such values."""
    whole = '"name": "A", "timestamp": "2026-10-01T00:00:00", "coord": {"lat": 1, "lon": 2}, "main": {"temp": 280, "humidity": 7, "pressure": 9}, "wind": {"speed": 1}'
    rest = ['"sys": 5, "weather": [{"description": "d"}]', '"sys": {}, "weather": [{"description": "d"}]', '"sys": {"country": "X"}, "weather": []', '"sys": {"country": "X"}, "weather": {}']
    lines = spark.createDataFrame([(k, f"{{{whole}, {r}}}") for k, r in enumerate(rest)], "line_no int, value string")
    got = documents.inspect_lines(lines).orderBy("line_no").select("reason", "missing_key").collect()
    assert [r.reason for r in got] == ["bad_type", None, "empty_weather", "bad_type"]
    assert got[1].missing_key == "country"


def test_whole_numbers_are_read_however_they_are_written(spark):
    """Documents made up for this test; a long beyond 2**53 keeps its last digit."""
    document = '{"name": "A", "timestamp": "2026-10-01T00:00:00", "sys": {"country": "X"}, "coord": {"lat": 1, "lon": 2}, "main": {"temp": 280, "humidity": %s, "pressure": 9}, "wind": {"speed": 1}, "weather": [{"description": "d"}]}'
    numbers = ["70", "70.0", "7e1", "9007199254740993", "70.5", '"70"', "null"]
    lines = spark.createDataFrame([(k, document % n) for k, n in enumerate(numbers)], "line_no int, value string")
    got = documents.inspect_lines(lines).orderBy("line_no").select("reason", "humidity").collect()
    assert [r.reason for r in got] == [None, None, None, None, "bad_type", "bad_type", None]
    assert [got[k].humidity for k in (0, 1, 2, 3, 6)] == [70, 70, 70, 9007199254740993, None]
