"""Plain-Python statements of the bronze-to-gold rules, row by row.

Used only to check the Spark operators on small inputs: every function here
walks Python lists and dicts, the opposite of how the library works.
"""

from __future__ import annotations

import datetime as dt
import json
import re

PATHS = [
    ("name", ("name",)),
    ("timestamp", ("timestamp",)),
    ("sys.country", ("sys", "country")),
    ("coord.lat", ("coord", "lat")),
    ("coord.lon", ("coord", "lon")),
    ("main.temp", ("main", "temp")),
    ("main.humidity", ("main", "humidity")),
    ("main.pressure", ("main", "pressure")),
    ("wind.speed", ("wind", "speed")),
    ("weather[0].description", ("weather", 0, "description")),
]
ISO = re.compile(r"^\d{4}-\d{1,2}-\d{1,2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")
MISSING = object()
DEFAULT_TS = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def parse(value):
    if not value.strip().startswith("{"):
        return None
    try:
        doc = json.loads(value)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def get(doc, path):
    cur = doc
    for step in path:
        if isinstance(step, int):
            if not isinstance(cur, list) or len(cur) <= step:
                return MISSING
            cur = cur[step]
        else:
            if not isinstance(cur, dict) or step not in cur:
                return MISSING
            cur = cur[step]
    return cur


def is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def is_whole(x):
    return (isinstance(x, int) and not isinstance(x, bool)) or (isinstance(x, float) and x.is_integer())


def parse_stamp(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    t = text if re.search(r"(Z|[+-]\d{2}:\d{2})$", text) else text + "+00:00"
    date_part, rest = t.split("T", 1)
    y, m, d = (int(p) for p in date_part.split("-"))
    frac = re.search(r"\.(\d+)", rest)
    micro = int((frac.group(1) + "000000")[:6]) if frac else 0
    rest = re.sub(r"\.\d+", "", rest).replace("Z", "+00:00")
    try:
        base = dt.datetime.fromisoformat(f"{y:04d}-{m:02d}-{d:02d}T{rest}")
    except ValueError:
        return None
    return base.replace(microsecond=micro).astimezone(dt.timezone.utc)


def iso_date(text):
    part = text.split("T", 1)[0]
    if not re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2}", part):
        return None
    try:
        y, m, d = (int(p) for p in part.split("-"))
        return dt.date(y, m, d)
    except ValueError:
        return None


def classify(value):
    """(reason or None, missing path names, document)."""
    doc = parse(value)
    if doc is None:
        return "malformed_json", None, None
    for parent, want in (("sys", dict), ("coord", dict), ("main", dict), ("wind", dict), ("weather", list)):
        if parent in doc and not isinstance(doc[parent], want):
            return "bad_type", None, doc
    w = doc.get("weather", MISSING)
    if isinstance(w, list) and w and not isinstance(w[0], dict):
        return "bad_type", None, doc
    vals = {name: get(doc, path) for name, path in PATHS}

    def ok(name, test):
        v = vals[name]
        return v is MISSING or v is None or test(v)

    if not (
        ok("name", lambda v: isinstance(v, str))
        and ok("sys.country", lambda v: isinstance(v, str))
        and ok("coord.lat", is_num)
        and ok("coord.lon", is_num)
        and (vals["main.temp"] is MISSING or is_num(vals["main.temp"]))
        and ok("main.humidity", is_whole)
        and ok("main.pressure", is_whole)
        and ok("wind.speed", is_num)
        and ok("weather[0].description", lambda v: isinstance(v, str))
    ):
        return "bad_type", None, doc
    if isinstance(w, list) and not w:
        return "empty_weather", None, doc
    missing = [name for name, _ in PATHS if vals[name] is MISSING]
    if missing:
        return None, missing, doc
    if parse_stamp(vals["timestamp"]) is None:
        return "bad_timestamp", [], doc
    return None, [], doc


def silver_row(value):
    reason, missing, doc = classify(value)
    if reason is not None:
        return None
    if missing:
        return dict(city="Unknown", country="Unknown", latitude=0.0, longitude=0.0,
                    temp_celsius=None, temp_fahrenheit=None, humidity=None, pressure=None,
                    wind_speed=None, description=None, timestamp=DEFAULT_TS,
                    obs_date=dt.date(1900, 1, 1))
    k = float(doc["main"]["temp"])

    def r2(x):
        r = round(x, 2)
        return 0.0 if r == 0 else r

    name = doc["name"]
    num = lambda v: None if v is None else float(v)
    whole = lambda v: None if v is None else int(v)
    return dict(
        city="Unknown" if not name else name,
        country=doc["sys"]["country"],
        latitude=num(doc["coord"]["lat"]),
        longitude=num(doc["coord"]["lon"]),
        temp_celsius=r2(k - 273.15),
        temp_fahrenheit=r2((k - 273.15) * 9 / 5 + 32),
        humidity=whole(doc["main"]["humidity"]),
        pressure=whole(doc["main"]["pressure"]),
        wind_speed=num(doc["wind"]["speed"]),
        description=doc["weather"][0]["description"],
        timestamp=parse_stamp(doc["timestamp"]),
        obs_date=iso_date(doc["timestamp"]),
    )


TIEBREAK = ["country", "latitude", "longitude", "temp_celsius", "temp_fahrenheit", "humidity",
            "pressure", "wind_speed", "description", "obs_date"]


def sort_key(row):
    return tuple((row[c] is None, row[c] if row[c] is not None else 0) for c in TIEBREAK)


def dedup(rows):
    best = {}
    for r in rows:
        key = (r["city"], r["timestamp"])
        if key not in best or sort_key(r) < sort_key(best[key]):
            best[key] = r
    return list(best.values())


def is_default(r):
    return r["city"] == "Unknown" and r["country"] == "Unknown" and r["timestamp"] == DEFAULT_TS


def mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def daily_averages(readings, keys):
    """Means per date key and city key; ``keys`` names the key of each (city, country)."""
    groups = {}
    for r in readings:
        if is_default(r):
            continue
        d = r["obs_date"]
        key = (d.year * 10000 + d.month * 100 + d.day, keys[r["city"], r["country"]])
        groups.setdefault(key, []).append(r)
    return {
        k: (mean([r["temp_celsius"] for r in rs]), mean([r["humidity"] for r in rs]),
            mean([r["pressure"] for r in rs]), mean([r["wind_speed"] for r in rs]))
        for k, rs in groups.items()
    }
