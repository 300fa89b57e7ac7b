"""Connected components against a union-find over the same links."""

import random

from stratus.operators import identity


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    return {i: min(members) for members in groups.values() for i in members}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    ids = [f"k{n:03d}" for n in range(120)]
    # A long chain (deep component), a few random links, and isolated keys.
    edges = [(ids[n], ids[n + 1]) for n in range(0, 40)]
    edges += [(rng.choice(ids[40:100]), rng.choice(ids[40:100])) for _ in range(35)]
    vertices = spark.createDataFrame([(i,) for i in ids], "id string")
    links = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in identity.connected_components(vertices, links).collect()}
    assert got == _union_find(ids, edges)


def test_a_descending_chain_resolves_to_its_smallest_id(spark):
    n = 1000
    vertices = spark.range(n)
    links = spark.range(n - 1).selectExpr("id + 1 AS src", "id AS dst")
    got = identity.connected_components(vertices, links)
    assert got.count() == n
    assert got.where("component <> 0").count() == 0


def test_components_without_links_or_vertices(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert [tuple(r) for r in identity.connected_components(spark.range(1), none).collect()] == [(0, 0)]
    assert identity.connected_components(spark.range(0), none).count() == 0


def test_star_edges_link_each_member_to_the_smallest(spark):
    members = spark.createDataFrame(
        [("b", 1), ("a", 1), ("c", 1), ("a", 1), ("d", 2)], "id string, g int"
    )
    got = sorted(tuple(r) for r in identity.star_edges(members, ["g"], "id").collect())
    assert got == [("b", "a"), ("c", "a")]


def test_resolve_city_identities_groups(spark, data_dir):
    from stratus.jobs import reports

    rows = reports.resolve_city_identities(spark, f"{data_dir}/odd").collect()
    by_key = {r.city_key: r for r in rows}
    assert len(by_key) == len(rows)
    for r in rows:
        assert r.identity <= r.city_key
        assert by_key[r.identity].identity == r.identity
        size = sum(1 for x in rows if x.identity == r.identity)
        assert r.group_size == size


def test_resolve_city_identities_match_union_find_over_readings(spark, data_dir):
    from decimal import ROUND_HALF_UP, Decimal

    from pyspark.sql import functions as F

    from stratus.functions.keys import city_key
    from stratus.jobs import common as C
    from stratus.jobs import reports

    folder = f"{data_dir}/sf0.01"
    rows = (
        C.landed_real_readings(spark, folder)
        .where(F.col("city") != "Unknown")
        .select("city", "country", "latitude", "longitude", city_key("city", "country").alias("k"))
        .collect()
    )

    def r2(x):
        return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    edges, first = [], {}
    for r in rows:
        links = []
        if r.latitude is not None and r.longitude is not None:
            links.append(("position", r2(r.latitude), r2(r.longitude)))
        if r.country is not None:
            links.append(("name", r.city.strip().replace("_", " ").casefold(), r.country))
        for link in links:
            edges.append((first.setdefault(link, r.k), r.k))
    expected = _union_find(sorted({r.k for r in rows}), edges)
    got = {r.city_key: r.identity for r in reports.resolve_city_identities(spark, folder).collect()}
    assert got == expected


def test_identity_daily_averages_keep_every_reading(spark, data_dir):
    from pyspark.sql import functions as F

    from stratus.jobs import common as C
    from stratus.jobs import reports
    from stratus.operators import gold

    folder = f"{data_dir}/sf0.01"
    merged = reports.identity_daily_averages(spark, folder)
    per_day = {r.date_key: r.n for r in merged.groupBy("date_key").agg(F.sum("readings").alias("n")).collect()}
    daily = gold.daily_averages(C.landed_real_readings(spark, folder), with_readings=True)
    expected = {r.date_key: r.n for r in daily.groupBy("date_key").agg(F.sum("readings").alias("n")).collect()}
    assert per_day == expected
    assert merged.count() == merged.select("date_key", "identity").distinct().count()
