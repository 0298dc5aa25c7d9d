"""Neighbours and core sites against plain searches, crowded places included."""

from __future__ import annotations

import datetime as dt
import random

from riverscore.operators.network import core_sites, near_pairs, nearest_sites

LONG = "site_name string, region string, site string, time timestamp_ntz, parameter string, value double"


def test_neighbours_equal_a_search_of_all_pairs(spark):
    # Invented places: two crowded ones, a dense town, and lonely sites far away, some with negative coordinates.
    draw = random.Random(3)
    places = [(5e5, 6e6)] * 40 + [(-3.0, 7.5)] * 9
    places += [(5e5 + draw.randrange(300) / 2, 6e6 + draw.randrange(300) / 2) for _ in range(60)]
    places += [(draw.uniform(-2e6, 2e6), draw.uniform(-2e6, 2e6)) for _ in range(25)]
    rows = [(f"{draw.choice('aZé')}{i}", *place) for i, place in enumerate(places)]
    unplaced = [("null", None, 5.0), ("zero", 0.0, 6e6)]
    found = nearest_sites(spark.createDataFrame(rows + unplaced, "site string, easting double, northing double").repartition(3))
    expected = []
    for site, x, y in rows:
        others = sorted((int(((x - a) ** 2 + (y - b) ** 2) ** 0.5 + 0.5), o.encode(), o) for o, a, b in rows if o != site)
        expected += [(site, rank, other, metres) for rank, (metres, _, other) in enumerate(others[:5], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_sites_have_fewer_neighbours(spark):
    rows = spark.createDataFrame([("a", 1e5, 1e6), ("b", 9e5, 5e6), ("c", 1e5, 1e6)], "site string, easting double, northing double")
    assert nearest_sites(rows).count() == 6
    assert nearest_sites(rows.where("site = 'a'")).count() == 0


def test_core_sites_equal_a_search_of_all_sites(spark):
    draw = random.Random(9)
    rows = [
        (f"Site {site}", region, f"{site}{region}", dt.datetime(2010 + draw.randrange(3), draw.randint(1, 12), 5), draw.choice(["pH", "Ecoli"]), draw.choice([1.0, None]))
        for region in ("N", "S", None)
        for site in "abcdefgZé"
        for _ in range(draw.choice([5, 25]))
    ]
    expected = []
    for region in ("N", "S", None):
        covers = {}
        for name, r, site, time, parameter, value in rows:
            if r == region and value is not None:
                covers.setdefault((site, name), set()).add((time.year, time.month, parameter))
        left, pick = set().union(*covers.values()), 0
        while left:
            (site, name), cells = min(covers.items(), key=lambda item: (-len(item[1] & left), item[0][0].encode()))
            pick, new = pick + 1, len(cells & left)
            left -= cells
            expected.append((region, pick, site, name, new, len(left)))
    long = spark.createDataFrame(rows, LONG)
    for pool in (1, 3, 1000):
        found = sorted(map(tuple, core_sites(long, pool).collect()), key=str)
        assert found == sorted(expected, key=str), pool
    assert core_sites(long.where("value > 5")).count() == 0


def test_sites_meet_only_those_that_could_be_neighbours(spark):
    """On an even grid the search must not pair a site with all others in the squares around it."""
    rows = [(f"{i:02d}-{j:02d}", 1000.0 * i + 1, 1000.0 * j + 1) for i in range(40) for j in range(40)]
    pairs = near_pairs(spark.createDataFrame(rows, "site string, easting double, northing double"))
    assert 5 * len(rows) <= pairs.count() < 120 * len(rows)
