"""Nearest vehicles: same rows as DuckDB's comparison of all pairs, at any depth of the search."""

from __future__ import annotations

import math
import random

import pytest

from fleetstream.operators.nearby import nearest_places
from fleetstream.plans import relief
from tests.conftest import duck_rows, rows_of

PLACE = "vehicle_id int, latitude double, longitude double"


def _rounded(rows):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.mark.parametrize("folder, candidates", [("sf0.01", 1_000), ("sf0.01", 5), ("odd", 1_000)])
def test_relief_matches_sql(spark, data_root, folder, candidates):
    where = f"{data_root}/{folder}"
    got = relief.relief_vehicles(spark, where, candidates=candidates)
    assert _rounded(rows_of(got)) == _rounded(duck_rows(where, relief.RELIEF_VEHICLES_SQL))


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(half, 1)))


def test_search_equals_all_pairs_around_the_globe(spark):
    pick = random.Random(4)
    # A crowded city, vehicles anywhere, both sides of the date line, a pole, and a full depot.
    places = [(48 + pick.gauss(0, 0.05), 11 + pick.gauss(0, 0.05)) for _ in range(300)]
    places += [(math.degrees(math.asin(pick.uniform(-1, 1))), pick.uniform(-180, 180)) for _ in range(200)]
    places += [(10.0, 179.999), (10.0, -179.999), (10.0, 180.0), (90.0, 0.0), (89.99, 120.0), (-90.0, 5.0)]
    places += [(51.5, 0.0)] * 40
    rows = [(k, *p) for k, p in enumerate(places)]
    pick.shuffle(rows)
    seekers, helpers = rows[:120], rows[120:]
    got = nearest_places(spark.createDataFrame(seekers, PLACE), spark.createDataFrame(helpers, PLACE), 4,
                         candidates=8).collect()
    found = {(r.vehicle_id, r["rank"]): (r.helper_id, r.distance_km) for r in got}
    assert len(found) == len(got) == 4 * len(seekers)
    for k, *place in seekers:
        true = sorted((round(_km(place, other), 9), h) for h, *other in helpers)[:4]
        assert [(round(found[k, n][1], 6), found[k, n][0]) for n in range(1, 5)] == [
            (round(km, 6), h) for km, h in true]


def test_few_or_no_helpers(spark):
    one = spark.createDataFrame([(1, 5.0, 5.0)], PLACE)
    two = spark.createDataFrame([(7, 5.0, 5.0), (3, 5.0, 6.0)], PLACE)
    got = nearest_places(one, two, 3).orderBy("rank").collect()
    assert [(r.helper_id, r["rank"]) for r in got] == [(7, 1), (3, 2)] and got[0].distance_km == 0
    assert nearest_places(one, two.limit(0), 3).count() == 0
    assert nearest_places(one.limit(0), two, 3).count() == 0
