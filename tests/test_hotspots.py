"""Regions and their neighbours on points made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from casewise.plans.hotspots import cases_around_regions

POINTS = "Province string, Latitude double, Longitude double"


def distance(a: tuple, b: tuple) -> float:
    """Kilometres along the surface, from the angle between the two directions in space."""
    x, y = ((math.cos(math.radians(p[1])) * math.cos(math.radians(p[2])), math.cos(math.radians(p[1])) * math.sin(math.radians(p[2])),
             math.sin(math.radians(p[1]))) for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(x, y) / 2))


def test_neighbours_across_poles_and_the_last_meridian(spark):
    rng, last = random.Random(4), dt.date(2021, 1, 24)
    points = [(f"p{i}", math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for i in range(250)]
    points += [("east", 10.0, 179.9), ("west", 10.0, -179.9), ("pole", 89.5, 0.0), ("beyond", 89.0, 180.0), ("twin", 89.5, 0.0)]
    cases = {name: rng.randrange(-3, 50) for name, *_ in points[::2]}
    days = [(last - dt.timedelta(6), n, c) for n, c in cases.items()] + [(last - dt.timedelta(7), "east", 99), (last + dt.timedelta(1), "east", 99)]
    curated = spark.createDataFrame(days, "day date, Province string, NumberToday long")
    table = spark.createDataFrame(points + [("nowhere", 91.0, 0.0), ("unknown", None, 0.0)], POINTS)
    for km in (500.0, 3000.0, 30000.0):
        found = {r.Province: (r.recent_cases, r.neighbours, r.area_cases) for r in cases_around_regions(table, curated, last, km).collect()}
        for p in points:
            near = [q[0] for q in points if q[0] != p[0] and distance(p, q) <= km]
            own = cases.get(p[0], 0)
            assert found.pop(p[0]) == (own, len(near), own + sum(cases.get(q, 0) for q in near)), (km, p)
        assert not found
