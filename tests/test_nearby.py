"""Places near each other against a comparison of every two."""

from __future__ import annotations

import math
import random

from scorecard.operators.nearby import near_pairs, with_coordinates


def test_near_pairs_equal_a_comparison_of_every_two(spark):
    rng = random.Random(4)
    centres = [(0.0, 0.0), (89.9, 10.0), (-90.0, 0.0), (10.0, 179.9), (45.0, -93.0)]  # poles and the date line too
    places = [(i, max(-90.0, min(90.0, a + rng.uniform(-1, 1))), (b + rng.uniform(-1, 1) + 180) % 360 - 180) for i, (a, b) in enumerate(centres * 30)]

    def km(p, q):
        a, b, c, d = (math.radians(x) for x in (p[1], p[2], q[1], q[2]))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    expected = {(p[0], q[0]) for p in places for q in places if km(p, q) <= 50}
    pairs = near_pairs(spark.createDataFrame(places, "id int, latitude double, longitude double"), 50)
    found = [(r.place.id, r.other.id) for r in pairs.collect()]
    assert len(expected) > 2 * len(places) and sorted(found) == sorted(expected)


def test_coordinates_come_from_the_end_of_a_location(spark):
    texts = ["1 MAIN ST (12.5, -7)", "1 MAIN ST (12.5, -7) BACK", "(1, 2) (3.25, 4) ", None, "none", "(a, b)"]
    rows = with_coordinates(spark.createDataFrame([(t,) for t in texts], "location string")).collect()
    assert [(r.latitude, r.longitude) for r in rows] == [(12.5, -7.0), (None, None), (3.25, 4.0), (None, None), (None, None), (None, None)]
