"""Points in polygons against the plain even-odd rule, edge by edge."""

import json
import random

from geotrends.operators.shapes import containing_shapes


def plain_inside(x, y, ring):
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            odd = not odd
    return odd


def plain_contains(x, y, polygons):
    return any(plain_inside(x, y, rings[0]) and not any(plain_inside(x, y, hole) for hole in rings[1:]) for rings in polygons)


def test_holes_crossing_rings_and_large_shapes(spark):
    # Made-up shapes: random rings cross themselves; some have holes, several polygons, open ends or far corners.
    rng = random.Random(6)

    def ring(size, spread, closed=True):
        points = [[rng.uniform(-spread, spread), rng.uniform(-spread / 2, spread / 2)] for _ in range(size)]
        return points + points[:1] * closed

    shapes = {i: [[ring(rng.choice([3, 8, 40]), spread) for _ in range(rng.choice([1, 1, 3]))] for _ in range(rng.choice([1, 2]))]
              for i, spread in enumerate([2, 20, 90, 180] * 6)}
    shapes[100] = [[[[-1e6, -1e6], [1e6, -1e6], [1e6, 1e6], [-1e6, 1e6]]]]
    shapes[101] = [[ring(5000, 60, closed=False)]]
    rows = [(i, json.dumps({"type": "MultiPolygon", "coordinates": p} if len(p) > 1 else {"type": "Polygon", "coordinates": p[0]}))
            for i, p in shapes.items()]
    rows += [(200, None), (201, "no json"), (202, '{"type":"Point","coordinates":[0,0]}'), (203, '{"type":"Polygon","coordinates":[]}')]
    points = [(rng.uniform(-190, 190), rng.uniform(-95, 95)) for _ in range(150)] + [(rng.uniform(-3, 3), rng.uniform(-2, 2)) for _ in range(80)]
    points += [(5e5, -7e5), (250.0, 0.25)]
    data = spark.createDataFrame([*points, *points[:9], (None, 1.0), (1.0, float("nan"))], "long double, lat double")
    found = {(r.x, r.y): r.shapes for r in containing_shapes(data, spark.createDataFrame(rows, "id long, geometry string"), "id").collect()}
    wanted = {p: sorted(i for i, s in shapes.items() if plain_contains(*p, s)) for p in points}
    assert found == {p: ids for p, ids in wanted.items() if ids}


def test_no_cross_join_in_the_plan(spark):
    shapes = spark.createDataFrame([(1, '{"type":"Polygon","coordinates":[[[0,0],[9,0],[9,9],[0,0]]]}')], "id long, geometry string")
    found = containing_shapes(spark.createDataFrame([(5.0, 1.0)], "long double, lat double"), shapes, "id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert found.first().shapes == [1]
