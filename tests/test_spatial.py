"""Grid-cell nearest neighbours against brute force on made-up station layouts."""

import math
import random
from collections import Counter

from dockcast.operators import spatial

R = 6_371_000.0


def _metres(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    x = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(a[1]) - math.radians(b[1]))
    return int(math.floor(R * math.acos(max(-1.0, min(1.0, x)))))


def _brute(stations, k=5):
    out = set()
    for s, a in stations.items():
        d = sorted({_metres(a, b) for o, b in stations.items() if o != s})[:k]
        for o, b in stations.items():
            if o != s and _metres(a, b) in d:
                out.add((s, o, _metres(a, b), d.index(_metres(a, b)) + 1))
    return out


def _layout():
    rnd = random.Random(3)
    stations = {i: (47.0 + rnd.random() * 0.1, 19.0 + rnd.random() * 0.1) for i in range(60)}
    stations.update({100: (47.05, 19.05), 101: (47.05, 19.05), 102: (47.05, 19.05)})
    stations.update({200: (47.5, 19.9), 201: (47.5001, 19.9)})
    stations.update({300: (47.02, 19.02), 301: (47.02, 19.0200001)})
    return stations


def test_ranks_equal_brute_force(spark):
    stations = _layout()
    positions = spark.createDataFrame([(s, lat, lng) for s, (lat, lng) in stations.items()],
                                      "station_id bigint, lat double, lng double")
    got = {tuple(r) for r in spatial.nearest_ranked(positions).collect()}
    assert got == _brute(stations)
    small = spark.createDataFrame([(1, 47.0, 19.0), (2, 47.001, 19.0), (3, 48.0, 19.0)],
                                  "station_id bigint, lat double, lng double")
    lists = {r["station_id"]: r["closest_stations"] for r in
             spatial.closest_lists(spatial.nearest_ranked(small, cell=0.001)).collect()}
    assert lists == {1: [2, 3], 2: [1, 3], 3: [2, 1]}


def test_lists_cut_to_five_by_distance_then_id(spark):
    stations = {0: (47.0, 19.0), **{i: (47.0, 19.0 + 0.001) for i in range(1, 8)}, 9: (47.01, 19.0)}
    positions = spark.createDataFrame([(s, lat, lng) for s, (lat, lng) in stations.items()],
                                      "station_id bigint, lat double, lng double")
    lists = {r["station_id"]: r["closest_stations"] for r in
             spatial.closest_lists(spatial.nearest_ranked(positions)).collect()}
    assert lists[0] == [1, 2, 3, 4, 5]
    assert lists[1] == [2, 3, 4, 5, 6]


def test_station_far_away_keeps_cells_small(spark):
    stations = {**_layout(), 900: (0.0, 0.0)}
    positions = spark.createDataFrame([(s, lat, lng) for s, (lat, lng) in stations.items()],
                                      "station_id bigint, lat double, lng double")
    cell = spatial.cell_size(positions)
    cells = Counter((math.floor(lat / cell), math.floor(lng / cell)) for lat, lng in stations.values())
    assert max(cells.values()) <= 15
    assert {tuple(r) for r in spatial.nearest_ranked(positions).collect()} == _brute(stations)
