"""Counterparts in crowded fields, of moving stars and of competing sources, against brute force."""

import collections
import math
import random

import pytest
from pyspark.sql import functions as F

from skyweave.operators.counterparts import (count_within, match_one_to_one, match_probabilities, nearest_moving_star,
                                             with_vectors)
from skyweave.operators.pair_counts import pair_counts

ARCSEC = math.pi / 648000
STARS = "catalog string, row_id long, _RAJ2000 double, _DEJ2000 double, pmRA double, pmDE double"


def vector(ra, dec):
    ra, dec = math.radians(ra), math.radians(dec)
    return math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec)


def apart(a, b):
    """Separation of two unit vectors in arcseconds."""
    return 2 * math.asin(min(1, math.dist(a, b) / 2)) / ARCSEC


def scattered(count, seed, width=0.05):
    """Positions crowded at both poles, at the seam of right ascension and at one other place."""
    pick = random.Random(seed)
    places = []
    for i in range(count):
        near = i % 4
        if near < 2:
            places.append((pick.uniform(0, 360), (-1) ** near * (90 - abs(pick.gauss(0, width)))))
        else:
            places.append(((pick.gauss(0 if near == 2 else 200, width)) % 360, pick.gauss(10, width)))
    return places


def test_a_star_that_moved_is_found(spark):
    # Three arcseconds in ten years, due north, across the pole, across the seam, and none at all.
    stars = [("hip", 1, 50.0, 20.0, 0.0, 300.0), ("hip", 2, 0.0, 90 - 1 / 3600, 0.0, 300.0),
             ("hip", 3, 359.9999, 0.0, 300.0, None), ("urat", 4, 50.0, 20.0, None, float("nan")),
             ("urat", 5, 50.0, 20.0, 0.0, 0.0), ("urat", 6, None, 20.0, 0.0, 0.0)]
    sources = [("north", 50.0, 20 + 3 / 3600), ("pole", 180.0, 90 - 2 / 3600), ("seam", (359.9999 + 3 / 3600) % 360, 0.0),
               ("still", 50.0, 20.0), ("none", 70.0, 20.0)]
    got = nearest_moving_star(spark.createDataFrame(sources, "designation string, ra double, dec double"),
                              spark.createDataFrame(stars, STARS), 10.0).collect()
    assert {(r.designation, r.catalog, r.row_id) for r in got} == {
        ("north", "hip", 1), ("pole", "hip", 2), ("seam", "hip", 3), ("still", "urat", 4)}
    assert all(r.sep_arcsec < 1e-3 for r in got)
    assert {r.designation: round(r.unmoved_sep_arcsec, 3) for r in got} == {"north": 3, "pole": 3, "seam": 3, "still": 0}


def test_counts_within_a_radius(spark):
    points, rows = scattered(60, 1), scattered(1500, 2) + scattered(1, 3) * 40
    frame = lambda places, side, key: with_vectors(
        spark.createDataFrame([(i, *p) for i, p in enumerate(places)], f"{key} long, ra double, dec double"), "ra", "dec", side)
    for radius in (5.0, 300.0):
        got = {r.key: r.n for r in count_within(frame(points, "l", "key"), frame(rows, "r", "id"), radius).collect()}
        vectors = [vector(*p) for p in rows]
        want = {i: sum(apart(vector(*p), v) <= radius for v in vectors) for i, p in enumerate(points)}
        assert got == {i: n for i, n in want.items() if n}


def test_probabilities_add_up_and_strangers_get_low_ones(spark):
    places = scattered(400, 5)
    pick = random.Random(6)
    near = lambda p, arcsec: (p[0], max(-90.0, min(90.0, p[1] + pick.choice([-1, 1]) * arcsec / 3600)))
    true = [near(p, abs(pick.gauss(0, 0.3))) for p in places]
    strangers = [near(p, 4) for p in places]
    frame = lambda rows, columns: spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], columns)
    sources = frame(places, "designation long, ra double, dec double")
    found = match_probabilities(sources, frame(true + strangers, "row_id long, _RAJ2000 double, _DEJ2000 double")).collect()
    total = collections.defaultdict(float)
    for r in found:
        total[r.designation] += r.p_match
    assert all(abs(total[r.designation] + r.p_none - 1) < 1e-9 for r in found)
    mean = lambda rows: sum(rows) / len(rows)
    assert mean([r.p_match for r in found if r.row_id == r.designation]) > 0.9
    alone = match_probabilities(sources, frame(strangers, "row_id long, _RAJ2000 double, _DEJ2000 double")).collect()
    assert mean([r.p_match for r in alone if r.row_id == r.designation]) < 0.05


@pytest.mark.parametrize("parts", [1, 5])
def test_one_to_one_equals_going_through_pairs_in_order(spark, parts):
    pick = random.Random(7)
    # A chain in which each match frees the next one, and a crowd with many ties.
    pairs = {("a", f"s{i:02}", i + j, 1.0 - i / 50 - j / 100) for i in range(30) for j in (0, 1)}
    pairs |= {("b", f"s{pick.randrange(40):02}", pick.randrange(40), pick.choice([0.1, 0.2, 0.3])) for _ in range(300)}
    once = {(c, s, r): sep for c, s, r, sep in sorted(pairs)}
    rows = [(*key, sep) for key, sep in once.items()]
    taken, want = set(), []
    for catalog, name, row_id, sep in sorted(rows, key=lambda p: (p[3], p[1], p[2])):
        if not {(catalog, name), (catalog, row_id)} & taken:
            taken |= {(catalog, name), (catalog, row_id)}
            want.append((name, catalog, row_id, sep))
    df = spark.createDataFrame(rows, "catalog string, designation string, row_id long, sep_arcsec double")
    assert sorted(map(tuple, match_one_to_one(df.repartition(parts)).collect())) == sorted(want)
    assert match_one_to_one(df.limit(0)).count() == 0


def test_pairs_by_separation(spark):
    places = scattered(500, 8, width=2) + scattered(300, 9, width=0.002) + [(20.0, 30.0)] * 40
    edges = [0.01 * 2 ** i for i in range(10)]
    vectors = [vector(*p) for p in places]
    want = collections.Counter()
    for i, a in enumerate(vectors):
        for b in vectors[:i]:
            sep = round(apart(a, b) / 3600, 9)
            want[next((k for k, edge in enumerate(edges) if sep <= edge), None)] += 1
    del want[None]
    got = pair_counts(spark.createDataFrame(places, "ra double, dec double"), edges)
    assert {r.bin: r.n_pairs for r in got.collect()} == want
    assert pair_counts(spark.createDataFrame([], "ra double, dec double"), edges).count() == 0


def test_members_of_close_cells_are_compared_in_arrays(spark, monkeypatch):
    # A crowded field: a row for each of its pairs would grow with the square of the sources.
    monkeypatch.setattr("skyweave.operators.pair_counts.FEW", 500)
    places = [(10 + i % 20 * 0.003, 5 + i // 20 * 0.004) for i in range(200)] + [(10.0, 5.0)] * 3
    edges = [0.01, 0.02, 0.04]
    got = pair_counts(spark.createDataFrame(places, "ra double, dec double"), edges)
    assert "MapInPandas" in got._jdf.queryExecution().executedPlan().toString()
    want = {}
    for i, (ra, dec) in enumerate(places):
        for ra2, dec2 in places[:i]:
            a, b, c, d = map(math.radians, (ra, dec, ra2, dec2))
            half = math.sin((b - d) / 2) ** 2 + math.cos(b) * math.cos(d) * math.sin((a - c) / 2) ** 2
            apart = round(math.degrees(2 * math.asin(math.sqrt(half))), 9)
            place = next((k for k, edge in enumerate(edges) if apart <= edge), None)
            if place is not None:
                want[place] = want.get(place, 0) + 1
    assert {r["bin"]: r["n_pairs"] for r in got.collect()} == want
