import math
import random


from skyweave.operators.crossmatch import cone_join, nearest_match

ARCSEC = math.pi / 648000


def _sep_arcsec(ra1, dec1, ra2, dec2):
    r1, d1, r2, d2 = map(math.radians, (ra1, dec1, ra2, dec2))
    h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
    return 2 * math.asin(min(1.0, math.sqrt(h))) / ARCSEC


CASES = [  # (name, source, catalog row, expected match)
    ("same", (10, 20), (10, 20), True),
    ("inside", (10, 20), (10, 20.00027), True),
    ("outside", (10, 20), (10, 20.00028), False),
    ("seam", (359.9999, 0), (0.0001, 0), True),
    ("pole", (0, 89.9999), (180, 89.9999), True),
    ("high_dec", (50, 80), (50.0015, 80), True),
    ("equator_gap", (50, 0), (50.0015, 0), False),
]


def test_fixture_cases(spark):
    src = spark.createDataFrame([(n, float(a), float(b)) for n, (a, b), _, _ in CASES],
                                "name string, ra double, dec double")
    cat = spark.createDataFrame([(n + "_c", float(a), float(b)) for n, _, (a, b), _ in CASES]
                                + [("null_pos", None, 20.0), ("nan_pos", float("nan"), 20.0)],
                                "cid string, _RAJ2000 double, _DEJ2000 double")
    got = {(r["name"], r["cid"]) for r in cone_join(src, cat, 1.0).collect()}
    for n, _, _, match in CASES:
        assert ((n, n + "_c") in got) == match
    # Several sources share a position, so check every pair against the sphere.
    want = {(n, m + "_c") for n, (a, b), _, _ in CASES for m, _, (c, d), _ in CASES
            if _sep_arcsec(a, b, c, d) <= 1.0}
    assert got == want


def test_matches_brute_force_with_poles_and_seam(spark):
    rnd = random.Random(5)
    srcs, cats = [], []
    for i in range(300):
        ra = rnd.choice([rnd.uniform(0, 360), rnd.uniform(359.99, 360), rnd.uniform(0, 0.01)])
        dec = rnd.choice([rnd.uniform(-90, 90), rnd.uniform(89.99, 90), rnd.uniform(-90, -89.99)])
        srcs.append((i, ra, dec))
        for j in range(3):
            off = rnd.uniform(0, 2.5) * ARCSEC
            ang = rnd.uniform(0, 2 * math.pi)
            d2 = max(-90.0, min(90.0, dec + math.degrees(off * math.sin(ang))))
            r2 = (ra + math.degrees(off * math.cos(ang)) / max(math.cos(math.radians(dec)), 1e-6)) % 360
            cats.append((i * 10 + j, r2, d2))
    s = spark.createDataFrame(srcs, "sid long, ra double, dec double")
    c = spark.createDataFrame(cats, "cid long, _RAJ2000 double, _DEJ2000 double")
    got = {(r["sid"], r["cid"]) for r in cone_join(s, c, 1.5).collect()}
    want = {(a, b) for a, ra, dec in srcs for b, r2, d2 in cats
            if _sep_arcsec(ra, dec, r2, d2) <= 1.5 and abs(_sep_arcsec(ra, dec, r2, d2) - 1.5) > 1e-6}
    near_edge = {(a, b) for a, ra, dec in srcs for b, r2, d2 in cats
                 if abs(_sep_arcsec(ra, dec, r2, d2) - 1.5) <= 1e-6}
    assert got - near_edge == want


def test_plan_is_an_equi_join(spark):
    s = spark.createDataFrame([(1, 10.0, 20.0)], "sid long, ra double, dec double")
    c = spark.createDataFrame([(2, 10.0, 20.0)], "cid long, _RAJ2000 double, _DEJ2000 double")
    plan = cone_join(s, c, 1.0)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_nearest_match_breaks_ties_by_payload_nulls_last(spark):
    pairs = spark.createDataFrame(
        [(1, 10, 0.5, None), (1, 11, 0.5, 3.0), (1, 12, 0.5, float("nan")), (1, 13, 0.9, 1.0),
         (2, 20, 0.2, 5.0), (2, 21, 0.2, 5.0)],
        "sid long, cid long, sep_arcsec double, pmRA double")
    got = {r["sid"]: r for r in nearest_match(pairs, "sid", ["pmRA"], "cid", ["pmRA"]).collect()}
    assert got[1]["cid"] == 11 and got[1]["n_matches"] == 4
    assert got[2]["cid"] in (20, 21) and got[2]["n_matches"] == 2


def test_empty_catalog(spark):
    s = spark.createDataFrame([(1, 10.0, 20.0)], "sid long, ra double, dec double")
    c = spark.createDataFrame([], "cid long, _RAJ2000 double, _DEJ2000 double")
    assert cone_join(s, c, 1.0).count() == 0


def test_named_positions(spark):
    from skyweave.functions.sky import named_position
    names = {"J053011.22-052233.4": (82.54675, -5.375944), "j000000.00-000030.0": (0.0, -0.008333),
             "J120000.00+900000.0": (180.0, 90.0), "J240000.00+000000.0": None, "J120000.00+900000.1": None,
             "J126000.00+000000.0": None, "J120000.0+000000.0": None, " J120000.00+000000.0": None, "": None}
    df = spark.createDataFrame([(n,) for n in [*names, None]], "name string")
    for name, ra, dec in df.select("name", *named_position(df["name"])).collect():
        want = names.get(name)
        assert (ra, dec) == (None, None) if want is None else (round(ra, 6), round(dec, 6)) == want
