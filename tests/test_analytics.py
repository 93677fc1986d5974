import math
import random
from collections import Counter, defaultdict

import numpy as np

from skyweave.operators.consensus import weighted_consensus
from skyweave.operators.neighbors import connected_components, nearest_neighbors
from skyweave.operators.sketches import heavy_hitters
from skyweave.operators.votes import exact_median, subject_consensus, subject_state_counts


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 50))) for _ in range(101)] + \
           [("b", float(rnd.randint(0, 50))) for _ in range(40)] + [("c", 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, "g", "v").collect()}
    for g in "abc":
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == float(np.median(vals))


def test_heavy_hitters_never_overestimate_and_stay_within_bound(spark):
    rnd = random.Random(11)
    keys = ["hot"] * 3000 + [f"k{rnd.randint(0, 400)}" for _ in range(7000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "ddid string").repartition(6)
    k = 50
    est = {r["key"]: r["count"] for r in heavy_hitters(df, "ddid", k=k).collect()}
    exact = Counter(keys)
    bound = len(keys) / (k + 1)
    assert "hot" in est
    for key, c in est.items():
        assert c <= exact[key] and exact[key] - c <= bound
    for key, c in exact.items():
        if c > bound:
            assert key in est


def _union_find(n_vertices, edges):
    parent = {v: v for v in n_vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in n_vertices}


def test_long_chain_with_shuffled_names_is_one_component(spark):
    import random
    names = list(range(1000))
    random.Random(5).shuffle(names)
    df = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    got = connected_components(df).collect()
    assert len(got) == 1000 and {r["label"] for r in got} == {0}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    verts = [f"v{i:03d}" for i in range(120)]
    edges = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(0, 40)]  # one long chain
    edges += [(rnd.choice(verts[40:]), rnd.choice(verts[40:])) for _ in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r["vertex"]: r["label"] for r in connected_components(df).collect()}
    touched = {v for e in edges for v in e}
    want = _union_find(touched, edges)
    assert got == want


def test_nearest_neighbors_brute_force(spark):
    rnd = random.Random(4)
    pts = [(i + 1, f"J{i:03d}", rnd.uniform(10, 10.2), rnd.uniform(-5, -4.8)) for i in range(80)]
    pts.append((999, "Jdup", pts[0][2], pts[0][3]))  # an exact duplicate position
    df = spark.createDataFrame(pts, "id long, designation string, ra double, dec double")
    got = {r["designation"]: r for r in nearest_neighbors(df, 300.0).collect()}

    def sep(p, q):
        r1, d1, r2, d2 = map(math.radians, (p[2], p[3], q[2], q[3]))
        h = math.sin((d2 - d1) / 2) ** 2 + math.cos(d1) * math.cos(d2) * math.sin((r2 - r1) / 2) ** 2
        return 2 * math.asin(math.sqrt(h)) * 206264.80624709636

    for p in pts:
        others = sorted((sep(p, q), q[1]) for q in pts if q[0] != p[0] and sep(p, q) <= 300.0)
        if not others:
            assert p[1] not in got
            continue
        r = got[p[1]]
        assert r["n_within"] == len(others)
        assert r["neighbor"] == others[0][1]
        assert abs(r["sep_arcsec"] - others[0][0]) < 1e-5


def _consensus_by_hand(evidence, rounds):
    w = defaultdict(lambda: 1.0)
    result = {}
    for r in range(rounds):
        score = defaultdict(float)
        for u, d, l in evidence:
            score[(d, l)] += w[u]
        best = {}
        for (d, l), s in score.items():
            if d not in best or (-s, l) < (-best[d][1], best[d][0]):
                best[d] = (l, s)
        total = defaultdict(float)
        for (d, l), s in score.items():
            total[d] += s
        result = {d: (l, s, total[d]) for d, (l, s) in best.items()}
        t, a = Counter(), Counter()
        for u, d, l in evidence:
            t[u] += 1
            a[u] += int(l == best[d][0])
        w = defaultdict(lambda: 1.0, {u: (a[u] + 1) / (t[u] + 2) for u in t})
    return result


def test_weighted_consensus_matches_reference_loop(spark):
    rnd = random.Random(9)
    ev = sorted({(f"u{rnd.randint(0, 12)}", f"s{rnd.randint(0, 8)}", rnd.choice("abc"))
                 for _ in range(150)})
    df = spark.createDataFrame(ev, "user_name string, ddid string, label string")
    got = {r["ddid"]: (r["label"], r["score"], r["total_score"])
           for r in weighted_consensus(df, rounds=4).collect()}
    want = _consensus_by_hand(ev, 4)
    assert set(got) == set(want)
    for d, (l, s, t) in want.items():
        assert got[d][0] == l and abs(got[d][1] - s) < 1e-9 and abs(got[d][2] - t) < 1e-9


def test_subject_consensus_ties_and_repeats(spark):
    labels = spark.createDataFrame(
        [("s1", "v1", "good"), ("s1", "v1", "good"), ("s1", "v2", "oval"), ("s1", "v3", None),
         ("s2", None, "good"), ("s3", "v4", "b"), ("s3", "v5", "a")],
        "ddid string, vote_id string, classified_as string")
    got = {r["ddid"]: r for r in subject_consensus(labels).collect()}
    assert set(got) == {"s1", "s3"}
    assert got["s1"]["label"] == "good" and got["s1"]["n_labelled"] == 2 and got["s1"]["share"] == 0.5
    assert got["s3"]["label"] == "a"


def test_state_counts_treat_null_as_a_state(spark):
    subjects = spark.createDataFrame(
        [("s1", "active"), ("s1", "complete"), ("s2", None), ("s2", "active"), ("s3", None)],
        "ddid string, state string")
    got = {r["state"]: (r["n_rows"], r["n_subjects"], r["n_conflicting"])
           for r in subject_state_counts(subjects).collect()}
    assert got == {"active": (2, 2, 2), "complete": (1, 1, 1), None: (2, 2, 1)}
