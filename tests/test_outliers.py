import numpy as np

from skyweave.operators.outliers import COLOURS, colour_outliers
from skyweave.plans.run import CatalogRun

BANDS = ["w1mpro", "w2mpro", "w3mpro", "w4mpro", "j_m_2mass", "h_m_2mass", "k_m_2mass"]


def _distance_to_tenth(points):
    apart = ((points[:, None] - points[None]) ** 2).sum(2) ** 0.5
    return np.sort(apart, axis=1)[:, 10]


def test_odd_colours_rank_first_and_reruns_agree(spark, data_root):
    stored = CatalogRun(spark, f"{data_root}/sf0.01").sources.select("designation", *BANDS)
    rows = [tuple(r) for r in stored.collect() if None not in tuple(r)]
    colours = np.array([[r[1 + BANDS.index(a)] - r[1 + BANDS.index(b)] for a, b in COLOURS.values()] for r in rows])
    # A made-up source with every colour 5 magnitudes above all others, and a copy of a stored one.
    w12, w23, w34, jh, hk, kw = (colours.max(0) + 5).tolist()
    odd = ("odd", 10.0, 10 - w12, 10 - w12 - w23, 10 - w12 - w23 - w34, 10 + kw + hk + jh, 10 + kw + hk, 10 + kw)
    copy, gap = ("copy", *rows[0][1:]), ("gap", None, *rows[0][2:])
    layout = "designation string, " + ", ".join(f"{b} double" for b in BANDS)
    given = spark.createDataFrame(rows + [odd, copy, gap], layout)
    score = {r[0]: r[1] for r in colour_outliers(given.repartition(3)).collect()}
    assert score == {r[0]: r[1] for r in colour_outliers(given.orderBy("w1mpro")).collect()}
    assert set(score) == {r[0] for r in rows} | {"odd", "copy"} and score["copy"] == score[rows[0][0]]
    top = sorted(score, key=score.get, reverse=True)[:len(score) // 100]
    assert "odd" in top
    score = {r[0]: r[1] for r in colour_outliers(stored).collect()}
    isolation = dict(zip([r[0] for r in rows], _distance_to_tenth(colours)))
    top = sorted(score, key=score.get, reverse=True)[:max(len(score) // 100, 1)]
    ratio = np.median([isolation[d] for d in top]) / np.median(list(isolation.values()))
    assert len(rows) < 500 or ratio >= 2, ratio


def test_no_sources_give_no_scores(spark):
    layout = "designation string, " + ", ".join(f"{b} double" for b in BANDS)
    assert colour_outliers(spark.createDataFrame([], layout)).isEmpty()
