import random

from skyweave.models.quality import train_and_score
from skyweave.schemas import PHOTOMETRY_COLUMNS


def test_quality_model_learns_a_colour_rule(spark):
    # Made-up sources whose 'good' label follows the W1-W4 colour, with noise.
    rnd = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        w1 = rnd.uniform(8, 14)
        w4 = w1 - rnd.uniform(0, 3)
        phot = {c: rnd.uniform(8, 14) for c in PHOTOMETRY_COLUMNS}
        phot.update(w1mpro=w1, w4mpro=w4)
        rows.append((i, f"J{i:04d}") + tuple(phot[c] for c in PHOTOMETRY_COLUMNS))
        if i < 450:
            labels.append((f"J{i:04d}", 1.0 if (w1 - w4) + rnd.gauss(0, 0.2) > 1.5 else 0.0))
    cols = "id long, designation string, " + ", ".join(f"{c} double" for c in PHOTOMETRY_COLUMNS)
    sources = spark.createDataFrame(rows, cols)
    lab = spark.createDataFrame(labels, "designation string, label double")
    _, scored, auc = train_and_score(sources, lab)
    assert auc is not None and auc > 0.9
    got = {r["designation"]: r for r in scored.collect()}
    assert set(got) == {f"J{i:04d}" for i in range(450, 600)}
    assert all(0.0 <= r["p_good"] <= 1.0 for r in got.values())
