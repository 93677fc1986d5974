"""Votes in time and in resamplings, against loops over every one of them."""

import collections
import datetime as dt
import random

import numpy as np
import pytest

from skyweave.operators.as_of import consensus_as_of
from skyweave.operators.resampling import consensus_intervals
from skyweave.operators.votes import voter_sessions

START = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def after(**gap):
    return START + dt.timedelta(**gap)


@pytest.mark.parametrize("stretch_days", [0.5, 400])
def test_consensus_as_of_a_moment(spark, stretch_days):
    pick = random.Random(1)
    # One name has most of the votes and questions; times are whole hours, so many coincide.
    name = lambda: pick.choice(["hot"] * 8 + ["b", "c", "d"])
    votes = [(name(), f"v{pick.randrange(300)}", pick.choice("xyzé"), after(hours=pick.randrange(900))) for _ in range(900)]
    questions = [(i, pick.choice(["hot", "hot", "b", "c", "silent"]), after(hours=pick.randrange(-50, 1000))) for i in range(300)]
    got = consensus_as_of(spark.createDataFrame(questions, "id long, name string, asked_at timestamp").repartition(3),
                          spark.createDataFrame(votes + votes[:50], "name string, vote_id string, label string, arrived_at timestamp"),
                          stretch_days).collect()
    assert len(got) == len(questions)
    asked = {q[0]: q for q in questions}
    for r in got:
        _, where, when = asked[r.id]
        support = collections.defaultdict(set)
        for n, vote_id, label, at in votes:
            if n == where and at <= when:
                support[label].add(vote_id)
        best = min(support, key=lambda label: (-len(support[label]), label), default=None)
        known = set().union(*support.values())
        assert (r.consensus, r.n_votes, r.n_known) == (best, len(support.get(best, ())), len(known))


def test_a_gap_as_long_as_the_limit_ends_a_sitting(spark):
    times = [dict(), dict(minutes=29, seconds=59, microseconds=999_999), dict(minutes=59, seconds=59, microseconds=999_999),
             dict(minutes=80), dict(hours=30)]
    votes = [("ann", f"v{i}", after(**t)) for i, t in enumerate(times)]
    # Made-up copies and votes that lack a part.
    votes += [("ann", "v0", after(days=9)), (None, "v9", START), ("ann", None, START), ("ann", "v8", None), ("Ann", "v1", START)]
    got = voter_sessions(spark.createDataFrame(votes, "user_name string, vote_id string, created_at timestamp")).collect()
    assert sorted((r.user_name, r.n_votes, r.seconds_per_vote) for r in got if r.n_votes > 1) == [
        ("ann", 2, 1200.000001), ("ann", 2, 1799.999999)]
    assert sorted((r.user_name, r.n_votes) for r in got) == [("Ann", 1), ("ann", 1), ("ann", 2), ("ann", 2)]


def test_intervals_agree_with_resampling_vote_by_vote(spark):
    pick = random.Random(2)
    subjects = {"sure": [["a"]] * 9, "split": [["a"]] * 10 + [["b"]] * 9, "both": [["a", "b"]] * 5 + [["b"]] * 2 + [["c"]] * 6,
                "single": [["z"]], "many": [[pick.choice("aab")] for _ in range(2000)]}
    rows = [(ddid, f"{ddid}{i}", label) for ddid, votes in subjects.items() for i, vote in enumerate(votes) for label in vote]
    rows += rows[:9] + [("none", "n", None)]
    df = spark.createDataFrame(rows, "ddid string, vote_id string, classified_as string")
    got = {r.ddid: r for r in consensus_intervals(df).collect()}
    assert got.keys() == subjects.keys()
    assert sorted(map(tuple, consensus_intervals(df.repartition(7)).collect())) == sorted(map(tuple, got.values()))
    draw = np.random.default_rng(3)
    for ddid, votes in subjects.items():
        labels = sorted({label for vote in votes for label in vote})
        holds = np.array([[label in vote for vote in votes] for label in labels], int)
        counts = draw.poisson(1, (len(votes), 4000))
        counts = counts[:, counts.sum(axis=0) > 0]
        support = holds @ counts
        best = int(np.argmax(holds.sum(axis=1)))
        shares = support[best] / counts.sum(axis=0)
        r = got[ddid]
        assert (r.label, round(r.share, 9)) == (labels[best], round(holds[best].sum() / len(votes), 9))
        assert abs(r.stability - np.mean(np.argmax(support, axis=0) == best)) < 0.05
        assert np.mean(shares < r.low) < 0.085 and np.mean(shares <= r.low) > 0.015
        assert np.mean(shares > r.high) < 0.085 and np.mean(shares >= r.high) > 0.015
    assert (got["sure"].low, got["sure"].high, got["sure"].stability) == (1, 1, 1)
