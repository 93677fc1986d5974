import datetime as dt
import json
import random

from skyweave.streaming import vote_subjects as vs

LINES = "line_id long, received_at timestamp_ntz, doc string"
START = dt.datetime(2015, 1, 1)


def _made_up_lines():
    """Made-up votes on a few subjects, some exported twice, some lines broken, with long pauses."""
    rnd, lines, day = random.Random(5), [], 0.0
    for i in range(700):
        day += rnd.choice([0, 0, 0.5, 1, 1, 6])
        subject = rnd.choice(["busy"] * 4 + [f"s{int(day // 150)}-{rnd.randrange(9)}"])
        labels = rnd.sample(["good", "Good", "bad", "é", None], rnd.choice([0, 1, 1, 1, 2]))
        doc = {"_id": {"$oid": f"v{rnd.randrange(i + 1) if rnd.random() < 0.1 else i}"}, "subject_ids": [{"$oid": subject}],
               "annotations": [{"classified_as": x} for x in labels + labels[:1]] + [{"other": "x"}]}
        lines.append((i, START + dt.timedelta(days=day), "{broken" if i % 50 == 7 else json.dumps(doc)))
    edge = lambda n, vote, later, subject: (n, START + dt.timedelta(days=day + 1) + later, json.dumps(
        {"_id": {"$oid": vote}, "subject_ids": [{"$oid": subject}], "annotations": []}))
    zero, end = dt.timedelta(), dt.timedelta(days=180)
    # A vote in the last instant of the quiet time, and one just after it.
    return lines + [edge(900, "e1", zero, "edge"), edge(901, "f1", zero, "late"), edge(902, "e2", end, "edge"),
                    edge(903, "f2", end + dt.timedelta(microseconds=1), "late"), (904, START + dt.timedelta(days=day + 182), None)]


def _by_hand(lines):
    quiet, seen, subjects, out = dt.timedelta(days=180), set(), {}, {}
    for _, at, doc in lines:
        for ddid, s in subjects.items():
            if ddid not in out and at > s["last"] + quiet:
                out[ddid] = ("quiet", s["last"] + quiet, s)
        try:
            doc = json.loads(doc)
        except (TypeError, ValueError):
            continue
        if doc["_id"]["$oid"] in seen:
            continue
        seen.add(doc["_id"]["$oid"])
        ddid = doc["subject_ids"][0]["$oid"]
        if ddid in out:
            continue
        s = subjects.setdefault(ddid, {"n": 0, "labels": {}})
        s["n"], s["last"] = s["n"] + 1, at
        for label in {a.get("classified_as") for a in doc["annotations"]} - {None}:
            s["labels"][label] = s["labels"].get(label, 0) + 1
        counts = sorted(s["labels"].values(), reverse=True) + [0, 0]
        if counts[0] - counts[1] >= 3:
            out[ddid] = ("settled", at, s)
    best = lambda labels: min(labels, key=lambda x: (-labels[x], x)) if labels else None
    return {ddid: (reason, at, best(s["labels"]), s["n"]) for ddid, (reason, at, s) in out.items()}


def test_votes_meet_subjects_in_any_order(spark, scratch):
    def subject(line, ddid, name):
        return line, json.dumps({"_id": {"$oid": ddid}, "state": "active", "metadata": {"wise_id": name}, "location": {}})

    def vote(line, ddid):
        return line, json.dumps({"_id": {"$oid": f"v{line}"}, "subject_ids": [{"$oid": ddid}], "annotations": []})

    votes, subjects, out = f"{scratch}/votes", f"{scratch}/subjects", f"{scratch}/out"
    add = lambda rows, folder: spark.createDataFrame(rows, "line_id long, doc string").coalesce(1).write.mode("append").parquet(folder)
    read = lambda folder: spark.readStream.schema("line_id long, doc string").option("maxFilesPerTrigger", 1).parquet(folder)

    def run():
        vs.start_first_subjects(read(subjects), f"{scratch}/first", f"{scratch}/log1").awaitTermination()
        vs.start_vote_subjects(read(votes), f"{scratch}/first", out, f"{scratch}/log2").awaitTermination()
        return {r.line_id: (r.vote_id, r.ddid, r.wise_id, r.found) for r in vs.read_vote_subjects(spark, out).collect()}

    # Made-up lines: "b" comes after its vote, "a" is exported again with another name, "c" never comes.
    add([subject(1, "a", "A"), subject(2, "a", "other")], subjects)
    add([vote(1, "a"), vote(2, "b"), vote(3, "c"), (4, "{broken")], votes)
    assert run() == {1: ("v1", "a", "A", True)}
    add([subject(3, "b", "B"), subject(4, "a", "later")], subjects)
    add([vote(5, "a")], votes)
    assert set(run()) == {1, 2, 5}
    vs.close_dump(spark, subjects)
    vs.close_dump(spark, votes)
    want = {1: ("v1", "a", "A", True), 2: ("v2", "b", "B", True), 3: ("v3", "c", None, False), 5: ("v5", "a", "A", True)}
    assert run() == want and run() == want
    assert vs.read_vote_subjects(spark, out).count() == 4
