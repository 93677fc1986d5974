from skyweave.sources.documents import (explode_votes, flatten_subjects, subject_rejects,
                                        vote_rejects)

# Subject and vote documents below are made up for the tests.
SUBJECTS = [
    (1, '{"_id": {"$oid": "s1"}, "state": "complete", "metadata": {"wise_id": "JA"}, '
        '"location": {"2massj": " http://x/j.png "}}'),
    (2, '{"_id": {"$oid": "s2"}, "state": null, "metadata": {}, "location": {}}'),
    (3, '{"_id": {"$oid": "s3"}, "metadata": {"wise_id": "JB"}, "location": {}}'),
    (4, '{"_id": {"$oid": "s4"}, "state": "active", "location": {}}'),
    (5, '{"_id": {"$oid": "s5"}, "state": "active", "metadata": {"wise_id": "JC"}}'),
    (6, '{"state": "active", "metadata": {}, "location": {}}'),
    (7, '{"_id": {"$oid": "s7"}, "state": "active", "metad'),
    (8, '[1, 2]'),
]

VOTES = [
    (1, '{"_id": {"$oid": "v1"}, "created_at": {"$date": "2014-02-04T00:01:21.112Z"}, '
        '"subject_ids": [{"$oid": "s1"}, {"$oid": "s9"}], '
        '"annotations": [{"classified_as": "good"}, {"classified_as": null}, {"agent": "x"}]}'),
    (2, '{"subject_ids": [{"$oid": "s2"}], "annotations": []}'),
    (3, '{"subject_ids": [], "annotations": [{"classified_as": "good"}]}'),
    (4, '{"subject_ids": [{"$oid": "s2"}]}'),
    (5, '{"subject_ids": [{"$oid": "s3"}], "annotations": ["odd", {"classified_as": " Gooé"}]}'),
    (6, '{"subject_ids": [{"$oid": "s3"'),
]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "line_id long, doc string")


def test_subject_flattening_and_rejects(spark):
    docs = _docs(spark, SUBJECTS)
    flat = {r["line_id"]: r for r in flatten_subjects(docs).collect()}
    assert sorted(flat) == [1, 2]
    assert flat[1]["ddid"] == "s1" and flat[1]["wise_id"] == "JA"
    assert flat[1]["im_2massj"] == " http://x/j.png " and flat[1]["im_2massk"] is None
    assert flat[2]["state"] is None and flat[2]["wise_id"] is None
    reasons = {r["line_id"]: r["reason"] for r in subject_rejects(docs).collect()}
    assert reasons == {3: "missing_state", 4: "missing_metadata", 5: "missing_location",
                       6: "missing_id", 7: "bad_json", 8: "bad_json"}


def test_vote_explode_keeps_key_presence_and_first_subject(spark):
    docs = _docs(spark, VOTES)
    rows = sorted((r["line_id"], r["position"], r["ddid"], r["classified_as"])
                  for r in explode_votes(docs).collect())
    assert rows == [(1, 1, "s1", "good"), (1, 2, "s1", None), (5, 2, "s3", " Gooé")]
    first = [r for r in explode_votes(docs).collect() if r["line_id"] == 1][0]
    assert first["vote_id"] == "v1" and first["created_at"] is not None
    reasons = {r["line_id"]: r["reason"] for r in vote_rejects(docs).collect()}
    assert reasons == {3: "no_subject", 4: "missing_annotations", 6: "bad_json"}


def test_odd_lines_are_judged_whole(spark):
    # Made-up dump lines with deliberate faults.
    from skyweave.sources.documents import parse_subject_docs, parse_vote_docs
    subject = '{"_id":{"$oid":%s},"state":"a","metadata":{},"location":{}}'
    lines = [(1, subject % '"x"', None), (2, subject % '"x"' + " more", "bad_json"),
             (3, subject % '"x"' + subject % '"y"', "bad_json"), (4, subject % "12", "missing_id")]
    got = {r.line_id: r._reason for r in parse_subject_docs(spark.createDataFrame(
        [x[:2] for x in lines], "line_id long, doc string")).select("line_id", "_reason").collect()}
    assert got == {i: reason for i, _, reason in lines}
    vote = '{"_id":{"$oid":"v"},"subject_ids":%s,"annotations":[]}'
    lines = [(1, vote % '[{"$oid":"s"},5]', None), (2, vote % '[{"$oid":7}]', "no_subject"), (3, vote % "[]", "no_subject")]
    got = {r.line_id: r._reason for r in parse_vote_docs(spark.createDataFrame(
        [x[:2] for x in lines], "line_id long, doc string")).select("line_id", "_reason").collect()}
    assert got == {i: reason for i, _, reason in lines}
