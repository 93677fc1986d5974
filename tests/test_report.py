from pyspark.sql import functions as F

from skyweave.operators.report import REPORT_COLUMNS, composite_report, thumbnail
from skyweave.schemas import PHOTOMETRY_COLUMNS


def _sources(spark, names):
    cols = "id long, designation string, ra decimal(11,7), dec decimal(11,7), glon decimal(11,7), " \
           "glat decimal(11,7), " + ", ".join(f"{c} double" for c in PHOTOMETRY_COLUMNS)
    rows = [(i + 1, n, None, None, None, None) + (1.0,) * len(PHOTOMETRY_COLUMNS)
            for i, n in enumerate(names)]
    return spark.createDataFrame(rows, cols)


def test_fixture_report(spark):
    # JF is on an exclusion list, so it is not among the stored sources.
    src = _sources(spark, ["JA", "JB", "JC", "JD", "JE", "JG"])
    subjects = spark.createDataFrame(
        [(1, "s1", "JA", "complete", "http://j/1", None), (2, "s2", "JB", "active", None, None),
         (3, "s3", "JB", "active", "u3", "k3"), (4, "s4", "JB", "complete", None, None),
         (5, "s5", "JC", "active", None, None), (6, "s6", "JD", "active", None, None),
         (7, "s7", "JF", "active", None, None), (8, "s8", "JG", "active", None, None),
         (9, "s3", "JB", "complete", "u3b", None)],
        "line_id long, ddid string, wise_id string, state string, im_2massj string, im_2massk string")
    labels = spark.createDataFrame(
        [("s1", "good"), ("s1", "good"), ("s1", None), ("s1", "multi"), ("s2", None),
         ("s3", "oval"), ("s4", "good"), ("s5", None), ("s7", "good"), ("s8", "Good"), ("s8", "good")],
        "ddid string, classified_as string")
    urat = spark.createDataFrame(
        [(100, 1, 1.5, 2.5, None, 11.0, None, None, None), (200, 6, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0),
         (150, 6, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "id long, file_id long, pmRA double, pmDE double, Bmag double, Vmag double, rmag double, "
        "imag double, gmag double")
    rep = composite_report(src, subjects, labels, urat)
    assert rep.columns == REPORT_COLUMNS
    # Subjects and votes grow with the dumps, so none may pass through Spark's driver.
    assert "Broadcast" not in rep._jdf.queryExecution().sparkPlan().toString()
    got = {r["designation"]: r for r in rep.collect()}
    assert set(got) == {"JA", "JB", "JG"}
    assert got["JA"]["classification"] == "good;multi" and got["JA"]["ddid"] == "s1"
    assert got["JA"]["pmRA"] == 1.5
    assert got["JB"]["classification"] == "good;oval" and got["JB"]["ddid"] == "s3"
    assert got["JB"]["2mass_imagj"] == "u3" and got["JB"]["pmRA"] is None
    assert got["JG"]["classification"] == "Good;good" and got["JG"]["pmRA"] == 1.0


def test_thumbnail_escapes_and_strips(spark):
    df = spark.createDataFrame([(" http://example.org/a?x=1&y=2 ",), ("ftp://x<y>",), (None,)], "u string")
    got = [r[0] for r in df.select(thumbnail(F.col("u"))).collect()]
    url = "http://example.org/a?x=1&amp;y=2"
    assert got[0] == f'<a href="{url}" target="_blank"><img width="100" src="{url}"></a>'
    assert got[1] == "ftp://x&lt;y&gt;"
    assert got[2] is None


def test_case_insensitive_report_folds_case_and_trailing_spaces_only(spark):
    src = _sources(spark, ["JA", "JB"])
    subjects = spark.createDataFrame(
        [(1, "s1", "ja  ", "active", None, None), (2, "s2", " JB", "active", None, None),
         (3, "s3", "JB", "complete", None, None)],
        "line_id long, ddid string, wise_id string, state string, im_2massj string, im_2massk string")
    labels = spark.createDataFrame(
        [("s1", "Good "), ("s1", "good"), ("s1", " good"), ("s2", "oval"), ("s3", "OVAL")],
        "ddid string, classified_as string")
    urat = spark.createDataFrame([], "id long, file_id long, pmRA double, pmDE double, Bmag double, "
                                     "Vmag double, rmag double, imag double, gmag double")
    got = {r["designation"]: r for r in composite_report(src, subjects, labels, urat, fold=True).collect()}
    assert got["JA"]["classification"] == " good;good" and got["JA"]["ddid"] == "s1"
    # A leading space still matters, so " JB" names no source.
    assert got["JB"]["classification"] == "oval" and got["JB"]["ddid"] == "s3"
