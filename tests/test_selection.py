from skyweave.operators.selection import band_exclusions, band_label, excess_candidates


def _row(name, cc="0000", xsc=None, glat=17.0, ext=1):
    return (name, 10.0, 0.02, 8.0, 0.03, 50.0, 20.0, 1.0, xsc, 8, 0, 1, 1, cc, glat, ext)


SCHEMA = ("designation string, w1mpro double, w1sigmpro double, w4mpro double, w4sigmpro double, "
          "w1snr double, w4snr double, w4rchi2 double, xscprox double, w4nm int, na int, nb int, "
          "n_2mass int, cc_flags string, glat double, ext_flg int")


def test_artifact_flags_and_extended_source_distance(spark):
    rows = [_row("D", "D000"), _row("P", "000P"), _row("ok", "0DH0"), _row("lower", "d00p"),
            _row("null_flags", None), _row("near", xsc=30.0), _row("far", xsc=30.5)]
    got = {r["designation"] for r in excess_candidates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"ok", "lower", "far"}


def test_band_edges(spark):
    rows = [_row("at15", glat=15.0), _row("at20", glat=20.0), _row("neg", glat=-55.0),
            _row("none", glat=0.0), _row("flat", glat=17.0, ext=0)]
    cands = excess_candidates(spark.createDataFrame(rows, SCHEMA))
    got = {(r["band"], r["designation"]) for r in band_exclusions(cands).collect()}
    assert got == {("+15to+20", "at20"), ("-60to-50", "neg")}
    assert band_label(-60, -50) == "-60to-50" and band_label(15, 20) == "+15to+20"
