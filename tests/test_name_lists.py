from skyweave.sources.name_lists import exclusion_list_audit, exclusion_names


def _lines(spark):
    # A made-up list file in the IPAC layout, plus a notes file that is not a list.
    f = "remove_glat-25to-20_001.tbl"
    text = ["\\RowsRetrieved =   3 ", "\\EQUINOX = 'J2000'", "|  designation|", "|  char|",
            "  J010203.04+050607.8 ", "  J111213.14-151617.8\t\r", "  j000000.00+000000.0",
            "  J010203.04+050607.8", ""]
    rows = [(f, i + 1, t) for i, t in enumerate(text)]
    rows += [("notes_000.txt", 1, "J999999.99+999999.9")]
    rows += [("remove_other.tbl", 1, "  J1")]
    return spark.createDataFrame(rows, "file_name string, line_no long, text string")


def test_names_are_stripped_and_headers_skipped(spark):
    got = sorted((r["file_name"], r["line_no"], r["designation"])
                 for r in exclusion_names(_lines(spark)).collect())
    assert got == [("remove_glat-25to-20_001.tbl", 5, "J010203.04+050607.8"),
                   ("remove_glat-25to-20_001.tbl", 6, "J111213.14-151617.8"),
                   ("remove_glat-25to-20_001.tbl", 8, "J010203.04+050607.8"),
                   ("remove_other.tbl", 1, "J1")]


def test_audit_compares_declared_rows(spark):
    got = {r["file_name"]: r for r in exclusion_list_audit(_lines(spark)).collect()}
    band = got["remove_glat-25to-20_001.tbl"]
    assert (band["band"], band["declared"], band["names"], band["distinct_names"], band["ok"]) == \
        ("-25to-20", 3, 3, 2, True)
    other = got["remove_other.tbl"]
    assert other["band"] is None and other["declared"] is None and other["ok"] is False


def test_read_name_files_numbers_lines_exactly(spark, scratch):
    import os
    # A made-up list file with a CR-padded name and a blank last line.
    text = "\\RowsRetrieved = 2\n|  designation|\n  J010203.04+050607.8\r\n  J111213.14-151617.8\n\n"
    with open(os.path.join(scratch, "remove_glat+15to+20_000.tbl"), "w", newline="") as f:
        f.write(text)
    from skyweave.sources.name_lists import read_name_files
    rows = sorted((r["line_no"], r["text"]) for r in read_name_files(spark, f"{scratch}/*.tbl").collect())
    assert rows == [(1, "\\RowsRetrieved = 2"), (2, "|  designation|"),
                    (3, "  J010203.04+050607.8\r"), (4, "  J111213.14-151617.8"), (5, "")]
    names = exclusion_names(read_name_files(spark, f"{scratch}/*.tbl"))
    assert sorted(r["designation"] for r in names.collect()) == ["J010203.04+050607.8", "J111213.14-151617.8"]
