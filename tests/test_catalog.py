
import pytest
from pyspark.sql import functions as F

from skyweave.operators.keys import assign_ids, duplicate_designations
from skyweave.plans.catalog import build_source_catalog, source_rows
from skyweave.schemas import CATALOG_LINE_COLUMNS
from skyweave.sinks.tables import TableNotEmptyError, Warehouse
from skyweave.sources.tables import read_in_stored_order

NAN = float("nan")


def _line(name, w1=10.0, ra=10.0, dec=20.0, src="a.csv"):
    row = {c: None for c in CATALOG_LINE_COLUMNS}
    row.update(designation=name, src_file=src, ra=ra, dec=dec, glon=1.0, glat=2.0, w1mpro=w1)
    return row


def _write_lines(spark, scratch, rows):
    schema = ("designation string, src_file string, ra double, dec double, glon double, glat double, "
              + ", ".join(f"{c} double" for c in CATALOG_LINE_COLUMNS[6:24]) + ", "
              + "w4nm int, na int, nb int, n_2mass int, ext_flg int, cc_flags string")
    df = spark.createDataFrame([tuple(r[c] for c in CATALOG_LINE_COLUMNS) for r in rows], schema)
    path = f"{scratch}/lines.parquet"
    df.coalesce(1).write.parquet(path)
    return read_in_stored_order(spark, path)


def _exclusions(spark, names):
    rows = [("remove_glat+15to+20_000.tbl", 1, "\\RowsRetrieved = 1"),
            ("remove_glat+15to+20_000.tbl", 2, "\\EQUINOX = 'J2000'")]
    rows += [("remove_glat+15to+20_000.tbl", i + 3, f"  {n}\t") for i, n in enumerate(names)]
    rows += [("notes_000.txt", 1, "JB")]
    return spark.createDataFrame(rows, "file_name string, line_no long, text string")


def test_first_row_wins_cleaning_and_exclusions(spark, scratch):
    lines = _write_lines(spark, scratch, [
        _line("JA", w1=1.0), _line(" JB\t", w1=NAN), _line("JA", w1=2.0),
        _line("JC"), _line("nan"), _line("JD", ra=NAN, w1=1.234567891),
    ])
    wh = Warehouse(spark, f"{scratch}/wh")
    out = build_source_catalog(lines, _exclusions(spark, ["JC", "JZ"]), wh)
    rows = {r["designation"]: r for r in out.collect()}
    assert set(rows) == {"JA", "JB", "JD"}
    assert rows["JA"]["w1mpro"] == 1.0
    assert rows["JB"]["w1mpro"] is None
    assert rows["JD"]["ra"] is None and rows["JD"]["w1mpro"] == 1.2345679
    assert sorted(r["id"] for r in rows.values()) == [1, 2, 3]
    with pytest.raises(TableNotEmptyError):
        build_source_catalog(lines, None, wh)


def test_ids_do_not_depend_on_partitioning(spark):
    names = spark.range(0, 500).select(F.format_string("J%05d", (F.col("id") * 7919) % 1000).alias("designation")).distinct()
    results = []
    for n in (1, 3, 7):
        ids = assign_ids(names.repartition(n), ["designation"], num_partitions=n)
        results.append(sorted((r[0], r[1]) for r in ids.select("designation", "id").collect()))
    assert results[0] == results[1] == results[2]
    assert [i for _, i in results[0]] == list(range(1, len(results[0]) + 1))
    assert [d for d, _ in results[0]] == sorted(d for d, _ in results[0])


def test_ids_continue_from_start(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    got = sorted(tuple(r) for r in assign_ids(df, ["k"], start=10).collect())
    assert got == [("a", 11), ("b", 12), ("c", 13)]


def test_duplicate_designations_identity(spark, scratch):
    lines = _write_lines(spark, scratch, [
        _line("JA", w1=NAN, src="a"), _line(" JA", w1=NAN, src="b"),
        _line("JB", w1=1.0), _line("JB", w1=1.00000001), _line("JC"),
    ])
    got = {r["designation"]: r for r in duplicate_designations(lines.drop("_order")).collect()}
    assert set(got) == {"JA", "JB"}
    assert got["JA"]["identical"] is True and got["JA"]["n_files"] == 2
    assert got["JB"]["identical"] is False and got["JB"]["n_rows"] == 2


def test_source_rows_without_exclusions_keeps_listed_names(spark, scratch):
    lines = _write_lines(spark, scratch, [_line("JA"), _line("JB")])
    assert source_rows(lines, None).count() == 2


def test_create_tables_leaves_existing_tables(spark, scratch):
    from skyweave.schemas import stored_tables
    from skyweave.sinks.tables import create_tables
    wh = Warehouse(spark, f"{scratch}/wh2")
    spark.createDataFrame([(1, "JA")], "id long, designation string").write.parquet(wh.path("sed"))
    create_tables(wh, stored_tables())
    assert wh.read("sed").count() == 1
    assert set(wh.read("urat").columns) >= {"id", "file_id", "pmRA", "e_gmag"}
    assert wh.read("classifications").count() == 0
