"""Later exclusions that stop midway: every table stays readable, and a repeat finishes the job."""

import pytest

from skyweave.plans.exclusions import apply_exclusions
from skyweave.schemas import CATALOGS, SOURCE_TABLE
from skyweave.sinks.tables import Warehouse

TABLES = ["sed", "composite_report", *(spec.match_table for spec in CATALOGS)]


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Stops at one replacement, either before it or with its rows written but not committed."""

    def __init__(self, spark, root, stop_at, half_written):
        super().__init__(spark, root)
        self.left, self.half_written = stop_at, half_written

    def replace(self, df, name):
        if not self.left:
            if self.half_written:
                folder = f"{self.root}/_versions/{name}/99999999-half"
                df.sparkSession.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
                df.limit(1).write.parquet(folder)
                df.sparkSession.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
            raise Stopped
        self.left -= 1
        super().replace(df, name)


def names(warehouse, table):
    rows = warehouse.read(table).collect()
    return {r["designation"] if "designation" in r else f"J{r['file_id']}" for r in rows}


@pytest.mark.parametrize("half_written", [False, True])
def test_a_stopped_run_can_be_repeated(spark, scratch, half_written):
    sources = spark.createDataFrame([(i, f"J{i}") for i in range(1, 7)], "id long, designation string")
    lines = spark.createDataFrame([("remove_a", 1, "  J2 "), ("remove_a", 2, "J5"), ("remove_a", 3, "J77")],
                                  "file_name string, line_no long, text string")
    filled = lambda df, schema: df.selectExpr(*(
        f.name if f.name in df.columns else f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schema))
    for stop_at in (0, 2, 3):
        root = f"{scratch}/{stop_at}"
        warehouse = StoppingWarehouse(spark, root, stop_at, half_written)
        warehouse.overwrite(filled(sources, SOURCE_TABLE), "sed")
        warehouse.overwrite(sources.drop("id"), "composite_report")
        for i, spec in enumerate(CATALOGS):
            held = sources.where(f"id <= {1 + i}" if i < 2 else "id in (1, 3)").selectExpr("id", "id as file_id")
            warehouse.overwrite(filled(held, spec.match_schema()), spec.match_table)
        before = {table: names(warehouse, table) for table in TABLES}
        try:
            apply_exclusions(warehouse, lines)
        except Stopped:
            for table in TABLES:
                assert names(warehouse, table) in (before[table], before[table] - {"J2", "J5"})
            assert names(warehouse, "sed") == before["sed"]
        else:
            assert stop_at == 3
        again = Warehouse(spark, root)
        apply_exclusions(again, lines)
        assert {table: names(again, table) for table in TABLES} == {
            table: held - {"J2", "J5"} for table, held in before.items()}
        assert apply_exclusions(again, lines).isEmpty()
