"""The composite report and the per-source vote summaries built beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.operators import report as rpt
from skyweave.operators.keys import assign_ids, release
from skyweave.plans.run import CatalogRun
from skyweave.schemas import URAT
from skyweave.sinks.tables import Warehouse
from skyweave.sources.documents import explode_votes

REPORT_TABLE = "composite_report"
VERSION = T.StructField("version", T.IntegerType())


def build_report(run: CatalogRun, fold: bool = False) -> DataFrame:
    """Ingest, cross-match with urat and assemble the report (lazy)."""
    run.enrich(URAT)
    return rpt.composite_report(run.sources, run.subjects, run.labels,
                                run.warehouse.read(URAT.match_table, URAT.match_schema()), fold=fold)


def composite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored source with at least one label: sorted label set,
    representative subject, position, infrared photometry and urat match.
    The report is written as a table and read back."""
    run = CatalogRun(spark, data_dir)
    return run.warehouse.overwrite(build_report(run), REPORT_TABLE)


def composite_report_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report with names and labels compared ignoring case and trailing spaces."""
    run = CatalogRun(spark, data_dir)
    rep = build_report(run, fold=True)
    return rep.select("designation", "classification", "ddid", "state", "w1mpro", "w4mpro", "Vmag")


def export_html_rows(report: DataFrame, warehouse: Warehouse | None = None,
                     name: str = "report_html") -> DataFrame:
    """Render a report as numbered HTML table rows, sorted by designation.

    Row numbers come from the distributed id assignment, the header is one
    extra line 0, and the lines are written as text files in line order;
    no step gathers the rows on one machine.
    """
    cached: list = []
    body = assign_ids(report.select(F.col("designation").alias("_key"),
                                    rpt.html_cells(report).alias("html")),
                      ["_key"], id_col="line_no", persisted=cached).select("line_no", "html")
    head = report.sparkSession.createDataFrame(
        [(0, rpt.header_line(report.columns))], "line_no bigint, html string")
    lines = head.unionByName(body)
    if warehouse is None:
        return lines
    stored = warehouse.overwrite(lines, name)
    release(cached)
    stored.orderBy("line_no").select("html").write.mode("overwrite").text(warehouse.path(name + "_text"))
    return stored


def export_report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """The composite report as HTML rows with clickable image thumbnails."""
    run = CatalogRun(spark, data_dir)
    report = run.warehouse.overwrite(build_report(run), REPORT_TABLE)
    return export_html_rows(report, run.warehouse)


def subject_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escaped thumbnail links for each subject's two image addresses."""
    run = CatalogRun(spark, data_dir)
    return run.subjects.select("line_id", "ddid",
                               rpt.thumbnail(F.col("im_2massj")).alias("j_html"),
                               rpt.thumbnail(F.col("im_2massk")).alias("k_html"))


def source_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes per source over all its subjects: counts, top label, 'good' share."""
    run = CatalogRun(spark, data_dir)
    return rpt.source_label_summary(run.sources, run.subjects, run.labels)


def multi_subject_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sources shown to volunteers in more than one subject."""
    run = CatalogRun(spark, data_dir)
    return rpt.multi_subject_sources(run.sources, run.subjects)


def read_report(warehouse: Warehouse, schema: T.StructType, name: str = REPORT_TABLE) -> DataFrame:
    """The stored report: of each source the row that was written last.

    Rows of the first build have no version; each refresh appends its changed
    rows under the next one.
    """
    rows = warehouse.read(name, T.StructType([*schema.fields, VERSION]))
    version = F.coalesce(VERSION.name, F.lit(0))
    newest = (rows.where(version > 0).groupBy("designation").agg(F.max(VERSION.name).alias("_newest")))
    return (rows.join(newest.hint("merge"), "designation", "left").where(version == F.coalesce("_newest", F.lit(0)))
            .select(*schema.fieldNames()))


def refresh_report(run: CatalogRun, vote_docs: DataFrame, name: str = REPORT_TABLE) -> DataFrame:
    """Store the votes of a later dump and bring the stored report up to date.

    Only sources whose subjects got labels in ``vote_docs`` (line_id, doc) are
    computed again, from all stored labels.  Rows that differ from the stored
    ones (NULL-safe) and rows of new sources are appended; the rest of the table
    is not written again.  A repeated refresh adds nothing.  Returns the report
    with ``changed``, the number of rows inserted or replaced.

    A later dump may touch most sources, so no join broadcasts its names or rows.
    """
    warehouse, subjects = run.warehouse, run.subjects
    all_labels = run.add_votes(vote_docs)
    new_ddids = explode_votes(vote_docs).where("classified_as is not null").select("ddid").distinct()
    touched_names = subjects.join(new_ddids.hint("merge"), "ddid", "left_semi") \
                            .where(F.col("wise_id").isNotNull()).select("wise_id").distinct()
    touched_subjects = subjects.join(touched_names.hint("merge"), "wise_id", "left_semi")
    touched_labels = all_labels.join(touched_subjects.select("ddid").distinct().hint("merge"), "ddid", "left_semi")
    touched_sources = run.sources.join(
        touched_names.withColumnRenamed("wise_id", "designation").hint("merge"), "designation", "left_semi")
    fresh = rpt.composite_report(touched_sources, touched_subjects, touched_labels,
                                 warehouse.read(URAT.match_table, URAT.match_schema()))
    stored = read_report(warehouse, fresh.schema, name)
    same = F.lit(True)
    for c in rpt.REPORT_COLUMNS[1:]:
        same = same & F.col(f"n.`{c}`").eqNullSafe(F.col(f"o.`{c}`"))
    known = stored.withColumn("_known", F.lit(True))
    changed = (fresh.alias("n").join(known.hint("merge").alias("o"), "designation", "left")
               .where(F.col("_known").isNull() | ~same)
               .select(*[F.col("designation") if c == "designation" else F.col(f"n.`{c}`").alias(c)
                         for c in rpt.REPORT_COLUMNS]))
    changed = warehouse.overwrite(changed, f"_{name}_changes")
    n_changed = changed.count()
    if n_changed:
        last = warehouse.read(name, T.StructType([VERSION])).agg(F.coalesce(F.max(VERSION.name), F.lit(0))).first()[0]
        warehouse.append(changed.withColumn(VERSION.name, F.lit(last + 1)), name)
    return read_report(warehouse, fresh.schema, name).withColumn("changed", F.lit(n_changed).cast("long"))
