"""One run of the catalog jobs over a folder of input tables.

``CatalogRun`` reads the raw inputs, builds the stored tables once into a
fresh warehouse folder under the shared checkpoint root, and hands them to
the operators.  Later steps read the stored tables, so each expensive stage
(cleaning, id assignment, cross-match) runs once per run.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.cleaning import clean_double, ntz_as_instant
from skyweave.operators.crossmatch import clean_payload, cone_join, nearest_match
from skyweave.operators.keys import release, unresolved_sources
from skyweave.plans.catalog import SOURCE_TABLE_NAME, build_source_catalog, source_rows
from skyweave.schemas import (CATALOGS_BY_NAME, CLASSIFICATION_TABLE, SOURCE_TABLE, SUBJECT_TABLE,
                              CatalogSpec)
from skyweave.session import new_work_dir
from skyweave.sinks.tables import RejectedLinesError, Warehouse
from skyweave.sources.documents import (explode_votes, flatten_subjects, subject_rejects,
                                        valid_votes, vote_rejects)
from skyweave.sources.tables import read_in_stored_order, read_table, table_path


def numbered(rows: DataFrame, top: int) -> DataFrame:
    """Give each row an id of its own above ``top``, with gaps and whatever its line id, without a sort."""
    return rows.withColumn("id", F.monotonically_increasing_id() + 1 + top)


class CatalogRun:
    """Inputs, stored tables and shared intermediate results of one run."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        """With ``work_dir`` a stopped run over the same inputs is taken up again."""
        self.spark = spark
        self.data_dir = data_dir
        self.warehouse = Warehouse(spark, work_dir or new_work_dir(spark, "run"))
        if work_dir:
            self._claim(work_dir)

    def _claim(self, work_dir: str) -> None:
        """Note which inputs the folder belongs to; refuse one that belongs to others."""
        if self.warehouse.finished("_inputs"):
            owner = self.warehouse.read("_inputs").first()["data_dir"]
            if owner != self.data_dir:
                raise ValueError(f"{work_dir} holds a run over {owner}, not {self.data_dir}")
        else:
            self.warehouse.overwrite(self.spark.createDataFrame([(self.data_dir,)], "data_dir string"), "_inputs")

    # -- raw inputs -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def catalog_lines(self) -> DataFrame:
        """wise_sources with its stored-order column."""
        return read_in_stored_order(self.spark, table_path(self.data_dir, "wise_sources"))

    # -- stored source table ---------------------------------------------
    @cached_property
    def sources(self) -> DataFrame:
        """The source table: built, written once, then read back."""
        if self.warehouse.finished(SOURCE_TABLE_NAME):
            return self.warehouse.read(SOURCE_TABLE_NAME, SOURCE_TABLE)
        if self.warehouse.exists(SOURCE_TABLE_NAME):
            # A stopped write may have left some rows; ids depend on the input alone.
            cached: list = []
            rows = source_rows(self.catalog_lines(), self.raw("exclusion_lines"), cached)
            stored = self.warehouse.add_missing(rows, SOURCE_TABLE_NAME, SOURCE_TABLE, ["id"])
            release(cached)
            return stored
        return build_source_catalog(self.catalog_lines(), self.raw("exclusion_lines"),
                                    self.warehouse)

    def sources_without_exclusions(self) -> DataFrame:
        cached: list = []
        stored = self.warehouse.overwrite(source_rows(self.catalog_lines(), None, cached), "sed_all")
        release(cached)
        return stored

    def positioned_sources(self) -> DataFrame:
        return self.sources.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())

    # -- subjects and votes ----------------------------------------------
    @cached_property
    def subjects(self) -> DataFrame:
        """Flattened subject lines (line_id, ddid, wise_id, state, images, created_at)."""
        docs = self.raw("subject_docs").select("line_id", "doc")
        return flatten_subjects(docs)

    @cached_property
    def votes(self) -> DataFrame:
        """Valid vote lines with vote_id, ddid, user_name, created_at, received_at."""
        docs = self.raw("vote_docs").select(
            "line_id", ntz_as_instant("received_at").alias("received_at"), "doc")
        return valid_votes(docs)

    @cached_property
    def labels(self) -> DataFrame:
        """Label rows: line_id, position, vote_id, ddid, classified_as, created_at, user_name."""
        docs = self.raw("vote_docs").select("line_id", "doc")
        return explode_votes(docs)

    def _quarantine(self, rejects: DataFrame, name: str, strict: bool) -> None:
        """Write rejected lines, or with ``strict`` refuse the load before any write."""
        stored = self.warehouse.overwrite(rejects, name)
        if strict and not stored.isEmpty():
            raise RejectedLinesError(f"{stored.count()} lines rejected; see {self.warehouse.path(name)}")

    def store_subjects(self, allow_append: bool = False, strict: bool = False) -> DataFrame:
        """Quarantine unreadable subject lines, then load the rest.

        Ids are counted on from the largest stored id, so they rise from load to load.
        """
        docs = self.raw("subject_docs").select("line_id", "doc")
        self._quarantine(subject_rejects(docs), "subject_rejects", strict)
        rows = numbered(self.subjects, self.warehouse.top_id("subjects", SUBJECT_TABLE))
        return self.warehouse.load_into_empty(rows, "subjects", SUBJECT_TABLE, allow_append)

    def store_classifications(self, allow_append: bool = False, strict: bool = False) -> DataFrame:
        """Quarantine unreadable vote lines, then load the label rows with ids.

        Ids are counted on from the largest stored id, so they rise from load to load.
        """
        docs = self.raw("vote_docs").select("line_id", "doc")
        self._quarantine(vote_rejects(docs), "vote_rejects", strict)
        rows = numbered(self.labels, self.warehouse.top_id("classifications", CLASSIFICATION_TABLE))
        return self.warehouse.load_into_empty(rows, "classifications", CLASSIFICATION_TABLE, allow_append)

    def add_subjects(self, docs: DataFrame) -> DataFrame:
        """Add the subject lines (line_id, doc) of a later dump; see :meth:`add_dump`."""
        wh, rejects = self.warehouse, subject_rejects(docs)
        wh.add_missing(rejects, "subject_rejects", rejects.schema, ["line_id"])
        rows = numbered(flatten_subjects(docs), wh.top_id("subjects", SUBJECT_TABLE))
        return wh.add_missing(rows, "subjects", SUBJECT_TABLE, ["line_id"])

    def add_votes(self, docs: DataFrame) -> DataFrame:
        """Add the vote lines (line_id, doc) of a later dump; see :meth:`add_dump`."""
        wh, rejects = self.warehouse, vote_rejects(docs)
        wh.add_missing(rejects, "vote_rejects", rejects.schema, ["line_id"])
        rows = numbered(explode_votes(docs), wh.top_id("classifications", CLASSIFICATION_TABLE))
        return wh.add_missing(rows, "classifications", CLASSIFICATION_TABLE, ["line_id", "position"])

    def add_dump(self, subject_docs: DataFrame, vote_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add the lines (line_id, doc) of a dump to the stored subjects and classifications.

        Stored rows stay as they are and new ids start above them.  Lines that
        are stored already are left out, so a repeated load adds nothing.
        Unreadable lines go to the quarantine tables.  Returns both tables.
        """
        return self.add_subjects(subject_docs), self.add_votes(vote_docs)

    # -- cross-match -----------------------------------------------------
    def staged(self, spec: CatalogSpec) -> DataFrame:
        return self.raw(spec.stage_table)

    def pairs(self, spec: CatalogSpec, sources: DataFrame | None = None) -> DataFrame:
        """Source/catalog pairs within the spec's radius, with the full payload.

        Source positions are the stored 7-decimal values; catalog positions
        are used at full precision.
        """
        src = (sources if sources is not None else self.sources).select(
            F.col("id").alias("_sid"), F.col("designation").alias("_sdes"),
            F.col("ra").alias("_sra"), F.col("dec").alias("_sdec"))
        cat = self.staged(spec).select("row_id", spec.ra, spec.dec, *spec.payload)
        return cone_join(src, cat, spec.radius_arcsec, "_sra", "_sdec", spec.ra, spec.dec)

    def best_matches(self, spec: CatalogSpec, sources: DataFrame | None = None) -> DataFrame:
        """Nearest catalog row per source: _sid, _sdes, row_id, sep_arcsec,
        payload as stored, n_matches."""
        p = self.pairs(spec, sources)
        return nearest_match(p, "_sid", list(spec.payload), "row_id",
                             ["_sdes"] + list(spec.payload))

    def enrich(self, spec: CatalogSpec | str) -> DataFrame:
        """Append new best matches for ``spec`` to its match table.

        Sources already in the match table are skipped, so rerunning after a
        stop adds only what is missing.  The new matches are first written as
        a batch table (file_id, designation, cleaned payload, n_matches) and
        then appended, so the append never re-plans against the table it
        adds to.  Returns the batch.
        """
        spec = CATALOGS_BY_NAME[spec] if isinstance(spec, str) else spec
        wh = self.warehouse
        schema = spec.match_schema()
        wh.create_if_absent(spec.match_table, schema)
        todo = unresolved_sources(self.sources, wh.read(spec.match_table, schema))
        best = self.best_matches(spec, todo)
        rows = clean_payload(best, list(spec.payload)).select(
            *spec.payload, F.col("_sid").alias("file_id"), F.col("_sdes").alias("designation"),
            "n_matches")
        batch = wh.overwrite(rows, f"_batch_{spec.match_table}")
        wh.append(batch.withColumn("id", F.col("file_id")).select(*schema.fieldNames()), spec.match_table)
        return batch

    def enrich_many(self, specs) -> dict[str, DataFrame]:
        """Enrich several catalogs at once: source positions are read once
        and all catalogs go through a single cone join.

        Sources already in a catalog's match table are skipped for that
        catalog.  New matches are written as one batch table partitioned by
        catalog, then appended to each match table.  Returns, per catalog,
        that catalog's batch (file_id, designation, payload, n_matches).
        """
        from skyweave.operators.crossmatch import nearest_per_catalog, tagged_catalogs
        wh = self.warehouse
        done = None
        for spec in specs:
            wh.create_if_absent(spec.match_table, spec.match_schema())
            t = wh.read(spec.match_table, spec.match_schema()).select(
                F.col("file_id").alias("_sid"), F.lit(spec.name).alias("_cat"))
            done = t if done is None else done.unionByName(t)
        done = done.distinct()
        settled = done.groupBy("_sid").count().where(F.col("count") == len(specs))
        positions = self.positioned_sources().select(
            F.col("id").alias("_sid"), F.col("designation").alias("_sdes"),
            F.col("ra").alias("_sra"), F.col("dec").alias("_sdec")).join(settled, "_sid", "left_anti")
        cats = tagged_catalogs({s.name: (self.staged(s), list(s.payload)) for s in specs})
        best = nearest_per_catalog(positions, cats, specs[0].radius_arcsec, done)
        batch = wh.overwrite_partitioned(
            best.select(F.col("_sid").alias("file_id"), F.col("_sdes").alias("designation"),
                        "_payload", "n_matches", F.col("_cat").alias("catalog")),
            "_batch_all", "catalog")
        out = {}
        for spec in specs:
            part = batch.where(F.col("catalog") == spec.name)
            rows = part.select(*[clean_double(F.col("_payload")[i]).alias(c)
                                 for i, c in enumerate(spec.payload)],
                               "file_id", "designation", "n_matches")
            wh.append(rows.withColumn("id", F.col("file_id")).select(*spec.match_schema().fieldNames()),
                      spec.match_table)
            out[spec.name] = rows
        return out

    def match_rows(self, spec: CatalogSpec | str) -> DataFrame:
        """The stored match table joined to designations."""
        spec = CATALOGS_BY_NAME[spec] if isinstance(spec, str) else spec
        m = self.warehouse.read(spec.match_table, spec.match_schema())
        names = self.sources.select(F.col("id").alias("file_id"), "designation")
        return m.join(names, "file_id")
