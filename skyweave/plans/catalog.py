"""Building the stored source table from catalog lines and exclusion lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.operators.keys import assign_ids, exclude_names, release
from skyweave.schemas import SOURCE_COLUMNS, SOURCE_TABLE
from skyweave.sinks.tables import Warehouse
from skyweave.sources.catalog_lines import clean_source_rows, first_row_per_key
from skyweave.sources.name_lists import exclusion_names

SOURCE_TABLE_NAME = "sed"


def unique_sources(lines: DataFrame) -> DataFrame:
    """Cleaned catalog lines reduced to the first line per designation.

    ``lines`` must carry the stored-order column (see
    :func:`skyweave.sources.tables.read_in_stored_order`).
    """
    cleaned = clean_source_rows(lines, keep_order=True)
    return first_row_per_key(cleaned, "designation", columns=SOURCE_COLUMNS[1:])


def source_rows(lines: DataFrame, exclusion_lines: DataFrame | None,
                persisted: list | None = None) -> DataFrame:
    """Unique, cleaned sources minus excluded names, with dense ids in
    designation order."""
    uniq = unique_sources(lines)
    if exclusion_lines is not None:
        uniq = exclude_names(uniq, exclusion_names(exclusion_lines))
    return assign_ids(uniq, ["designation"], persisted=persisted).select(*SOURCE_TABLE.fieldNames())


def build_source_catalog(lines: DataFrame, exclusion_lines: DataFrame | None,
                         warehouse: Warehouse, table: str = SOURCE_TABLE_NAME) -> DataFrame:
    """Load catalog lines into the source table and return the stored rows.

    Creates the table when absent and refuses one that already holds rows.
    Excluded names are removed before the write, so nothing is deleted
    afterwards.
    """
    cached: list = []
    rows = source_rows(lines, exclusion_lines, cached)
    stored = warehouse.load_into_empty(rows, table, SOURCE_TABLE)
    release(cached)
    return stored


def append_new_sources(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of a later batch whose designations are not stored yet.

    The first line per new designation wins; new ids continue above the
    stored maximum, in designation order.  Stored rows are never touched,
    and appending the result twice is prevented by the anti join.
    """
    uniq = unique_sources(lines)
    new = uniq.join(stored.select("designation"), "designation", "left_anti")
    # One aggregated number: the current maximum id.
    start = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return assign_ids(new, ["designation"], start=int(start)).select(*SOURCE_TABLE.fieldNames())
