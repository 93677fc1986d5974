"""The composite per-source report and its HTML rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.functions.cleaning import strip_ws

# The report's 24 columns, in order; the two image aliases are spelled as
# the report has always published them.
REPORT_COLUMNS = [
    "designation", "classification", "ddid", "state", "2mass_imagj", "2mass_image_k",
    "ra", "dec", "glon", "glat", "w1mpro", "w2mpro", "w3mpro", "w4mpro",
    "j_m_2mass", "h_m_2mass", "k_m_2mass",
    "pmRA", "pmDE", "Bmag", "Vmag", "rmag", "imag", "gmag",
]
OPTICAL_COLUMNS = ["pmRA", "pmDE", "Bmag", "Vmag", "rmag", "imag", "gmag"]
LABEL_SEPARATOR = ";"


def _fold(c: Column) -> Column:
    """Case- and trailing-space-insensitive form, as a PAD SPACE collation compares."""
    return F.rtrim(F.lower(c))


def label_sets(labels: DataFrame, fold: bool = False) -> DataFrame:
    """Distinct non-NULL labels per subject: (ddid, labels array).

    ``collect_set`` is combined map-side, so a subject holding a large share
    of all votes is reduced to its few distinct labels before the shuffle.
    """
    lab = F.col("classified_as")
    if fold:
        lab = _fold(lab)
    return (labels.where(F.col("classified_as").isNotNull())
                  .groupBy("ddid").agg(F.collect_set(lab).alias("_labels")))


def source_votes(subjects: DataFrame, labels: DataFrame, fold: bool = False) -> DataFrame:
    """Per subject name: its sorted label set and representative subject.

    The representative is the subject line with the lowest ddid among those
    with a label, then the lowest line_id.

    Rows parsed from documents are far larger than Spark expects from the size of the
    files, so this and the next join are merged rather than broadcast from the driver.
    """
    sets = label_sets(labels, fold)
    name = F.col("wise_id")
    subj = subjects.where(name.isNotNull()).select(
        (_fold(name) if fold else name).alias("_name"), "ddid", "line_id", "state",
        "im_2massj", "im_2massk")
    rep = F.min(F.struct("ddid", "line_id", "state", "im_2massj", "im_2massk"))
    # One row per subject line and label; collect_set then keeps only the
    # distinct labels, combined map-side, so even a source with very many
    # subject lines holds no more than its distinct labels in memory.
    per_name = (subj.hint("merge").join(sets, "ddid")
                    .select("*", F.explode("_labels").alias("_label"))
                    .groupBy("_name")
                    .agg(F.collect_set("_label").alias("_labels"), rep.alias("_rep")))
    return per_name.select(
        "_name",
        F.array_join(F.array_sort("_labels"), LABEL_SEPARATOR).alias("classification"),
        F.col("_rep.ddid").alias("ddid"), F.col("_rep.state").alias("state"),
        F.col("_rep.im_2massj").alias("2mass_imagj"),
        F.col("_rep.im_2massk").alias("2mass_image_k"))


def one_match_per_source(matches: DataFrame, order_col: str | None = None,
                         ref: str = "file_id") -> DataFrame:
    """Reduce a match table to one row per source (lowest ``order_col``)."""
    if order_col is None or order_col not in matches.columns:
        return matches
    cols = [c for c in matches.columns if c not in (ref, order_col)]
    best = F.min(F.struct(order_col, *cols))
    return matches.groupBy(ref).agg(best.alias("_m")).select(ref, *[F.col(f"_m.{c}").alias(c) for c in cols])


def composite_report(sources: DataFrame, subjects: DataFrame, labels: DataFrame,
                     urat: DataFrame, fold: bool = False, urat_order: str | None = "id") -> DataFrame:
    """One row per source with at least one label.

    Labels are aggregated per subject before any join (so the vote table is
    shuffled once, already reduced), then per source name, and only then
    joined to the sources and their optical match.  With ``fold`` names and
    labels compare ignoring case and trailing spaces.
    """
    votes = source_votes(subjects, labels, fold)
    src = sources.withColumn("_name", _fold(F.col("designation")) if fold else F.col("designation"))
    urat = one_match_per_source(urat, urat_order).select(
        F.col("file_id").alias("id"), *OPTICAL_COLUMNS)
    rep = src.join(votes.hint("merge"), "_name").join(urat.hint("merge"), "id", "left")
    return rep.select(*[F.col(c) for c in REPORT_COLUMNS])


def source_label_summary(sources: DataFrame, subjects: DataFrame, labels: DataFrame,
                         good_label: str = "good") -> DataFrame:
    """Votes per source across its subjects: counts, top label, share of 'good'.

    Rows parsed from documents are far larger than Spark expects from the size of the
    files, so the joins are merged rather than broadcast from the driver.
    """
    subj = (subjects.where(F.col("wise_id").isNotNull())
                    .select(F.col("wise_id").alias("designation"), "ddid").distinct()
                    .join(sources.select("designation").hint("merge"), "designation"))
    lab = labels.where(F.col("classified_as").isNotNull()).select(
        "ddid", "vote_id", F.col("classified_as").alias("label")).distinct()
    rows = subj.join(lab.hint("merge"), "ddid")
    per_label = (rows.groupBy("designation", "label")
                     .agg(F.count_distinct("vote_id").alias("_v")))
    top = per_label.groupBy("designation").agg(
        F.min(F.struct((-F.col("_v")).alias("_neg"), F.col("label"))).alias("_top"),
        F.count("*").alias("n_labels"))
    totals = rows.groupBy("designation").agg(
        F.count_distinct("ddid").alias("n_subjects"),
        F.count_distinct("vote_id").alias("n_votes"),
        F.count_distinct(F.when(F.col("label") == good_label, F.col("vote_id"))).alias("_good"))
    out = totals.join(top.hint("merge"), "designation")
    share = F.when(F.col("n_votes") > 0, F.col("_good") / F.col("n_votes"))
    return out.select("designation", "n_subjects", "n_votes", "n_labels",
                      F.col("_top.label").alias("top_label"), share.alias("good_share"))


def multi_subject_sources(sources: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sources shown in two or more distinct subjects."""
    s = subjects.select(F.col("wise_id").alias("designation"), "ddid") \
                .join(sources.select("designation"), "designation")
    g = s.groupBy("designation").agg(
        F.array_sort(F.collect_set("ddid")).alias("ddids"), F.count("*").alias("n_lines"))
    return g.select("designation", F.size("ddids").cast("long").alias("n_subjects"),
                    "n_lines", "ddids").where(F.col("n_subjects") >= 2)


# -- HTML ---------------------------------------------------------------

def escape_html(c: Column) -> Column:
    """Escape &, <, > and " for HTML text and attributes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def thumbnail(c: Column) -> Column:
    """A clickable 100-pixel thumbnail for a URL-like value, escaped text
    otherwise; NULL stays NULL."""
    stripped = strip_ws(c)
    url = escape_html(stripped)
    link = F.format_string('<a href="%s" target="_blank"><img width="100" src="%s"></a>', url, url)
    return F.when(c.isNull(), None).when(stripped.startswith("http"), link).otherwise(escape_html(c))


def html_cells(df: DataFrame, tag: str = "td") -> Column:
    """One ``<tr>`` line with a cell per column; NULL is an empty cell."""
    cells = [F.concat(F.lit(f"<{tag}>"),
                      F.coalesce(thumbnail(F.col(f"`{c}`").cast("string")), F.lit("")),
                      F.lit(f"</{tag}>")) for c in df.columns]
    return F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))


def header_line(columns: list[str]) -> str:
    import html
    return "<tr>" + "".join(f"<th>{html.escape(c, quote=True)}</th>" for c in columns) + "</tr>"
