"""JSON dumps of image subjects and classification votes.

Each line holds one document.  Parsing uses a declared schema, never
inference, and every line is either flattened or returned as a reject with
the first reason that applies, so a bad line never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBJECT_DOC_SCHEMA = (
    "_id struct<`$oid`: variant>, created_at struct<`$date`: string>, state string, "
    "metadata struct<wise_id: string>, "
    "location struct<`2massj`: string, `2massk`: string>"
)

VOTE_DOC_SCHEMA = (
    "_id struct<`$oid`: string>, created_at struct<`$date`: string>, "
    "user_name string, subject_ids array<variant>, "
    "annotations array<map<string,string>>"
)
# Fallback for a line whose annotation array holds a non-object element,
# which voids the typed array: read the elements as raw JSON text and parse
# each on its own, so only the odd element is skipped.
RAW_ANNOTATIONS_SCHEMA = "annotations array<string>"
ANNOTATION_SCHEMA = "map<string,string>"

LABEL_KEY = "classified_as"


def _text_only(value: Column) -> Column:
    """A variant's value if it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _parse(docs: DataFrame, schema: str, doc_col: str) -> DataFrame:
    """Parse each document once into ``_keys`` (top-level keys, NULL unless
    the line is one JSON object) and ``_j`` (the declared fields).

    The parse is produced by a one-row generator.  As a plain column,
    Catalyst would push the validity filter below it and split ``from_json``
    into one pruned parse per field used, reading each document several
    times; a generator's output cannot be pushed through, so it is parsed
    exactly once.  Spark's parser stops after the first object, so the line is
    also read as the only element of an array, which text after it would break.
    """
    alone = F.json_array_length(F.concat(F.lit("["), F.col(doc_col), F.lit("]"))) == 1
    parsed = F.struct(F.when(alone, F.json_object_keys(doc_col)).alias("_keys"),
                      F.from_json(F.col(doc_col), schema).alias("_j"))
    return docs.select("*", F.inline(F.array(parsed)))


def parse_subject_docs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``_reason`` (NULL for a valid line) and the parsed fields."""
    p = _parse(docs, SUBJECT_DOC_SCHEMA, doc_col)
    keys = F.col("_keys")
    reason = (F.when(keys.isNull(), "bad_json")
               .when(_text_only(F.col("_j._id.$oid")).isNull(), "missing_id")
               .when(~F.array_contains(keys, "state"), "missing_state")
               .when(F.col("_j.metadata").isNull(), "missing_metadata")
               .when(F.col("_j.location").isNull(), "missing_location"))
    return p.withColumn("_reason", reason)


def subject_fields() -> dict[str, Column]:
    """The values of a line that :func:`parse_subject_docs` has parsed, exactly as written."""
    return {"ddid": _text_only(F.col("_j._id.$oid")), "wise_id": F.col("_j.metadata.wise_id"),
            "state": F.col("_j.state"), "im_2massj": F.col("_j.location.2massj"),
            "im_2massk": F.col("_j.location.2massk")}


def flatten_subjects(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """One row per valid subject line: ddid, wise_id, state and image URLs.

    Values are kept exactly as written.  Other columns of ``docs`` (such as
    line_id) are carried through.
    """
    keep = [c for c in docs.columns if c != doc_col]
    p = parse_subject_docs(docs, doc_col)
    return (p.where(F.col("_reason").isNull())
             .select(*keep,
                     *[value.alias(name) for name, value in subject_fields().items()],
                     F.col("_j.created_at.$date").try_cast("timestamp").alias("created_at")))


def subject_rejects(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Subject lines that cannot be loaded, with the first failing reason."""
    keep = [c for c in docs.columns if c != doc_col]
    p = parse_subject_docs(docs, doc_col)
    return p.where(F.col("_reason").isNotNull()) \
            .select(*keep, F.col("_reason").alias("reason"), F.col(doc_col).alias("doc"))


def _annotations(doc: Column) -> Column:
    """Annotation maps: the typed parse, or, only where that failed, the
    element-by-element parse (``coalesce`` evaluates it lazily)."""
    raw = F.from_json(doc, RAW_ANNOTATIONS_SCHEMA).getField("annotations")
    slow = F.transform(raw, lambda x: F.from_json(x, ANNOTATION_SCHEMA))
    return F.coalesce(F.col("_j.annotations"), slow)


def parse_vote_docs(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``_reason`` (NULL for a valid line) and the parsed vote fields."""
    p = _parse(docs, VOTE_DOC_SCHEMA, doc_col)
    p = p.withColumn("_annotations", _annotations(F.col(doc_col)))
    # Only the first element counts, so the others may hold anything.
    first = _text_only(F.try_variant_get(F.get(F.col("_j.subject_ids"), F.lit(0)), "$['$oid']", "variant"))
    reason = (F.when(F.col("_keys").isNull(), "bad_json")
               .when(first.isNull(), "no_subject")
               .when(F.col("_annotations").isNull(), "missing_annotations"))
    return (p.withColumn("_reason", reason)
             .withColumn("vote_id", F.col("_j._id.$oid"))
             .withColumn("ddid", first)
             .withColumn("user_name", F.col("_j.user_name"))
             .withColumn("created_at", F.col("_j.created_at.$date").try_cast("timestamp")))


def valid_votes(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Valid vote lines with vote_id, first subject ddid, user and time.

    Keeps the raw annotation array (``_annotations``) for label extraction.
    """
    keep = [c for c in docs.columns if c != doc_col]
    p = parse_vote_docs(docs, doc_col)
    return p.where(F.col("_reason").isNull()).select(
        *keep, "vote_id", "ddid", "user_name", "created_at", "_annotations")


def _has_label(m: Column) -> Column:
    return F.coalesce(F.map_contains_key(m, LABEL_KEY), F.lit(False))


def label_count(annotations: Column) -> Column:
    """Number of annotations on a line carrying a non-NULL label."""
    return F.size(F.filter(annotations, lambda m: _has_label(m) & m[LABEL_KEY].isNotNull()))


def explode_labels(votes: DataFrame) -> DataFrame:
    """One row per annotation that has the label key, whatever its value.

    ``votes`` comes from :func:`valid_votes`.  Output columns: the carried
    columns, position (1-based index in the annotation array), vote_id,
    ddid, classified_as, created_at, user_name.
    """
    carried = [c for c in votes.columns
               if c not in ("_annotations", "vote_id", "ddid", "created_at", "user_name")]
    e = votes.select(*carried, "vote_id", "ddid", "created_at", "user_name",
                     F.posexplode("_annotations").alias("_i", "_m"))
    return e.where(_has_label(F.col("_m"))).select(
        *carried, (F.col("_i") + 1).cast("int").alias("position"), "vote_id", "ddid",
        F.col("_m").getItem(LABEL_KEY).alias("classified_as"), "created_at", "user_name")


def explode_votes(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Classification rows of a vote dump: (line_id, position, vote_id, ddid,
    classified_as, created_at), plus user_name for analytics."""
    return explode_labels(valid_votes(docs, doc_col))


def vote_rejects(docs: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Vote lines that cannot be loaded, with the first failing reason."""
    keep = [c for c in docs.columns if c != doc_col]
    p = parse_vote_docs(docs, doc_col)
    return p.where(F.col("_reason").isNotNull()) \
            .select(*keep, F.col("_reason").alias("reason"), F.col(doc_col).alias("doc"))
