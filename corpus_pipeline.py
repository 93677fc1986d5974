"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents.  All stages but the last
return the columns they were given.

What a stage decides is stored by document id before it meets the texts.  So Spark knows
its size, and only shuffles the texts if that is too large to broadcast.  How often the mix
takes a text is told by marks of bounded size, which leave few texts to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.byte_bpe import encode_texts
from skyweave.llm.jaccard_join import near_duplicate_groups
from skyweave.llm.jobs import BYTE_RANKS, pseudonym_key, tokenizer_file
from skyweave.llm.mixing import MOST_COPIES, mix_sources
from skyweave.llm.pseudonyms import pseudonymise
from skyweave.llm.quality import score_quality
from skyweave.llm.tables import stored, with_small_number


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    poor = score_quality(docs, tokenizer_file(BYTE_RANKS)).where("not kept").select("doc_id")
    return docs.join(stored(poor, "poor-texts"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates."""
    copies = near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and credentials."""
    return pseudonymise(docs, pseudonym_key()).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    taken = stored(mix_sources(docs).groupBy("doc_id").agg(F.sum("copies").cast("int").alias("_copies")), "copies-taken")
    mixed = with_small_number(docs, "doc_id", taken, MOST_COPIES).where("_copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return encode_texts(docs, tokenizer_file(BYTE_RANKS))


STAGES = [("quality", keep_good_texts), ("near_duplicates", keep_one_of_each), ("pseudonyms", hide_personal_data),
          ("mix", mix_to_weights), ("tokens", tokenise)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
