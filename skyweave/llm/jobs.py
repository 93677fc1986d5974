"""The operators over the stored tables: each job takes the session and their folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.byte_bpe import encode_texts
from skyweave.llm.collocations import mine_phrases
from skyweave.llm.jaccard_join import near_duplicate_groups
from skyweave.llm.lexical_search import best_documents
from skyweave.llm.mixing import mix_sources
from skyweave.llm.pseudonyms import pseudonymise
from skyweave.llm.quality import score_quality
from skyweave.llm.repeated_passages import remove_repeated_passages
from skyweave.llm.sharding import place_in_shards
from skyweave.llm.token_counts import count_tokens
from skyweave.llm.vector_search import top_k
from skyweave.llm.warc import archive_round_trip

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
QUERY_EVERY = 50


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A public vocabulary file from ``folder`` or the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pseudonym_key() -> bytes:
    """The secret key of the pseudonyms, from PSEUDONYM_KEY; a public one without it."""
    return os.environ.get("PSEUDONYM_KEY", "public key for trial runs").encode()[:64]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents and which exceed a 4096-token window."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_texts(_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS)).drop("ids")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a WARC archive and read back."""
    return archive_round_trip(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return score_quality(_table(spark, folder, "documents"), tokenizer_file(BYTE_RANKS))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mix_sources(_table(spark, folder, "documents"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and credentials replaced."""
    return pseudonymise(_table(spark, folder, "documents"), pseudonym_key())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that earlier ones have."""
    return remove_repeated_passages(_table(spark, folder, "documents")).drop("kept_text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with bytes, tokens and rows spread evenly over all shards."""
    placed = place_in_shards(_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "tokens")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents most like each benchmark item by the terms they share."""
    return best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return mine_phrases(_table(spark, folder, "documents"))
