"""The operators over a folder of tables: each job takes (spark, data_dir)."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_overlap import contained_items
from .language import identify_language, learn_languages
from .licenses import scan_licenses
from .near_text import near_duplicates
from .near_vectors import near_vectors as group_vectors
from .packing import Vocabulary, pack
from .page_text import extract_text
from .phrases import collocations
from .quality import learn_quality, score_quality
from .repeated_text import cut_repeats
from .sharding import assign_shards
from .source_divergence import source_divergence
from .token_counts import count_tokens

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"  # names the added tokens
WORD_TOKENIZER = "word_bpe_49k.json"
MOST_TOKENS = 2048       # longer texts do not fit a model that reads this many
SHARDS = 40
RECORD_OVERHEAD = 16     # bytes a stored record needs besides its text
GOOD_QUALITY = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def token_ranks(folder: str | None = None) -> Vocabulary:
    """The vocabulary in ``folder`` or the one that TOKENIZER_DIR names: ranks and added tokens."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return Vocabulary(ranks, tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"]))


def fold(key: str, folds: int) -> F.Column:
    """A stable fold number of each row by its key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 1,024 tokens, as a digest of each piece.

    ``ids_crc32`` is the CRC-32 of a piece's ids as unsigned 32-bit little-endian numbers.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, cuts = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:])]
            at = batch.schema.get_field_index("ids")
            yield batch.set_column(at, "ids_crc32", pa.array(sums, pa.int64()))

    return pack(read(spark, data_dir, "documents"), token_ranks()).mapInArrow(
        digest, "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, "
                "sequence_id BIGINT, offset BIGINT")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label that are nearly parallel."""
    return group_vectors(read(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 40 equal shards by their key."""
    docs = read(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def near_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles are at least 85 % the same."""
    return near_duplicates(read(spark, data_dir, "documents"), percent=85)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read(spark, data_dir, "pages"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out for checking."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item, one row per pair."""
    return contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def text_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out for checking."""
    docs = read(spark, data_dir, "documents")
    network = learn_languages(docs.where(fold("doc_id", 3) != 1))
    return identify_language(docs.select("doc_id", "text"), network).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size("name_starts").cast("long").alias("n_base"),
        F.array_min("name_starts").alias("first_word"), F.array_max("name_starts").alias("last_word"),
        F.array_join("names", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, as a digest of what stays."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut_repeats(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Tokens of every document under the lower-case word vocabulary, and whether they pass a model's limit."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        counts = count_tokens(read(spark, data_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the documents' sources differ in each language, and by which terms."""
    return source_divergence(read(spark, data_dir, "documents"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of the documents in each language."""
    return collocations(read(spark, data_dir, "documents"))
