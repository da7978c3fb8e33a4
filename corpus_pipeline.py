"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on what the one before it kept:
junk goes, one document of each near-duplicate group stays, passages that an earlier
document holds are cut, documents with benchmark items go, and the rest is packed.
All stages but the last return the columns of ``documents``.

Null and empty texts have nothing to compare or cut, so only the quality classifier may drop
them; packing gives each the closing token alone.  Rows with the same key are one document and
are never copies of each other.  A row with a null key goes only for its quality.  Other columns
pass through until packing, and an empty table gives no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.benchmark_overlap import contained_items
from shelfwise.llm.jobs import GOOD_QUALITY, read, token_ranks
from shelfwise.llm.near_text import near_duplicates
from shelfwise.llm.packing import pack
from shelfwise.llm.quality import learn_quality, score_quality
from shelfwise.llm.repeated_text import cut_repeats
from shelfwise.session import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    model = learn_quality(docs, read(spark, data_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= GOOD_QUALITY).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    others = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents left without words go."""
    return (cut_repeats(docs).where("n_removed = 0 OR text <> ''")
                             .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long"))
                                                     .otherwise(F.col("n_chars")))
                             .select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contained_items(docs, read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack(docs, token_ranks())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to the shared folder and read again."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
