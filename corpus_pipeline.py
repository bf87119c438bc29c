"""From raw documents to training samples, one stage after the other.

Each stage takes the session, the documents that its predecessor kept, and the folder of the other
tables. All but the last return documents with their columns unchanged."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racestar.llm import decontamination, near_duplicates, queries, repeated_spans, sampled_pieces
from racestar.operators.staging import Staging


def with_ids(docs: DataFrame) -> DataFrame:
    """Give documents without an id one that follows from the text: a number from 2^62 up, so that they
    come after all others and equal texts get equal ids. Whole numbers become 64-bit ones for that."""
    made = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    kind = "string" if docs.schema["doc_id"].dataType.typeName() == "string" else "bigint"
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast(kind), made.cast(kind)))


def only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept``; of rows with the same id and text, one."""
    chosen = docs.join(kept.select("doc_id"), "doc_id", "left_semi")
    return chosen.dropDuplicates(["doc_id", "text"]).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject and rows delivered twice; fill missing ids."""
    docs = with_ids(docs)
    return only(docs, queries.judge_quality(docs).where("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    docs = with_ids(docs)
    groups = near_duplicates.near_duplicates(docs, shingle_words=5, similarity=0.8)
    return only(docs, groups.where("doc_id = component_id"))


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave passages that several documents share only in the first; drop texts that were nothing else."""
    cut = repeated_spans.drop_repeated_passages(docs)
    changed = F.col("removed_sentences") > 0
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
                             .cast(docs.schema["n_chars"].dataType))
    return cut.where(~changed | F.col("text").rlike(r"(?U)\S")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items to a twentieth of their words or more."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.contamination(decontamination.find_passages(docs, items))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Two sampled segmentations of every document into vocabulary pieces."""
    return sampled_pieces.sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", drop_repeats),
    ("benchmark passages", drop_contaminated),
    ("sampled pieces", segment),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each one's result is written before the next reads it."""
    staging = Staging(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.keep(stage(spark, docs, folder))
    return docs
