"""Each text operator over the tables of a folder: documents, benchmark, labels, embeddings, conversations.

The functions take the session and the folder, run one operator over every row of its table.
Most return one row per document. Tokenizer files come from the folder in TOKENIZER_DIR unless given."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racestar.llm import (
    chat_format,
    decontamination,
    fingerprints,
    hard_negatives,
    language_id,
    near_duplicates,
    quality_rules,
    ranked_search,
    repeated_spans,
    sampled_pieces,
    token_counts,
    token_files,
    toxicity,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, votes and quality per document, ``base_failed`` for texts that are very short or mostly
    repetition, and ``kept``: neither that nor more likely bad than good."""
    scored, _ = quality_rules.score_quality(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= 0.5))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are good enough to train on, by rules that vote, and the counts behind it."""
    return judge_quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = decontamination.contamination(decontamination.find_passages(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles, link by link."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, similarity=0.9)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents")
    prototypes = language_id.learn_prototypes(docs.where(_fold(4) != 2))
    return language_id.identify_language(docs, prototypes).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_segmentations(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two different random segmentations of every document into vocabulary pieces."""
    return sampled_pieces.sample_segmentations(
        _table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def token_file_contents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as binary token files and read back where each one lies, with a checksum."""
    manifest = token_files.write_token_files(
        _table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json", tokenizer_dir), token_files.token_folder(spark))
    return token_files.read_token_files(manifest)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_counts.count_tokens(text, _tokenizer("piece_bpe_32k.model", tokenizer_dir)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with passages that occur in several places left only in the first one."""
    return repeated_spans.drop_repeated_passages(_table(spark, folder, "documents"))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from the output, and sum up what was read: the number and
    digest of the turns, and the length and digest of the text under the loss mask."""
    formatted = chat_format.format_conversations(turns).select(
        "conv_id", "valid", chat_format.formatted_text(F.col("segments")).alias("formatted"),
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat_format.unescaped(s["text"])).alias("learned"))
    read = formatted.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            F.array_join("learned", "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learnt from labels of four fifths of them."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.learn_toxicity(*toxicity.sample_labelled(docs, labels.where(_fold(5) != 0)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def alike_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits, link by link."""
    return fingerprints.fingerprint_groups(_table(spark, folder, "documents"))


def training_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector and its five best positives. Every seventh vector is
    filed under the next label, so that some look like what they are not."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), relabelled.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("id") % 100 == 0)


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
