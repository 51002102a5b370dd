"""Ready-to-run jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadprep.llm import line_cleaning, mixing, packing, quality, simhash, suffix_dedup, token_counts, toxicity, window_dedup


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def byte_vocabulary(folder: str | None = None) -> str:
    """Text of the byte-level BPE vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones pass 512 tokens."""
    return token_counts.count_tokens(_table(spark, tables, "documents"), byte_vocabulary(), limit=512)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document placed in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"), byte_vocabulary())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group within two bits."""
    groups = simhash.near_duplicate_groups(_table(spark, tables, "documents"), words=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def documents_without_repeated_windows(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after removing 20-word sequences that came before."""
    kept = window_dedup.remove_repeated_windows(_table(spark, tables, "documents"), words=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_earlier_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document after removing 50-byte strings of earlier documents."""
    kept = suffix_dedup.remove_earlier_strings(_table(spark, tables, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_by_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are worth keeping once menus, notices and debris are cut from them, line by line."""
    return line_cleaning.clean_lines(_table(spark, tables, "documents")).drop("text").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_lines_removed", "n_words_removed")


#: Wanted shares of tokens of the content domains.
CONTENT_TARGETS = {"standard": 0.985, "low quality": 0.01, "toxic": 0.005}


def content_labels(labels: DataFrame) -> DataFrame:
    """doc_id and content domain of the labelled documents."""
    domain = (F.when(F.col("quality") == 0, "low quality").when(F.col("toxic") == 1, "toxic")
              .when((F.col("quality") == 1) & (F.col("toxic") == 0), "standard"))
    return labels.select("doc_id", domain.alias("domain"))


def content_mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to draw every document so that little toxic and low-quality text remains."""
    rates = mixing.mixing_rates(_table(spark, tables, "documents"), content_labels(_table(spark, tables, "labels")),
                                CONTENT_TARGETS)
    names = sorted(CONTENT_TARGETS)
    return rates.select("doc_id", "tokens", *(F.coalesce(F.col("likelihoods")[name], F.lit(0.0))
                                              .alias("likely_" + name.replace(" ", "_")) for name in names), "rate")


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out to measure it."""
    documents, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    aside = held_out("doc_id", 4, 2)
    weights = toxicity.learn_toxicity(documents, labels.filter(~aside))
    return _judged(toxicity.score_toxicity(documents, weights), aside, threshold=0.3)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to measure it."""
    documents, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    aside = held_out("doc_id", 3, 1)
    model = quality.learn_quality(documents, labels.filter(~aside))
    return _judged(quality.score_quality(documents, model), aside, threshold=0.5)


def _judged(scores: DataFrame, aside: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", aside.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
