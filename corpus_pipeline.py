"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder
of tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadprep.llm import mixing, packing, quality, simhash, suffix_dedup
from roadprep.llm.jobs import CONTENT_TARGETS, byte_vocabulary, content_labels
from roadprep.session import Workspace, stage


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good(docs, quality.learn_quality(docs, labels), threshold=0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-equal documents."""
    groups = simhash.near_duplicate_groups(docs, words=3, max_bits=2)
    copies = groups.filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*(F.col(f"`{name}`") for name in docs.columns))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document has; drop documents of which nothing is left."""
    kept = suffix_dedup.remove_earlier_strings(docs, length=50, carry=True)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return (kept.filter("n_removed = 0 or length(text) > 0")
            .select(*(changed.get(name, F.col("columns")[name]).alias(name) for name in docs.columns)))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that unwanted content has at most its target weight.

    Standard text sets the total, so it stays whole however little unwanted text is left.
    """
    labels = content_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.draw_documents(docs, mixing.mixing_rates(docs, labels, CONTENT_TARGETS, leading="standard"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, byte_vocabulary())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_strings),
    ("mixing sources to target weights", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again.

    The last result stays in the checkpoint folder; the others are removed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *before, (_, last) = STAGES
    with Workspace(spark) as workspace:
        for number, (_, function) in enumerate(before):
            docs = workspace.stage(function(spark, docs, sf_dir), f"documents-{number}")
        return stage(last(spark, docs, sf_dir), "packed-sequences")
