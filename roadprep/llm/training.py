"""The bounded sample of labelled documents that classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier learns from at most. Scores always cover every document.
TRAINING_DOCUMENTS = 8_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: Column,
                    rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Columns turn, text and label of at most ``rows`` labelled documents.

    The rows are those with the smallest hash of doc_id, which is also their turn, so the
    sample is random and repeatable. Rows with a NULL doc_id or label are left out.
    """
    known = labels.select("doc_id", label.alias("label")).dropna()
    chosen = known.select("*", F.xxhash64(F.col("doc_id").cast("long")).alias("turn")).orderBy("turn").limit(rows)
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("turn", "text", "label")
