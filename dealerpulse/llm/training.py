"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label_col: str, usable: Column, most: int, most_chars: int = 20_000,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, int]]:
    """Texts and labels of at most ``most`` labelled documents for which ``usable`` holds, picked by a hash of their ids.

    Texts over ``most_chars`` characters are left out, so the sample fits the driver whatever the corpus
    holds.  Of contradicting labels the smaller counts.
    """
    chosen = (labels.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= most_chars)
    rows = texts.join(chosen, "id").select("id", "text", "label").collect()
    return [(row["text"], row["label"]) for row in sorted(rows, key=lambda row: (row["id"], row["text"]))]
