"""A bounded, class-balanced sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label_column: str, usable: Column,
                    rows_per_class: int) -> pd.DataFrame:
    """Texts and labels of at most ``rows_per_class`` documents of each class, picked by a hash of their ids.

    Both tables have ``doc_id``; ``usable`` tells, over that column, which rows
    may be learned from. Rows without an id, a label or a text are left out.
    """
    known = (labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
             .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & usable))
    picked = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
              for label in (0, 1)]
    # Two times rows_per_class rows of two numbers at most, so they can go to every task.
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(reduce(DataFrame.union, picked)), "doc_id").toPandas()
    return sample.sort_values(["doc_id", "text"], ignore_index=True)


def class_shares(labels: DataFrame, label_column: str, usable: Column) -> float:
    """The share of label 1 among all rows that may be learned from; one half if there are none."""
    share = labels.where(usable & F.col(label_column).isin(0, 1)).agg(F.avg(label_column)).first()[0]
    return 0.5 if share is None else float(share)
