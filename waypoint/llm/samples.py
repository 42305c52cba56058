"""Repeatable samples of labelled texts for fitting classifiers on the driver.

A sample is bounded as a whole or for each label value; in the second case it
grows with the number of values.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold 0..folds-1 of a document, from the CRC-32 of its id's text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_ids(labels: DataFrame, label: str, most: int, each: bool = False) -> DataFrame:
    """Up to ``most`` labelled ids (of each label value if ``each``), the lowest by a hash of the id."""
    rows = (labels.select("doc_id", F.col(label).alias("label"))
            .filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull()))
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    if not each:
        return rows.orderBy(*order).limit(most)
    # Counts by slot of the hash tell which slots hold the lowest ids, so that only those are sorted.
    rows = rows.withColumn("slot", F.shiftright(F.xxhash64("doc_id"), 52))
    along = Window.partitionBy("label").orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = (rows.groupBy("label", "slot").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("before", F.sum("n").over(along) - F.col("n")).filter(F.col("before") < most))
    nth = F.row_number().over(Window.partitionBy("label").orderBy(*order))
    return (rows.join(slots.select("label", "slot"), ["label", "slot"], "left_semi")
            .withColumn("nth", nth).filter(F.col("nth") <= most).select("doc_id", "label"))


def sampled_texts(docs: DataFrame, ids: DataFrame, *columns: Column) -> pa.Table:
    """Collect ``columns`` of the text (default: itself) and the label of the sampled documents, ordered by id.

    ``ids`` is at most the documented sample size, hence broadcast; only the
    sampled rows reach the driver.
    """
    chosen = columns or (F.coalesce("text", F.lit("")).alias("text"),)
    ids = ids.select(F.col("doc_id").alias("_id"), F.col("label").alias("_label"))
    table = (docs.select("doc_id", "text").join(F.broadcast(ids), F.col("doc_id") == F.col("_id"))
             .select(F.col("_id").alias("doc_id"), F.col("_label").alias("label"), *chosen).toArrow())
    return table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
