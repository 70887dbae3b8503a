"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_if_small(df: DataFrame, rows: int, most_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when its counted ``rows`` stay under ``most_rows``.

    Above the bound the frame is returned as it is, and the join shuffles both sides.
    """
    return F.broadcast(df) if rows <= most_rows else df


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``; the remainder 0 for a missing id."""
    text = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % divisor


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """One 0/1 label per document: missing ids and labels are left out, and of contradicting
    labels of one document the greater counts."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
