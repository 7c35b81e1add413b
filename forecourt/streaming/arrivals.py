"""Streaming deduplication without a watermark, so duplicates are detected however late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_arrivals(stream: DataFrame) -> DataFrame:
    """In update mode, emit each micro-batch's distinct rows with a running ``arrivals`` count and an ``is_new`` flag.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. ``current_timestamp`` is fixed per micro-batch and stable on replay, so a row is new
    if and only if all its occurrences have the same timestamp.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*stream.columns).agg(
        F.count("*").alias("arrivals"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"),
    )


def filter_first_arrivals(batch_df: DataFrame) -> DataFrame:
    """Filter a ``count_arrivals`` micro-batch to rows not seen in any earlier batch."""
    return batch_df.filter("is_new").drop("arrivals", "is_new")
