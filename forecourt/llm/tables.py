"""Helpers for reading corpus tables and materializing intermediate results with minimal disk usage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.names import column
from forecourt.runtime import stage
from forecourt.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting and casting the declared columns it has. Embeddings keep their stored schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = StructType.fromDDL(SCHEMAS[name]) if name in SCHEMAS else df.schema
    return df.select(
        [
            column(field.name).cast(field.dataType)
            for field in schema
            if field.name in df.columns
        ]
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other input columns cannot collide with intermediate ones."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    """Sample at most ``max_labels`` rows of ``doc_id`` and a boolean ``label`` by hash, with a broadcast hint.

    Rows with a null id or label are dropped. A document with conflicting labels counts as positive.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("boolean")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return F.broadcast(
        deduplicated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    )


def prefilter_by_doc_id(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter ``docs`` to the ids in ``doc_ids``, allowing false positives, so that a later join shuffles less text.

    The ids are hashed into a bitmap of 64 million bits, which bounds the broadcast size for any number of ids.
    """
    word_idx = F.shiftrightunsigned(F.xxhash64("doc_id"), 44)
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bitmap = F.broadcast(
        doc_ids.groupBy(word_idx.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return docs.join(
        bitmap,
        (word_idx == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in this block as soon as the action finishes.

    They can be as large as the corpus and would otherwise remain until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame, result: bool = False) -> DataFrame:
    """Write ``df`` to the shared staging directory, where it survives executor loss, and delete its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return stage(df, result)
