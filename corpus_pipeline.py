"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory containing the labels and benchmark
tables. All stages but the last preserve their input columns, including extra ones. Null and empty texts pass every
filter and are packed as a single end token; empty input produces empty output. See each operator for how it handles
null and duplicate ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.names import quoted
from forecourt.llm import decontamination, jaccard, packing, substrings
from forecourt.llm.queries import (
    PASSAGE_WORDS,
    SEQUENCE_TOKENS,
    TOXICITY,
    training_vocabulary,
)
from forecourt.llm.shingles import SimilarityConfig
from forecourt.llm.tables import materialize, read_corpus_table
from forecourt.runtime import staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the clause grammar scores as toxic, using a lexicon fitted on the labelled documents."""
    model = TOXICITY.fit(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.filter(model.score("text") < TOXICITY.threshold)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, SimilarityConfig(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update ``n_chars``, and drop documents that lose every word."""
    nested = docs.select(
        "doc_id",
        "text",
        F.struct(*map(quoted, docs.drop("text").columns)).alias("rest"),
    )
    df = substrings.remove_repeated_passages(nested, PASSAGE_WORDS).filter(
        "kept.n_removed < greatest(kept.n_words, 1)"
    )
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("kept.text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.col("kept.n_removed") > 0, F.length("kept.text")
        ).otherwise(columns["n_chars"])
    return df.select([column.alias(name) for name, column in columns.items()])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matches = decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.without_leaks(docs, matches)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    return packing.pack(
        packing.split_documents(docs, training_vocabulary(), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def _run_stages(spark: SparkSession, data_dir: str, stages: list) -> DataFrame:
    """Run the stages and materialize the result. A stage's input and staging tables are deleted when it finishes."""
    if not stages:
        return read_corpus_table(spark, data_dir, "documents")
    *upstream_stages, (_, stage_fn) = stages
    with staging_scope(spark):
        return materialize(
            stage_fn(spark, _run_stages(spark, data_dir, upstream_stages), data_dir),
            result=True,
        )


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``data_dir``. Each stage writes Parquet that the next stage reads."""
    return _run_stages(spark, data_dir, STAGES)
