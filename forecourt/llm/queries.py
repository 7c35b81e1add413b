"""Predefined queries that run each operator with its production settings on the full tables of a data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    decontamination,
    jaccard,
    packing,
    substrings,
    token_files,
    warc,
)
from forecourt.llm.language_model import TrigramModel
from forecourt.llm.neighbours import GraphIndex
from forecourt.llm.quality import QualityModel, fit_quality
from forecourt.llm.shingles import SimilarityConfig
from forecourt.llm.tables import in_fold, read_corpus_table
from forecourt.llm.tokens import Vocabulary
from forecourt.llm.toxicity import ToxicityModel, fit_toxicity
from forecourt.runtime import new_staging_path

SEQUENCE_TOKENS = 1024
PASSAGE_WORDS = 50


@dataclass(frozen=True)
class ClassificationTask:
    """A binary classification task: label column, training function, held-out fold and decision threshold."""

    label: str
    learner: Callable[[DataFrame, DataFrame], ToxicityModel | QualityModel]
    held_out_fold: int
    folds: int
    threshold: float

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel | QualityModel:
        """Train a model on the labels outside the held-out fold."""
        train_labels = labels.filter(~in_fold(self.held_out_fold, self.folds))
        return self.learner(
            docs, train_labels.select("doc_id", F.col(self.label).alias("label"))
        )

    def scores(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Train a model and return each document's ``doc_id``, ``held_out`` flag, ``score`` and ``predicted`` label."""
        docs, labels = (
            read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
        )
        held_out = in_fold(self.held_out_fold, self.folds)
        score = self.fit(docs, labels).score("text")
        scored_docs = docs.select(
            "doc_id", held_out.alias("held_out"), score.alias("score")
        )
        return scored_docs.withColumn(
            "predicted", (F.col("score") >= self.threshold).cast("int")
        )


TOXICITY = ClassificationTask(
    "toxic", fit_toxicity, held_out_fold=1, folds=3, threshold=0.7
)
QUALITY = ClassificationTask(
    "quality", fit_quality, held_out_fold=0, folds=5, threshold=0.3
)


def training_vocabulary() -> Vocabulary:
    """Load the tokenizer vocabulary used for training sequences."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=2, by_word=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    staging_dir = new_staging_path(spark, "archives")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), staging_dir)
    records = warc.build_catalogue(warc.read_warc(spark, staging_dir))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "segments",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = packing.split_documents(
        read_corpus_table(spark, data_dir, "documents"),
        training_vocabulary(),
        SEQUENCE_TOKENS,
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back and return each document's location, length and checksum."""
    staging_dir = new_staging_path(spark, "tokens")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True)
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), staging_dir, vocabulary
    )
    return (
        token_files.read_token_files(spark, staging_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's word counts and a digest of its remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("kept.text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "kept.n_words",
        "kept.n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(docs, matches)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose 3-word shingles have a Jaccard similarity of at least 90%."""
    return jaccard.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(3, 90)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a trigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7).alias("held_out")
    model = TrigramModel.train(
        docs.filter(~held_out), new_staging_path(spark, "trigrams")
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return GraphIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), count=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    return TOXICITY.scores(spark, data_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    return QUALITY.scores(spark, data_dir)
