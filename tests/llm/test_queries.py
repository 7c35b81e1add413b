"""Tests for the predefined corpus queries, run on the sample tables."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest

from forecourt.llm import queries, queries_sql
from forecourt.llm.tokens import ID_TYPE, Vocabulary
from tests.llm.plain import (
    ReferenceLanguageModel,
    digest,
    build_reference_tokenizer,
    sequence_lengths,
)


@pytest.fixture(scope="module")
def corpus_dir(sample_dir):
    return sample_dir.replace("sf0.001", "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus_dir):
    return table(corpus_dir, "documents").set_index("doc_id").text.sort_index()


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def checksum(ids):
    return zlib.crc32(np.array(ids, ID_TYPE))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.deduplicated_passages, queries_sql.WORDS_LOST_TO_EARLIER_PASSAGES),
        (queries.similar_document_groups, queries_sql.SIMILAR_DOCUMENT_GROUPS),
    ],
    ids=["passages", "groups"],
)
def test_queries_match_reference_sql(spark, corpus_dir, query, statement):
    connection = duckdb.connect()
    connection.register("documents", table(corpus_dir, "documents"))
    expected = connection.sql(statement)
    actual = query(spark, corpus_dir)
    assert actual.columns == expected.columns and sorted(actual.collect()) == sorted(
        expected.fetchall()
    )


def test_archived_pages(spark, corpus_dir):
    pages = table(corpus_dir, "pages")
    expected = [
        (page.page_id, len(page.html.encode()), digest(page.html.encode()))
        for page in pages.itertuples()
    ]
    actual = sorted(queries.archived_pages(spark, corpus_dir).collect())
    assert [row[:3] for row in actual] == sorted(expected) and max(
        row.segments for row in actual
    ) > 1


def test_packed_pieces(spark, corpus_dir, texts):
    ids = texts.map(build_reference_tokenizer(queries.training_vocabulary()))
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert all(row.length == 1024 for row in pieces if row.piece)
    lengths = sequence_lengths(pieces, 1024)
    assert ids.map(len).sum() == sum(lengths.values()) > 0.99 * 1024 * len(lengths)


def test_stored_token_ids(spark, corpus_dir, texts):
    ids = texts.map(
        build_reference_tokenizer(Vocabulary.load("word_bpe_49k.json", end_id=1))
    )
    token_counts = ids.map(len)
    expected = zip(
        ids.index,
        token_counts.cumsum() - token_counts,
        token_counts,
        ids.map(checksum),
        strict=True,
    )
    assert sorted(queries.stored_token_ids(spark, corpus_dir).collect()) == list(
        expected
    )


def test_language_model_scores(spark, corpus_dir, texts):
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2], 100
    )
    actual = sorted(queries.language_model_scores(spark, corpus_dir).collect())
    assert [row[:2] for row in actual] == [
        (doc_id, assign_fold(doc_id, 7) == 2) for doc_id in texts.index
    ]
    for row in actual[::5]:
        *expected_metrics, expected_score = reference_model.figures(texts[row.doc_id])
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            expected_metrics, rel=1e-12
        )
        assert row.train_tokens == reference_model.tokens
        assert row.score == pytest.approx(expected_score, rel=0.005)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_benchmark_contamination(spark, corpus_dir, texts):
    benchmark_items = table(corpus_dir, "benchmark").text
    actual = (
        queries.benchmark_contamination(spark, corpus_dir)
        .select("doc_id", "n_items")
        .collect()
    )
    assert dict(actual) == {
        doc_id: sum(item in text for item in benchmark_items)
        for doc_id, text in texts.items()
    }


def test_nearest_embeddings(spark, corpus_dir):
    vectors = np.stack(
        table(corpus_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {
        query_id: np.argsort(-vectors @ vectors[query_id])[1:6]
        for query_id in range(0, len(vectors), 50)
    }
    expected = {
        (query_id, rank, vec_id)
        for query_id, vec_ids in neighbours.items()
        for rank, vec_id in enumerate(vec_ids, 1)
    }
    actual = queries.nearest_embeddings(spark, corpus_dir).collect()
    assert len(actual) == len(expected) and len(
        expected & {row[:3] for row in actual}
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    "query, label, held_out, threshold",
    [
        (queries.toxicity_scores, "toxic", (1, 3), 0.7),
        (queries.quality_scores, "quality", (0, 5), 0.3),
    ],
    ids=["toxicity", "quality"],
)
def test_classifiers_on_held_out_labels(
    spark, corpus_dir, texts, query, label, held_out, threshold
):
    scores_pdf = query(spark, corpus_dir).toPandas().sort_values("doc_id")
    assert list(scores_pdf.held_out) == [
        assign_fold(doc_id, held_out[1]) == held_out[0] for doc_id in texts.index
    ]
    assert (
        scores_pdf.score.between(0, 1).all()
        and (scores_pdf.predicted == (scores_pdf.score >= threshold)).all()
    )
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(table(corpus_dir, "labels"))
    assert (eval_pdf.predicted == eval_pdf[label]).groupby(
        eval_pdf[label]
    ).mean().mean() >= 0.85
